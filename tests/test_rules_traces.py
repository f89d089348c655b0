"""Detect rules as data, and stack traces attached to ERROR records."""

import datetime as dt

from logsift.operators import parse, rules, traces
from tests.helpers import lines_df, same_rows

RULE_SCHEMA = "rule_id bigint, rule_name string, pattern string, levels array<string>, enabled boolean, updated_at timestamp"
T = dt.datetime(2026, 9, 1)


def _rules(spark):
    return spark.createDataFrame([
        (1, "tokens", "([a-c][e-g][0-3]){5}", None, True, T),
        (2, "errors", "boom", ["ERROR"], True, T),
        (3, "broken", "([a-c]", None, True, T),
        (4, "nothing", "boom", [], True, T),
        (5, "off", "boom", None, False, T),
        (6, "errors", "boom|fine", ["error", "ERROR", "Fatal"], True, T + dt.timedelta(days=1)),
    ], RULE_SCHEMA)


def test_validation_and_latest_revision(spark):
    v = {r["rule_id"]: (r["compiles"], list(r["unknown_levels"])) for r in rules.validate_rules(_rules(spark)).collect()}
    assert v == {1: (True, []), 2: (True, []), 3: (False, []), 4: (True, []), 5: (True, []),
                 6: (True, ["error", "Fatal"])}
    latest = {r["rule_name"]: r["rule_id"] for r in rules.latest_rules(_rules(spark)).collect()}
    assert latest == {"tokens": 1, "errors": 6, "broken": 3, "nothing": 4, "off": 5}


def test_rule_counts_match_brute_force(spark):
    import re
    values = ["09:00:00.000 [a] ERROR - boom " + "ae1" * 5, "09:00:01.000 [a] INFO  - fine", "09:01:00.000 [a] INFO  - boom",
              "bad clock [a] ERROR - boom", "09:02:00.000 [a] WARN  - " + "bf2" * 5]
    recs = parse.parse_records(lines_df(spark, values))
    got = rules.rule_match_counts(recs, _rules(spark))
    expected = {}
    usable = [(1, "tokens", "([a-c][e-g][0-3]){5}", None), (2, "errors", "boom", ["ERROR"]),
              (6, "errors", "boom|fine", ["error", "ERROR", "Fatal"])]
    for r in recs.collect():
        for rid, name, pat, levels in usable:
            if re.search(pat, r["message"]) and (levels is None or r["level"] in levels):
                expected[(rid, name, r["level"])] = expected.get((rid, name, r["level"]), 0) + 1
    assert same_rows(got, [(*k, v) for k, v in expected.items()])
    timed = rules.rule_interval_counts(recs, _rules(spark), 60)
    assert same_rows(timed, [(1, "09:00:00.000", 1), (1, "09:02:00.000", 1), (2, "09:00:00.000", 1), (6, "09:00:00.000", 1)])


def test_stack_traces_follow_error_records_until_a_gap_or_record(spark):
    path = "/var/log/svc/h/2026-10-01/app.1.log"
    schema = "host string, file_path string, line_no bigint, shipped_at timestamp, value string"
    rows = [(1, "09:00:00.000 [a] ERROR - first"), (2, "java.lang.X: bad"), (3, "    at a.B(B.java:1)"),
            (4, "09:00:01.000 [a] INFO  - ok"), (5, "    at orphan"), (6, "09:00:02.000 [a] ERROR - second"),
            (7, "    at c.D(D.java:2)"), (9, "    at after.gap"), (10, "09:00:03.000 [a] ERROR - last")]
    data = [("h", path, n, None, v) for n, v in rows] + [("h", path, 2, None, "java.lang.X: bad")]
    got = traces.error_traces(spark.createDataFrame(data, schema))
    assert same_rows(got, [(path, 1, "first", 2, "java.lang.X: bad\n    at a.B(B.java:1)"),
                           (path, 6, "second", 1, "    at c.D(D.java:2)"), (path, 10, "last", 0, "")])


def test_stack_traces_match_brute_force_across_small_buckets(spark):
    import random
    rng = random.Random(5)
    schema = "host string, file_path string, line_no bigint, shipped_at timestamp, value string"
    kinds = ["09:00:00.000 [a] ERROR - e", "09:00:00.000 [a] INFO  - i", "    at x", "caused by y"]
    files = {f"/var/log/s/h/2026-10-0{f}/app.log": {} for f in range(1, 4)}
    for lines in files.values():
        for n in range(1, 60):
            if rng.random() < 0.85:
                lines[n] = rng.choice(kinds) + f" {n}"
    data = [("h", p, n, None, v) for p, lines in files.items() for n, v in lines.items()]
    data += [("h", p, n, None, v) for p, lines in files.items() for n, v in list(lines.items())[::7]]
    expected = []
    for p, lines in files.items():
        for n, v in lines.items():
            if " ERROR - " in v:
                parts, m = [], n + 1
                while m in lines and " - " not in lines[m]:
                    parts.append(lines[m])
                    m += 1
                expected.append((p, n, v.split(" - ", 1)[1], len(parts), "\n".join(parts)))
    for bucket_lines in (1, 4, 1 << 16):
        got = traces.error_traces(spark.createDataFrame(data, schema), bucket_lines=bucket_lines)
        assert same_rows(got, expected)


def test_hundreds_of_rules_are_tested_in_one_scan(spark):
    recs = parse.parse_records(lines_df(spark, [f"09:00:00.000 [a] INFO - item {i}." for i in range(300)]))
    table = spark.createDataFrame([(i, f"r{i}", rf"item {i}\.", None, True) for i in range(300)],
                                  "rule_id bigint, rule_name string, pattern string, levels array<string>, enabled boolean")
    got = rules.rule_match_counts(recs, table)
    assert same_rows(got, [(i, f"r{i}", "INFO", 1) for i in range(300)])
    assert rules.rule_match_counts(recs, table.where("rule_id < 0")).count() == 0
