"""Jobs over long histories: rolling trends from daily summaries, the searchable archive, rules in force, first faults."""

import datetime
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logsift.operators import delivery, parse, rules, traces, trends
from logsift.plans import archive, jobs
from tests.helpers import lines_df, rows

UTC = datetime.timezone.utc


def test_rolling_trends_are_close_to_exact_figures(spark, mid_dir, scratch_dir):
    lines = spark.read.parquet(f"{mid_dir}/log_lines.parquet")
    held = defaultdict(list)
    for r in parse.with_day(parse.with_match(parse.parse_records(delivery.first_delivered(lines)))).collect():
        if r.day:
            held[r.day, r.level].append((r.matched, len(r.message)))
    days = sorted({d for d, _ in held})
    expected = {}
    for n in range((days[-1] - days[0]).days + 1):
        day = days[0] + datetime.timedelta(days=n)
        for level in {lv for _, lv in held}:
            window = [x for i in range(7) for x in held.get((day - datetime.timedelta(days=i), level), [])]
            if window:
                expected[day, level] = window
    got = {(r.day, r.level): r for r in jobs.rolling_week_match_trends(spark, mid_dir).collect()}
    assert got.keys() == expected.keys()
    for key, window in expected.items():
        r, lengths = got[key], sorted(n for _, n in window)
        distinct = len({m for m, _ in window if m is not None})
        assert r.record_count == len(window) and abs(r.distinct_matches - distinct) <= 0.05 * distinct
        for q, length in ((0.5, r.median_length), (0.95, r.p95_length)):
            rank, slack = math.ceil(q * len(lengths)), 0.005 * len(lengths)
            assert length == lengths[rank - 1] or (
                sum(n < length for n in lengths) - slack < rank <= sum(n <= length for n in lengths) + slack)

    # Summaries of one day are replaced without touching the others.
    path = f"{scratch_dir}/summaries"
    for text in ("a", "bb"):
        for day in (1, 2):
            trends.save_summaries(path, lines_df(spark, [f"10:00:00.000 [a] INFO - {text}"] * (day if text == "a" else 5),
                                                 path=f"/s/h/2026-10-0{day}/a.log").where("line_no <= 5"))
            if text == "bb":
                break
    table = spark.read.schema(trends.SUMMARY).parquet(path)
    assert sorted(rows(trends.rolling_trends(table, 1))) == [
        (datetime.date(2026, 10, 1), "INFO", 5, 0.0, 2.0, 2.0), (datetime.date(2026, 10, 2), "INFO", 2, 0.0, 1.0, 1.0)]


@pytest.mark.parametrize("words", [["caused", "StoreUnavailable"], ["STORE-7"], ["größe"], ["no such word"]])
def test_archive_search_finds_what_a_full_read_finds(spark, small_dir, scratch_dir, words):
    lines = spark.read.parquet(f"{small_dir}/log_lines.parquet")
    # Two deliveries in arrival order, the second with copies from the first.
    middle = lines.agg(F.median(F.unix_micros("shipped_at"))).first()[0]
    early = lines.where(F.unix_micros("shipped_at") < middle)
    for load, batch in enumerate([early, lines, lines.limit(0)]):
        archive.add_lines(spark, scratch_dir, batch, load, block_lines=100)

    def split(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        return set("".join(c if c.isalpha() or c.isnumeric() else " " for c in text).split())
    wanted = split(" ".join(words))
    expected = [(r.file_path, r.line_no, r.host, r.value) for r in delivery.first_delivered(lines).collect()
                if wanted <= split(r.value)]
    found = archive.search(spark, scratch_dir, words)
    assert sorted(rows(found), key=str) == sorted(expected, key=str)
    assert bool(expected) == (words != ["no such word"])


def test_a_search_reads_only_blocks_that_hold_the_words(spark, scratch_dir):
    texts = [f"common text {'needle' if i == 700 else i}" for i in range(1000)]
    archive.add_lines(spark, scratch_dir, lines_df(spark, texts), 0, block_lines=50)
    found = archive.search(spark, scratch_dir, ["needle", "common"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("PartitionFilters: [")[1].split("]")[0].count("block") and [r.line_no for r in found.collect()] == [701]
    assert spark.read.parquet(f"{scratch_dir}/lines").select("block").distinct().count() > 10
    with pytest.raises(ValueError):
        archive.search(spark, scratch_dir, [" -- "])


def test_a_record_meets_the_revision_in_force(spark):
    def at(hour):
        return datetime.datetime(2026, 10, 1, hour, tzinfo=UTC)
    table = spark.createDataFrame(
        [(1, "a", "x", None, True, at(2)), (2, "a", "y", ["INFO"], True, at(4)), (3, "a", "(", None, True, at(6)),
         (4, "b", "x", None, False, at(0)), (5, "b", "x|y", None, True, at(4)), (6, "b", "x", None, True, at(4))],
        "rule_id bigint, rule_name string, pattern string, levels array<string>, enabled boolean, updated_at timestamp")
    records = spark.createDataFrame([("INFO", "xy", at(h)) for h in range(8)] + [("INFO", "xy", None), ("WARN", "y", at(5))],
                                    "level string, message string, event_at timestamp")
    got = {r.rule_id: (r.record_count, r.first_hit_at, r.last_hit_at) for r in rules.hits_in_force(records, table).collect()}
    times = {h: spark.createDataFrame([(at(h),)], "t timestamp").first()[0] for h in range(8)}
    assert got == {1: (2, times[2], times[3]), 2: (2, times[4], times[5]), 3: (0, None, None), 4: (0, None, None),
                   5: (0, None, None), 6: (4, times[4], times[7])}


def test_a_fault_starts_with_its_first_dated_trace(spark):
    # Made-up traces; the one without a readable clock comes last whatever its place.
    trace = ["{} [a] ERROR - failed", "com.x.Broken: no", "\tat com.x.Y", "Caused by: com.x.Root"]
    files = {"a": "soon", "b": "11:00:00.000", "c": "10:00:00.000"}
    lines = None
    for name, clock in files.items():
        part = lines_df(spark, [t.format(clock) for t in trace[:3 if name == "c" else 4]], name,
                        f"/var/log/s/{name}/2026-10-01/app.log")
        lines = part if lines is None else lines.union(part)
    got = {r.exception_class: (r.host, r.first_seen_at.hour, r.line_no)
           for r in traces.exceptions_first_seen(lines.union(lines)).collect()}
    assert got == {"com.x.Broken": ("c", 10, 1), "com.x.Root": ("b", 11, 1)}
