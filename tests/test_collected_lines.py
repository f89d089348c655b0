"""Exception counts and clock skew over collected lines."""

import datetime
import re
from collections import defaultdict

import duckdb

from logsift.functions.patterns import EXCEPTION_PATTERN
from logsift.operators import delivery, traces
from logsift.plans import jobs
from logsift.plans.reference_sql import reference_sql
from tests.helpers import lines_df, rows, same_rows


def test_exceptions_of_made_up_traces(spark):
    error, info = "10:00:00.000 [m] ERROR - failed", "10:00:00.000 [m] INFO - fine"
    values = [error, "java.io.IOException: disk", "\tat a.b.C.d(C.java:1)", "Caused by: x.y.Z$Inner", "java.io.IOException",
              info, "java.lang.Error: after another level", error, "", "java.io.IOException: again", "no class here"]
    a, b = lines_df(spark, values), lines_df(spark, values, host=None, path="/b")
    got = traces.exception_counts(a.union(a).union(b))
    assert sorted(rows(got)) == [("java.io.IOException", 4, 1), ("x.y.Z$Inner", 2, 1)]
    gap = a.where("line_no not in (2, 9)")
    assert rows(traces.exception_counts(gap)) == []


def test_exceptions_match_a_walk_through_the_files(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/collected_lines.parquet")
    parsed = delivery.annotate_lines(delivery.first_delivered(lines)).collect()
    level = {(r.file_path, r.line_no): re.search(r"\]\s*(INFO|WARN|DEBUG|ERROR)\s*-(?!.*\]\s*(INFO|WARN|DEBUG|ERROR)\s*-)", r.value)
             for r in parsed if r.is_record}
    at, named = {(r.file_path, r.line_no): r for r in parsed}, defaultdict(set)
    for (path, n), found in level.items():
        if found and found[1] == "ERROR":
            m = n + 1
            while (path, m) in at and not at[path, m].is_record:
                if name := re.search(EXCEPTION_PATTERN, at[path, m].value, re.ASCII):
                    named[name[1]].add((path, n, at[path, n].host))
                m += 1
    expected = [(c, len(t), len({h for _, _, h in t} - {None})) for c, t in named.items()]
    assert sorted(rows(jobs.stack_trace_exception_counts(spark, small_dir))) == sorted(expected) and expected


def test_first_delivery_keeps_one_whole_row(spark):
    t = datetime.datetime(2026, 10, 1, 12)
    copies = lines_df(spark, ["b"], shipped=t).union(lines_df(spark, ["a"], shipped=t + datetime.timedelta(1), host="h0"))
    got = delivery.first_delivered(copies.union(lines_df(spark, ["0"])))
    assert rows(got.select("host", "value")) == [("h1", "b")]


def test_clock_skew_matches_sql(spark, small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"""CREATE VIEW log_lines AS SELECT * FROM '{small_dir}/collected_lines.parquet'
        QUALIFY ROW_NUMBER() OVER (PARTITION BY file_path, line_no ORDER BY shipped_at NULLS LAST, host NULLS LAST, value) = 1""")
    expected = con.execute(reference_sql("host_clock_skew")).fetchall()
    assert same_rows(jobs.host_clock_skew(spark, small_dir), expected) and expected
