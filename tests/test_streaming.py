"""Streaming jobs fed slice by slice through a landing folder, restarted between slices."""

import datetime
import functools
import os

import duckdb
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.plans.reference_sql import reference_sql
from logsift.streaming import jobs as sj
from logsift.streaming.sources import folder_stream
from tests.helpers import lines_df, same_rows


def _slices(spark, data_dir, n=3):
    """The lines in `n` arrival slices by shipped_at, lines never shipped last."""
    lines = spark.read.parquet(f"{data_dir}/log_lines.parquet")
    ranked = lines.withColumn("_r", F.percent_rank().over(Window.orderBy(F.col("shipped_at").asc_nulls_last())))
    return lines.schema, [ranked.where((F.col("_r") >= i / n) & ((F.col("_r") < (i + 1) / n) | F.lit(i == n - 1)))
                          .drop("_r") for i in range(n)]


def _expected(data_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW log_lines AS SELECT * FROM '{data_dir}/log_lines.parquet'")
    return con.execute(reference_sql(name)).fetchall()


def _minute_counts(spark, lines, folders, bounded):
    return sj.run_append(spark, sj.minute_match_counts, lines, folders, bounded=bounded)


def _sessions(spark, lines, folders, bounded):
    return sj.run_thread_sessions(spark, lines, folders)


@pytest.mark.parametrize("name,run", [("stream_minute_level_match_counts", _minute_counts),
                                      ("stream_thread_sessions", _sessions)])
def test_jobs_survive_restarts(spark, mid_dir, scratch_dir, name, run):
    schema, slices = _slices(spark, mid_dir)
    landing = os.path.join(scratch_dir, "landing")
    folders = sj.StreamFolders(os.path.join(scratch_dir, "job"))
    for i, part in enumerate(slices):
        part.write.mode("append").parquet(landing)
        out = run(spark, folder_stream(spark, landing, schema, max_files_per_trigger=1), folders, i == len(slices) - 1)
    assert same_rows(out, _expected(mid_dir, name))
    # Running again over the same folders adds nothing.
    assert same_rows(run(spark, folder_stream(spark, landing, schema), folders, True), _expected(mid_dir, name))


@pytest.mark.parametrize("build", [sj.minute_match_counts, sj.sliding_match_counts, sj.error_bursts])
def test_a_fast_clock_costs_no_other_host_its_lines(spark, scratch_dir, build):
    """One host's clock is six hours ahead; its lines come first. All lines are on time."""
    start = datetime.datetime(2026, 10, 1, 8)
    landing, schema = os.path.join(scratch_dir, "landing"), None
    for minute in range(2):
        arrived = start + datetime.timedelta(minutes=minute)
        for host, ahead in (("fast", 6), ("right", 0)):
            text = f"{arrived + datetime.timedelta(hours=ahead):%H:%M:%S}.000 [a] ERROR - a{'ae1' * 5}"
            part = lines_df(spark, [text] * 6, host, f"/var/log/s/{host}/2026-10-01/app.{minute}.log", arrived)
            schema = part.schema
            part.coalesce(1).write.mode("append").parquet(landing)
    once, by_file = (sj.run_append(spark, build, folder_stream(spark, landing, schema, n), sj.StreamFolders(
        os.path.join(scratch_dir, f"job-{n}"))) for n in (None, 1))
    assert same_rows(once, by_file) and once.count() >= 4
    assert spark.read.parquet(os.path.join(scratch_dir, "job-1", "late")).count() == 0


def test_only_lines_that_can_count_are_parsed(spark):
    """Made-up lines whose clocks or files are odd; what is left out before parsing changes no result."""
    token, values = "ae1" * 5, []
    for clock in ("10:00:00.000", " \t9:5:1.1", "25:00:00.000", "10:00:00.0000", "x 10:00:00.000", "", "10:00:00.000\nx"):
        values += [f"{clock}{gap}[a] {level} - {text}" for gap in (" ", "") for level in ("ERROR", "TRACE")
                   for text in ("x", token, f"x\n{token}", f"{token}\u0085[b] INFO - y")]
    values += [f"10:00:00.000{end}oops [a] INFO - {token}" for end in "\n\r\u0085\u2028\u2029"]
    paths = ["/var/2026-10-01/a.log", "/var/2026-13-01/a.log", "/current/a.log"]
    lines = functools.reduce(DataFrame.union, (lines_df(spark, values, path=path) for path in paths))
    records = sj.event_records(lines)
    columns = [*sj.KEY, "level", "event_at"]
    for found, expected in ((sj.undated_records(lines), records.where("event_at is null")),
                            (sj.matching_records(records), records.where("matched is not null"))):
        assert same_rows(found.select(*columns), expected.select(*columns)) and found.count() > 5
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "RLIKE" in plan[plan.rindex("Generate"):]


def test_sessions_come_out_at_once_and_are_revised(spark, scratch_dir):
    landing, folders = os.path.join(scratch_dir, "landing"), sj.StreamFolders(os.path.join(scratch_dir, "job"))
    found = []
    for number, clocks in enumerate([["09:59:50", "10:00:50"], ["12:00:00"], ["10:00:20", "10:00:20"]]):
        part = lines_df(spark, [f"{c}.000 [a] INFO - x" for c in clocks], path=f"/var/log/s/h/2026-10-01/{number}.log")
        part.coalesce(1).write.mode("append").parquet(landing)
        found.append(sorted((r.session_start.hour, r.session_end.hour, r.record_count) for r in sj.run_thread_sessions(
            spark, folder_stream(spark, landing, part.schema), folders, period="yyyy-MM-dd-HH").collect()))
    assert found == [[(9, 9, 1), (10, 10, 1)], [(9, 9, 1), (10, 10, 1), (12, 12, 1)], [(9, 10, 4), (12, 12, 1)]]


def test_dedupe_forwards_each_line_once_across_restarts(spark, mid_dir, scratch_dir):
    schema, slices = _slices(spark, mid_dir)
    landing = os.path.join(scratch_dir, "landing")
    folders = sj.StreamFolders(os.path.join(scratch_dir, "dedupe"))
    for part in slices:
        part.write.mode("append").parquet(landing)
        out = sj.run_line_dedupe(spark, folder_stream(spark, landing, schema, max_files_per_trigger=1), folders)
    assert same_rows(out, _expected(mid_dir, "stream_dedupe_lines"))


def test_level_totals_across_restarts(spark, mid_dir, scratch_dir):
    schema, slices = _slices(spark, mid_dir, 2)
    landing = os.path.join(scratch_dir, "landing")
    folders = sj.StreamFolders(os.path.join(scratch_dir, "levels"))
    for part in slices:
        part.write.mode("append").parquet(landing)
        out = sj.run_level_totals(spark, folder_stream(spark, landing, schema), folders)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW log_lines AS SELECT * FROM '{mid_dir}/log_lines.parquet'")
    assert same_rows(out, con.execute(reference_sql("level_counts")).fetchall())


def _silences(lines, quiet=datetime.timedelta(minutes=10)):
    """Alerts by a walk through each host's arrivals."""
    seen = {}
    for r in lines:
        if r.host is not None and r.shipped_at is not None:
            seen.setdefault(r.host, set()).add(r.shipped_at)
    latest, out = max(t for times in seen.values() for t in times), []
    for host, times in seen.items():
        times = sorted(times)
        out += [(host, a, b) for a, b in zip(times, times[1:]) if b - a > quiet]
        out += [(host, times[-1], None)] * (latest - times[-1] > quiet)
    return out


def test_quiet_hosts_over_restarts(spark, mid_dir, scratch_dir):
    lines = spark.read.parquet(f"{mid_dir}/collected_lines.parquet")
    landing, folders = os.path.join(scratch_dir, "landing"), sj.StreamFolders(os.path.join(scratch_dir, "job"))
    half = lines.where("line_no % 2 = 0")
    for part, expected in ((half, half), (lines.where("line_no % 2 = 1"), lines), (lines.limit(100), lines)):
        part.write.mode("append").parquet(landing)
        got = sj.run_quiet_hosts(spark, folder_stream(spark, landing, lines.schema, 2), folders)
        assert same_rows(got, _silences(expected.collect()))
    assert got.where("resumed_at is null").count() > 0
