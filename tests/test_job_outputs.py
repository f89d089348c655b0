"""Reports written by the jobs, text input, ordering, and tables stored as folders of part files."""

import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from logsift.functions.columns import clock_label
from logsift.operators import parse
from logsift.plans import jobs
from logsift.streaming import jobs as sj
from logsift.streaming.sources import table_stream
from tests.helpers import lines_df, rows, same_rows

RECORD = "10:00:0{}.000 [main] {} - be0ce1af2bg3ag0 text"


def test_reports_from_a_folder_of_log_text(spark, scratch_dir):
    logs, out = os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "out")
    os.makedirs(logs)
    with open(f"{logs}/a.log", "w") as f:
        f.write(RECORD.format(1, "INFO") + "\r\n" + RECORD.format(2, "ERROR") + "\nnot a record\n")
    with gzip.open(f"{logs}/b.log.gz", "wt") as f:
        f.write(RECORD.format(3, "INFO"))
    got = jobs.minute_level_match_counts(spark, "", log_text=logs, report_path=f"{out}/minutes")
    assert sorted(rows(got)) == [("10:00:00.000", "ERROR", 1), ("10:00:00.000", "INFO", 2)]
    got = jobs.minute_level_match_counts(spark, "", log_text=logs, millis=False)
    assert {r[0] for r in got.collect()} == {"10:00:00"}
    assert sorted(rows(jobs.level_message_counts(spark, "", logs, f"{out}/levels"))) == [("ERROR", 1), ("INFO", 2)]
    assert rows(jobs.busiest_error_intervals(spark, "", log_text=logs, root=f"{out}/errors")) == [(1, "10:00:00.000")]
    parts = [p for p in os.listdir(f"{out}/errors/report") if p.startswith("part-")]
    assert len(parts) == 1
    for job in (jobs.minute_level_match_counts, jobs.level_message_counts, jobs.longest_match_per_level):
        with pytest.raises(AnalysisException, match="already exists"):
            job(spark, "", log_text=logs, report_path=f"{out}/minutes")


def test_unreadable_clocks_can_fail_the_job(spark):
    records = parse.parse_records(lines_df(spark, ["25:00:00.000 [m] INFO - x", "10:00:00.000 [m] INFO - y"]))
    assert parse.timed(records).count() == 1
    with pytest.raises(Exception, match="unreadable clock"):
        parse.timed(records, on_bad_clock="error").select(F.sum("second_of_day")).collect()
    assert rows(spark.range(1).select(clock_label(F.lit(61), millis=False))) == [("00:01:01",)]


def test_resumed_rankings_are_ordered_within_each_run_and_survive_huge_bins(spark, scratch_dir):
    lines = [(1, 60, "a", "5\t7"), (2, 60, "a", "1\t1"), (1, 60, "a", "9000000000000000000\t9"), (1, 60, "a", "3\t7"),
             (2, 60, "a", "2\t8"), (2, 60, "a", "oops")]
    spark.createDataFrame(lines, "run_id bigint, interval_s int, file_name string, value string").write.parquet(
        f"{scratch_dir}/staged_counts.parquet")
    got = rows(jobs.resume_ranking_from_staged_counts(spark, scratch_dir))
    assert [r[:2] for r in got] == [(1, 9), (1, 7), (1, 7), (2, 8), (2, 1)]
    assert [r[2] for r in got[1:3]] == ["00:03:00.000", "00:05:00.000"]
    bad = jobs.validate_staged_counts(spark, scratch_dir, f"{scratch_dir}/bad")
    assert rows(bad.select("run_id", "value")) == [(2, "oops")]
    assert rows(spark.read.csv(f"{scratch_dir}/bad", header=True)) == [("2", "1")]


def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch_dir):
    lines = spark.read.parquet(f"{small_dir}/log_lines.parquet")
    lines.repartition(3).write.parquet(f"{scratch_dir}/log_lines.parquet")
    for job in (jobs.stream_minute_level_match_counts, jobs.stream_level_counts, jobs.stream_dedupe_lines):
        assert same_rows(job(spark, scratch_dir), job(spark, small_dir))


def test_no_counted_line_is_reported_late(spark, mid_dir, scratch_dir):
    folders = sj.StreamFolders(scratch_dir)
    sj.run_append(spark, sj.minute_match_counts, table_stream(spark, mid_dir, "log_lines"), folders)
    late = spark.read.parquet(folders.side_output)
    records = parse.with_event_time(parse.parse_records(spark.read.parquet(f"{mid_dir}/log_lines.parquet")))
    on_time = sj.on_time(records, "2 hours").select(*sj.KEY).distinct()
    assert late.count() > 0 and late.join(on_time, sj.KEY, "left_semi").count() == 0
    expected = records.select(*sj.KEY).distinct().join(on_time, sj.KEY, "left_anti")
    assert late.select(*sj.KEY).distinct().count() == expected.count()
