"""Incremental merges: any batch order and any replay give the same final table."""

import datetime
import itertools
import os
from pathlib import Path
from urllib.parse import urlparse

import duckdb
from pyspark.sql import functions as F

from logsift.functions.columns import path_day
from logsift.plans import incremental
from logsift.plans.reference_sql import reference_sql
from logsift.plans.workspace import checkpoint_root
from tests.helpers import lines_df, rows, same_rows


def _batches(spark, data_dir, n=3):
    lines = spark.read.parquet(f"{data_dir}/log_lines.parquet")
    part = F.pmod(F.xxhash64("file_path", "line_no", "shipped_at"), F.lit(n))
    return [lines.where(part == i) for i in range(n)]


def _expected(data_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW log_lines AS SELECT * FROM '{data_dir}/log_lines.parquet'")
    return con.execute(reference_sql(name)).fetchall()


def test_daily_counts_count_each_line_once(spark, small_dir, scratch_dir):
    batches = _batches(spark, small_dir)
    table = os.path.join(scratch_dir, "daily")
    for i in (1, 0, 1, 2, 0):
        out = incremental.merge_daily_counts(spark, table, batches[i])
    assert same_rows(out.select("day", "host", "level", "message_count"),
                     _expected(small_dir, "incremental_daily_level_counts"))


def test_copies_that_disagree_give_the_same_tables_in_every_order(spark, scratch_dir):
    """Copies of one line where some copy lacks the host: every batch order ends in the same tables."""
    schema = "host string, file_path string, line_no bigint, shipped_at timestamp, value string"
    path = "/var/log/svc/h1/2026-10-01/app.1.log"
    rec = "10:00:00.000 [main] INFO - request served"
    t1, t2 = datetime.datetime(2026, 10, 1, 10, 0, 5), datetime.datetime(2026, 10, 1, 10, 0, 9)
    rows_by_batch = [
        [(None, path, 1, t1, rec), ("h1", path, 2, t1, rec)],
        [("h1", path, 1, t2, rec), (None, path, 2, None, rec)],
        [(None, path, 1, t1, rec), ("h0", path, 3, t1, rec)],
    ]
    batches = [spark.createDataFrame(b, schema) for b in rows_by_batch]
    parsed, daily = [], []
    for n, order in enumerate(itertools.permutations(range(3))):
        records = os.path.join(scratch_dir, f"records-{n}")
        counts = os.path.join(scratch_dir, f"counts-{n}")
        for i in (*order, order[0]):
            got_records = incremental.merge_parsed_batch(spark, records, batches[i])
            got_counts = incremental.merge_daily_counts(spark, counts, batches[i])
        parsed.append(sorted(rows(got_records.select("line_no", "host", "last_shipped_at"))))
        daily.append(sorted(rows(got_counts.select("host", "level", "message_count"))))
    assert parsed[0] == [(1, "h1", t2), (2, "h1", t1), (3, "h0", t1)]
    assert daily[0] == [("h0", "INFO", 1), ("h1", "INFO", 2)]
    assert all(p == parsed[0] for p in parsed) and all(d == daily[0] for d in daily)


def test_a_later_copy_replaces_the_earlier_one_whole_and_other_days_stay(spark, scratch_dir):
    schema = "host string, file_path string, line_no bigint, shipped_at timestamp, value string"
    day1, day2 = "/var/log/svc/h1/2026-10-01/app.1.log", "/var/log/svc/h1/2026-10-02/app.1.log"
    t1, t2 = datetime.datetime(2026, 10, 1, 10), datetime.datetime(2026, 10, 1, 11)
    # Made-up records whose text changes on the way.
    first = spark.createDataFrame([("h1", day1, 1, t1, "10:00:00.000 [m] INFO - aaa"),
                                   ("h1", day2, 1, t1, "10:00:00.000 [m] INFO - other day")], schema)
    later = spark.createDataFrame([("h1", day1, 1, t2, "10:00:00.000 [m] ERROR - zzz")], schema)
    table = os.path.join(scratch_dir, "records")
    incremental.merge_parsed_batch(spark, table, first)
    untouched = sorted(os.listdir(f"{table}/path_day=2026-10-02"))
    for batch in (later, later, first.where("file_path like '%10-01%'")):
        out = incremental.merge_parsed_batch(spark, table, batch)
        assert sorted(rows(out.select("path_day", "level", "message"))) == [
            ("2026-10-01", "ERROR", "zzz"), ("2026-10-02", "INFO", "other day")]
    assert sorted(os.listdir(f"{table}/path_day=2026-10-02")) == untouched


def test_merges_store_no_copies_beside_their_tables(spark, scratch_dir):
    def kept():
        return sorted(Path(urlparse(checkpoint_root(spark)).path).rglob("*"))
    before, batch = kept(), lines_df(spark, ["10:00:00.000 [a] INFO - x"] * 2)
    for _ in range(2):
        assert incremental.merge_parsed_batch(spark, f"{scratch_dir}/records", batch).count() == 2
        assert rows(incremental.merge_daily_counts(spark, f"{scratch_dir}/daily", batch).select("message_count")) == [(2,)]
    assert kept() == before


def test_a_batch_of_one_day_reads_one_day(spark, scratch_dir):
    table = f"{scratch_dir}/records"
    days = [lines_df(spark, ["10:00:00.000 [a] INFO - x"] * 2, path=f"/var/log/s/h/2026-10-0{d}/app.log") for d in (1, 2, 3)]
    for batch in days:
        incremental.merge_parsed_batch(spark, table, batch)
    stored = incremental.read_days(spark, table, incremental.RECORDS_SCHEMA)
    batch = days[1].select(path_day("file_path").cast("string").alias("path_day"))
    plan = incremental.only_days(stored, batch)._jdf.queryExecution().executedPlan().toString()
    assert "path_day" in plan.split("PartitionFilters: [")[1].split("]")[0] and "2026-10-02" in plan
    assert "2026-10-01" not in plan
