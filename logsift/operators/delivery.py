"""Shipping health: redelivered copies, late arrivals, lost lines, per-file summaries, host inventory checks.

A shipped line is identified by (file_path, line_no). Rows with the same key
are copies of one line: exact repeats, or re-sends with a later shipped_at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import SECONDS_PER_DAY, path_day
from logsift.functions.patterns import LINE_PATTERN
from logsift.operators.parse import parse_records, record_groups, with_day, with_event_time, with_second_of_day

KEY = ["file_path", "line_no"]


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no): host, value, earliest non-null shipped_at, number of copies.

    Host and value come from one copy: the least one that has a host tag, or
    the least of all, so the choice never depends on which a task saw first.
    """
    copy = F.min(F.struct(F.col("host").isNull(), "host", F.col("value").isNull(), "value")).alias("copy")
    return lines.groupBy(*KEY).agg(
        copy, F.min("shipped_at").alias("first_shipped_at"), F.count(F.lit(1)).alias("copies")).select(
        *KEY, "copy.host", "copy.value", "first_shipped_at", "copies")


def first_delivered(lines: DataFrame) -> DataFrame:
    """Each (file_path, line_no) once, as first delivered: the whole row with the earliest `shipped_at`.

    Copies without an arrival time come last; ties go to the lesser values.
    """
    copy = F.min(F.struct(F.col("shipped_at").isNull(), "shipped_at", F.col("host").isNull(), "host", "value")).alias("copy")
    return lines.groupBy(*KEY).agg(copy).select(*KEY, "copy.shipped_at", "copy.host", "copy.value")


def host_clock_skew(lines: DataFrame) -> DataFrame:
    """Per host and day: records, least and median lag of arrival behind the stated time, and the median's drift.

    `lag` is in seconds and negative where the host's clock runs ahead.
    `drift_s` compares with the host's latest earlier day that has records.
    """
    records = with_event_time(parse_records(first_delivered(lines))).where(
        "host is not null and shipped_at is not null and event_at is not null")
    lag = (F.unix_micros("shipped_at") - F.unix_micros("event_at")) / F.lit(1_000_000.0)
    days = records.withColumn("lag_s", lag).groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("records"), F.min("lag_s").alias("min_lag_s"), F.median("lag_s").alias("median_lag_s"))
    earlier = F.lag("median_lag_s").over(Window.partitionBy("host").orderBy("day"))
    return days.withColumn("drift_s", F.col("median_lag_s") - earlier)


def date_undated_files(lines: DataFrame) -> DataFrame:
    """The day of each file without a date in its path, by a vote of its records.

    A record votes for the latest date on which its clock time is not after its
    arrival. The day with the most votes wins, the earlier one on a tie; a file
    in which nothing votes has none. Each line votes once, as first delivered.
    """
    undated = first_delivered(lines.where(path_day("file_path").isNull()))
    written_by = F.unix_micros("shipped_at") - F.col("second_of_day") * 1_000_000
    vote = F.date_from_unix_date(F.floor(written_by / (SECONDS_PER_DAY * 1_000_000)).cast("int"))
    days = annotate_lines(undated).groupBy("file_path", vote.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    votes = F.when(F.col("day").isNotNull(), F.col("n"))
    best = F.max(F.when(F.col("day").isNotNull(), F.struct("n", (-F.unix_date("day")).alias("earlier"), "day")))
    return days.groupBy("file_path").agg(best.alias("best"), F.sum(votes).alias("votes")).select(
        "file_path", "best.day", F.coalesce("votes", F.lit(0)).alias("votes"),
        F.coalesce("best.n", F.lit(0)).alias("agreeing_votes"))


def duplicate_delivery(lines: DataFrame) -> DataFrame:
    """Per host (null hosts grouped): rows, distinct lines and extra copies.

    Copies are merged per (host, file_path, line_no) first; that key spreads a
    dominant host over every partition.
    """
    per_line = lines.groupBy("host", *KEY).agg(F.count(F.lit(1)).alias("c"))
    out = per_line.groupBy("host").agg(F.sum("c").alias("row_count"), F.count(F.lit(1)).alias("distinct_lines"))
    return out.withColumn("extra_rows", F.col("row_count") - F.col("distinct_lines"))


def late_arrivals(records: DataFrame, threshold: float = 3600) -> DataFrame:
    """Per (host, day): distinct timed lines, lines later than `threshold` seconds, and the worst lateness.

    Each line is judged by its earliest shipped_at; lateness is shipped_at
    minus the time the line was written (file date plus clock).
    """
    df = with_event_time(records).where(F.col("event_at").isNotNull() & F.col("shipped_at").isNotNull())
    copy = F.min(F.struct(F.col("host").isNull(), "host", "day", "event_at")).alias("copy")
    per_line = df.groupBy(*KEY).agg(copy, F.min("shipped_at").alias("shipped_at")).select(
        "copy.host", "copy.day", "copy.event_at", "shipped_at")
    lateness = (F.unix_micros("shipped_at") - F.unix_micros("event_at")) / F.lit(1_000_000.0)
    per_line = per_line.withColumn("lateness", lateness)
    return per_line.groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("lateness") > threshold, 1)).alias("late_lines"),
        F.max("lateness").cast("double").alias("max_lateness_s"))


def file_line_gaps(lines: DataFrame) -> DataFrame:
    """Files whose line numbers have holes: distinct lines, highest number and how many are missing."""
    per_line = lines.select(*KEY).distinct()
    out = per_line.groupBy("file_path").agg(F.count(F.lit(1)).alias("line_count"),
                                            F.max("line_no").alias("max_line_no"))
    out = out.withColumn("missing_lines", F.col("max_line_no") - F.col("line_count"))
    return out.where(F.col("missing_lines") > 0)


def annotate_lines(lines: DataFrame, line_pattern: str = LINE_PATTERN) -> DataFrame:
    """Every raw line with `is_record` and, for records, `second_of_day` (null otherwise)."""
    df = with_second_of_day(lines.select("*", F.inline(record_groups("value", line_pattern))))
    df = df.withColumn("second_of_day", F.when(F.col("is_record"), F.col("second_of_day")))
    return df.drop("clock", "level", "message")


def file_ingest_summary(lines: DataFrame, line_pattern: str = LINE_PATTERN) -> DataFrame:
    """One row per file: host, path date, distinct lines, distinct records, clock span, arrival span."""
    df = annotate_lines(lines.select("host", *KEY, "shipped_at", "value"), line_pattern)
    per_line = df.groupBy(*KEY).agg(
        F.min("host").alias("host"), F.max("is_record").alias("is_record"),
        F.min("second_of_day").alias("s_min"), F.max("second_of_day").alias("s_max"),
        F.min("shipped_at").alias("t_min"), F.max("shipped_at").alias("t_max"))
    out = per_line.groupBy("file_path").agg(
        F.max("host").alias("host"), F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("is_record"), 1)).alias("record_count"),
        F.min("s_min").alias("first_second"), F.max("s_max").alias("last_second"),
        F.min("t_min").alias("first_shipped_at"), F.max("t_max").alias("last_shipped_at"))
    return with_day(out).select("file_path", "host", "day", "line_count", "record_count", "first_second",
                                "last_second", "first_shipped_at", "last_shipped_at")


def unknown_host_lines(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    """Non-null host tags the inventory does not hold exactly, with their row counts."""
    counts = lines.where(F.col("host").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("line_count"))
    return counts.join(hosts.select("host"), "host", "left_anti")


def silent_hosts(hosts: DataFrame, lines: DataFrame) -> DataFrame:
    """Inventoried hosts that shipped no line at all (exact host equality)."""
    seen = lines.where(F.col("host").isNotNull()).select("host").distinct()
    return hosts.join(seen, "host", "left_anti").select("host", "service", "retired_at")


def retired_host_lines(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per retired host, lines shipped after its retirement: count, first and last such arrival.

    The inventory side is tiny (one row per host), so Spark's size check
    broadcasts it and the lines are filtered where they are read.
    """
    retired = hosts.where(F.col("retired_at").isNotNull()).select("host", "retired_at")
    df = lines.select("host", "shipped_at").join(retired, "host")
    df = df.where(F.col("shipped_at").isNotNull() & (F.col("shipped_at") > F.col("retired_at")))
    return df.groupBy("host").agg(F.count(F.lit(1)).alias("line_count"),
                                  F.min("shipped_at").alias("first_after"),
                                  F.max("shipped_at").alias("last_after"))
