"""Attach stack traces and other continuation lines to the ERROR record they follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.patterns import EXCEPTION_PATTERN, LINE_PATTERN
from logsift.operators.delivery import first_delivered
from logsift.operators.parse import record_groups, with_event_time

KEY = ["file_path", "line_no"]

# Lines per ordering bucket: no task orders more than this many lines of one file.
BUCKET_LINES = 1 << 16


def lines_of_error_traces(lines: DataFrame, line_pattern: str = LINE_PATTERN, bucket_lines: int = BUCKET_LINES,
                          checkpoint=None) -> DataFrame:
    """ERROR records and the lines that continue them, with `_owner.line`, the record's line number.

    `lines` holds each (file_path, line_no) once. A continuation is the run of
    lines r+1, r+2, ... of the same file that exist and are not records; it
    stops at the first missing line number or record.

    A line *breaks* a run when it is a record or line_no - 1 does not exist.
    A non-record line belongs to the nearest break at or before it when that
    break is an ERROR record. Both are found within buckets of `bucket_lines`
    line numbers, so one huge file never lands in a single task; a bucket
    takes over the last line and the last break before it from one row per
    (file, bucket). `checkpoint` saves the parsed lines, which are read for
    both steps; without it they are parsed again.
    """
    df = lines.select("*", F.inline(record_groups("value", line_pattern)))
    df = df.withColumn("_bucket", F.floor(F.col("line_no") / F.lit(bucket_lines)))
    df = checkpoint(df) if checkpoint else df

    in_bucket, is_record = Window.partitionBy("file_path", "_bucket").orderBy("line_no"), F.col("is_record")
    earlier = Window.partitionBy("file_path").orderBy("_bucket")
    last_line = df.groupBy("file_path", "_bucket").agg(F.max("line_no").alias("_last")).select(
        "file_path", "_bucket", F.lag("_last").over(earlier).alias("_last_before"))
    df = df.join(last_line, ["file_path", "_bucket"])
    previous = F.coalesce(F.lag("line_no").over(in_bucket), F.col("_last_before"))
    is_break = is_record | F.coalesce(previous != F.col("line_no") - 1, F.lit(True))
    # The break as (line_no, is an ERROR record); null on lines that do not break.
    mark = F.when(is_break, F.struct(F.col("line_no").alias("line"), (F.col("level") == "ERROR").alias("error")))
    df = df.withColumn("_mark", mark)
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_local", F.max("_mark").over(so_far))
    per_bucket = df.groupBy("file_path", "_bucket").agg(F.max("_mark").alias("_bucket_mark"))
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("file_path", "_bucket", F.max("_bucket_mark").over(before).alias("_carried"))
    df = df.join(carried, ["file_path", "_bucket"]).withColumn("_owner", F.coalesce("_local", "_carried"))
    return df.where(F.col("_owner.error"))


def error_traces(lines: DataFrame, line_pattern: str = LINE_PATTERN, bucket_lines: int = BUCKET_LINES,
                 checkpoint=None) -> DataFrame:
    """One row per ERROR record: its message, the number of continuation lines and their text.

    Lines are taken once per (file_path, line_no). The text of one trace is a
    single value, so it must fit into a task's memory.
    """
    distinct = lines.groupBy(*KEY).agg(F.min("value").alias("value"))
    owned = lines_of_error_traces(distinct, line_pattern, bucket_lines, checkpoint)
    is_record = F.col("is_record")
    # An ERROR record owns itself, so one grouping by owner gives its message and its continuation.
    out = owned.groupBy("file_path", F.col("_owner.line").alias("line_no")).agg(
        F.max(F.when(is_record, F.col("message"))).alias("message"),
        F.count(F.when(~is_record, F.lit(1))).alias("continuation_lines"),
        F.array_sort(F.collect_list(F.when(~is_record, F.struct("line_no", "value")))).alias("_parts"))
    return out.select(*KEY, "message", "continuation_lines",
                      F.array_join(F.transform("_parts", lambda p: p["value"]), "\n").alias("trace"))


def _named_class() -> Column:
    return F.nullif(F.regexp_extract("value", EXCEPTION_PATTERN, 1), F.lit(""))


def exceptions_first_seen(lines: DataFrame, checkpoint=None) -> DataFrame:
    """Per exception class: time, host and place of the first ERROR record whose stack trace names it.

    Each line is taken once, as first delivered. Traces without a time come after all others; ties go to the lesser
    file and line.
    """
    owned = with_event_time(lines_of_error_traces(first_delivered(lines), checkpoint=checkpoint))
    is_record = F.col("is_record")
    traces = owned.groupBy("file_path", F.col("_owner.line").alias("line_no")).agg(
        F.max(F.when(is_record, F.col("host"))).alias("host"),
        F.max(F.when(is_record, F.col("event_at"))).alias("first_seen_at"),
        F.collect_set(F.when(~is_record, _named_class())).alias("classes"))
    place = ["first_seen_at", "file_path", "line_no", "host"]
    first = F.min(F.struct(F.col("first_seen_at").isNull().alias("undated"), *place)).alias("first")
    return traces.select(*place, F.explode("classes").alias("exception_class")).groupBy("exception_class").agg(
        first).select("exception_class", "first.first_seen_at", "first.host", "first.file_path", "first.line_no")


def exception_counts(lines: DataFrame, checkpoint=None) -> DataFrame:
    """Per exception class named in the stack traces of ERROR records: traces that name it, and their hosts.

    Each line is taken once, as first delivered. A trace counts once for every
    class it names. Hosts are those of the ERROR records.
    """
    owned = lines_of_error_traces(first_delivered(lines), checkpoint=checkpoint)
    named = F.when(~F.col("is_record"), _named_class())
    traces = owned.groupBy("file_path", "_owner.line").agg(
        F.max(F.when(F.col("is_record"), F.col("host"))).alias("host"), F.collect_set(named).alias("classes"))
    return traces.select("host", F.explode("classes").alias("exception_class")).groupBy("exception_class").agg(
        F.count(F.lit(1)).alias("trace_count"), F.count_distinct("host").alias("host_count"))
