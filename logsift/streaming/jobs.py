"""Streaming log jobs on event time.

A record's event time is its file's date plus its clock (UTC). A record is
on time when some copy of its line arrived no more than `lateness` after the
event; since the earliest arrival decides, a line counts when any copy is on
time, so copies are filtered first and then deduplicated within the
watermark, whichever copy comes first. Late records go to a side output.

Sinks are exactly-once: parquet file sinks with checkpointed offsets, or
`foreachBatch` writers that overwrite one folder per batch id, so a batch
replayed after a failure replaces its own output.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.columns import path_day, thread_name
from logsift.functions.patterns import CLOCK_PATTERN, DETECT_PATTERN
from logsift.operators.delivery import dedupe_lines
from logsift.operators.parse import parse_records, with_event_time, with_match
from logsift.streaming.sources import END_OF_INPUT_TIME, EndOfInput

KEY = ["file_path", "line_no"]


@dataclass
class StreamFolders:
    """Where one streaming job keeps its checkpoint, output and side output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def side_checkpoint(self) -> str:
        return f"{self.root}/late-checkpoint"

    @property
    def side_output(self) -> str:
        return f"{self.root}/late"

    @property
    def control(self) -> str:
        return f"{self.root}/control"


def timed_records(lines: DataFrame) -> DataFrame:
    """Records of a line stream with `value`, `day` and `event_at`."""
    return with_event_time(parse_records(lines, keep_value=True))


def event_records(lines: DataFrame) -> DataFrame:
    """Records of a line stream with `value`, `day`, `event_at` and `matched`."""
    return with_match(timed_records(lines))


def matching_records(records: DataFrame) -> DataFrame:
    """Records with a match. Lines without one are left out before they are parsed: a message is part of its line."""
    return records.where(F.col("value").rlike(DETECT_PATTERN) & F.col("matched").isNotNull())


def undated_records(lines: DataFrame) -> DataFrame:
    """Records without an event time.

    A single line that starts with a readable clock gives its record that clock, so only files without a date and
    the other lines are parsed.
    """
    unsure = ~F.col("value").rlike(CLOCK_PATTERN) | path_day("file_path").isNull()
    for terminator in "\n\r\u0085\u2028\u2029":
        unsure |= F.col("value").contains(terminator)
    return timed_records(lines.where(unsure)).where(F.col("event_at").isNull())


def arrivals(lines: DataFrame, end: EndOfInput) -> DataFrame:
    """The arrival times of a line stream as `event_at`, and the end-of-input marker after them."""
    return lines.select(F.col("shipped_at").alias("event_at")).unionByName(end.stream())


def on_time(records: DataFrame, lateness: str) -> DataFrame:
    arrived_in_time = F.col("shipped_at") <= F.col("event_at") + F.expr(f"INTERVAL {lateness}")
    return records.where(F.col("event_at").isNotNull() & F.col("shipped_at").isNotNull() & arrived_in_time)


def late_lines(lines: DataFrame, ticks: DataFrame, lateness: str, wait: str = "4 days") -> DataFrame:
    """Records of `lines` that are not counted: no usable event time, no arrival time, or no copy that came in time.

    Each line is judged by its earliest arrival, so it is reported once lines
    arrive `wait` after its event time, when no earlier copy can come.
    """
    dated = watermarked(timed_records(lines).where(F.col("event_at").isNotNull()), ticks, wait)
    first = dated.groupBy(*KEY, "level", "event_at").agg(F.min("host").alias("host"), F.min("shipped_at").alias("shipped_at"))
    late = F.col("shipped_at").isNull() | (F.col("shipped_at") > F.col("event_at") + F.expr(f"INTERVAL {lateness}"))
    columns = ["host", *KEY, "shipped_at", "level", "event_at"]
    reason = F.when(F.col("shipped_at").isNull(), "no arrival time").otherwise("late")
    undated = undated_records(lines).select(*columns, F.lit("no event time").alias("reason"))
    return first.where(late).select(*columns, reason.alias("reason")).unionByName(undated)


def watermarked(records: DataFrame, ticks: DataFrame, lateness: str) -> DataFrame:
    """Let arrival times, not the clocks inside the lines, say how far the stream has come.

    Event times pass for complete once lines arrive more than `lateness` after
    them. A host whose clock runs ahead would otherwise close the windows of all
    others. So the records' own watermark lags by a century, and that of the
    `ticks` (see `arrivals`), none of which are kept, takes its place. The
    condition on the event time keeps them visible to the watermark: Catalyst
    pushes other filters below it.
    """
    clock = ticks.withWatermark("event_at", f"{lateness} 1 second").where(F.col("event_at") > F.lit(END_OF_INPUT_TIME))
    return clock.unionByName(records.withWatermark("event_at", "36500 days"), allowMissingColumns=True)


def counted_records(records: DataFrame, ticks: DataFrame, lateness: str) -> DataFrame:
    """On-time records, one per line. State is kept for twice `lateness`."""
    return watermarked(on_time(records, lateness), ticks, lateness).dropDuplicatesWithinWatermark(KEY)


def minute_match_counts(records: DataFrame, ticks: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Matching on-time records per (minute window, level), emitted once each window closes."""
    counted = counted_records(matching_records(records), ticks, lateness)
    out = counted.groupBy(F.window("event_at", "1 minute"), "level").agg(F.count(F.lit(1)).alias("message_count"))
    return out.select(F.col("window.start").alias("window_start"), "level", "message_count")


def sliding_match_counts(records: DataFrame, ticks: DataFrame, length: str = "5 minutes",
                         step: str = "1 minute", lateness: str = "2 hours") -> DataFrame:
    """Matching on-time records per level over sliding event-time windows."""
    counted = counted_records(matching_records(records), ticks, lateness)
    out = counted.groupBy(F.window("event_at", length, step), "level").agg(F.count(F.lit(1)).alias("message_count"))
    return out.select(F.col("window.start").alias("window_start"), "level", "message_count")


def error_bursts(records: DataFrame, ticks: DataFrame, threshold: int = 5,
                 lateness: str = "2 hours") -> DataFrame:
    """Host-minutes with at least `threshold` on-time ERROR records; each alert is emitted once."""
    errors = records.where((F.col("level") == "ERROR") & F.col("host").isNotNull())
    counted = counted_records(errors, ticks, lateness)
    out = counted.groupBy("host", F.window("event_at", "1 minute")).agg(F.count(F.lit(1)).alias("error_count"))
    return out.where(F.col("error_count") >= threshold).select(
        "host", F.col("window.start").alias("window_start"), "error_count")


# ---- running the jobs -----------------------------------------------------------------------

@contextmanager
def _latest_watermark_counts(spark: SparkSession):
    """Queries started inside go by the furthest of their watermarks; a query keeps this for its restarts."""
    name = "spark.sql.streaming.multipleWatermarkPolicy"
    before = spark.conf.get(name)
    spark.conf.set(name, "max")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_append(spark: SparkSession, build, lines: DataFrame, folders: StreamFolders, lateness: str = "2 hours",
               bounded: bool = True) -> DataFrame:
    """Run an event-time job into a parquet sink in append mode, plus the late-record side output.

    `build(records, ticks) -> DataFrame` defines the aggregation. With `bounded`, the
    input is consumed to its end, then the end-of-input marker closes every
    window, and the emitted rows are returned. Restarting with the same
    folders resumes from the checkpoint without losing or repeating rows.
    Lines should come in the order of their arrival times.
    """
    # The control source is always part of the plan, so a restarted query
    # sees the same sources as the run that wrote its checkpoint.
    end = EndOfInput(spark, folders.control)
    records, ticks = event_records(lines), arrivals(lines, end)

    def start(df: DataFrame, output: str, checkpoint: str):
        return (df.writeStream.outputMode("append").format("parquet").option("path", output)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    # Both queries run at once and share the cluster; each has its own checkpoint.
    for closing in (False, True) if bounded else (False,):
        if closing:
            end.close()
        with _latest_watermark_counts(spark):
            running = [start(build(records, ticks), folders.output, folders.checkpoint),
                       start(late_lines(lines, ticks, lateness), folders.side_output, folders.side_checkpoint)]
        for query in running:
            query.awaitTermination()
    return spark.read.parquet(folders.output)


def run_level_totals(spark: SparkSession, lines: DataFrame, folders: StreamFolders) -> DataFrame:
    """Running per-level record counts; every batch rewrites the (four-row) totals.

    The aggregation keeps one state row per level; each batch's complete
    result goes to its own `batch_id=` folder, overwritten if the batch is
    replayed. The latest batch holds the current totals.
    """
    counts = parse_records(lines).groupBy("level").agg(F.count(F.lit(1)).alias("message_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{folders.output}/batch_id={batch_id}")

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", folders.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    out = spark.read.parquet(folders.output)
    latest = out.agg(F.max("batch_id").alias("batch_id"))
    return out.join(latest, "batch_id").select("level", "message_count")


FORWARDED_SCHEMA = ("file_path string, line_no bigint, host string, value string, shipped_at timestamp, "
                    "batch_id bigint, path_day string")


def run_line_dedupe(spark: SparkSession, lines: DataFrame, folders: StreamFolders) -> DataFrame:
    """Forward each (file_path, line_no) once, with the shipped_at of its first arrival.

    Lines arrive in shipped_at order, so the first batch holding a line holds
    its earliest copy. Each batch writes only lines not forwarded by earlier
    batches, to its own `batch_id=` folder, so a replayed batch replaces its
    output instead of adding copies. The output is divided by the date in the
    file path, and a batch is compared only with the days it holds, so its
    cost does not grow with the history.
    """
    output = folders.output
    day = F.coalesce(path_day("file_path").cast("string"), F.lit("none"))
    spark.createDataFrame([], FORWARDED_SCHEMA).write.mode("ignore").partitionBy("batch_id", "path_day").parquet(output)
    forwarded = spark.read.schema(FORWARDED_SCHEMA)

    def forward(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select(day).distinct().collect()]
        earlier = forwarded.parquet(output).where((F.col("batch_id") < batch_id) & F.col("path_day").isin(days))
        first = dedupe_lines(batch).withColumnRenamed("first_shipped_at", "shipped_at").drop("copies")
        new = first.join(earlier.select(*KEY), KEY, "left_anti").withColumn("path_day", day)
        new.write.mode("overwrite").partitionBy("path_day").parquet(f"{output}/batch_id={batch_id}")

    query = (lines.writeStream.foreachBatch(forward).option("checkpointLocation", folders.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return forwarded.parquet(output).select(*KEY, "host", "value", "shipped_at")


SESSION_LINES = ("file_path string, line_no bigint, host string, thread string, event_at timestamp, batch_id bigint, "
                 "period string")
SESSION_PARTS = "host string, thread string, first timestamp, last timestamp, record_count bigint, period string"


def _joined_sessions(parts: DataFrame, gap_s: int, *within: str) -> DataFrame:
    """Join stretches of activity (`first`, `last`, `record_count`) of a thread that are at most `gap_s` seconds apart."""
    order = Window.partitionBy("host", "thread", *within).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached + F.expr(f"INTERVAL {gap_s} SECONDS"), F.lit(True))
    return (parts.withColumn("opens", opens.cast("int")).withColumn("number", F.sum("opens").over(order))
            .groupBy("host", "thread", *within, "number")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 F.sum("record_count").alias("record_count")).drop("number"))


def run_thread_sessions(spark: SparkSession, lines: DataFrame, folders: StreamFolders, gap_s: int = 30,
                        period: str = "yyyy-MM-dd") -> DataFrame:
    """Activity sessions per host and thread: a gap of more than `gap_s` seconds starts a new one.

    A session is in the result as soon as the batch with its last line is
    through, and is revised when late lines come, however late. The lines of
    each batch are kept by period of their event time; a batch reads and replaces
    only the periods it holds, and a replayed batch replaces its own lines.
    Sessions that cross periods are joined when the result is read. `period` is
    a date format: days suit large batches, hours (`yyyy-MM-dd-HH`) small ones.
    """
    kept, parts = f"{folders.output}/lines", f"{folders.output}/parts"
    spark.createDataFrame([], SESSION_LINES).write.mode("ignore").partitionBy("batch_id", "period").parquet(kept)
    spark.createDataFrame([], SESSION_PARTS).write.mode("ignore").partitionBy("period").parquet(parts)

    def update(batch: DataFrame, batch_id: int) -> None:
        records = with_event_time(parse_records(batch, keep_value=True)).withColumn("thread", thread_name("value"))
        (records.where("host is not null and thread is not null and event_at is not null")
         .select(*KEY, "host", "thread", "event_at", F.date_format("event_at", period).alias("period"))
         .dropDuplicates(KEY).hint("rebalance", "period").write.mode("overwrite").partitionBy("period")
         .parquet(f"{kept}/batch_id={batch_id}"))
        stored = spark.read.schema(SESSION_LINES).parquet(kept).where(F.col("batch_id") <= batch_id)
        periods = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select("period").distinct().collect()]
        once = stored.where(F.col("period").isin(periods)).dropDuplicates(KEY)
        points = once.select("host", "thread", "period", F.col("event_at").alias("first"), F.col("event_at").alias("last"),
                             F.lit(1).cast("bigint").alias("record_count"))
        (_joined_sessions(points, gap_s, "period").hint("rebalance", "period").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(parts))

    (lines.writeStream.foreachBatch(update).option("checkpointLocation", folders.checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    sessions = _joined_sessions(spark.read.schema(SESSION_PARTS).parquet(parts), gap_s)
    return sessions.select("host", "thread", F.col("first").alias("session_start"), F.col("last").alias("session_end"),
                           "record_count")


def run_quiet_hosts(spark: SparkSession, lines: DataFrame, folders: StreamFolders, quiet_s: int = 600) -> DataFrame:
    """Alerts for hosts from which nothing arrived for more than `quiet_s` seconds.

    Any line with a host and an arrival time is a sign of life. An alert is in the result as soon as lines of other
    hosts show that its host is silent, with an empty `resumed_at` until lines return. Each batch keeps only the
    stretches in which a host was alive, under its own number, so a replayed batch changes nothing.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        # No two lines of one bucket are further apart than a silence.
        bucket = F.floor(F.unix_micros("shipped_at") / F.lit(quiet_s * 1_000_000))
        alive = batch.where("host is not null and shipped_at is not null").groupBy("host", bucket).agg(
            F.min("shipped_at").alias("first"), F.max("shipped_at").alias("last"),
            F.count(F.lit(1)).alias("record_count")).withColumn("thread", F.lit(""))
        _joined_sessions(alive, quiet_s).write.mode("overwrite").parquet(f"{folders.output}/batch_id={batch_id}")

    schema = "host string, thread string, first timestamp, last timestamp, record_count bigint, batch_id bigint"
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch_id").parquet(folders.output)
    (lines.writeStream.foreachBatch(update).option("checkpointLocation", folders.checkpoint)
     .trigger(availableNow=True).start().awaitTermination())

    stretches = _joined_sessions(spark.read.schema(schema).parquet(folders.output), quiet_s)
    latest = stretches.agg(F.max("last").alias("latest"))
    alerts = stretches.select("host", F.col("last").alias("quiet_since"), F.lead("first").over(
        Window.partitionBy("host").orderBy("first")).alias("resumed_at")).join(F.broadcast(latest))
    silent = F.col("latest") > F.col("quiet_since") + F.expr(f"INTERVAL {quiet_s} SECONDS")
    return alerts.where(F.col("resumed_at").isNotNull() | silent).drop("latest")
