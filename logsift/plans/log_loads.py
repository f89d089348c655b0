"""Load log files into tables, and compare them with what a collector delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.parse import record_groups, with_day, with_second_of_day
from logsift.plans.workspace import saved
from logsift.sources.log_folders import in_reading_order, log_files, text_blocks, with_line_numbers

LEDGER_SCHEMA = ("file_path string, day date, line_count bigint, record_count bigint, rejected_count bigint, "
                 "untimed_count bigint, load bigint")


def load_log_text(spark: SparkSession, log_text: str, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the files below `log_text` that were not loaded before, and return the ledger of all loads.

    Below the folder `tables` lie `records` and `rejected` (the lines that are
    no records), divided by day, and `ledger`, with one row per log file: its
    lines, records, rejected lines, and records with an unreadable clock.

    A file stream remembers in `tables`/progress which files it has loaded. A
    load that was stopped is repeated under its old number and replaces what it
    had written, so no line is lost or doubled. Files must be complete when they
    appear, as rolled logs are; one that grows later isn't read again.
    """
    ledger = f"{tables}/ledger"
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").partitionBy("load").parquet(ledger)
    files = saved(log_files(spark, log_text), "log-files")

    options = {"maxFileAge": "36500d"}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    (text_blocks(spark, log_text, options).writeStream.option("checkpointLocation", f"{tables}/progress")
     .foreachBatch(lambda lines, load: _write_load(lines, load, tables)).trigger(availableNow=True).start()
     .awaitTermination())

    # Files without lines never reach the stream's batches.
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    zero = {c: F.lit(0).cast("bigint") for c in ("line_count", "record_count", "rejected_count", "untimed_count")}
    empty = with_day(files.join(known, "file_path", "left_anti")).withColumns(zero).withColumn("load", F.lit(-1))
    empty.write.mode("append").partitionBy("load").parquet(ledger)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger).drop("load")


def _write_load(lines: DataFrame, load: int, tables: str) -> None:
    parsed = in_reading_order(lines).select("*", F.inline(record_groups("value")))
    parsed = with_day(with_second_of_day(parsed)).withColumn("value", F.when(~F.col("is_record"), F.col("value")))
    numbered = with_line_numbers(saved(parsed, "log-text")).withColumn("load", F.lit(load))
    is_record = F.col("is_record")
    _replace(numbered.where(is_record).drop("is_record", "value"), f"{tables}/records", "day", "load")
    _replace(numbered.where(~is_record).select("file_path", "line_no", "value", "day", "load"), f"{tables}/rejected",
             "day", "load")
    counts = numbered.groupBy("file_path", "day", "load").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(is_record).alias("record_count"),
        F.count_if(~is_record).alias("rejected_count"),
        F.count_if(is_record & F.col("second_of_day").isNull()).alias("untimed_count"))
    _replace(counts, f"{tables}/ledger", "load")


def _replace(df: DataFrame, path: str, *parts: str) -> None:
    """Write the partitions that `df` holds; those of other loads stay as they are."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def reconcile_collected(spark: SparkSession, log_text: str, delivered: DataFrame, recollect_path: str) -> DataFrame:
    """Compare the log files below `log_text`, line by line, with the `delivered` lines.

    Returns a row per file on either side: its lines, the delivered ones, and
    those missing, altered (never delivered with the same text) or delivered
    without being in the file. The missing and altered lines are written to
    `recollect_path` with their place and the file's text.
    """
    source = with_line_numbers(saved(in_reading_order(text_blocks(spark, log_text)), "log-text"))
    key, in_file, arrived = ["file_path", "line_no"], F.col("in_file"), F.col("arrived")
    both = source.select(*key, "value", F.lit(True).alias("in_file"), F.lit(False).alias("arrived")).unionByName(
        delivered.select(*key, "value", F.lit(False).alias("in_file"), F.lit(True).alias("arrived")))
    # Copies with the same text fall together first, so a line delivered again and again stays small.
    texts = both.groupBy(*key, "value").agg(F.max("in_file").alias("in_file"), F.max("arrived").alias("arrived"))
    lines = texts.groupBy(*key).agg(
        F.max("in_file").alias("in_file"), F.max("arrived").alias("arrived"), F.max(in_file & arrived).alias("intact"),
        F.max(F.when(in_file & ~arrived, F.col("value"))).alias("value"))
    lines = saved(lines, "compared-lines")
    lost = lines.where("in_file and not intact")
    lost.select(*key, F.when(arrived, "altered").otherwise("missing").alias("fault"), "value").write.parquet(recollect_path)

    counts = {"source_lines": in_file, "delivered_lines": arrived, "missing_lines": in_file & ~arrived,
              "altered_lines": in_file & arrived & ~F.col("intact"), "surplus_lines": arrived & ~in_file}
    per_file = lines.groupBy("file_path").agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    without_lines = log_files(spark, log_text).join(per_file, "file_path", "left_anti")
    return per_file.unionByName(without_lines.withColumns({name: F.lit(0).cast("bigint") for name in counts}))
