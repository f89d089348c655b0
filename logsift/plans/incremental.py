"""Tables kept current by merging batches of newly shipped lines.

Tables are parquet folders partitioned by the date in the file path
(`path_day`, `none` where the path has no date). A merge reads and overwrites
only the days that its batch holds. Merging a batch again changes nothing, so
a merge that was stopped can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.columns import path_day
from logsift.operators.parse import parse_records, with_day

KEY = ["file_path", "line_no"]
RECORD = ["host", "clock", "level", "message"]
RECORDS_SCHEMA = ("file_path string, line_no bigint, host string, clock string, level string, message string, "
                  "last_shipped_at timestamp, path_day string")
#: Parts into which the lines of a day are dealt.
SLICES = 32
COUNTS_SCHEMA = "day date, host string, level string, message_count bigint, path_day string"


def read_days(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at `path`; an empty one is made where there is none."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("path_day").parquet(path)
    return spark.read.schema(schema).parquet(path)


def only_days(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of `table` for the days that `batch` holds. The scan reads no other partition."""
    return table.where(F.col("path_day").isin([r[0] for r in batch.select("path_day").distinct().collect()]))


def overwrite_days(df: DataFrame, path: str) -> None:
    """Replace the days that `df` holds and leave all others untouched.

    `df` may read the table at `path`: Spark puts the new days in place only after all of them are written.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("path_day").parquet(path))


def _latest(records: DataFrame) -> DataFrame:
    """One row per line: the copy that was shipped last, whole. Ties go to the greater values, nulls last.

    Rows are dealt once, by day and a slice of its lines, so each task can also write what it merged.
    """
    copy = F.max(F.struct("last_shipped_at", *RECORD)).alias("copy")
    dealt = records.withColumn("slice", F.pmod(F.xxhash64(*KEY), F.lit(SLICES))).repartition("path_day", "slice")
    return dealt.groupBy(*KEY, "path_day", "slice").agg(copy).select(
        *KEY, *[f"copy.{c}" for c in RECORD], "copy.last_shipped_at", "path_day")


def merge_parsed_batch(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of shipped lines into the table of parsed records at `path`; return the table.

    The table holds one row per (file_path, line_no): the copy with the latest
    `shipped_at`. Batches may come in any order. Lines that are not records
    never enter the table.
    """
    day = F.coalesce(path_day("file_path").cast("string"), F.lit("none"))
    incoming = parse_records(batch).withColumnRenamed("shipped_at", "last_shipped_at").withColumn("path_day", day)
    current = only_days(read_days(spark, path, RECORDS_SCHEMA), batch.select(day.alias("path_day")))
    overwrite_days(_latest(current.unionByName(incoming.select(*current.columns))), path)
    return spark.read.schema(RECORDS_SCHEMA).parquet(path)


def merge_daily_counts(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch into the records below `root` and recount its days; return the counts per day, host and level.

    Counts come from the stored records, so each line counts once, however
    often it is delivered or its batch is merged. Null days and hosts are
    groups of their own.
    """
    records = merge_parsed_batch(spark, f"{root}/records", batch)
    day = F.coalesce(path_day("file_path").cast("string"), F.lit("none"))
    touched = only_days(records, batch.select(day.alias("path_day")))
    counts = (with_day(touched).groupBy("day", "host", "level", "path_day")
              .agg(F.count(F.lit(1)).alias("message_count")))
    read_days(spark, f"{root}/counts", COUNTS_SCHEMA)
    overwrite_days(counts.repartition("path_day"), f"{root}/counts")
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{root}/counts")
