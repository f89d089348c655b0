"""Per-bin counts saved by a ranking run, as `bin<TAB>count` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A usable staged line: two whole numbers separated by white space, searched for.
PAIR_PATTERN = r"(\d+)\s+(\d+)"


def write_bin_counts(counts: DataFrame, path: str) -> None:
    """Save columns `bin`, `message_count` as tab-separated lines, no header."""
    counts.select("bin", "message_count").write.mode("errorifexists").csv(path, sep="\t")


def staged_pairs(lines: DataFrame) -> DataFrame:
    """Add `bin` and `message_count` parsed from `value`; lines without a pair are dropped.

    Both numbers are 64-bit; one that does not fit makes the line unusable.
    """
    pair = F.inline(F.array(F.struct(
        F.regexp_extract("value", PAIR_PATTERN, 1).alias("_bin"),
        F.regexp_extract("value", PAIR_PATTERN, 2).alias("_count"))))
    out = lines.select("*", pair)
    out = out.withColumn("bin", F.col("_bin").try_cast("bigint")).withColumn(
        "message_count", F.col("_count").try_cast("bigint"))
    return out.where(F.col("bin").isNotNull() & F.col("message_count").isNotNull()).drop("_bin", "_count")


def bad_staged_lines(lines: DataFrame) -> DataFrame:
    """Staged lines a restart would skip: no pair of whole numbers in `value`."""
    return lines.where(~F.col("value").rlike(PAIR_PATTERN))


def read_bin_counts(spark: SparkSession, path: str) -> DataFrame:
    """Load saved counts from a folder of text files: columns `bin`, `message_count`."""
    return staged_pairs(spark.read.text(path)).select("bin", "message_count")
