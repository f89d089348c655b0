"""Interval histograms: matching timed records counted per time-of-day bin.

Bins are `[k*interval, (k+1)*interval)` seconds from midnight with no date, so
equal clock times on different days share a bin unless a variant keeps the
day. Empty groups are absent unless a variant fills them. Labels are made
after aggregation, once per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions import columns as C
from logsift.functions.patterns import DETECT_PATTERN, LEVELS
from logsift.operators.parse import matching_timed, with_bins, with_day


def _binned_matches(records: DataFrame, interval: int, detect_pattern: str, on_bad_clock: str = "skip") -> DataFrame:
    return with_bins(matching_timed(records, detect_pattern, on_bad_clock), interval)


def interval_level_counts(records: DataFrame, interval: int = 60,
                          detect_pattern: str = DETECT_PATTERN, by=(), on_bad_clock: str = "skip",
                          millis: bool = True) -> DataFrame:
    """Matching timed records per (interval_start, level), optionally split `by` more columns.

    Matching records with an unreadable clock are left out, or fail the job
    with `on_bad_clock="error"`. `millis=False` shortens the labels.

    Partial aggregation runs before the shuffle, so each task ships at most
    one row per group it saw.
    """
    by = list(by)
    counts = (_binned_matches(records, interval, detect_pattern, on_bad_clock)
              .groupBy(*by, "bin_start", "level").agg(F.count(F.lit(1)).alias("message_count")))
    return counts.select(*by, C.clock_label("bin_start", millis).alias("interval_start"), "level", "message_count")


def interval_level_counts_by_service(records: DataFrame, hosts: DataFrame, interval: int = 60,
                                     detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Histogram per service of the shipping host (exact host match; unknown hosts give null).

    Counts are aggregated per host first, so the join to the inventory sees
    one row per (host, bin, level) instead of one per record.
    """
    per_host = (_binned_matches(records, interval, detect_pattern)
                .groupBy("host", "bin_start", "level").agg(F.count(F.lit(1)).alias("n")))
    inventory = hosts.select("host", "service").dropDuplicates(["host"])
    joined = per_host.join(inventory, "host", "left")
    counts = joined.groupBy("service", "bin_start", "level").agg(F.sum("n").alias("message_count"))
    return counts.select("service", C.clock_label("bin_start").alias("interval_start"), "level", "message_count")


def dated_interval_level_counts(records: DataFrame, interval: int = 60,
                                detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Histogram kept per calendar day of the file path; records without a dated path are left out."""
    df = with_day(_binned_matches(records, interval, detect_pattern)).where(F.col("day").isNotNull())
    counts = df.groupBy("day", "bin_start", "level").agg(F.count(F.lit(1)).alias("message_count"))
    return counts.select("day", C.clock_label("bin_start").alias("interval_start"), "level", "message_count")


def multi_interval_counts(records: DataFrame, intervals=(10, 60, 300, 3600),
                          detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """The histogram at several interval lengths in one pass over the records.

    Records are counted per second of the day and level first; only those
    counts, at most 345,600 rows, are expanded once per interval.
    """
    intervals = [C.check_interval(i) for i in intervals]
    base = matching_timed(records, detect_pattern).groupBy("level", "second_of_day").agg(F.count(F.lit(1)).alias("n"))
    lengths = F.array(*[F.lit(i).cast("int") for i in intervals])
    df = base.select("level", "second_of_day", "n", F.explode(lengths).alias("interval_s"))
    df = df.withColumn("bin_start", F.col("second_of_day") - F.col("second_of_day") % F.col("interval_s"))
    counts = df.groupBy("interval_s", "bin_start", "level").agg(F.sum("n").alias("message_count"))
    return counts.select("interval_s", C.clock_label("bin_start").alias("interval_start"), "level", "message_count")


def hot_host_split(records: DataFrame, interval: int = 60, hot_host: str = "checkout-edge-01",
                   detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Histogram with the dominant host's count beside everyone else's (null hosts count as others)."""
    is_hot = F.coalesce(F.col("host") == F.lit(hot_host), F.lit(False))
    counts = (_binned_matches(records, interval, detect_pattern)
              .groupBy("bin_start", "level")
              .agg(F.count(F.when(is_hot, 1)).alias("hot_count"),
                   F.count(F.when(~is_hot, 1)).alias("other_count")))
    return counts.select(C.clock_label("bin_start").alias("interval_start"), "level", "hot_count",
                         "other_count", (F.col("hot_count") + F.col("other_count")).alias("total_count"))


def interval_counts_pivot(records: DataFrame, interval: int = 60,
                          detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """One row per busy interval with each level's count side by side (a fixed-level pivot)."""
    lv = F.col("level")
    counts = (_binned_matches(records, interval, detect_pattern).groupBy("bin_start")
              .agg(*[F.count(F.when(lv == name, 1)).alias(f"{name.lower()}_count")
                     for name in ("DEBUG", "INFO", "WARN", "ERROR")]))
    total = F.col("debug_count") + F.col("info_count") + F.col("warn_count") + F.col("error_count")
    return counts.select(C.clock_label("bin_start").alias("interval_start"), "debug_count", "info_count",
                         "warn_count", "error_count", total.alias("total_count"))


def gap_filled_counts(spark: SparkSession, records: DataFrame, interval: int = 60,
                      detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Every bin of the day times every level, zero where nothing matched.

    The grid has at most 86,400 x 4 rows whatever the input size; it is
    generated with `range` and joined to the (equally bounded) counts.
    """
    C.check_interval(interval)
    counts = (_binned_matches(records, interval, detect_pattern)
              .groupBy("bin_start", "level").agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(0, C.SECONDS_PER_DAY, interval).select(
        F.col("id").alias("bin_start"), F.explode(F.array(*[F.lit(lv) for lv in LEVELS])).alias("level"))
    filled = grid.join(counts, ["bin_start", "level"], "left")
    return filled.select(C.clock_label("bin_start").alias("interval_start"), "level",
                         F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("message_count"))


def cumulative_counts(records: DataFrame, interval: int = 60,
                      detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Histogram rows with a running total per level over the day.

    The window is partitioned by level over already aggregated bins, at most
    86,400 / interval rows per level.
    """
    counts = (_binned_matches(records, interval, detect_pattern)
              .groupBy("bin_start", "level").agg(F.count(F.lit(1)).alias("message_count")))
    w = Window.partitionBy("level").orderBy("bin_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select("level", C.clock_label("bin_start").alias("interval_start"), "message_count",
                         F.sum("message_count").over(w).alias("running_total"))
