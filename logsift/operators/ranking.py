"""Rank time-of-day bins by their number of matching records.

Bin counts are bounded by the number of bins in a day (86,400 / interval),
whatever the input size, so ordering them, numbering them or iterating over
them is cheap once the records have been aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import columns as C
from logsift.functions.patterns import DETECT_PATTERN
from logsift.operators.parse import filter_levels, matching_timed, with_bins

# Header of an ordered ranking file.
RANKING_HEADER = ("Number of messages", "Interval start time")

def _busiest_first():
    return F.col("message_count").desc(), F.col("bin_start").asc()


def bin_counts(records: DataFrame, interval: int = 60, levels=None,
               detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Matching timed records per bin: `bin_start`, `message_count`.

    All levels count unless `levels` is given; `levels=["ERROR"]` counts only
    ERROR records.
    """
    df = matching_timed(records, detect_pattern)
    if levels is not None:
        df = filter_levels(df, levels)
    return with_bins(df, interval).groupBy("bin_start").agg(F.count(F.lit(1)).alias("message_count"))


def rank_bins(counts: DataFrame) -> DataFrame:
    """Order bin counts busiest first, ties by earlier bin: `message_count`, `interval_start`."""
    return counts.orderBy(*_busiest_first()).select(
        "message_count", C.clock_label("bin_start").alias("interval_start"))


def rank_intervals(records: DataFrame, interval: int = 60, levels=None,
                   detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Bins ranked by matching records (all levels by default), busiest first.

    The documented report counts ERROR records only; pass `levels=["ERROR"]`.
    """
    return rank_bins(bin_counts(records, interval, levels, detect_pattern))


def staged_bin_counts(records: DataFrame, interval: int = 60,
                      detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Per-bin counts in the saved form: `bin` = bin_start div interval, `message_count`."""
    counts = bin_counts(records, interval, None, detect_pattern)
    return counts.select((F.col("bin_start") / interval).cast("bigint").alias("bin"), "message_count")


def _bin_second(interval):
    """Second of the day at which a saved bin starts; reduced first, so that a huge bin does not overflow."""
    return F.pmod(F.pmod(F.col("bin"), F.lit(C.SECONDS_PER_DAY)) * interval, F.lit(C.SECONDS_PER_DAY))


def rank_staged_counts(pairs: DataFrame, interval: int) -> DataFrame:
    """Rank saved `(bin, message_count)` pairs with the bin's start time as label.

    Every pair is a row; the label is (bin * interval) mod 86400 seconds.
    """
    C.check_interval(interval)
    start = _bin_second(F.lit(interval))
    return pairs.orderBy(F.col("message_count").desc(), F.col("bin").asc()).select(
        "message_count", C.clock_label(start).alias("interval_start"))


def rank_staged_runs(staged: DataFrame) -> DataFrame:
    """Rank each run of a staged-counts table separately.

    `staged` has `run_id`, `interval_s` and `value` text lines; lines without
    two integers are skipped, every other line is a row.
    """
    from logsift.sources.staged import staged_pairs

    pairs = staged_pairs(staged.select("run_id", "interval_s", "value"))
    start = _bin_second(F.col("interval_s"))
    return pairs.select("run_id", "bin", "message_count",
                        C.clock_label(start).alias("interval_start"))


def top_intervals(records: DataFrame, interval: int = 60, k: int = 10,
                  detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """The k busiest bins with their rank 1..k.

    `orderBy(...).limit(k)` plans as a per-partition top-k followed by one
    merge of k rows per partition.
    """
    top = bin_counts(records, interval, None, detect_pattern).orderBy(*_busiest_first()).limit(k)
    w = Window.orderBy(*_busiest_first())
    return top.select(F.row_number().over(w).alias("rank"),
                      C.clock_label("bin_start").alias("interval_start"), "message_count")


def dense_interval_ranks(records: DataFrame, interval: int = 60,
                         detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Every busy bin numbered by busyness, equal counts sharing a rank (dense)."""
    counts = bin_counts(records, interval, None, detect_pattern)
    w = Window.orderBy(F.col("message_count").desc())
    return counts.select(C.clock_label("bin_start").alias("interval_start"), "message_count",
                         F.dense_rank().over(w).cast("int").alias("count_rank"))


def interval_deltas(records: DataFrame, interval: int = 60,
                    detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Change in count from the nearest earlier busy bin (absent bins are skipped)."""
    counts = bin_counts(records, interval, None, detect_pattern)
    prev = F.lag("message_count").over(Window.orderBy("bin_start"))
    return counts.select(C.clock_label("bin_start").alias("interval_start"), "message_count",
                         prev.alias("previous_count"),
                         (F.col("message_count") - prev).alias("delta"))


def _busiest_by(counts: DataFrame, key: str) -> DataFrame:
    """Per `key`, the bin with the greatest count, ties to the earliest bin (no window needed)."""
    best = F.min(F.struct((-F.col("message_count")).alias("neg"), F.col("bin_start").alias("b")))
    out = counts.groupBy(key).agg(best.alias("best"))
    return out.select(key, C.clock_label("best.b").alias("interval_start"),
                      (-F.col("best.neg")).alias("message_count"))


def busiest_interval_per_level(records: DataFrame, interval: int = 60,
                               detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """For each level, the bin with the most matching timed records."""
    counts = (with_bins(matching_timed(records, detect_pattern), interval)
              .groupBy("level", "bin_start").agg(F.count(F.lit(1)).alias("message_count")))
    return _busiest_by(counts, "level")


def busiest_interval_per_host(records: DataFrame, interval: int = 60,
                              detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """For each (non-null) host, the bin with the most matching timed records."""
    counts = (with_bins(matching_timed(records, detect_pattern), interval)
              .where(F.col("host").isNotNull())
              .groupBy("host", "bin_start").agg(F.count(F.lit(1)).alias("message_count")))
    return _busiest_by(counts, "host")


def sigma_clipped_baseline(records: DataFrame, interval: int = 60, sigmas: float = 3.0,
                           detect_pattern: str = DETECT_PATTERN, checkpoint=None) -> DataFrame:
    """Flag abnormally busy bins by iterated sigma clipping.

    Each round computes the mean and population standard deviation of the
    values still kept and drops every value above mean + sigmas * sd, until a
    round drops nothing. Each round is one Spark aggregate over the bin counts
    (at most 86,400 / interval rows), and only two numbers reach the driver.
    `checkpoint` (a callable DataFrame -> DataFrame) cuts the lineage of the
    bin counts so rounds do not recompute the parse.
    """
    counts = bin_counts(records, interval, None, detect_pattern)
    if checkpoint is not None:
        counts = checkpoint(counts)
    threshold = None
    rounds = 0
    while True:
        kept = counts if threshold is None else counts.where(F.col("message_count") <= threshold)
        row = kept.agg(F.avg("message_count").alias("m"), F.stddev_pop("message_count").alias("s"),
                       F.count(F.lit(1)).alias("n")).first()
        mean, sd = row["m"], row["s"]
        if mean is None:
            break
        limit = mean + sigmas * sd
        dropped = kept.where(F.col("message_count") > limit).limit(1).count()
        if not dropped:
            break
        threshold = limit if threshold is None else min(threshold, limit)
        rounds += 1
    outlier = F.lit(False) if threshold is None else F.col("message_count") > F.lit(threshold)
    return counts.select(C.clock_label("bin_start").alias("interval_start"), "message_count",
                         outlier.alias("is_outlier"),
                         F.lit(mean).cast("double").alias("baseline_mean"),
                         F.lit(sd).cast("double").alias("baseline_sd"),
                         F.lit(rounds).cast("int").alias("rounds"))
