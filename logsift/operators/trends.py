"""Trends over any range of days from one small summary per day and level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.delivery import first_delivered
from logsift.operators.parse import parse_records, with_day, with_match

#: Size of the distinct-match sketches (as a power of two) and of the length sketches. Their typical errors are 0.8 %
#: of the number of matches and 0.1 % of the rank.
DISTINCT_BITS, LENGTH_ITEMS = 14, 3000
SUMMARY = "day date, level string, record_count bigint, matches binary, lengths binary"


def daily_summaries(lines: DataFrame) -> DataFrame:
    """Per day and level: the number of records, and sketches of their distinct matches and message lengths.

    Each line counts once, as first delivered. Lines without a day in their path are left out.
    """
    records = with_day(with_match(parse_records(first_delivered(lines)))).where("day is not null")
    return records.groupBy("day", "level").agg(
        F.count(F.lit(1)).alias("record_count"), F.hll_sketch_agg("matched", DISTINCT_BITS).alias("matches"),
        F.kll_sketch_agg_bigint(F.length("message").cast("bigint"), LENGTH_ITEMS).alias("lengths"))


def save_summaries(path: str, lines: DataFrame) -> None:
    """Add or replace the summaries of the days that `lines` holds. No other day is read or written."""
    (daily_summaries(lines).repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def rolling_trends(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per level and date: records, distinct matches, median and 95th percentile length of the last `days` days.

    Covers every date from the first to the last day of any record; levels without records in a window have no row.
    Only summaries are read: a date's window joins at most `days` of them per level.
    """
    if days < 1:
        raise ValueError("a window has at least one day")
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    last = summaries.agg(F.max("day").alias("last_day"))
    windows = summaries.select(ends.alias("end"), "*").join(F.broadcast(last), F.col("end") <= F.col("last_day"))
    merged = windows.groupBy(F.col("end").alias("day"), "level").agg(
        F.sum("record_count").alias("record_count"), F.hll_union_agg("matches").alias("matches"),
        F.kll_merge_agg_bigint("lengths").alias("lengths"))

    def length(q: float):
        return F.kll_sketch_get_quantile_bigint("lengths", F.lit(q)).cast("double")
    return merged.select("day", "level", "record_count",
                         F.hll_sketch_estimate("matches").cast("double").alias("distinct_matches"),
                         length(0.5).alias("median_length"), length(0.95).alias("p95_length"))
