"""Bounded-memory estimates: quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def message_length_quantiles(records: DataFrame, probabilities=(0.5, 0.9, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Per level, approximate quantiles of message length (characters).

    `percentile_approx` keeps a mergeable summary per task; its rank error is
    at most 1/accuracy of the level's count.
    """
    q = F.percentile_approx(F.length("message"), list(probabilities), accuracy)
    out = records.groupBy("level").agg(q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return out.select("level", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def host_heavy_hitters(lines: DataFrame, share: float = 0.05) -> DataFrame:
    """Hosts shipping more than `share` of all rows with a known host.

    One pass: a partial count per host in every task (memory bounded by the
    number of distinct hosts a task sees), merged after the shuffle. The total
    is the sum of the per-host counts, a one-row aggregate joined back, so the
    estimates are exact.
    """
    counts = lines.where(F.col("host").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    joined = counts.join(F.broadcast(total), how="inner")
    return joined.where(F.col("n") > F.col("_total") * share).select(
        "host", F.col("n").cast("double").alias("row_estimate"))
