"""How faults travel from service to service."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.operators.delivery import first_delivered
from logsift.operators.parse import parse_records, with_event_time


def _times(a: str, b: str) -> Column:
    """The exact product of two whole numbers."""
    return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")


def service_lags(lines: DataFrame, hosts: DataFrame, keep: Callable[[DataFrame], DataFrame],
                 max_lag: int = 30) -> DataFrame:
    """Per ordered pair of services, the lag in minutes at which ERROR records of one best follow those of the other.

    The lag has the greatest sum of products of both services' records per minute, the smallest lag on a tie.
    `correlation` is taken at that lag, over all minutes from the first to the last error of any service. Services
    with equally many errors in every minute have none and are left out. Each line counts once, as first delivered.

    Services meet only at minutes in which both have errors, and as one count per minute. The result has a row for
    each pair of services, related or not. `keep` saves the counts, which are read several times.
    """
    errors = with_event_time(parse_records(first_delivered(lines))).where("level = 'ERROR' and event_at is not null")
    per_host = errors.groupBy("host", F.floor(F.unix_seconds("event_at") / 60).alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    counts = keep(per_host.join(hosts.select("host", "service"), "host").groupBy("service", "minute").agg(F.sum("n").alias("n")))

    leading = counts.select(F.col("service").alias("leading_service"), F.col("n").alias("led"), "minute",
                            F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_minutes"))
    following = counts.select(F.col("service").alias("following_service"), F.col("n").alias("followed"), "minute")
    pair = ["leading_service", "following_service"]
    together = leading.withColumn("minute", F.col("minute") + F.col("lag_minutes")).join(following, "minute").where(
        "leading_service <> following_service").groupBy(*pair, "lag_minutes").agg(
        F.sum(F.col("led") * F.col("followed")).alias("products"))
    best = together.groupBy(*pair).agg(F.max(F.struct("products", (-F.col("lag_minutes")).alias("sooner"))).alias("best"))

    minutes = counts.agg((F.max("minute") - F.min("minute") + 1).alias("minutes"))
    totals = counts.groupBy("service").agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    # Times the squared number of minutes, so that a service without any variance has exactly 0.
    varying = totals.join(F.broadcast(minutes)).withColumn(
        "variance", _times("minutes", "squares") - _times("total", "total")).where("variance > 0")
    first = varying.select(F.col("service").alias(pair[0]), "minutes", F.col("total").alias("led"), F.col("variance").alias("v"))
    second = varying.select(F.col("service").alias(pair[1]), F.col("total").alias("followed"), F.col("variance").alias("w"))
    pairs = first.join(second, F.col(pair[0]) != F.col(pair[1])).join(best, pair, "left").withColumn(
        "products", F.coalesce("best.products", F.lit(0)))
    covariance = (_times("minutes", "products") - _times("led", "followed")).cast("double")
    deviations = F.sqrt(F.col("v").cast("double")) * F.sqrt(F.col("w").cast("double"))
    return pairs.select(*pair, F.coalesce(-F.col("best.sooner"), F.lit(0)).alias("lag_minutes"),
                        (covariance / deviations).alias("correlation"))
