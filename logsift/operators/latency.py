"""Request durations as stated in messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.delivery import first_delivered
from logsift.operators.parse import parse_records, with_day

# Group 1 is the duration in milliseconds.
DURATION_PATTERN = r"request [0-9]+ completed in ([0-9]{1,18}) ms"


def duration_percentiles(lines: DataFrame, hosts: DataFrame, pattern: str = DURATION_PATTERN) -> DataFrame:
    """Requests and exact duration percentiles per service and day; unknown services and days form groups of their own.

    A percentile is the duration at position ceil(q * requests) in ascending
    order. Equal durations are counted before anything is ordered, so a busy
    service costs one row per distinct duration. Each line counts once, as first
    delivered.
    """
    records = with_day(parse_records(first_delivered(lines)))
    found = records.select("host", "day", F.regexp_extract("message", pattern, 1).try_cast("bigint").alias("ms"))
    per_host = found.where("ms is not null").groupBy("host", "day", "ms").agg(F.count(F.lit(1)).alias("n"))
    services = hosts.select("host", "service").dropDuplicates(["host"])
    durations = per_host.join(services, "host", "left").groupBy("service", "day", "ms").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("service", "day")
    placed = durations.withColumns({"upto": F.sum("n").over(group.orderBy("ms")), "all": F.sum("n").over(group)})

    def percentile(q: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * q, F.col("ms"))).alias(f"p{q}_ms")

    return placed.groupBy("service", "day").agg(F.sum("n").alias("requests"), percentile(50), percentile(95),
                                                percentile(99), F.max("ms").alias("max_ms"))
