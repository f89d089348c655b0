"""Incident windows: merging overlapping windows, and measuring records inside them.

Both jobs avoid pairing every record of a host with every incident of that
host. Merging uses distributed prefix sums over open/close events, bucketed
by day; the record join matches records to incidents only within the same
(host, hour) bucket, after records are aggregated per (host, second).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.delivery import first_delivered
from logsift.operators.parse import parse_records, with_event_time

# Incidents still open are treated as running until this instant (UTC).
OPEN_INCIDENT_END = _dt.datetime(2026, 10, 31, tzinfo=_dt.timezone.utc)

_SEVERITY_ORDER = ("sev1", "sev2", "sev3")
_BUCKET_S = 86400


def _prefix_sum(df: DataFrame, partition: list[str], order: list, value: str, bucket: str, out: str) -> DataFrame:
    """Running sum of `value` (inclusive) within `partition`, computed in two passes.

    Pass 1 sums within (partition, bucket); pass 2 adds the totals of earlier
    buckets, which are aggregated first (one row per partition and bucket),
    so no task ever orders a whole partition.
    """
    local_w = Window.partitionBy(*partition, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_local", F.sum(value).over(local_w))
    totals = df.groupBy(*partition, bucket).agg(F.sum(value).alias("_bucket_total"))
    before_w = Window.partitionBy(*partition).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*partition, bucket,
                            F.coalesce(F.sum("_bucket_total").over(before_w), F.lit(0)).alias("_offset"))
    joined = df.join(offsets, [*partition, bucket])
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_local", "_offset")


def merge_incident_windows(incidents: DataFrame, open_end=OPEN_INCIDENT_END) -> DataFrame:
    """Merge overlapping or touching windows per host into periods.

    Each incident gives an open event (+1) at opened_at and a close event (-1)
    at its end; at equal times opens sort first, so touching windows merge. A
    period starts at an open event where the running depth before it is zero.
    Numbering the starts with a second running sum assigns every incident to
    its period, which is then one ordinary aggregate.
    """
    end = F.coalesce(F.col("closed_at"), F.lit(open_end).cast("timestamp"))
    inc = incidents.select("incident_id", "host", "opened_at", end.alias("end_at"), "severity")
    opens = inc.select("host", F.col("opened_at").alias("t"), F.lit(0).alias("kind"), "incident_id",
                       F.lit(1).alias("delta"))
    closes = inc.select("host", F.col("end_at").alias("t"), F.lit(1).alias("kind"), "incident_id",
                        F.lit(-1).alias("delta"))
    events = opens.unionByName(closes).withColumn("_bucket", F.floor(F.unix_seconds("t") / _BUCKET_S))
    order = ["t", "kind", "incident_id"]
    depth = _prefix_sum(events, ["host"], order, "delta", "_bucket", "_depth")
    starts = depth.withColumn("_is_start", ((F.col("kind") == 0) & (F.col("_depth") == 1)).cast("int"))
    numbered = _prefix_sum(starts, ["host"], order, "_is_start", "_bucket", "_period")
    members = numbered.where(F.col("kind") == 0).select("host", "incident_id", "_period")
    full = members.join(inc, ["host", "incident_id"])
    rank = F.array_position(F.array(*[F.lit(s) for s in _SEVERITY_ORDER]), F.col("severity"))
    out = full.groupBy("host", "_period").agg(
        F.min("opened_at").alias("period_start"), F.max("end_at").alias("period_end"),
        F.count(F.lit(1)).alias("incidents"),
        F.min(F.struct(F.when(rank > 0, rank).otherwise(F.lit(len(_SEVERITY_ORDER) + 1)).alias("r"),
                       F.col("severity").alias("s"))).alias("_worst"))
    return out.select("host", "period_start", "period_end", "incidents", F.col("_worst.s").alias("worst_severity"))


def incident_error_rates(records: DataFrame, incidents: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """For each closed incident: records of its host inside [opened_at, closed_at), ERROR share.

    Records are taken once per (file_path, line_no), the least copy whole, and reduced to counts per
    (host, second) before the join, so a bucket holds at most `bucket_s` rows
    per host however many lines were shipped. Each incident is expanded into
    the buckets it overlaps and matched within them; incidents without
    records report 0 and a null rate.
    """
    recs = with_event_time(records).where(F.col("event_at").isNotNull() & F.col("host").isNotNull())
    per_line = recs.groupBy("file_path", "line_no").agg(
        F.min(F.struct("host", "event_at", "level")).alias("copy")).select("copy.*")
    per_second = per_line.groupBy("host", F.unix_seconds("event_at").alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("level") == "ERROR", 1)).alias("e"))
    per_second = per_second.withColumn("_bucket", F.floor(F.col("s") / bucket_s))
    closed = incidents.where(F.col("closed_at").isNotNull()).select(
        "incident_id", "host", F.unix_micros("opened_at").alias("o"), F.unix_micros("closed_at").alias("c"))
    spans = closed.withColumn("_bucket", F.explode(F.sequence(
        F.floor(F.col("o") / (bucket_s * 1_000_000)),
        F.floor((F.greatest(F.col("c"), F.col("o")) - 1) / (bucket_s * 1_000_000)))))
    hits = spans.join(per_second, ["host", "_bucket"]).where(
        (F.col("s") * 1_000_000 >= F.col("o")) & (F.col("s") * 1_000_000 < F.col("c")))
    sums = hits.groupBy("incident_id").agg(F.sum("n").alias("records"), F.sum("e").alias("error_records"))
    out = closed.select("incident_id", "host").join(sums, "incident_id", "left")
    records_n = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    errors_n = F.coalesce(F.col("error_records"), F.lit(0)).cast("bigint")
    return out.select("incident_id", "host", records_n.alias("records"), errors_n.alias("error_records"),
                      F.when(records_n > 0, errors_n / records_n).alias("error_rate"))


def error_share_changes(lines: DataFrame, recent: int = 10, min_records: int = 30, threshold: float = 3.0,
                        before: int = 60) -> DataFrame:
    """Minutes at which a host's share of ERROR records shifts against the `before` minutes preceding them.

    A two-proportion z-score compares the `recent` minutes from each minute on
    with those before it. Minutes with fewer than `min_records` on either side,
    or with a score below `threshold` either way, are left out. Each line counts
    once, as first delivered.

    Windows run over counts per host and minute, one day at a time; the minutes
    next to midnight are copied to the neighbouring day as well.
    """
    records = with_event_time(parse_records(first_delivered(lines))).where("host is not null and event_at is not null")
    minutes = records.groupBy("host", F.floor(F.unix_seconds("event_at") / 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("level") == "ERROR", 1)).alias("errors"))

    def day_of(minute):
        return F.floor(minute / 1440)

    seen_from = F.sequence(day_of(F.col("minute") - (recent - 1)), day_of(F.col("minute") + before))
    by_day = Window.partitionBy("host", "day").orderBy("minute")
    earlier, later = by_day.rangeBetween(-before, -1), by_day.rangeBetween(0, recent - 1)
    compared = minutes.withColumn("day", F.explode(seen_from)).select(
        "host", "day", "minute", F.sum("n").over(earlier).alias("records_before"), F.sum("n").over(later).alias("records_after"),
        F.sum("errors").over(earlier).alias("errors_before"), F.sum("errors").over(later).alias("errors_after"))
    own = compared.where((F.col("day") == day_of(F.col("minute"))) & (F.col("records_before") >= min_records)
                         & (F.col("records_after") >= min_records))
    errors, total = F.col("errors_before") + F.col("errors_after"), F.col("records_before") + F.col("records_after")
    p = errors / total
    spread = F.sqrt(p * (1 - p) * (1 / F.col("records_before") + 1 / F.col("records_after")))
    shares = own.where((errors > 0) & (errors < total)).withColumns({
        "share_before": F.col("errors_before") / F.col("records_before"),
        "share_after": F.col("errors_after") / F.col("records_after"), "spread": spread})
    scored = shares.withColumn("score", (F.col("share_after") - F.col("share_before")) / F.col("spread"))
    return scored.where(F.abs("score") >= threshold).select(
        "host", F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"), "records_before", "records_after",
        "share_before", "share_after", "score")
