"""Per-level, per-host and per-hour summaries of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import columns as C
from logsift.functions.patterns import DETECT_PATTERN
from logsift.operators.parse import filter_levels, matching, timed, with_bins, with_match


def _count(name: str = "message_count"):
    return F.count(F.lit(1)).alias(name)


def level_counts(records: DataFrame) -> DataFrame:
    """Records per level, matching or not; clocks play no part."""
    return records.groupBy("level").agg(_count())


def longest_match(records: DataFrame, measure: str = "match",
                  detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Per level, the greatest character length among matching records.

    `measure="match"` measures the first detect match (the documented report);
    `measure="message"` measures the whole message of a matching record.
    """
    if measure not in ("match", "message"):
        raise ValueError("measure must be 'match' or 'message'")
    col = "matched" if measure == "match" else "message"
    return (matching(records, detect_pattern).groupBy("level")
            .agg(F.max(F.length(col)).cast("bigint").alias("max_length")))


def greatest_match_bytes(records: DataFrame, detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Per level, the UTF-8 byte length of the greatest match in binary order.

    This is what taking the maximum of the match strings gives: not
    necessarily the longest match.
    """
    return (matching(records, detect_pattern).groupBy("level")
            .agg(F.octet_length(F.max("matched")).cast("bigint").alias("match_bytes")))


def match_rate_per_level(records: DataFrame, detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Share of each level's records that hold the detect pattern."""
    df = with_match(records, detect_pattern)
    out = df.groupBy("level").agg(_count("record_count"),
                                  F.count("matched").alias("matching_count"))
    return out.withColumn("match_rate", F.col("matching_count") / F.col("record_count"))


def match_rate_per_interval(records: DataFrame, interval: int = 60,
                            detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Share of timed records in each bin that hold the detect pattern."""
    df = with_bins(timed(with_match(records, detect_pattern)), interval)
    out = df.groupBy("bin_start").agg(_count("record_count"), F.count("matched").alias("matching_count"))
    return out.select(C.clock_label("bin_start").alias("interval_start"), "record_count", "matching_count",
                      (F.col("matching_count") / F.col("record_count")).alias("match_rate"))


def hourly_level_counts(records: DataFrame) -> DataFrame:
    """Timed records per hour of day (0-23) and level, matching or not."""
    df = timed(records).withColumn("hour", F.floor(F.col("second_of_day") / 3600).cast("int"))
    return df.groupBy("hour", "level").agg(_count())


def level_mix_per_host(records: DataFrame) -> DataFrame:
    """Each host's records split across levels, with the share of the host's total.

    Counts are aggregated per (host, level) first; the host totals come from
    that small aggregate, not from the records.
    """
    counts = records.groupBy("host", "level").agg(_count())
    totals = counts.groupBy("host").agg(F.sum("message_count").alias("_total"))
    joined = counts.join(totals, counts["host"].eqNullSafe(totals["host"])).drop(totals["host"])
    return joined.select("host", "level", "message_count",
                         (F.col("message_count") / F.col("_total")).alias("share"))


def _inventory(hosts: DataFrame, *cols: str) -> DataFrame:
    return hosts.select("host", *cols).dropDuplicates(["host"])


def level_counts_by_env(records: DataFrame, hosts: DataFrame) -> DataFrame:
    """Records per (environment, level); labels are trimmed and lower-cased, unknown hosts give null."""
    per_host = records.groupBy("host", "level").agg(_count("n"))
    inv = _inventory(hosts, "env").withColumn("env", F.lower(F.regexp_replace("env", r"^\s+|\s+$", "")))
    joined = per_host.join(inv, "host", "left")
    return joined.groupBy("env", "level").agg(F.sum("n").alias("message_count"))


def level_counts_rollup(records: DataFrame, hosts: DataFrame) -> DataFrame:
    """Counts per (service, host, level) with subtotals per host, per service and overall.

    `grouping_depth` is the number of rolled-up columns: 0 for full detail,
    3 for the grand total. The rollup runs on the per-(host, level) aggregate.
    """
    per_host = records.groupBy("host", "level").agg(_count("n"))
    joined = per_host.join(_inventory(hosts, "service"), "host", "left")
    out = joined.rollup("service", "host", "level").agg(
        F.sum("n").alias("message_count"), F.grouping_id().alias("_gid"))
    depth = F.bit_count(F.col("_gid")).cast("int")
    return out.select("service", "host", "level", depth.alias("grouping_depth"), "message_count")


def message_length_stats(records: DataFrame) -> DataFrame:
    """Per level: record count, min, max and mean message length in characters."""
    n = F.length("message")
    return records.groupBy("level").agg(
        _count("record_count"), F.min(n).cast("bigint").alias("min_length"),
        F.max(n).cast("bigint").alias("max_length"), F.avg(n).alias("mean_length"))


def top_error_messages(records: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent ERROR message texts (trimmed of white space), ties by text."""
    text = F.regexp_replace(F.col("message"), r"^\s+|\s+$", "")
    counts = filter_levels(records, ["ERROR"]).select(text.alias("text")).groupBy("text").agg(_count("record_count"))
    order = (F.col("record_count").desc(), F.col("text").asc())
    from pyspark.sql import Window
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "text", "record_count")


def thread_activity(records: DataFrame) -> DataFrame:
    """Records per (thread, level); thread is read from the raw line (`thread` column)."""
    return records.groupBy("thread", "level").agg(_count())


def sample_per_level(records: DataFrame, k: int = 100, seed: int = 17, salts: int = 256) -> DataFrame:
    """Up to k distinct records per level, each subset equally likely.

    Each distinct (file_path, line_no) gets a seeded hash as its random key;
    the k smallest keys per level are a uniform sample. The top k is taken in
    two steps so no task ever sorts a whole level: first per (level, salt),
    the salt being the key modulo `salts`, then per level over at most
    `salts * k` survivors. Spark also keeps only the top k per group in every
    map task before each shuffle. Copies of one line share a key and salt and
    are merged at the end.
    """
    key = F.xxhash64(F.lit(seed), "file_path", "line_no")
    df = records.select("file_path", "line_no", "level", "message", key.alias("_key"))
    order = ["_key", "file_path", "line_no"]
    by_salt = Window.partitionBy("level", F.pmod("_key", F.lit(salts))).orderBy(*order)
    survivors = df.withColumn("_r", F.dense_rank().over(by_salt)).where(F.col("_r") <= k).drop("_r")
    by_level = Window.partitionBy("level").orderBy(*order)
    picked = survivors.withColumn("_r", F.dense_rank().over(by_level)).where(F.col("_r") <= k)
    return picked.dropDuplicates(["file_path", "line_no"]).select("file_path", "line_no", "level", "message")
