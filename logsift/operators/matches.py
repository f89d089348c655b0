"""Detect-pattern matches: the matching records themselves and statistics over the match strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.patterns import DETECT_PATTERN
from logsift.operators.parse import matching, with_event_time


def matching_records(records: DataFrame, detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Matching records with their first match and its length in characters."""
    return matching(records, detect_pattern).select(
        "file_path", "line_no", "level", "message", "matched",
        F.length("matched").cast("bigint").alias("match_length"))


def match_count_per_message(records: DataFrame, detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Number of non-overlapping, left-to-right greedy occurrences in each matching message."""
    df = matching(records, detect_pattern)
    n = F.size(F.regexp_extract_all("message", F.lit(detect_pattern), 0))
    return df.select("file_path", "line_no", "level", n.cast("bigint").alias("match_count"))


def match_length_histogram(records: DataFrame, detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Matching records per (level, first-match length)."""
    df = matching(records, detect_pattern).select("level", F.length("matched").cast("bigint").alias("match_length"))
    return df.groupBy("level", "match_length").agg(F.count(F.lit(1)).alias("record_count"))


def top_matched_strings(records: DataFrame, k: int = 20, detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """The k most frequent match strings, ties by the string in binary order, ranked 1..k."""
    counts = matching(records, detect_pattern).groupBy("matched").agg(F.count(F.lit(1)).alias("occurrences"))
    order = (F.col("occurrences").desc(), F.col("matched").asc())
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "matched", "occurrences")


def distinct_matches_per_level(records: DataFrame, detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Exact number of different match strings per level.

    Deduplicated on (level, matched) first, which also spreads the work over
    every distinct string rather than over four level keys.
    """
    pairs = matching(records, detect_pattern).select("level", "matched").distinct()
    return pairs.groupBy("level").agg(F.count(F.lit(1)).alias("distinct_matches"))


def approx_distinct_matches(records: DataFrame, rsd: float = 0.01,
                            detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """HyperLogLog++ estimate of distinct match strings per level (relative sd `rsd`).

    Each task keeps one fixed-size sketch per level; only sketches are shuffled.
    """
    return (matching(records, detect_pattern).groupBy("level")
            .agg(F.approx_count_distinct("matched", rsd).cast("double").alias("distinct_estimate")))


def first_last_seen(records: DataFrame, detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Per match string: occurrences, first and last event time (records with a known time)."""
    df = with_event_time(matching(records, detect_pattern)).where(F.col("event_at").isNotNull())
    return df.groupBy("matched").agg(F.count(F.lit(1)).alias("occurrences"),
                                     F.min("event_at").alias("first_seen"),
                                     F.max("event_at").alias("last_seen"))


def longest_match_examples(records: DataFrame, detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Per level, the record with the longest match; ties to the smallest file_path, then line_no."""
    df = matching(records, detect_pattern)
    best = F.min(F.struct((-F.length("matched")).alias("neg"), F.col("file_path").alias("f"),
                          F.col("line_no").alias("l"), F.col("matched").alias("m")))
    out = df.groupBy("level").agg(best.alias("b"))
    return out.select("level", (-F.col("b.neg")).cast("bigint").alias("match_length"),
                      F.col("b.m").alias("matched"), F.col("b.f").alias("file_path"), F.col("b.l").alias("line_no"))
