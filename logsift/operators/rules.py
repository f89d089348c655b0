"""Detect rules kept as data: validation, current revisions, and evaluation over records.

A rule applies to a record when it is enabled, its pattern compiles as a Java
regular expression and is found in the message, and its level list is null
(all levels) or holds the record's level exactly (an empty list applies to
nothing).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import columns as C
from logsift.functions.patterns import LEVELS
from logsift.operators.parse import timed, with_bins

log = logging.getLogger(__name__)


def compiles(pattern: str | Column) -> Column:
    """True when the pattern is a valid Java regular expression (checked in the executors' JVM)."""
    p = F.col(pattern) if isinstance(pattern, str) else pattern
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), p).isNotNull()


def validate_rules(rules: DataFrame) -> DataFrame:
    """Per rule: does the pattern compile, and which level entries are not a known level."""
    known = F.array(*[F.lit(lv) for lv in LEVELS])
    unknown = F.filter(F.coalesce(F.col("levels"), F.array().cast("array<string>")),
                       lambda x: ~F.array_contains(known, x))
    return rules.select("rule_id", "rule_name", compiles("pattern").alias("compiles"),
                        unknown.alias("unknown_levels"))


def latest_rules(rules: DataFrame) -> DataFrame:
    """The current revision of each rule name: greatest updated_at, ties to the greater rule_id."""
    best = F.max(F.struct("updated_at", "rule_id", "pattern", "enabled"))
    out = rules.groupBy("rule_name").agg(best.alias("b"))
    return out.select("rule_name", F.col("b.rule_id").alias("rule_id"), F.col("b.pattern").alias("pattern"),
                      F.col("b.enabled").alias("enabled"), F.col("b.updated_at").alias("updated_at"))


def usable_rules(rules: DataFrame) -> list[dict]:
    """Enabled rules whose patterns compile, as plain values for building expressions.

    The rules table is configuration (a handful of rows), validated in Spark;
    rules that do not compile are reported in the log and skipped.
    """
    checked = rules.select("rule_id", "rule_name", "pattern", "levels", "enabled",
                           compiles("pattern").alias("ok")).collect()
    out = []
    for r in checked:
        if not r["ok"]:
            log.warning("skipping rule %s (%s): pattern does not compile", r["rule_id"], r["rule_name"])
            continue
        if r["enabled"] and (r["levels"] is None or len(r["levels"]) > 0):
            out.append({"rule_id": r["rule_id"], "rule_name": r["rule_name"], "pattern": r["pattern"],
                        "levels": None if r["levels"] is None else list(r["levels"])})
    return out


def _applies(rule: dict) -> Column:
    hit = F.col("message").rlike(rule["pattern"])
    if rule["levels"] is not None:
        hit = hit & F.col("level").isin(rule["levels"])
    return hit


def rule_hits(records: DataFrame, rules: list[dict]) -> DataFrame:
    """One row per (record, applying rule): the record's columns plus `rule_id`.

    Rules are configuration, so each becomes a literal pattern that Spark
    compiles once per task. All are tested in one projection over one scan of
    the records; records no rule applies to produce no rows.
    """
    ids = F.array(*[F.when(_applies(r), F.lit(r["rule_id"]).cast("bigint")) for r in rules]).cast("array<bigint>")
    return records.select("*", F.explode(F.array_compact(ids)).alias("rule_id"))


def rule_match_counts(records: DataFrame, rules_table: DataFrame) -> DataFrame:
    """Records each usable rule applies to, per (rule_id, level); every rule row is its own rule."""
    rules = usable_rules(rules_table)
    counts = rule_hits(records.select("level", "message"), rules).groupBy("rule_id", "level").agg(
        F.count(F.lit(1)).alias("message_count"))
    names = rules_table.select("rule_id", "rule_name")
    return counts.join(names, "rule_id").select("rule_id", "rule_name", "level", "message_count")


def rule_interval_counts(records: DataFrame, rules_table: DataFrame, interval: int = 60) -> DataFrame:
    """Timed records each usable rule applies to, per (rule_id, interval_start), all levels together."""
    rules = usable_rules(rules_table)
    binned = with_bins(timed(records), interval).select("level", "message", "bin_start")
    counts = rule_hits(binned, rules).groupBy("rule_id", "bin_start").agg(
        F.count(F.lit(1)).alias("message_count"))
    return counts.select("rule_id", C.clock_label("bin_start").alias("interval_start"), "message_count")


def hits_in_force(records: DataFrame, rules_table: DataFrame) -> DataFrame:
    """Per revision of each rule: when it was in force, and the records it applied to then.

    A revision is in force from its `updated_at` until that of the next one of the same name, even if it is disabled
    or doesn't compile and so has no hits. `records` have `event_at`. Each record meets only the revisions in force
    when it was written, all in one scan.
    """
    following = F.lead("updated_at").over(Window.partitionBy("rule_name").orderBy("updated_at", "rule_id"))
    revisions = rules_table.select("rule_id", "rule_name", F.col("updated_at").alias("in_force_from"),
                                   following.alias("in_force_to"))
    times = {r["rule_id"]: r for r in revisions.collect()}
    hits = []
    for rule in usable_rules(rules_table):
        since, until = times[rule["rule_id"]]["in_force_from"], times[rule["rule_id"]]["in_force_to"]
        in_force = F.col("event_at") >= F.lit(since)
        if until is not None:
            in_force = in_force & (F.col("event_at") < F.lit(until))
        hits.append(F.when(in_force & _applies(rule), F.lit(rule["rule_id"]).cast("bigint")))
    ids = F.array_compact(F.array(*hits).cast("array<bigint>"))
    counts = records.select("event_at", F.explode(ids).alias("rule_id")).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("record_count"), F.min("event_at").alias("first_hit_at"),
        F.max("event_at").alias("last_hit_at"))
    return revisions.join(counts, "rule_id", "left").select(
        *revisions.columns, F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"), "first_hit_at",
        "last_hit_at")
