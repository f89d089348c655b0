"""Mixing document sources to target weights by temperature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.rows import stored, text_key

#: Blocks per source. A budget is met to within half a block, and a source of any size is spread over them.
BLOCKS = 1 << 10
#: Exponents tried in one pass over the source totals, and passes; 16 ** 6 steps in all.
EXPONENTS, ROUNDS = 16, 6


def token_count(text: str = "text") -> Column:
    """Blank-separated words of the text, at least 1, so that every document takes part."""
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x09-\x0D\x20]+"))
    return F.greatest(words, F.lit(1)).cast("long")


def _source(source: str) -> Column:
    return F.coalesce(F.col(source).cast("string"), F.lit(""))


def _named() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), text_key())


def _block() -> Column:
    return F.pmod(F.xxhash64(_named()), F.lit(BLOCKS)).cast("int")


def temperature(totals: DataFrame, target_entropy: float | None, max_repeats: float) -> float:
    """The largest exponent in 0..1 whose weights reach the entropy, or the least within the repetition limit.

    Weights are token shares raised to the exponent and normalised: 1 keeps the shares, 0 makes all sources
    equal. `target_entropy` is a share of the highest possible entropy. Without one, the exponent is the
    smallest at which no source repeats over `max_repeats` times as much as the largest. The bracket is
    narrowed by testing several exponents over the totals at a time, so any number of sources will do.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        step = (high - low) / EXPONENTS
        grid = F.explode(F.array(*[F.lit(low + step * i) for i in range(EXPONENTS + 1)]))
        powers = totals.select("share", grid.alias("x")).withColumn("w", F.pow("share", F.col("x")))
        tested = powers.groupBy("x").agg(
            (F.log(F.sum("w")) - F.sum(F.col("w") * F.log("w")) / F.sum("w")).alias("entropy"),
            F.log(F.count("*")).alias("most"),
            (F.max(F.col("w") / F.col("share")) / F.min(F.col("w") / F.col("share"))).alias("repeats"),
        ).orderBy("x").collect()
        if target_entropy is None:
            fits = [r.x for r in tested if r.repeats <= max_repeats * (1 + 1e-9)]
            high = min(fits, default=1.0)
            low = max(low, high - step)
        else:
            fits = [r.x for r in tested if r.entropy >= target_entropy * r.most - 1e-12]
            low = max(fits, default=0.0)
            high = min(high, low + step)
    return high if target_entropy is None else low


def mixing_plan(docs: DataFrame, source: str = "source", target_entropy: float | None = None,
                max_repeats: float = 2.0, budget: int | None = None, seed: int = 17) -> DataFrame:
    """Which blocks of each source are read in which pass: `mix_source`, `block`, `weight`, `pass_no`, `place`, `width`.

    The budget in tokens defaults to the least at which every source is read in full once. A source's share
    of it is spent on passes over its blocks, each in a new order, until it is used up. `place` in 0..1 is
    where the block begins in the mixture and `width` how much of it the block takes, so that any stretch of
    it holds all sources at their weights.
    """
    rows = docs.select(_source(source).alias("mix_source"), _block().alias("block"), token_count().alias("tokens"))
    blocks = stored(rows.groupBy("mix_source", "block").agg(F.sum("tokens").alias("tokens")), "blocks")
    totals = blocks.groupBy("mix_source").agg(F.sum("tokens").alias("total"))
    whole = totals.agg(F.sum("total")).first()[0] or 1
    totals = stored(totals.withColumn("share", F.col("total") / F.lit(whole)), "sources")
    exponent = temperature(totals, target_entropy, max_repeats)
    powers = totals.withColumn("power", F.pow("share", F.lit(exponent)))
    scale, least = powers.agg(F.sum("power"), F.max(F.col("total") / F.col("power"))).first()
    weighed = powers.withColumn("weight", F.col("power") / F.lit(scale or 1.0))
    spend = float(budget) if budget is not None else (least or 0.0) * (scale or 1.0)
    share = weighed.select("mix_source", "total", "weight", (F.col("weight") * spend).alias("tokens_due"))
    passes = share.withColumn("pass_no", F.explode(F.sequence(
        F.lit(0), F.greatest(F.ceil(F.col("tokens_due") / F.col("total") - 1e-9), F.lit(1)).cast("int") - 1)))
    dealt = blocks.join(passes, "mix_source").withColumn("turn", F.xxhash64(F.lit(seed), "pass_no", "block"))
    read = F.expr("coalesce(sum(tokens) over (partition by mix_source, pass_no order by turn, block "
                  "rows between unbounded preceding and 1 preceding), 0)")
    start = F.col("pass_no") * F.col("total") + read
    return (dealt.withColumn("start", start).where(F.col("start") + F.col("tokens") / 2 <= F.col("tokens_due") + 1e-6)
            .select("mix_source", "block", "weight", "pass_no", (F.col("start") / F.col("tokens_due")).alias("place"),
                    (F.least("tokens", F.col("tokens_due") - F.col("start")) / F.col("tokens_due")).alias("width")))


def mixed(docs: DataFrame, source: str = "source", **plan_options) -> DataFrame:
    """`docs` as often as the mixture reads each, with `weight`, `pass_no` and `place` (see `mixing_plan`).

    Sorting by `place` gives the order of the mixture; the documents of a block are spread over its width by a
    hash. Null and empty sources are one source. Documents without text count one token. Repeated rows are read
    as often as they stand there. An empty table gives an empty result. The three new columns replace any of
    the same name.
    """
    new = ("weight", "pass_no", "place")
    read = _reads(docs, source, **plan_options)
    spread = F.pmod(F.xxhash64("__named", "__pass_no"), F.lit(1 << 30)) / float(1 << 30)
    return read.withColumns({"weight": F.col("__weight"), "pass_no": F.col("__pass_no"),
                             "place": F.col("__place") + F.col("__width") * spread}).select(
        *(c for c in docs.columns if c not in new), *new)


def repeated(docs: DataFrame, source: str = "source", **plan_options) -> DataFrame:
    """`docs` as often as the mixture reads each (see `mixed`), with its own columns only, whatever their names."""
    return _reads(docs, source, **plan_options).select(*docs.columns)


def _reads(docs: DataFrame, source: str, **plan_options) -> DataFrame:
    plan = mixing_plan(docs, source, **plan_options)
    plan = plan.select(*(F.col(c).alias(f"__{c}") for c in plan.columns))
    keyed = docs.withColumns({"__source": _source(source), "__in_block": _block(), "__named": _named()})
    return keyed.join(plan, (F.col("__source") == F.col("__mix_source")) & (F.col("__in_block") == F.col("__block")))
