"""Message templates learned from the messages themselves: constant words with variable slots between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT = "<*>"


def _with_slots(kinds: DataFrame, slots: DataFrame, on: list[str]) -> DataFrame:
    """`kinds` with their words at the places that `slots` names turned into slots, equal ones still apart."""
    places = kinds.select("kind", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
    if "rest" in on:
        places = places.join(kinds.select("kind", "whole"), "kind").withColumn("rest", _without(F.col("whole")))
    marked = places.join(slots.withColumn("slot", F.lit(True)), on, "left")
    word = F.when(F.col("slot"), F.lit(SLOT)).otherwise(F.col("word"))
    rows = marked.groupBy("kind").agg(F.sort_array(F.collect_list(F.struct("place", word.alias("word")))).alias("w"))
    return kinds.drop("words", "whole").join(rows.select("kind", F.col("w.word").alias("words")), "kind")


def _without(whole: Column) -> Column:
    """Hash of a message without the word at `place`, from that of the whole message."""
    return whole.bitwiseXOR(F.xxhash64("place", "word"))


def template_counts(records: DataFrame, min_count: int = 3, max_values: int = 5, checkpoint=None) -> DataFrame:
    """Learn the templates of all messages and count records per template and level.

    Words with a digit are variable from the start. Among messages with the same number of words, a word that stands
    at its place in fewer than `min_count` messages is variable too. So is a place at which more than `max_values`
    different words stand while the rest of the message stays the same: user names and fields, however frequent, but
    not the few outcomes of an operation. Neighbouring slots are written as one.

    Only the distinct kinds of message that are left without digits are split into words and shuffled, each word as a
    small row. `checkpoint` saves them, since every step reads them again.

    Returns `template_id`, `template`, `level`, `record_count` and `example`, the least message of the template and
    level. An empty message has the empty template. Repeated records count each time.
    """
    checkpoint = checkpoint or (lambda df: df)
    words = F.filter(F.split("message", r"\s+"), lambda w: w != "")
    words = F.transform(words, lambda w: F.when(w.rlike(r"\d"), F.lit(SLOT)).otherwise(w))
    seen = checkpoint(records.select("level", "message", words.alias("words")).groupBy("level", "words").agg(
        F.count(F.lit(1)).alias("record_count"), F.min("message").alias("example"))
        .withColumn("kind", F.xxhash64("words")))
    kinds = seen.groupBy("kind").agg(F.min("words").alias("words"), F.sum("record_count").alias("n_records"))
    kinds = kinds.where(F.size("words") > 0)

    places = kinds.select(F.size("words").alias("n"), "n_records", F.posexplode("words").alias("place", "word"))
    rare = (places.where(F.col("word") != SLOT).groupBy("n", "place", "word").agg(F.sum("n_records").alias("times"))
            .where(F.col("times") < min_count).drop("times"))
    kinds = checkpoint(_with_slots(kinds, rare, ["n", "place", "word"]))

    hashes = F.transform("words", lambda w, i: F.xxhash64(i, w))
    kinds = kinds.withColumn("whole", F.aggregate(hashes, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b)))
    places = (kinds.select("whole", F.posexplode("words").alias("place", "word"), F.size("words").alias("n"))
              .select("n", "place", "word", _without(F.col("whole")).alias("rest")).distinct())
    varied = places.groupBy("n", "place", "rest").count().where(F.col("count") > max_values).drop("count")
    kinds = _with_slots(kinds, varied, ["n", "place", "rest"])

    text = F.regexp_replace(F.array_join("words", " "), r"<\*>(?: <\*>)+", SLOT)
    out = (seen.join(kinds.select("kind", text.alias("template")), "kind", "left")
           .withColumn("template", F.coalesce("template", F.lit(""))).groupBy("template", "level")
           .agg(F.sum("record_count").alias("record_count"), F.min("example").alias("example")))
    return out.select(F.xxhash64("template").alias("template_id"), "template", "level", "record_count", "example")
