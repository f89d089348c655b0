"""License statements in documents, located by votes for text offsets."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.rows import id_key, text_key

#: Phrases whose places are counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Opening words of common licenses and usual notices, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2 0": "mpl-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
}
#: One file for each license whose whole text is looked for, named by its label.
TEXTS = Path(__file__).parent / "license_texts"
#: Words in each passage of a whole text. A stretch of twice as many holds a passage for certain.
PASSAGE = 40
#: What makes up a word: letters, digits and non-ASCII characters, after A-Z were put in lower case.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a hashed gram.
GRAM = 2
#: Share of a template's grams that a span must hold, and by which share of its length the offsets may differ.
COVERED, SHIFT = 0.8, 0.1
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def _grams(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                      lambda a, b: F.xxhash64(a, b))


def _possible(grams: Column, library: Column) -> Column:
    """Templates of which a document with these grams can hold enough, wherever they stand."""
    every = F.flatten(F.transform(library, lambda t: t["grams"]))
    # The array of one element lets all templates be compared with the same few shared grams.
    return F.flatten(F.transform(F.array(F.array_intersect(every, grams)), lambda shared: F.transform(
        F.filter(library, lambda t: F.size(F.array_intersect(t["grams"], shared)) >= t["least"]), lambda t: t["template"])))


def license_texts(folder: Path = TEXTS) -> dict[str, str]:
    """Whole license texts by label, from the text files of a folder."""
    return {file.stem: file.read_text(encoding="utf-8") for file in sorted(folder.glob("*.txt"))}


def passages(texts: dict[str, str]) -> dict[str, str]:
    """Each text cut into passages of `PASSAGE` words, the last one longer, and their labels."""
    found = {}
    for label, text in texts.items():
        words = re.findall(_WORD, text.translate(str.maketrans(_UPPER, _UPPER.lower())))
        starts = range(0, max(1, len(words) - PASSAGE + 1), PASSAGE)
        for at in starts if words else ():
            found[" ".join(words[at: at + PASSAGE] if at != starts[-1] else words[at:])] = label
    return found


def license_mentions(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                     texts: dict[str, str] | None = None) -> DataFrame:
    """Find license statements in whole documents.

    Templates are `phrases`, `notices` and the passages of whole license `texts` (by default, those of
    `license_texts`), so a document that holds only some clauses of a license gets its label too.

    Every pair of neighbouring words is looked up among the word pairs of the templates. Each match votes for
    the offset at which the template would begin. Templates of which the document lacks too many pairs to hold
    80 % get no votes; all others get every vote, also those of pairs as usual as "of the". Votes for neighbouring offsets are merged, which allows for
    a word put in or left out, and a span counts if it holds at least 80 % of the template. Templates under
    ten words allow no shift and must be complete.

    Returns one row per document: `doc_id`, `n_words`; of `phrases` the number of places `n_base`, the
    `first_word` and `last_word` at which one starts, and `base_labels`; `labels` of all templates; and
    `score`, the largest covered share of any template. Words are runs of letters, digits and non-ASCII
    characters, A-Z in lower case. Null texts have no words. Repeated rows give repeated results. An empty
    table gives an empty result. Extra columns of `docs` are not read.
    """
    spark = docs.sparkSession
    whole = passages(license_texts() if texts is None else texts)
    templates = {**whole, **notices, **phrases}
    known = spark.createDataFrame(
        [(i, text, label, text in phrases) for i, (text, label) in enumerate(templates.items())],
        "template int, phrase string, label string, base boolean").withColumn("grams", _grams(F.split("phrase", " ")))
    entries = known.select("template", F.size("grams").alias("length"), F.posexplode("grams").alias("offset", "gram"))
    distinct, length = F.array_distinct("grams"), F.size("grams")
    least = F.size(distinct) - (length - F.ceil(length * COVERED))
    library = known.agg(F.collect_list(F.struct("template", distinct.alias("grams"), least.alias("least"))).alias("library"))

    # The last gram of each document is null and carries its word count, so the text is read only once.
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), id_key().alias("id_key"),
                        text_key().alias("text_key"), _words(F.col("text")).alias("words"))
    # What is found once for each document comes before the select with posexplode, which works on single grams.
    held = (words.withColumn("grams", _grams(F.col("words"))).crossJoin(F.broadcast(library))
            .select("doc_id", "id_key", "text_key", F.size("words").alias("n_words"), "grams",
                    _possible(F.col("grams"), F.col("library")).alias("possible")))
    grams = held.select("doc_id", "id_key", "text_key", "n_words", "possible", F.posexplode(
        F.concat("grams", F.array(F.lit(None).cast("long")))).alias("word", "gram"))
    matched = (grams.join(F.broadcast(entries), "gram", "left")
               .where("gram is null or array_contains(possible, template)")
               .select("doc_id", "id_key", "text_key", "n_words", "template", "length", "offset",
                       (F.col("word") - F.col("offset")).alias("start")))
    row = ["doc_id", "id_key", "text_key", "n_words"]
    votes = matched.groupBy(*row, "template", "length", "start").agg(
        F.collect_set("offset").alias("offsets"), F.count("*").alias("copies"))

    apart = F.expr("start - lag(start) over (partition by id_key, text_key, template order by start)")
    slack = F.floor(F.col("length") * SHIFT)
    spans = (votes.withColumn("opens", F.when(apart <= slack, 0).otherwise(1))
             .withColumn("span", F.expr("sum(opens) over (partition by id_key, text_key, template order by start)"))
             .groupBy(*row, "template", "length", "span")
             .agg(F.min("start").alias("start"), F.max("copies").alias("copies"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("offsets")))).alias("held")))
    spans = (spans.where(F.col("template").isNull() | (F.col("held") >= F.ceil(F.col("length") * COVERED)))
             .join(F.broadcast(known.select("template", "label", "base")), "template", "left"))

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(of, F.col("label")))), ",")

    found = spans.groupBy(*row).agg(
        F.max(F.when(F.col("template").isNull(), F.col("copies"))).alias("copies"),
        F.count_if("base").alias("n_base"), F.min(F.when(F.col("base"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).alias("last_word"), labels(F.col("base")).alias("base_labels"),
        labels(F.lit(True)).alias("labels"),
        F.coalesce(F.max(F.when(F.col("template").isNotNull(), F.col("held") / F.col("length"))), F.lit(0.0))
        .alias("score"))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "doc_id", F.col("n_words").cast("long"), "n_base", F.col("first_word").cast("long"),
        F.col("last_word").cast("long"), "base_labels", "labels", "score")
