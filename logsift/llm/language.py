"""The language of documents, from their text and from what their markup, address and host say."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.rows import id_key, stored, text_key, utf8_texts
from logsift.llm.words import WORD_BYTES, text_groups

#: Hash buckets for letter triples.
BUCKETS = 1 << 15
#: Documents of each declared language that its letter statistics are taken from, as an expected number. A language
#: with fewer gives all of them.
TRAINING_DOCS = 8000
#: Triples of a text count as at most this many independent observations, since neighbours repeat evidence.
EVIDENCE = 60.0
#: How often a declared language, or that of an address suffix, is right.
DECLARED_TRUST, SUFFIX_TRUST = 0.8, 0.6
#: Documents that the wider level's share counts for in a host's prior.
SMOOTHING = 20.0
#: Prior chance that a text is in no language at all.
NO_LANGUAGE = 0.01
#: The language of all documents of a corpus in which none declares one.
UNDETERMINED = "und"
#: Languages of country suffixes.
SUFFIX_LANGUAGES = {"at": "de", "de": "de", "es": "es", "fr": "fr", "it": "it", "mx": "es", "nl": "nl", "pl": "pl",
                    "pt": "pt", "uk": "en", "us": "en"}


def markup_language(html: str) -> Column:
    """The main language code declared by the `lang` attribute of a page, or null."""
    found = F.regexp_extract(F.col(html), r"""(?i)<html[^>]*?\slang\s*=\s*["']?([a-z]{2,3})""", 1)
    return F.when(found != "", F.lower(found))


def visible_text(html: str) -> Column:
    """The text of a page without its tags, comments, scripts and styles."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[a-z/!?][^>]*>"
    return F.regexp_replace(F.coalesce(F.col(html), F.lit("")), hidden, " ")


def url_host(url: str) -> Column:
    """The lower-case host name of an address, or null."""
    found = F.regexp_extract(F.lower(F.col(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)
    return F.when(found != "", found)


def _triples(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of the triples around each letter, where each text's begin, and how many it has."""
    data = WORD_BYTES[np.frombuffer(b"\n" + b"\n".join(texts) + b"\n\n", np.uint8)]
    data[(data >= 48) & (data < 58)] = 0
    code = data.astype(np.uint32)
    code = (code[:-2] * np.uint32(0x9E3779B1) + code[1:-1]) * np.uint32(0x85EBCA6B) + code[2:]
    code = (code * np.uint32(0xC2B2AE35) >> np.uint32(17)).astype(np.int64)
    held = np.nonzero(data[1:-1])[0]
    limits = np.cumsum([len(t) + 1 for t in texts])
    begins = np.searchsorted(held, np.concatenate([[0], limits[:-1]]))
    return code[held], begins, np.diff(np.append(begins, len(held)))


def letter_statistics(docs: DataFrame, text: str, declared: Column,
                      training_docs: int = TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and the log likelihood of each letter triple in them (last row: no language).

    Every language that a document with letters declares is known, however rare. Its statistics are taken from
    all its documents, or from a random sample of about `training_docs` if it has more. Where no document
    declares one, the only language is `und`, and any letters speak for it.
    """
    labelled = docs.select(F.lower(F.trim(declared)).alias("lang"), F.col(text).alias("text"),
                           F.xxhash64(id_key(), text_key(text)).alias("draw")).where("lang rlike '^[a-z]{2,3}$' and text != ''")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("docs"))

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in parts:
            for lang, text in zip(part.column(0).to_pylist(), utf8_texts(part.column(1))):
                counts = np.bincount(_triples([text])[0], minlength=BUCKETS)
                sums[lang] = sums.get(lang, 0) + counts
        for lang, counts in sums.items():
            used = np.nonzero(counts)[0]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                                              pa.array(counts[used], pa.int64())], ["lang", "bucket", "n"])

    sample = (labelled.join(F.broadcast(sizes), "lang")
              .where((F.col("draw") / 2.0**63 + 1) / 2 <= F.lit(training_docs) / F.col("docs")).select("lang", "text"))
    rows = (sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n"))
            .collect())
    if not rows:
        return [UNDETERMINED], np.full((2, BUCKETS), -np.log(BUCKETS), np.float32)
    languages = sorted({r[0] for r in rows})
    table = np.full((len(languages) + 1, BUCKETS), 0.1)
    for lang, bucket, n in rows:
        table[languages.index(lang), bucket] += n
    table[-1] = 1.0
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _host_priors(docs: DataFrame, languages: list[str], declared: Column, host: Column) -> tuple[DataFrame, list[float]]:
    """Each `host_name` with its languages' shares, and the shares overall.

    A host's counts of declared languages lean on those of its site, and these on the overall shares. The
    result is written, so that a join with it starts from a plain table and Spark can split a very common host.
    """
    counts = docs.select(host.alias("host_name"), F.lower(F.trim(declared)).alias("lang"))
    sums = [F.count_if(F.col("lang") == lang).cast("double").alias(f"n{i}") for i, lang in enumerate(languages)]
    hosts = counts.where("host_name is not null").groupBy("host_name").agg(*sums)
    site = F.regexp_extract("host_name", r"[^.]+\.[^.]+$", 0)
    hosts = hosts.withColumn("site", F.when(site == "", F.col("host_name")).otherwise(site))
    names = [f"n{i}" for i in range(len(languages))]
    sites = hosts.groupBy("site").agg(*[F.sum(n).alias(f"site_{n}") for n in names])
    overall = counts.agg(*sums).first()
    whole = sum(overall) + len(names)
    wide = [(overall[n] + 1) / whole for n in names]

    def share(prefix: str, parent: list) -> list[Column]:
        total = sum((F.col(prefix + n) for n in names), F.lit(SMOOTHING))
        return [(F.col(prefix + n) + SMOOTHING * p) / total for n, p in zip(names, parent)]

    prior = F.array(*share("", share("site_", [F.lit(p) for p in wide])))
    return stored(hosts.join(sites, "site").select("host_name", prior.alias("prior")), "host-priors"), wide


def identify_languages(docs: DataFrame, text: str = "text", declared: Column | None = None,
                       host: Column | None = None, suffix: Column | None = None,
                       training_docs: int = TRAINING_DOCS) -> DataFrame:
    """The `language` of each document, its probability `confidence`, and whether it is `accepted`.

    Four pieces of evidence are multiplied: the likelihood of the whole text's letter triples, the declared
    language, the language of the address suffix, and the host's prior, which counts what its pages declare
    and leans on its site and on the whole corpus where it has few. By default `declared` is the column
    `lang`, `host` the column `source`, and the suffix is that of the host name. Texts are scored where they
    are read; only their scores are joined with the hosts.

    A document is rejected if it most likely is in no language, such as one without letters; its `language`
    is then null. Null texts count as empty, other missing evidence is left out. Repeated rows give repeated
    results, and an empty table an empty one. Returns `doc_id`, `host`, `declared`, the three results, and
    `id_key` and `text_key`, which name the row. Other columns are not read.
    """
    declared = (F.col("lang") if declared is None else declared).cast("string")
    host = (F.col("source") if host is None else host).cast("string")
    suffix = F.regexp_extract(F.lower(host), r"\.([a-z]+)$", 1) if suffix is None else suffix
    languages, table = letter_statistics(docs, text, declared, training_docs)
    priors, wide = _host_priors(docs, languages, declared, host)
    places = {lang: i for i, lang in enumerate(languages)}
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            scores = np.zeros((len(part), len(shared.value)))
            for first, group in text_groups(utf8_texts(part.column(0))):
                codes, begins, counts = _triples(group)
                sums, full = np.zeros((len(group), len(shared.value))), np.nonzero(counts)[0]
                if len(full):
                    for i, row in enumerate(shared.value):
                        sums[full, i] = np.add.reduceat(row[codes], begins[full], dtype=np.float64)
                # Without letters, nothing but the absence of a language explains the text.
                sums[counts == 0, -1] = 1e6
                scores[first: first + len(group)] = sums * np.minimum(1, EVIDENCE / np.maximum(counts, 1))[:, None]
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(list(scores), pa.list_(pa.float64()))],
                                             [*part.schema.names[1:], "scores"])

    @F.pandas_udf("language string, confidence double, accepted boolean")
    def fuse(scores: pd.Series, declared: pd.Series, suffixes: pd.Series, priors: pd.Series) -> pd.DataFrame:
        n, total = len(places), np.stack(scores)
        total += np.log([*wide, NO_LANGUAGE])
        addresses = {s: places[lang] for s, lang in SUFFIX_LANGUAGES.items() if lang in places}
        for i, prior in enumerate(priors):
            if prior is not None:
                total[i, :n] += np.log(prior) - np.log(wide)
        for column, trust, known in ((declared, DECLARED_TRUST, places), (suffixes, SUFFIX_TRUST, addresses)):
            for i, value in enumerate(column):
                if n > 1 and value is not None and (at := known.get(value.strip().lower())) is not None:
                    total[i] += np.log(np.where(np.arange(n + 1) == at, trust, (1 - trust) / (n - 1)))
                    total[i, n] += np.log(1 / n) - np.log((1 - trust) / (n - 1))
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        return pd.DataFrame({"language": np.array([*places, None], object)[best], "confidence": chance.max(axis=1),
                             "accepted": best < n})

    read = docs.select(F.col(text).alias("text"), F.col("doc_id").cast("long").alias("doc_id"), id_key().alias("id_key"),
                       text_key(text).alias("text_key"), host.alias("host"), declared.alias("declared"),
                       suffix.alias("suffix"))
    scored = read.mapInArrow(score, "doc_id long, id_key long, text_key long, host string, declared string, "
                                    "suffix string, scores array<double>")
    return (scored.join(priors, F.col("host") == F.col("host_name"), "left")
            .withColumn("found", fuse("scores", "declared", "suffix", "prior"))
            .select("doc_id", "host", "declared", "found.*", "id_key", "text_key"))


def page_languages(pages: DataFrame) -> DataFrame:
    """The language of web pages, from their visible text, `lang` attribute, host and address suffix.

    Takes `page_id`, `url` and `html` and returns `page_id`, `host`, `declared`, `language`, `confidence` and
    `accepted` (see `identify_languages`). A page without html has no text and is rejected; one without an
    address is judged by the rest. Other columns are not read.
    """
    docs = pages.select(F.col("page_id").alias("doc_id"), visible_text("html").alias("text"),
                        markup_language("html").alias("lang"), url_host("url").alias("source"))
    return identify_languages(docs).select(F.col("doc_id").alias("page_id"), "host", "declared", "language",
                                           "confidence", "accepted")


def in_known_language(docs: DataFrame) -> DataFrame:
    """`docs` without the documents whose language `identify_languages` rejects.

    Documents without letters go, null and empty texts among them. Repeated rows stay or go together, and all
    columns are kept as they are. An empty table stays empty.
    """
    rejected = identify_languages(docs).where("not accepted").select(
        F.col("id_key").alias("__rejected_id"), F.col("text_key").alias("__rejected_text")).distinct()
    keyed = docs.withColumns({"__id_key": id_key(), "__text_key": text_key()})
    same = (F.col("__id_key") == F.col("__rejected_id")) & (F.col("__text_key") == F.col("__rejected_text"))
    return keyed.join(rejected, same, "left_anti").drop("__id_key", "__text_key")
