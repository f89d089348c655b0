"""Corpus jobs over the stored tables of a data folder, each returning its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import (decontaminate, language, licenses, lines, minhash, mixing, neighbours, repeats, search,
                          shards, simhash, warc)
from logsift.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, to keep one document of each."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and where each document is read in a mixture that lifts small sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", mixing.token_count().alias("tokens"))
    return mixing.mixed(docs).select("doc_id", "source", "tokens", "weight", "pass_no", "place")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that stand anywhere else."""
    return repeats.without_repeats(read_table(spark, data_dir, "documents"), 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that 10 documents or more share."""
    return lines.without_common_lines(read_table(spark, data_dir, "documents"), min_docs=10, keep_first=False).select(
        "doc_id", "n_lines", "n_dropped", "kept_sha256")


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents dealt to 24 shards of nearly equal size that never part equal texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sized = docs.select("doc_id", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "text")
    return shards.balanced_shards(sized, 24).select(
        F.col("doc_id").cast("long"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license statements of every document."""
    return licenses.license_mentions(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth stored vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether it is in one at all."""
    return language.identify_languages(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.col("host").alias("source"), "declared", "language", "confidence", "accepted")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every stored web page, also by what its markup and address say."""
    return language.page_languages(read_table(spark, data_dir, "pages"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold items of the benchmark."""
    return decontaminate.benchmark_leaks(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "benchmark"))


def archived_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored web pages, written to web archives and read back."""
    return warc.archived_pages(read_table(spark, data_dir, "pages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document whose word shingles are at least 85 % those of another one."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item, by shared words."""
    return search.ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
