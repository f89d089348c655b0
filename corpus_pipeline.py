"""From raw documents to a sharded training corpus, one written table after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.llm.decontaminate import without_leaks
from logsift.llm.language import in_known_language
from logsift.llm.mixing import repeated
from logsift.llm.rows import stored
from logsift.llm.shards import balanced_shards
from logsift.llm.simhash import one_per_group
from logsift.sources.tables import read_table

SHARDS = 24


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are in no language."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Read small sources up to twice, so that the largest weighs less. Every document stays."""
    return repeated(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents to shards of nearly equal size."""
    return balanced_shards(docs, SHARDS)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents. Each stage's result is written to the shared folder and reread."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
