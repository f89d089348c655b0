"""An archive of log lines that can be searched for words without reading it all.

Below its folder lie `lines`, in blocks, and `index`, which says in which
blocks each word stands. Both are divided by load, so adding lines never
touches earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.columns import path_day
from logsift.operators.delivery import first_delivered
from logsift.plans.workspace import cut_lineage

KEY = ["file_path", "line_no"]
LINES = "file_path string, line_no bigint, host string, value string, load bigint, path_day string, block int"
INDEX = "word bigint, block int, load bigint"
WORD = r"[\p{L}\p{N}]+"
#: Lines in a block, about. Smaller blocks are skipped more often, larger ones need a smaller index.
BLOCK_LINES = 250_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(value: str | Column) -> Column:
    """The distinct words of a text: runs of letters and digits, A-Z in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.translate(value, _UPPER, _LOWER), F.lit(f"({WORD})")))


def _table(spark: SparkSession, path: str, schema: str, *parts: str) -> DataFrame:
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(path)
    return spark.read.schema(schema).parquet(path)


def add_lines(spark: SparkSession, archive: str, lines: DataFrame, load: int, block_lines: int = BLOCK_LINES) -> None:
    """Add a batch of shipped lines and their index under the number `load`.

    Each line is archived once, as first delivered; loads come in arrival order, so lines of earlier loads are left
    out. Only the days of the batch are compared with the archive. Lines of one file and time lie together in a block,
    which keeps rare words in few blocks. Adding a load again replaces it.
    """
    day = F.coalesce(path_day("file_path").cast("string"), F.lit("none"))
    batch = first_delivered(lines).select(*KEY, "host", "value", day.alias("path_day"))
    days = [r[0] for r in lines.select(day.alias("path_day")).distinct().collect()]
    known = _table(spark, f"{archive}/lines", LINES, "load", "path_day", "block")
    known = known.where((F.col("load") < load) & F.col("path_day").isin(days)).select(*KEY)
    new = cut_lineage(batch.join(known, KEY, "left_anti"))
    blocks = max(1, -(-new.count() // block_lines))
    new = cut_lineage(new.repartitionByRange(blocks, "path_day", *KEY).withColumn("block", F.spark_partition_id()))
    new.write.mode("overwrite").partitionBy("path_day", "block").parquet(f"{archive}/lines/load={load}")
    _table(spark, f"{archive}/index", INDEX, "load")
    index = new.select(F.explode(words_of("value")).alias("w"), "block").select(F.xxhash64("w").alias("word"), "block")
    # In order of words, so that a search reads the few row groups that can hold its words.
    (index.distinct().repartitionByRange("word").sortWithinPartitions("word", "block").write.mode("overwrite")
     .parquet(f"{archive}/index/load={load}"))


def search(spark: SparkSession, archive: str, words: list[str]) -> DataFrame:
    """All archived lines that hold each of the words, in any order and place.

    The index names the blocks that hold all words; the scan reads no others. Texts of several words ask for each.
    """
    asked = spark.createDataFrame([(" ".join(words),)], "text string").select(words_of("text")).first()[0]
    if not asked:
        raise ValueError(f"nothing to search for in {words!r}")
    index = spark.read.schema(INDEX).parquet(f"{archive}/index")
    hashes = [r[0] for r in spark.createDataFrame([(w,) for w in asked], "w string").select(F.xxhash64("w")).collect()]
    found = (index.where(F.col("word").isin(hashes)).groupBy("load", "block").agg(F.count_distinct("word").alias("n"))
             .where(F.col("n") == len(set(hashes))).select("load", "block").collect())
    loads: dict[int, list[int]] = {}
    for r in found:
        loads.setdefault(r["load"], []).append(r["block"])
    in_blocks = F.lit(False)
    for load, blocks in loads.items():
        in_blocks = in_blocks | ((F.col("load") == load) & F.col("block").isin(blocks))
    lines = spark.read.schema(LINES).parquet(f"{archive}/lines").where(in_blocks)
    held = words_of("value")
    return lines.where(F.size(F.array_intersect(held, F.array(*map(F.lit, asked)))) == len(asked)).select(
        *KEY, "host", "value")
