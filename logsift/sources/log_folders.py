"""Log files as they lie in a folder: which files there are, and their lines with line numbers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.sources.tables import is_log_file, literal_path, log_folders

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def path_below(root: str, address: str = "_metadata.file_path") -> Column:
    """The path of a file, by default the one being read, from `root` (an absolute path) down, with a leading slash."""
    top = re.sub("/+", "/", re.sub(_SCHEME, "", root)).rstrip("/")
    if top and not top.startswith("/"):
        raise ValueError(f"the folder of log files must be an absolute path, got {root!r}")
    # The file's address is percent-encoded, but a plus sign in it stands for itself.
    plain = F.url_decode(F.replace(address, F.lit("+"), F.lit("%2B")))
    return F.substring(F.regexp_replace(plain, _SCHEME, ""), len(top) + 1, 1 << 30)


def log_files(spark: SparkSession, root: str) -> DataFrame:
    """`file_path` of every log file below `root`, empty ones included. No content is read.

    Scans pass over empty files, so the names come from the file listing that
    Spark's driver makes for any scan of the folder.
    """
    listed = spark.read.option("recursiveFileLookup", "true").text(log_folders(spark, root)).inputFiles()
    files = spark.createDataFrame([(f,) for f in listed], "address string").where(is_log_file("address"))
    return files.select(path_below(root, "address").alias("file_path"))


def _one_pattern(spark: SparkSession, root: str, folders: list[str]) -> str:
    """A single path pattern for `root` and hidden folders below it, since a stream takes no list."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    top = literal_path(path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path))
    below = [folder[len(top):] for folder in folders]
    if any("\\" in folder for folder in below):
        raise ValueError(f"streams can't read hidden folders with pattern characters in their names: {below}")
    return f"{top}{{,{','.join(below)}}}" if below else root


def text_blocks(spark: SparkSession, root: str, stream: dict | None = None) -> DataFrame:
    """Lines below `root` with their file and the start of the block they were read in.

    With `stream`, the options of a file stream, they are streamed. Takes plain and
    gzip text and all line ends; skips the files whose own names start with `_` or `.`.
    """
    folders = log_folders(spark, root)
    if stream is None:
        lines = spark.read.option("recursiveFileLookup", "true").text(folders)
    else:
        reader = spark.readStream.options(recursiveFileLookup="true", **stream)
        lines = reader.text(_one_pattern(spark, root, folders[1:]))
    lines = lines.where(is_log_file())
    return lines.select(path_below(root).alias("file_path"), F.col("_metadata.file_block_start").alias("block"), "value")


def in_reading_order(blocks: DataFrame) -> DataFrame:
    """Add `position`, which rises in the order of lines within a block. Save the result before using it twice."""
    return blocks.withColumn("position", F.monotonically_increasing_id())


def with_line_numbers(positioned: DataFrame) -> DataFrame:
    """Replace `block` and `position` by `line_no`, counted from 1 in each file.

    A large file is read in many blocks at once. Each block's first number
    follows from the line counts of the blocks before it, so lines are neither
    sorted nor brought together by file.
    """
    blocks = positioned.groupBy("file_path", "block").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_path", "block",
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    numbered = positioned.join(starts, ["file_path", "block"])
    return numbered.withColumn("line_no", F.col("position") + F.col("shift")).drop("block", "position", "shift")
