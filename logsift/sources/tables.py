"""Read the stored tables and raw log folders."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The parquet table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows to as many partitions as the session setting `spark.logsift.parsePartitions` says, if it is set.

    Parsing a line costs far more than moving it, so a table stored in a few
    large row groups leaves most cores idle. Spark sorts before it deals rows
    out in turn, so a retried task gets the same rows.
    """
    partitions = df.sparkSession.conf.get("spark.logsift.parsePartitions", None)
    return df.repartition(int(partitions)) if partitions else df


def literal_path(path) -> str:
    """A Hadoop path as a pattern that stands for nothing else."""
    return re.sub(r"([\\\[\]{}*?,])", r"\\\1", path.toString())


def log_folders(spark: SparkSession, path: str) -> list[str]:
    """`path` and the folders below it whose names start with `_` or `.`, which scans of `path` pass over."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    found, level = [path], path.rstrip("/")
    while True:
        hidden = files.globStatus(hadoop.Path(f"{level}/[._]*")) or []
        found += [literal_path(f.getPath()) for f in hidden if f.isDirectory()]
        level += "/*"
        if not len(files.globStatus(hadoop.Path(level)) or []):
            return found


def is_log_file(address: str = "_metadata.file_path") -> Column:
    """Whether a file's own name starts with neither `_` nor `.`. What its folders are called makes no difference."""
    return ~F.col(address).rlike("/[._][^/]*$")


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every log file under `path`: columns `file_path`, `value`.

    Reads plain and gzip text (gzip files are not split, one task each), takes
    LF, CRLF and CR line ends, descends into sub-folders and skips the files
    whose own names start with `_` or `.`.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(log_folders(spark, path)).where(is_log_file())
    return df.select(F.col("_metadata.file_path").alias("file_path"), "value")
