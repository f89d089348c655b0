"""Streaming sources: stored tables read as file streams, and an end-of-input signal."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Event time carried by the end-of-input marker: later than any real record.
END_OF_INPUT_TIME = _dt.datetime(9999, 12, 31, tzinfo=_dt.timezone.utc)


def _is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet table `<data_dir>/<name>.parquet`, a folder of part files or a single file.

    Part files added to the folder later are read too. A file source takes
    folders only, so a single file is picked out of the folder it lies in.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    if _is_folder(spark, path):
        return folder_stream(spark, path, schema, max_files_per_trigger)
    return (spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet").parquet(data_dir))


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every parquet file landing in `folder`."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


class EndOfInput:
    """A control stream that tells event-time operators a bounded input is complete.

    A replay of stored lines ends, but an event-time watermark only moves
    when newer events arrive, so the last windows and sessions would stay
    open. After the data has been consumed, `close()` drops one marker row,
    timed after every real event, into a control folder; the marker advances
    the watermark, every open window is emitted, and the marker itself is
    filtered out before any aggregation.
    """

    SCHEMA = "event_at timestamp"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        spark.createDataFrame([], self.SCHEMA).write.mode("ignore").parquet(folder)

    def stream(self) -> DataFrame:
        return folder_stream(self.spark, self.folder, self.SCHEMA)

    def close(self) -> None:
        self.spark.createDataFrame([(END_OF_INPUT_TIME,)], self.SCHEMA).write.mode("append").parquet(self.folder)
