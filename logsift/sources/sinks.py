"""Write reports as delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report(df: DataFrame, path: str, sep: str = ",", header: bool = False) -> None:
    """Write `df` as delimited part files; refuses a path that already exists.

    Rows are written per partition with no header unless asked.
    """
    df.write.mode("errorifexists").csv(path, sep=sep, header=header)


def write_single_file(df: DataFrame, path: str, header_names=None, sep: str = ",") -> None:
    """Write an ordered, bounded result as one file, keeping its row order.

    Meant for aggregates (a ranking has at most one row per bin of the day):
    the sorted result is range-partitioned, and `coalesce(1)` concatenates
    those partitions in order without another shuffle. A header is written
    even when there are no rows.
    """
    out = df.toDF(*header_names) if header_names else df
    out.coalesce(1).write.mode("errorifexists").csv(path, sep=sep, header=True)
