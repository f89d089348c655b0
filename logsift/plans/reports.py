"""Write the four standard reports from one parse of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.operators import histogram, parse, ranking, summaries
from logsift.sources import sinks

STANDARD_REPORTS = ("minute_level_match_counts", "busiest_intervals", "level_message_counts", "longest_match_per_level")


def write_keyed_report(df: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Write an aggregated report without a header, each part file in key order, and return it as read back.

    An existing `path` is refused.
    """
    keys = [c for c in ("level", "interval_start") if c in df.columns]
    sinks.write_report(df.sortWithinPartitions(*keys), path, sep=sep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.sparkSession.read.csv(path, sep=sep, schema=schema)


def write_standard_reports(spark: SparkSession, lines: DataFrame, out_root: str, interval: int = 60,
                           sep: str = ",") -> DataFrame:
    """Parse `lines` once to parquet, then write each report to `<out_root>/<report>`.

    Every report reads the parsed table, not the raw text, so the regular
    expressions run once for all four. Existing output folders are refused;
    any failure stops the run with the error. Returns one row per report with
    the number of data rows written.
    """
    records_path = f"{out_root}/_records"
    parse.parsed_corpus(lines).write.mode("errorifexists").parquet(records_path)
    recs = spark.read.parquet(records_path)
    reports = {
        "minute_level_match_counts": histogram.interval_level_counts(recs, interval),
        "busiest_intervals": ranking.rank_intervals(recs, interval),
        "level_message_counts": summaries.level_counts(recs),
        "longest_match_per_level": summaries.longest_match(recs, measure="match"),
    }
    rows = []
    for name, df in reports.items():
        path = f"{out_root}/{name}"
        if name == "busiest_intervals":
            sinks.write_single_file(df, path, ranking.RANKING_HEADER, sep=sep)
            written = spark.read.csv(path, header=True, sep=sep, schema="message_count bigint, interval_start string")
        else:
            written = write_keyed_report(df, path, sep)
        rows.append((name, written.count()))
    return spark.createDataFrame(rows, "report string, row_count bigint")
