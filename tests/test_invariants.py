"""Relations between the reports, and independence from partitioning and session time zone."""

from pyspark.sql import functions as F

from logsift.operators import histogram, parse, ranking, summaries
from logsift.plans import jobs
from tests.helpers import rows, same_rows


def _records(spark, data_dir):
    return parse.parse_records(spark.read.parquet(f"{data_dir}/log_lines.parquet"))


def test_ranking_is_histogram_summed_over_levels(spark, mid_dir):
    recs = _records(spark, mid_dir)
    r1 = histogram.interval_level_counts(recs).groupBy("interval_start").agg(F.sum("message_count").alias("n"))
    r2 = ranking.rank_intervals(recs).select("interval_start", F.col("message_count").alias("n"))
    assert same_rows(r1, r2)


def test_error_ranking_is_histogram_error_rows(spark, mid_dir):
    recs = _records(spark, mid_dir)
    r1 = histogram.interval_level_counts(recs).where("level = 'ERROR'").select("interval_start", "message_count")
    r3 = ranking.rank_intervals(recs, levels=["ERROR"]).select("interval_start", "message_count")
    assert same_rows(r1, r3)


def test_histogram_within_level_counts_and_bytes_within_length(spark, mid_dir):
    recs = _records(spark, mid_dir)
    per_level = dict(histogram.interval_level_counts(recs).groupBy("level").agg(F.sum("message_count")).collect())
    totals = dict(summaries.level_counts(recs).collect())
    assert all(per_level[lv] <= totals[lv] for lv in per_level)
    longest = dict(summaries.longest_match(recs).collect())
    greatest = dict(summaries.greatest_match_bytes(recs).collect())
    assert all(greatest[lv] <= longest[lv] for lv in longest)


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/log_lines.parquet")
    a = histogram.interval_level_counts(parse.parse_records(lines))
    b = histogram.interval_level_counts(parse.parse_records(lines.repartition(13)))
    assert same_rows(a, b)


def test_results_do_not_depend_on_session_time_zone(spark, mid_dir):
    names = ["minute_level_match_counts", "first_last_seen_matches", "late_arrival_report",
             "incident_window_error_rates", "dated_interval_level_counts"]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for n in names:
            df = getattr(jobs, n)(spark, mid_dir)
            # Instants are compared as epoch seconds, which do not depend on the display zone.
            cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
            ref = getattr(jobs, n)(spark, mid_dir)
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            expected = rows(ref.select(*[F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c)
                                         for c, t in ref.dtypes]))
            spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
            assert same_rows(df.select(*cols), expected), n
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_other_interval_lengths(spark, mid_dir):
    recs = _records(spark, mid_dir)
    multi = histogram.multi_interval_counts(recs, (7, 3600))
    for interval in (7, 3600):
        one = histogram.interval_level_counts(recs, interval)
        assert same_rows(multi.where(F.col("interval_s") == interval).drop("interval_s"), one)
