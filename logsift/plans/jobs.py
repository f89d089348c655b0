"""One function per job: `(spark, data_dir, **params) -> DataFrame`.

`data_dir` is a folder holding the stored tables as `<name>.parquet`
(`log_lines`, `log_hosts`, `detect_rules`, `incidents`, `staged_counts`).
Each job builds its plan from the operators in `logsift.operators`; jobs that
write files put them in fresh folders under the session's checkpoint
directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import (approximate, delivery, fault_spread, histogram, incidents, latency, matches, parse, pseudonyms,
                               ranking, recurrence, rules, signatures, summaries, templates, traces, trends)
from logsift.plans import archive, workspace
from logsift.plans.reports import write_keyed_report, write_standard_reports
from logsift.sources import sinks, staged
from logsift.sources.tables import read_log_text, read_table, spread


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def lines_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `log_lines` table, in as many partitions as the session asks for (see `tables.spread`)."""
    return spread(log_lines(spark, data_dir))


def log_records(spark: SparkSession, data_dir: str, keep_value: bool = False) -> DataFrame:
    """Parsed records of the `log_lines` table."""
    return parse.parse_records(lines_to_parse(spark, data_dir), keep_value=keep_value)


def _hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_hosts")


def _report_records(spark: SparkSession, data_dir: str, log_text: str | None) -> DataFrame:
    """Records of the folder of plain or gzip log files `log_text`, or of the `log_lines` table without one."""
    return parse.parse_records(read_log_text(spark, log_text)) if log_text else log_records(spark, data_dir)


# ---- the four standard reports and their variants -------------------------------------------
# Each writes its report to `report_path`, by default a fresh folder, refuses an existing one, and returns
# what it wrote. `log_text` reads a folder of log files instead of the stored table.

def minute_level_match_counts(spark: SparkSession, data_dir: str, interval: int = 60, log_text: str | None = None,
                              report_path: str | None = None, on_bad_clock: str = "skip",
                              millis: bool = True) -> DataFrame:
    """Matching timed records per (interval_start, level), as a written report."""
    counts = histogram.interval_level_counts(_report_records(spark, data_dir, log_text), interval,
                                             on_bad_clock=on_bad_clock, millis=millis)
    return write_keyed_report(counts, report_path or workspace.new_folder(spark, "interval-level-counts"))


def busiest_intervals(spark: SparkSession, data_dir: str, interval: int = 60, log_text: str | None = None,
                      root: str | None = None) -> DataFrame:
    """The ranking job: stage per-bin counts, rank from them, write one ordered file, return it."""
    lines = read_log_text(spark, log_text) if log_text else lines_to_parse(spark, data_dir)
    return ranking_job(spark, lines, interval, root=root)["ranking"]


def busiest_error_intervals(spark: SparkSession, data_dir: str, interval: int = 60, log_text: str | None = None,
                            root: str | None = None) -> DataFrame:
    """The ranking job over ERROR records only."""
    lines = read_log_text(spark, log_text) if log_text else lines_to_parse(spark, data_dir)
    return ranking_job(spark, lines, interval, levels=["ERROR"], root=root)["ranking"]


def level_message_counts(spark: SparkSession, data_dir: str, log_text: str | None = None,
                         report_path: str | None = None) -> DataFrame:
    """Records per level, as a written report."""
    counts = summaries.level_counts(_report_records(spark, data_dir, log_text))
    return write_keyed_report(counts, report_path or workspace.new_folder(spark, "level-counts"))


def longest_match_per_level(spark: SparkSession, data_dir: str, log_text: str | None = None,
                            report_path: str | None = None) -> DataFrame:
    """The longest match of the detect pattern per level, as a written report."""
    longest = summaries.longest_match(_report_records(spark, data_dir, log_text), measure="match")
    return write_keyed_report(longest, report_path or workspace.new_folder(spark, "longest-matches"))


def longest_matching_message_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.longest_match(log_records(spark, data_dir), measure="message")


def greatest_match_bytes_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.greatest_match_bytes(log_records(spark, data_dir))


def interval_level_counts_by_host(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    return histogram.interval_level_counts(log_records(spark, data_dir), interval, by=["host"])


def interval_level_counts_by_service(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    return histogram.interval_level_counts_by_service(log_records(spark, data_dir), _hosts(spark, data_dir), interval)


def dated_interval_level_counts(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    return histogram.dated_interval_level_counts(log_records(spark, data_dir), interval)


def hourly_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.hourly_level_counts(log_records(spark, data_dir))


def gap_filled_interval_counts(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    return histogram.gap_filled_counts(spark, log_records(spark, data_dir), interval)


def interval_counts_pivot(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    return histogram.interval_counts_pivot(log_records(spark, data_dir), interval)


def interval_count_deltas(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    return ranking.interval_deltas(log_records(spark, data_dir), interval)


def cumulative_matches_per_level(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    return histogram.cumulative_counts(log_records(spark, data_dir), interval)


def top_busiest_intervals(spark: SparkSession, data_dir: str, interval: int = 60, k: int = 10) -> DataFrame:
    return ranking.top_intervals(log_records(spark, data_dir), interval, k)


def busiest_interval_per_level(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    return ranking.busiest_interval_per_level(log_records(spark, data_dir), interval)


def busiest_interval_per_host(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    return ranking.busiest_interval_per_host(log_records(spark, data_dir), interval)


def interval_rank_numbers(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    return ranking.dense_interval_ranks(log_records(spark, data_dir), interval)


def hot_host_interval_split(spark: SparkSession, data_dir: str, interval: int = 60,
                            hot_host: str = "checkout-edge-01") -> DataFrame:
    return histogram.hot_host_split(log_records(spark, data_dir), interval, hot_host)


def multi_interval_match_counts(spark: SparkSession, data_dir: str, intervals=(10, 60, 300, 3600)) -> DataFrame:
    return histogram.multi_interval_counts(log_records(spark, data_dir), intervals)


def sigma_clipped_interval_baseline(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    return ranking.sigma_clipped_baseline(log_records(spark, data_dir), interval, checkpoint=workspace.cut_lineage)


# ---- record-level views ---------------------------------------------------------------------

def matching_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.matching_records(log_records(spark, data_dir))


def level_filtered_records(spark: SparkSession, data_dir: str, levels=("ERROR",)) -> DataFrame:
    recs = parse.filter_levels(log_records(spark, data_dir), levels)
    return recs.select("file_path", "line_no", "level", "message")


def time_binned_records(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    from logsift.functions.columns import clock_label
    recs = parse.with_bins(parse.timed(log_records(spark, data_dir)), interval)
    return recs.select("file_path", "line_no", "level", "second_of_day", "bin_start",
                       clock_label("bin_start").alias("interval_start"))


def bad_clock_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records with an unreadable clock to a folder of their own and return them."""
    recs = parse.with_match(parse.with_second_of_day(log_records(spark, data_dir)))
    return workspace.saved(recs.where(F.col("second_of_day").isNull()).select(
        "file_path", "line_no", "clock", "level", F.col("matched").isNotNull().alias("has_match")), "bad-clocks")


def parse_log_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the whole table once, write it as parquet and return the written table."""
    path = workspace.new_folder(spark, "records")
    parse.parsed_corpus(lines_to_parse(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def quarantine_unparsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines that are not records to a quarantine folder and return them."""
    path = workspace.new_folder(spark, "quarantine")
    parse.unparsed_lines(lines_to_parse(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# ---- match statistics -----------------------------------------------------------------------

def match_rate_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.match_rate_per_level(log_records(spark, data_dir))


def match_rate_per_interval(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    return summaries.match_rate_per_interval(log_records(spark, data_dir), interval)


def match_count_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.match_count_per_message(log_records(spark, data_dir))


def match_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.match_length_histogram(log_records(spark, data_dir))


def top_matched_strings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return matches.top_matched_strings(log_records(spark, data_dir), k)


def distinct_matched_strings_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.distinct_matches_per_level(log_records(spark, data_dir))


def approx_distinct_matched_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.approx_distinct_matches(log_records(spark, data_dir))


def first_last_seen_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.first_last_seen(log_records(spark, data_dir))


def longest_match_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.longest_match_examples(log_records(spark, data_dir))


# ---- per-level and per-host summaries -------------------------------------------------------

def level_mix_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.level_mix_per_host(log_records(spark, data_dir))


def level_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.level_counts_rollup(log_records(spark, data_dir), _hosts(spark, data_dir))


def level_counts_by_env(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.level_counts_by_env(log_records(spark, data_dir), _hosts(spark, data_dir))


def message_length_stats_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.message_length_stats(log_records(spark, data_dir))


def approx_message_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.message_length_quantiles(log_records(spark, data_dir))


def top_error_messages(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return summaries.top_error_messages(log_records(spark, data_dir), k)


def thread_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from logsift.functions.columns import thread_name
    recs = log_records(spark, data_dir, keep_value=True).withColumn("thread", thread_name("value"))
    return summaries.thread_activity(recs)


def sample_records_per_level(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 17) -> DataFrame:
    return summaries.sample_per_level(log_records(spark, data_dir), k, seed)


# ---- shipping health ------------------------------------------------------------------------

def dedupe_shipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated lines as a table and return it."""
    path = workspace.new_folder(spark, "deduped-lines")
    delivery.dedupe_lines(log_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.duplicate_delivery(log_lines(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str, threshold: float = 3600) -> DataFrame:
    return delivery.late_arrivals(log_records(spark, data_dir), threshold)


def file_line_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of files with missing lines, for collecting them again, and return it."""
    return workspace.saved(delivery.file_line_gaps(log_lines(spark, data_dir)), "incomplete-files")


def file_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.file_ingest_summary(log_lines(spark, data_dir))


def unknown_host_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.unknown_host_lines(log_lines(spark, data_dir), _hosts(spark, data_dir))


def silent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.silent_hosts(_hosts(spark, data_dir), log_lines(spark, data_dir))


def retired_host_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.retired_host_lines(log_lines(spark, data_dir), _hosts(spark, data_dir))


def approx_host_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    return approximate.host_heavy_hitters(log_lines(spark, data_dir), share)


# ---- staged ranking runs --------------------------------------------------------------------

def ranking_job(spark: SparkSession, lines: DataFrame, interval: int = 60, levels=None, root: str | None = None) -> dict:
    """The two-step ranking job.

    Step 1 saves per-bin counts as `bin<TAB>count` lines in a staging folder
    (left in place so a stopped run can resume); step 2 ranks those saved
    counts and writes one ordered file with the report header. A failure in
    step 1 raises before step 2 starts. Returns the staged counts and the
    ranking, both read back from what was written.
    """
    root = root or workspace.new_folder(spark, "ranking")
    staging, report = f"{root}/staged", f"{root}/report"
    recs = parse.parse_records(lines)
    if levels is not None:
        recs = parse.filter_levels(recs, levels)
    staged.write_bin_counts(ranking.staged_bin_counts(recs, interval), staging)
    ranked = ranking.rank_staged_counts(staged.read_bin_counts(spark, staging), interval)
    sinks.write_single_file(ranked, report, ranking.RANKING_HEADER)
    out = spark.read.csv(report, header=True, schema="message_count bigint, interval_start string")
    return {"staged": staged.read_bin_counts(spark, staging), "ranking": out, "root": root}


def stage_bin_counts(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    """Save per-bin matching counts as tab-separated text and return them as read back."""
    path = workspace.new_folder(spark, "staged")
    staged.write_bin_counts(ranking.staged_bin_counts(log_records(spark, data_dir), interval), path)
    return staged.read_bin_counts(spark, path)


def resume_ranking_from_staged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every run of the staged-counts table; one ordered file per run."""
    ranked = ranking.rank_staged_runs(read_table(spark, data_dir, "staged_counts"))
    path = workspace.new_folder(spark, "resumed")
    ordered = ranked.repartition("run_id").sortWithinPartitions(
        "run_id", F.col("message_count").desc(), F.col("bin").asc())
    (ordered.select("run_id", F.col("message_count").alias("Number of messages"),
                    F.col("interval_start").alias("Interval start time"))
     .write.partitionBy("run_id").csv(path, header=True))
    return ranked.orderBy("run_id", F.col("message_count").desc(), F.col("bin").asc()).select(
        "run_id", "message_count", "interval_start")


def validate_staged_counts(spark: SparkSession, data_dir: str, counts_path: str | None = None) -> DataFrame:
    """Quarantine staged lines without two integers and return them.

    The number of such lines in each run is written to `counts_path`, by default a fresh folder.
    """
    bad = workspace.saved(staged.bad_staged_lines(read_table(spark, data_dir, "staged_counts")), "staged-quarantine")
    per_run = bad.groupBy("run_id").agg(F.count(F.lit(1)).alias("bad_lines")).orderBy("run_id")
    sinks.write_single_file(per_run, counts_path or workspace.new_folder(spark, "staged-bad-lines"))
    return bad.select("run_id", "interval_s", "file_name", "value")


def run_all_reports(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    """Parse once, write the four standard reports, return (report, row_count)."""
    lines = lines_to_parse(spark, data_dir)
    return write_standard_reports(spark, lines, workspace.new_folder(spark, "reports"), interval)


# ---- traces, incidents and rules ------------------------------------------------------------

def error_with_stack_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.error_traces(log_lines(spark, data_dir), checkpoint=workspace.cut_lineage)


def stack_trace_exception_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank failures by cause: traces and hosts per exception class, over the collected lines."""
    return traces.exception_counts(read_table(spark, data_dir, "collected_lines"), checkpoint=workspace.cut_lineage)


def exception_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and where each exception class first appeared in the collected lines, to date the start of a fault."""
    return traces.exceptions_first_seen(read_table(spark, data_dir, "collected_lines"), checkpoint=workspace.cut_lineage)


def host_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts whose clocks drift, from how far arrivals lag behind the stated times of the collected lines."""
    return delivery.host_clock_skew(read_table(spark, data_dir, "collected_lines"))


def date_undated_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day of each file that has no date in its path, so that dated reports can take it in."""
    return delivery.date_undated_files(log_lines(spark, data_dir))


def new_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of ERROR message with the day they first appeared, to catch faults that a release brought in."""
    return signatures.new_error_signatures(log_lines(spark, data_dir))


def request_duration_percentiles(spark: SparkSession, data_dir: str,
                                 pattern: str = latency.DURATION_PATTERN) -> DataFrame:
    """Latency per service and day from the durations that messages state."""
    return latency.duration_percentiles(log_lines(spark, data_dir), _hosts(spark, data_dir), pattern)


def incident_suspect_messages(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """What changed during each incident: the kinds of message logged far more often than the day before."""
    return signatures.incident_suspects(log_lines(spark, data_dir), read_table(spark, data_dir, "incidents"), k,
                                        checkpoint=workspace.cut_lineage)


def error_share_change_points(spark: SparkSession, data_dir: str, recent: int = 10, min_records: int = 30,
                              threshold: float = 3.0) -> DataFrame:
    """Minutes at which a host's share of ERROR records shifts against the preceding hour."""
    return incidents.error_share_changes(read_table(spark, data_dir, "collected_lines"), recent, min_records, threshold)


def similar_past_incidents(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For whoever is on call: the closed incidents whose ERROR messages were most like those of each incident."""
    return recurrence.similar_incidents(log_lines(spark, data_dir), read_table(spark, data_dir, "incidents"),
                                        workspace.cut_lineage, k)


def incident_precursor_sequences(spark: SparkSession, data_dir: str, lead_s: int = 7200, min_share: float = 0.05) -> DataFrame:
    """Early warning: sequences of messages that hosts log before incidents more often than a day earlier."""
    return recurrence.precursor_sequences(log_lines(spark, data_dir), read_table(spark, data_dir, "incidents"),
                                          workspace.cut_lineage, lead_s, min_share)


def known_fault_recurrences(spark: SparkSession, data_dir: str, since: str = "2026-10-16") -> DataFrame:
    """Tell known faults from new ones: ERROR messages from the day `since` on against all kinds seen before it."""
    return recurrence.known_faults(log_lines(spark, data_dir), since, workspace.cut_lineage)


def fault_spread_between_services(spark: SparkSession, data_dir: str, max_lag: int = 30) -> DataFrame:
    """After how many minutes errors of one service are followed by errors of another."""
    return fault_spread.service_lags(log_lines(spark, data_dir), _hosts(spark, data_dir), workspace.cut_lineage, max_lag)


def pseudonymised_log_export(spark: SparkSession, data_dir: str, secret: str = "change-me",
                             pattern: str = pseudonyms.PRIVATE_PATTERN) -> DataFrame:
    """Write all lines, each once, with stand-ins for account numbers, session keys and network addresses.

    The export does not hold `secret`, but query plans do, so event logs have to stay inside.
    """
    lines = delivery.first_delivered(log_lines(spark, data_dir))
    return workspace.saved(lines.select(*delivery.KEY, pseudonyms.pseudonymised("value", secret, pattern).alias("value")),
                           "log-export")


def merged_incident_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.merge_incident_windows(read_table(spark, data_dir, "incidents"))


def incident_window_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_error_rates(log_records(spark, data_dir), read_table(spark, data_dir, "incidents"))


def detect_rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.validate_rules(read_table(spark, data_dir, "detect_rules"))


def latest_detect_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.latest_rules(read_table(spark, data_dir, "detect_rules"))


def rule_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rule_match_counts(log_records(spark, data_dir), read_table(spark, data_dir, "detect_rules"))


def rule_interval_counts(spark: SparkSession, data_dir: str, interval: int = 60) -> DataFrame:
    return rules.rule_interval_counts(log_records(spark, data_dir), read_table(spark, data_dir, "detect_rules"),
                                      interval)


def rule_hits_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit past alerts: what each revision of a detect rule hit while it was in force."""
    records = parse.with_event_time(parse.parse_records(delivery.first_delivered(log_lines(spark, data_dir))))
    return rules.hits_in_force(records, read_table(spark, data_dir, "detect_rules"))


def rolling_week_match_trends(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Distinct matches and message lengths per level over the last `days` days, from one saved summary per day."""
    path = workspace.new_folder(spark, "daily-summaries")
    trends.save_summaries(path, log_lines(spark, data_dir))
    return trends.rolling_trends(spark.read.schema(trends.SUMMARY).parquet(path), days)


def search_log_archive(spark: SparkSession, data_dir: str, words=("caused", "StoreUnavailable")) -> DataFrame:
    """Archive the lines with a word index, then find those that hold all words."""
    path = workspace.new_folder(spark, "log-archive")
    archive.add_lines(spark, path, log_lines(spark, data_dir), load=0)
    return archive.search(spark, path, list(words))


# ---- streaming ------------------------------------------------------------------------------

def _stream_folders(spark: SparkSession, name: str):
    from logsift.streaming.jobs import StreamFolders
    return StreamFolders(workspace.new_folder(spark, name))


def _line_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    from logsift.streaming.sources import table_stream
    return table_stream(spark, data_dir, "log_lines", max_files_per_trigger)


# Files are taken in one batch, or `max_files_per_trigger` at a time if they land in arrival order.

def stream_minute_level_match_counts(spark: SparkSession, data_dir: str,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the stored lines; matching on-time records per minute window and level."""
    from logsift.streaming import jobs as sj
    return sj.run_append(spark, sj.minute_match_counts, _line_stream(spark, data_dir, max_files_per_trigger),
                         _stream_folders(spark, "stream-minute-counts"))


def stream_sliding_window_match_counts(spark: SparkSession, data_dir: str,
                                       max_files_per_trigger: int | None = None) -> DataFrame:
    from logsift.streaming import jobs as sj
    return sj.run_append(spark, sj.sliding_match_counts, _line_stream(spark, data_dir, max_files_per_trigger),
                         _stream_folders(spark, "stream-sliding-counts"))


def stream_error_burst_alerts(spark: SparkSession, data_dir: str, threshold: int = 5,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    from logsift.streaming import jobs as sj
    return sj.run_append(spark, lambda records, ticks: sj.error_bursts(records, ticks, threshold),
                         _line_stream(spark, data_dir, max_files_per_trigger),
                         _stream_folders(spark, "stream-error-bursts"))


def stream_thread_sessions(spark: SparkSession, data_dir: str, gap_s: int = 30,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity sessions per host and thread, revised when late lines come."""
    from logsift.streaming import jobs as sj
    return sj.run_thread_sessions(spark, _line_stream(spark, data_dir, max_files_per_trigger),
                                  _stream_folders(spark, "stream-thread-sessions"), gap_s)


def stream_quiet_host_alerts(spark: SparkSession, data_dir: str, quiet_s: int = 600,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Dead hosts and broken collectors: silences of more than `quiet_s` seconds in the arrivals of each host."""
    from logsift.streaming import jobs as sj
    from logsift.streaming.sources import table_stream
    return sj.run_quiet_hosts(spark, table_stream(spark, data_dir, "collected_lines", max_files_per_trigger),
                              _stream_folders(spark, "stream-quiet-hosts"), quiet_s)


def stream_level_counts(spark: SparkSession, data_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    from logsift.streaming import jobs as sj
    return sj.run_level_totals(spark, _line_stream(spark, data_dir, max_files_per_trigger),
                               _stream_folders(spark, "stream-level-counts"))


def stream_dedupe_lines(spark: SparkSession, data_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    from logsift.streaming import jobs as sj
    return sj.run_line_dedupe(spark, _line_stream(spark, data_dir, max_files_per_trigger),
                              _stream_folders(spark, "stream-dedupe"))


# ---- learned jobs ---------------------------------------------------------------------------

def incident_minute_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on host-minutes before 2026-10-21, score the later ones; saves the model and its test AUC."""
    from logsift.operators import learned
    counts = workspace.cut_lineage(learned.host_minute_counts(log_records(spark, data_dir)))
    labeled = learned.minute_features(learned.label_minutes(counts, read_table(spark, data_dir, "incidents")),
                                      learned.TRAIN_BEFORE)
    labeled = workspace.cut_lineage(labeled)
    root = workspace.new_folder(spark, "incident-classifier")
    _, scored, auc = learned.train_incident_classifier(labeled, learned.TRAIN_BEFORE, f"{root}/model")
    spark.createDataFrame([(auc,)], "test_auc double").write.parquet(f"{root}/metrics")
    return scored.select("host", "minute_start", F.col("label").cast("int").alias("label"), "incident_probability")


def interval_count_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from logsift.operators import learned
    return learned.host_minute_anomaly_scores(learned.host_minute_counts(log_records(spark, data_dir)))


def message_template_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    from logsift.operators import learned
    return templates.template_counts(log_records(spark, data_dir), checkpoint=workspace.cut_lineage)
