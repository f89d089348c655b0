"""Jobs that take each line once, as first delivered, against their reference SQL."""

import datetime
from itertools import product

import duckdb
import pytest

from logsift.operators import delivery, latency
from tests.helpers import lines_df, rows

JOBS = {"date_undated_log_files": "log_lines", "new_error_signatures": "log_lines", "request_duration_percentiles": "log_lines",
        "incident_suspect_messages": "log_lines", "error_share_change_points": "collected_lines",
        "fault_spread_between_services": "log_lines"}
# These find something only where there are many incidents.
INCIDENT_JOBS = {"similar_past_incidents": "log_lines", "incident_precursor_sequences": "log_lines"}
CASES = [*product(sorted(JOBS), ["sf0.01", "odd"]), *product(sorted(INCIDENT_JOBS), ["sf0.1"])]


def test_undated_file_takes_the_earlier_day_on_a_tie_and_none_without_votes(spark):
    at = datetime.datetime(2026, 10, 2, 12, tzinfo=datetime.timezone.utc)
    tied = lines_df(spark, ["13:00:00.000 [a] INFO - late clock", "12:00:00.000 [a] INFO - on time"], path="/current/a.log", shipped=at)
    silent = lines_df(spark, ["", "12:00:00.000 [a] INFO - never arrived"], path="/current/b.log")
    dated = lines_df(spark, ["12:00:00.000 [a] INFO - dated"], shipped=at)
    assert sorted(rows(delivery.date_undated_files(tied.union(silent).union(dated)))) == [
        ("/current/a.log", datetime.date(2026, 10, 1), 2, 1), ("/current/b.log", None, 0, 0)]


def test_percentiles_stand_at_whole_positions(spark):
    lines = lines_df(spark, [f"10:00:00.000 [a] INFO - request 1 completed in {ms} ms" for ms in range(20, 0, -1)])
    hosts = spark.createDataFrame([("h1", "svc")], "host string, service string")
    assert rows(latency.duration_percentiles(lines, hosts)) == [("svc", datetime.date(2026, 10, 1), 20, 10, 19, 20, 20)]
