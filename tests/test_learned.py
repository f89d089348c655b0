"""Learned jobs and robust baselines on small made-up counts and on the stored lines."""

import datetime

import pytest

from logsift.operators import delivery, learned, parse
from logsift.plans import jobs
from tests.helpers import lines_df, rows

UTC = datetime.timezone.utc
START = datetime.datetime(2026, 10, 5, 10, 0, tzinfo=UTC)


def _counts(spark, per_minute):
    data = [("h1", START + datetime.timedelta(minutes=i), 0, n, 0, e, n + e) for i, (n, e) in enumerate(per_minute)]
    return spark.createDataFrame(data, "host string, minute_start timestamp, debug_count bigint, info_count bigint, "
                                       "warn_count bigint, error_count bigint, total_count bigint")


@pytest.mark.parametrize("opened_s,closed_s,labels", [
    (0, 300.5, [1, 1, 1, 1, 1, 1, 0]),
    (0, 300, [1, 1, 1, 1, 1, 0, 0]),
    (119.5, 121, [0, 1, 1, 0, 0, 0, 0]),
    (240, None, [0, 0, 0, 0, 1, 1, 1]),
])
def test_a_minute_is_labelled_when_it_overlaps_an_incident(spark, opened_s, closed_s, labels):
    closed = None if closed_s is None else START + datetime.timedelta(seconds=closed_s)
    incidents = spark.createDataFrame([("h1", START + datetime.timedelta(seconds=opened_s), closed)],
                                      "host string, opened_at timestamp, closed_at timestamp")
    got = learned.label_minutes(_counts(spark, [(5, 0)] * 7), incidents).orderBy("minute_start")
    assert [r.label for r in got.collect()] == labels


def test_recent_activity_reaches_back_over_midnight(spark):
    """Made-up counts from ten in the morning until the second midnight after it."""
    errors = [i % 7 for i in range(2400)]
    got = learned.with_recent_activity(_counts(spark, [(1, e) for e in errors]), 15).orderBy("minute_start").collect()
    assert [r.recent_errors for r in got] == [sum(errors[max(0, i - 14): i + 1]) for i in range(2400)]
    assert [r.recent_total for r in got] == [sum(errors[max(0, i - 14): i + 1]) + min(i + 1, 15) for i in range(2400)]


def test_copies_that_disagree_are_taken_whole(spark):
    """Made-up copies of one line: the least host stands with its own level and time."""
    lines = lines_df(spark, ["09:00:00.000 [a] WARN - x"], host="a").union(
        lines_df(spark, ["08:00:00.000 [a] ERROR - x"], host="b"))
    got = learned.host_minute_counts(parse.parse_records(lines)).collect()
    assert [(r.host, r.warn_count, r.error_count, r.minute_start.hour) for r in got] == [("a", 1, 0, 9)]
    kept = delivery.dedupe_lines(lines).first()
    assert (kept.host, kept.value, kept.copies) == ("a", "09:00:00.000 [a] WARN - x", 2)


def test_an_injected_burst_is_the_only_anomaly(spark):
    counts = _counts(spark, [(10 + i % 3, 1) for i in range(60)] + [(10, 40)])
    found = learned.host_minute_anomaly_scores(counts).where("is_anomalous").collect()
    assert [r.minute_start.astimezone(UTC) if r.minute_start.tzinfo else r.minute_start.replace(tzinfo=UTC)
            for r in found] == [START + datetime.timedelta(minutes=60)]
