"""Incident window merging and per-incident record counts against brute-force Python."""

import datetime as dt
import random

from logsift.operators import incidents, parse
from tests.helpers import lines_df, same_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 10, 5, 23, 0, tzinfo=UTC)
SCHEMA = "incident_id bigint, host string, opened_at timestamp, closed_at timestamp, severity string, summary string"


def _brute_merge(rows, open_end):
    out = []
    by_host = {}
    for r in rows:
        by_host.setdefault(r[1], []).append((r[2], r[3] or open_end, r[4]))
    for host, ws in by_host.items():
        ws.sort()
        cur = None
        for o, e, sev in ws:
            if cur and o <= cur[1]:
                cur = [cur[0], max(cur[1], e), cur[2] + 1, min(cur[3], sev)]
            else:
                if cur:
                    out.append((host, *cur))
                cur = [o, e, 1, sev]
        out.append((host, *cur))
    return [(h, o.replace(tzinfo=None), e.replace(tzinfo=None), n, s) for h, o, e, n, s in out]


def test_merge_overlapping_touching_and_chained_windows(spark):
    m = dt.timedelta(minutes=1)
    rows = [
        (1, "a", T0, T0 + 30 * m, "sev3", None),
        (2, "a", T0 + 30 * m, T0 + 40 * m, "sev2", None),       # touches 1
        (3, "a", T0 + 10 * m, T0 + 20 * m, "sev1", None),       # inside 1
        (4, "a", T0 + 41 * m, T0 + 3 * 60 * m, "sev3", "x"),    # gap of one minute, crosses midnight
        (5, "a", T0 + 2 * 60 * m, None, "sev2", None),          # still open
        (6, "b", T0, T0 + 5 * m, "sev3", None),
        (7, "b", T0 + 26 * 60 * m, T0 + 27 * 60 * m, "sev1", None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = incidents.merge_incident_windows(df)
    assert same_rows(got, _brute_merge(rows, incidents.OPEN_INCIDENT_END))
    assert got.count() == 4


def test_merge_random_windows(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        o = T0 + dt.timedelta(minutes=rnd.randrange(0, 6 * 24 * 60))
        closed = None if rnd.random() < 0.03 else o + dt.timedelta(minutes=rnd.choice([5, 30, 60, 240]))
        rows.append((i, rnd.choice(["a", "b", "c"]), o, closed, rnd.choice(["sev1", "sev2", "sev3"]), None))
    got = incidents.merge_incident_windows(spark.createDataFrame(rows, SCHEMA))
    assert same_rows(got, _brute_merge(rows, incidents.OPEN_INCIDENT_END))


def test_error_rates_count_records_inside_each_window(spark):
    values = ["23:10:00.000 [t] ERROR - boom", "23:20:00.000 [t] INFO  - fine", "23:59:59.000 [t] ERROR - edge",
              "00:30:00.000 [t] ERROR - next day"]
    day1 = "/var/log/svc/a/2026-10-05/app.1.log"
    day2 = "/var/log/svc/a/2026-10-06/app.2.log"
    lines = lines_df(spark, values[:3], host="a", path=day1).unionByName(
        lines_df(spark, values[3:], host="a", path=day2)).unionByName(lines_df(spark, values[:1], host="a", path=day1))
    m = dt.timedelta(minutes=1)
    inc = spark.createDataFrame([
        (1, "a", T0, T0 + 30 * m, "sev1", None),                 # 23:00-23:30: boom, fine
        (2, "a", T0 + 59 * m, T0 + 120 * m, "sev2", None),        # 23:59-01:00: edge, next day
        (3, "a", T0 + 70 * m, T0 + 80 * m, "sev3", None),         # nothing
        (4, "b", T0, T0 + 30 * m, "sev3", None),                  # other host
        (5, "a", T0, None, "sev3", None),                         # open: left out
    ], SCHEMA)
    got = incidents.incident_error_rates(parse.parse_records(lines), inc)
    assert same_rows(got, [(1, "a", 2, 1, 0.5), (2, "a", 2, 2, 1.0), (3, "a", 0, 0, None), (4, "b", 0, 0, None)])
