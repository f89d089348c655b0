"""Report files: separators, headers, order, single files, refusal to overwrite, staged counts round trip."""

import glob
import os

import pytest

from logsift.operators import parse, ranking
from logsift.sources import sinks, staged
from tests.helpers import lines_df

LINES = ["09:00:01.000 [a] INFO  - " + "ae1" * 5, "09:00:02.000 [a] ERROR - " + "cg3" * 5,
         "09:05:00.000 [a] WARN  - " + "ae1" * 6, "10:00:00.000 [a] INFO  - plain"]


def _part_lines(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_report_is_comma_separated_without_header_and_refuses_existing(spark, scratch_dir):
    recs = parse.parse_records(lines_df(spark, LINES))
    df = ranking.bin_counts(recs).select("bin_start", "message_count")
    path = os.path.join(scratch_dir, "report")
    sinks.write_report(df, path)
    assert sorted(_part_lines(path)) == ["32400,2", "32700,1"]
    with pytest.raises(Exception):
        sinks.write_report(df, path)
    tab = os.path.join(scratch_dir, "tabbed")
    sinks.write_report(df, tab, sep="\t")
    assert sorted(_part_lines(tab)) == ["32400\t2", "32700\t1"]


def test_ranking_file_is_one_ordered_file_with_header(spark, scratch_dir):
    recs = parse.parse_records(lines_df(spark, LINES))
    path = os.path.join(scratch_dir, "ranked")
    sinks.write_single_file(ranking.rank_intervals(recs), path, ranking.RANKING_HEADER)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    assert _part_lines(path) == ["Number of messages,Interval start time", "2,09:00:00.000", "1,09:05:00.000"]


def test_empty_ranking_still_has_header(spark, scratch_dir):
    recs = parse.parse_records(lines_df(spark, ["no record here"]))
    path = os.path.join(scratch_dir, "empty")
    sinks.write_single_file(ranking.rank_intervals(recs), path, ranking.RANKING_HEADER)
    assert _part_lines(path) == ["Number of messages,Interval start time"]


def test_staged_counts_round_trip_and_dirty_lines(spark, scratch_dir):
    recs = parse.parse_records(lines_df(spark, LINES))
    path = os.path.join(scratch_dir, "staged")
    staged.write_bin_counts(ranking.staged_bin_counts(recs, 60), path)
    assert sorted(_part_lines(path)) == ["540\t2", "545\t1"]
    back = staged.read_bin_counts(spark, path)
    assert sorted(map(tuple, back.collect())) == [(540, 2), (545, 1)]
    # Made-up dirty lines of a saved-counts file.
    dirty = spark.createDataFrame([("bin\tcount",), ("",), ("12",), ("x 7 9 extra",), (" 3\t4 ",),
                                   ("5 6000000000",)], "value string")
    pairs = sorted(tuple(r) for r in staged.staged_pairs(dirty).select("bin", "message_count").collect())
    assert pairs == [(3, 4), (5, 6000000000), (7, 9)]
    assert staged.bad_staged_lines(dirty).count() == 3


def test_ranking_job_stages_then_ranks(spark, scratch_dir):
    from logsift.plans import jobs
    out = jobs.ranking_job(spark, lines_df(spark, LINES), 60, root=os.path.join(scratch_dir, "job"))
    assert [tuple(r) for r in out["ranking"].collect()] == [(2, "09:00:00.000"), (1, "09:05:00.000")]
    assert os.path.isdir(os.path.join(scratch_dir, "job", "staged"))


def test_standard_reports_write_each_part_file_in_key_order(spark, mid_dir, scratch_dir):
    from logsift.plans.reports import write_standard_reports
    lines = spark.read.parquet(os.path.join(mid_dir, "log_lines.parquet"))
    out = os.path.join(scratch_dir, "reports")
    counts = {r["report"]: r["row_count"] for r in write_standard_reports(spark, lines, out).collect()}
    total = 0
    for f in glob.glob(os.path.join(out, "minute_level_match_counts", "part-*")):
        with open(f, encoding="utf-8") as fh:
            keys = [(row.split(",")[1], row.split(",")[0]) for row in fh.read().splitlines()]
        assert keys == sorted(keys)
        total += len(keys)
    assert total == counts["minute_level_match_counts"] > 0
