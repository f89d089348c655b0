"""A 16-line edge corpus written to real files (plain LF and gzip CRLF), through every standard report."""

import gzip
import os

import pytest

from logsift.operators import histogram, parse, ranking, summaries
from logsift.sources.tables import read_log_text


def _rep(tok, n):
    return tok * n


LINES_A = [
    "09:00:00.000 [main] INFO  - ok",
    f"09:00:59.999 [main] ERROR - x {_rep('ae1', 6)} y",
    f"09:01:00.000 [main] ERROR - {_rep('cg3', 5)}",
    f"09:01:10.000 [w-1] WARN  - {_rep('ae1', 4)}",
    f"09:01:20.000 [w-1] DEBUG - {_rep('X7w', 16)}",
    f"09:01:30.000 [w-1] INFO  - {_rep('ae1', 5)} {_rep('Z9f', 7)}",
    "09:02:00.000 [w-2] INFO  - saw [db] ERROR - retry",
    f"09:02:10.000 [w-2] TRACE - {_rep('ae1', 5)}",
]
LINES_B = [
    f"09:02:20.000 [w-2] INFO  app.Main - {_rep('ae1', 5)}",
    "    at worker.Job.run(Job.java:7)",
    "",
    f"no-clock [w-3] WARN  - {_rep('bf2', 5)}",
    f"25:00:00.000 [w-3] WARN  - {_rep('bf2', 5)}",
    "09:03:00.000 [w-3] DEBUG - ",
    f"23:59:59.999 [w-4] INFO  - é {_rep('ae1', 5)}",
    "2024-01-01 09:04:00.000 [w-4] INFO  - dated",
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    (root / "a.log").write_text("\n".join(LINES_A) + "\n", encoding="utf-8")
    with gzip.open(root / "b.log.gz", "wb") as fh:
        fh.write("\r\n".join(LINES_B).encode("utf-8"))
    for hidden in ("_skip", ".skip"):
        (root / hidden).write_text(LINES_A[0] + "\n", encoding="utf-8")
    lines = read_log_text(spark, str(root))
    return lines, parse.parse_records(lines, keep=("file_path",)).cache()


def test_scan_reads_every_line_and_skips_hidden_files(corpus):
    lines, _ = corpus
    assert lines.count() == 16
    assert not any(os.path.basename(r["file_path"]).startswith(("_", ".")) for r in lines.collect())


def test_interval_histogram(corpus):
    _, recs = corpus
    got = {(r["interval_start"], r["level"]): r["message_count"]
           for r in histogram.interval_level_counts(recs, 60).collect()}
    assert got == {("09:00:00.000", "ERROR"): 1, ("09:01:00.000", "DEBUG"): 1, ("09:01:00.000", "ERROR"): 1,
                   ("09:01:00.000", "INFO"): 1, ("23:59:00.000", "INFO"): 1}


def test_rankings_in_order(corpus):
    _, recs = corpus
    assert [tuple(r) for r in ranking.rank_intervals(recs, 60).collect()] == [
        (3, "09:01:00.000"), (1, "09:00:00.000"), (1, "23:59:00.000")]
    assert [tuple(r) for r in ranking.rank_intervals(recs, 60, levels=["ERROR"]).collect()] == [
        (1, "09:00:00.000"), (1, "09:01:00.000")]


def test_level_reports(corpus):
    _, recs = corpus
    assert dict(summaries.level_counts(recs).collect()) == {"DEBUG": 2, "ERROR": 3, "INFO": 4, "WARN": 3}
    assert dict(summaries.longest_match(recs).collect()) == {"DEBUG": 45, "ERROR": 18, "INFO": 15, "WARN": 15}
    assert dict(summaries.longest_match(recs, measure="message").collect()) == {
        "DEBUG": 48, "ERROR": 22, "INFO": 37, "WARN": 15}
    assert dict(summaries.greatest_match_bytes(recs).collect()) == {"DEBUG": 45, "ERROR": 15, "INFO": 15, "WARN": 15}


def test_bad_clocks_are_kept_but_untimed(corpus):
    _, recs = corpus
    untimed = parse.with_second_of_day(recs).where("second_of_day is null").count()
    assert untimed == 3


def test_interval_must_be_positive(corpus):
    _, recs = corpus
    for bad in (0, -60, 1.5, True):
        with pytest.raises(ValueError):
            histogram.interval_level_counts(recs, bad)
