"""Log files read from folders: line numbers, loads in several runs, and comparison with delivered lines."""

import datetime
import gzip
import os
import tempfile

import pytest

from logsift.plans import log_loads
from logsift.sources.log_folders import in_reading_order, log_files, path_below, text_blocks, with_line_numbers
from logsift.sources.tables import read_log_text
from tests.helpers import lines_df, rows

DAY = datetime.date(2026, 10, 1)
RECORD, UNTIMED = b"10:00:00.000 [a] INFO - fine", b"soon [a] WARN - no clock"


def put(root, path, content):
    full = root + path
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "wb") as out:
        out.write(content)


def tables(spark, root):
    def table(name):
        return sorted(rows(spark.read.parquet(f"{root}/{name}").drop("load").select("file_path", "line_no")))
    return table("records"), table("rejected")


def test_line_numbers_over_many_blocks(spark, scratch_dir):
    text = {"/a b+c%20/x.log": [f"{i} " + "é" * (i % 50) for i in range(3000)], "/y.log.gz": ["", "one", ""], "/z.log": ["\ttab"]}
    put(scratch_dir, "/a b+c%20/x.log", "\r\n".join(text["/a b+c%20/x.log"]).encode())
    put(scratch_dir, "/y.log.gz", gzip.compress(b"\none\n") + gzip.compress(b"\n"))
    put(scratch_dir, "/z.log", b"\ttab\r")
    put(scratch_dir, "/empty.log", b"")
    put(scratch_dir, "/.z.log.swp", b"hidden")
    put(scratch_dir, "/_z.log.done", b"hidden")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        blocks = in_reading_order(text_blocks(spark, f"file:{scratch_dir}/")).cache()
        assert blocks.select("file_path", "block").distinct().count() > 10
        got = {(r.file_path, r.line_no): r.value for r in with_line_numbers(blocks).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(p, i + 1): v for p, lines in text.items() for i, v in enumerate(lines)}
    assert sorted(rows(log_files(spark, scratch_dir))) == [(p,) for p in sorted([*text, "/empty.log"])]
    with pytest.raises(ValueError):
        path_below("logs")


def test_loads_take_each_file_once_and_survive_a_stop(spark, scratch_dir, monkeypatch):
    logs, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    a, b, c = "/2026-10-01/a.log", "/undated/b.log", "/2026-10-01/c.log"
    put(logs, a, b"\n".join([RECORD, b"\tat x.Y", RECORD, UNTIMED]))
    put(logs, c, b"")
    first = [(a, DAY, 4, 3, 1, 1), (c, DAY, 0, 0, 0, 0)]
    assert sorted(rows(log_loads.load_log_text(spark, logs, out))) == first
    assert sorted(rows(log_loads.load_log_text(spark, logs, out))) == first

    put(logs, b, b"\n" + RECORD)
    replace = log_loads._replace

    def stop_before_ledger(df, path, *parts):
        if path.endswith("ledger"):
            raise RuntimeError("stopped")
        replace(df, path, *parts)

    monkeypatch.setattr(log_loads, "_replace", stop_before_ledger)
    with pytest.raises(Exception, match="stopped"):
        log_loads.load_log_text(spark, logs, out)
    monkeypatch.undo()
    got = sorted(rows(log_loads.load_log_text(spark, logs, out)))
    assert got == [*first, (b, None, 2, 1, 1, 0)]
    assert tables(spark, out) == ([(a, 1), (a, 3), (a, 4), (b, 2)], [(a, 2), (b, 1)])


def test_only_a_files_own_name_hides_it(spark, scratch_dir):
    shown = ["/.cache/y.log", "/_old/z.log", "/a/_b c/.d{1}/x.log", "/a/x.log", "/x.log"]
    for path in [*shown, "/_metadata.log", "/_part=1.log", "/a/.x.swp", "/_old/_z.done"]:
        put(scratch_dir, path, RECORD)
    assert sorted(rows(log_files(spark, scratch_dir))) == [(p,) for p in shown]
    assert sorted(r.file_path for r in text_blocks(spark, scratch_dir).collect()) == shown
    assert read_log_text(spark, scratch_dir).count() == len(shown)
    with pytest.raises(ValueError):
        text_blocks(spark, scratch_dir, {})
    shown.remove("/a/_b c/.d{1}/x.log")
    os.rename(f"{scratch_dir}/a/_b c/.d{{1}}", f"{scratch_dir}/a/_b c/.d")
    shown = sorted([*shown, "/a/_b c/.d/x.log"])
    loaded = log_loads.load_log_text(spark, scratch_dir, f"{tempfile.mkdtemp()}/out")
    assert sorted((r.file_path, r.line_count) for r in loaded.collect()) == [(p, 1) for p in shown]


def test_missing_altered_and_surplus_lines(spark, scratch_dir):
    logs, out = f"{scratch_dir}/in", f"{scratch_dir}/recollect"
    put(logs, "/a.log", b"same\nlost\nchanged\nresent\n")
    put(logs, "/empty.log", b"")
    delivered = lines_df(spark, ["same", "x", "Changed", "cut", "extra"], path="/a.log").where("line_no <> 2")
    delivered = delivered.union(delivered).union(lines_df(spark, ["", "", "", "resent"], path="/a.log").where("line_no = 4"))
    got = log_loads.reconcile_collected(spark, logs, delivered.union(lines_df(spark, ["gone"], path="/b.log")), out)
    assert sorted(rows(got)) == [("/a.log", 4, 4, 1, 1, 1), ("/b.log", 0, 1, 0, 0, 1), ("/empty.log", 0, 0, 0, 0, 0)]
    assert sorted(rows(spark.read.parquet(out))) == [("/a.log", 2, "missing", "lost"), ("/a.log", 3, "altered", "changed")]
