"""Faults that return, incidents that resemble each other, and private parts of lines, over made-up messages."""

import datetime as dt
import hashlib
import itertools
import random
import re

from logsift.operators import pseudonyms
from logsift.plans import jobs
from tests.helpers import rows


def test_stand_ins_replace_private_parts_only(spark, small_dir):
    # Made-up values in the shape of private data.
    lines = ["account 12 of 10.0.0.1\r", "0123456789 0123456789a  10.0.0.1.5", "", "9.9.9.9", None, "account 12,account 12"]

    def stand_in(text):
        return "<" + hashlib.sha256(b"s" + text.encode()).hexdigest()[:16] + ">"

    def replaced(text):
        return text and re.sub(pseudonyms.PRIVATE_PATTERN, lambda m: stand_in(m[0]), text)

    df = spark.createDataFrame([(v,) for v in lines], "v string")
    assert rows(df.select(pseudonyms.pseudonymised("v", "s"))) == [(replaced(v),) for v in lines]
    assert rows(df.limit(1).select(pseudonyms.pseudonymised("v", "s", "^|12"))) == [
        (stand_in("") + lines[0].replace("12", stand_in("12")),)]
    stored = {r.file_path + str(r.line_no): r.value for r in jobs.pseudonymised_log_export(spark, small_dir, "s").collect()}
    given = {}
    for r in spark.read.parquet(f"{small_dir}/log_lines.parquet").collect():
        given.setdefault(r.file_path + str(r.line_no), set()).add(replaced(r.value))
    assert stored.keys() == given.keys() and all(stored[k] in given[k] for k in stored)
    assert any("<" in v for v in stored.values())
