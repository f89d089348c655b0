"""The line and detect patterns through the DataFrame operators, on the classic sample vectors."""

from logsift.operators import parse
from tests.helpers import lines_df

LINE_A = r"12:47:01.530 [scala-execution-context-global-13] ERROR - /US|e`bzLKW#8\W1_:Az'Yc{d~"
MESSAGE_B = r"B.oB8V>DFL&q]qm}\$}8OQ7mbe3X7wG8nK5fh$zmw2K2eNwT05:,SR9'C"
MESSAGE_C = r"/US|e`bzLKW#8\W1_:Az'Yc{d~"


def test_sample_line_parses_into_clock_level_message(spark):
    recs = parse.parse_records(lines_df(spark, [LINE_A])).collect()
    assert len(recs) == 1
    r = recs[0]
    assert r["clock"] == "12:47:01.530 "
    assert r["level"] == "ERROR"
    assert r["message"] == MESSAGE_C


def test_detect_pattern_found_and_extracted(spark):
    df = spark.createDataFrame([(MESSAGE_B,), (MESSAGE_C,)], "message string")
    got = {r["message"]: r["matched"] for r in parse.with_match(df).collect()}
    assert got[MESSAGE_B] == "Q7mbe3X7wG8nK5f"
    assert got[MESSAGE_C] is None


def test_last_marker_wins_and_carriage_return_is_not_message(spark):
    values = ["09:02:00.000 [w-2] INFO  - saw [db] ERROR - retry", "09:00:00.000 [main] WARN  - tail\r"]
    recs = {r["line_no"]: r for r in parse.parse_records(lines_df(spark, values)).collect()}
    assert recs[1]["level"] == "ERROR" and recs[1]["message"] == "retry"
    assert recs[2]["level"] == "WARN" and recs[2]["message"] == "tail"


def test_clock_rules(spark):
    clocks = {"09:00:00.000 ": 32400, "23:59:59.999": 86399, "9:5:3.1 x": 9 * 3600 + 5 * 60 + 3,
              "no-clock": None, "25:00:00.000": None, "2024-01-01 09:04:00.000 ": None,
              "09:00:00 ": None, " \t07:00:00.12": 25200, "09:00:00.1234": None}
    df = spark.createDataFrame([(c,) for c in clocks], "clock string")
    got = {r["clock"]: r["second_of_day"] for r in parse.with_second_of_day(df).collect()}
    assert got == clocks


def test_long_values_give_the_groups_of_the_full_pattern(spark):
    """Random long values dense in brackets, levels, dashes and separators: one search gives the pattern's groups."""
    import random

    from pyspark.sql import functions as F

    from logsift.functions.patterns import ESCAPE, LINE_PATTERN, SEPARATOR, anchored_line_pattern
    from logsift.operators import parse
    from tests.helpers import lines_df

    rng = random.Random(11)
    pieces = ["[", "]", " ", "\t", "\x0b", "INFO", "WARN", "ERROR", "DEBUG", "-", "x", "09:00:00.000", "ab", "\f", SEPARATOR, ESCAPE, ESCAPE + "0", ESCAPE + "1"]
    values = []
    for n in range(300):
        parts = [rng.choice(pieces) for _ in range(rng.randint(170, 512))]
        if n % 10 == 0:
            parts.insert(rng.randrange(len(parts)), rng.choice(["\n", "\r", " "]))
        if n % 3 == 0:
            parts += ["[t] ", rng.choice(["INFO", "ERROR"]), " - tail ", "]" * (n % 4)]
        values.append("".join(parts))
    assert sum(len(v) > 512 for v in values) > 200
    df = lines_df(spark, values)
    got = parse.parse_records(df).select("line_no", "clock", "level", "message")
    pattern = anchored_line_pattern(LINE_PATTERN)
    v = F.col("value")
    expected = df.select("line_no", *[F.regexp_extract(v, pattern, i).alias(c)
                                      for i, c in ((1, "clock"), (2, "level"), (3, "message"))]).where("level != ''")
    assert sorted(got.collect()) == sorted(expected.collect())
    assert got.count() > 50
