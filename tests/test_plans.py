"""Physical plans: no Python evaluation, each regex evaluated a bounded number of times, no runaway backtracking."""

import time

from logsift.operators import histogram, parse, ranking, summaries
from logsift.functions.patterns import anchored_line_pattern
from tests.helpers import lines_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_reports_stay_in_the_jvm_and_run_the_line_regex_once(spark, small_dir):
    recs = parse.parse_records(spark.read.parquet(f"{small_dir}/log_lines.parquet"))
    pattern = anchored_line_pattern()
    for df in (histogram.interval_level_counts(recs), ranking.rank_intervals(recs),
               summaries.level_counts(recs), summaries.longest_match(recs)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert plan.count(pattern[:20]) == 1
        # No filter evaluates a regex of the raw line again.
        assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_replace(" in line]


def test_filters_reach_the_scan(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/log_lines.parquet")
    df = lines.where("host = 'checkout-edge-01'").select("value")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(host), EqualTo(host,checkout-edge-01)]" in plan
    assert "ReadSchema: struct<host:string,value:string>" in plan


def test_long_junk_lines_finish_promptly(spark):
    junk = ["x" * 8000 + "[" * 50 + "y" * 8000 for _ in range(20)]
    df = lines_df(spark, junk + ["09:00:00.000 [main] INFO  - " + "z" * 20000])
    start = time.perf_counter()
    assert parse.parse_records(df).count() == 1
    assert time.perf_counter() - start < 30


def test_lines_are_spread_only_on_request(spark):
    from logsift.sources.tables import spread
    narrow = spark.range(0, 1000, numPartitions=1)
    assert "Exchange" not in _plan(spread(narrow))
    spark.conf.set("spark.logsift.parsePartitions", "5")
    try:
        dealt = spread(narrow)
    finally:
        spark.conf.unset("spark.logsift.parsePartitions")
    assert dealt.rdd.getNumPartitions() == 5
    assert sorted(r[0] for r in dealt.collect()) == list(range(1000))
