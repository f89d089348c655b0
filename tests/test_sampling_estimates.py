"""Random samples and bounded-memory estimates against exact answers."""

from pyspark.sql import functions as F

from logsift.operators import approximate, matches, parse, summaries


def _records(spark, data_dir):
    return parse.parse_records(spark.read.parquet(f"{data_dir}/log_lines.parquet"))


def test_sample_has_min_k_n_distinct_records_per_level(spark, mid_dir):
    recs = _records(spark, mid_dir)
    k = 50
    sample = summaries.sample_per_level(recs, k).cache()
    distinct = recs.select("file_path", "line_no", "level", "message").distinct()
    n = dict(distinct.groupBy("level").count().collect())
    got = dict(sample.groupBy("level").count().collect())
    assert got == {lv: min(k, c) for lv, c in n.items()}
    assert sample.select("file_path", "line_no").distinct().count() == sample.count()
    assert sample.join(distinct, ["file_path", "line_no", "level", "message"], "left_anti").count() == 0
    other = summaries.sample_per_level(recs, k, seed=99)
    assert other.join(sample, ["file_path", "line_no"], "left_anti").count() > 0


def test_estimates_within_their_bounds(spark, mid_dir):
    recs = _records(spark, mid_dir)
    exact = dict(matches.distinct_matches_per_level(recs).collect())
    est = dict(matches.approx_distinct_matches(recs).collect())
    assert all(abs(est[lv] - exact[lv]) <= 0.05 * exact[lv] for lv in exact)
    q = {r["level"]: r for r in approximate.message_length_quantiles(recs).collect()}
    lengths = {}
    for r in recs.select("level", F.length("message").alias("n")).collect():
        lengths.setdefault(r["level"], []).append(r["n"])
    import math
    for lv, values in lengths.items():
        values.sort()
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact_v = values[max(0, math.ceil(p * len(values)) - 1)]
            assert abs(q[lv][name] - exact_v) <= 0.1 * max(exact_v, 1)


def test_heavy_hitters_exact_shares(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/log_lines.parquet")
    got = dict(approximate.host_heavy_hitters(lines, 0.05).collect())
    counts = dict(lines.where("host is not null").groupBy("host").count().collect())
    n = sum(counts.values())
    assert got == {h: float(c) for h, c in counts.items() if c > 0.05 * n}
