"""Learned jobs over host-minute level counts: incident flagging, anomaly scores and message templates."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.parse import with_event_time

log = logging.getLogger(__name__)

KEY = ["file_path", "line_no"]
LEVEL_COLUMNS = {"DEBUG": "debug_count", "INFO": "info_count", "WARN": "warn_count", "ERROR": "error_count"}


def host_minute_counts(records: DataFrame) -> DataFrame:
    """Per (host, minute_start): records of each level, one per distinct (file_path, line_no).

    Only records with a known host and event time count. Of copies that disagree, the least is taken whole.
    """
    recs = with_event_time(records).where(F.col("event_at").isNotNull() & F.col("host").isNotNull())
    per_line = recs.groupBy(*KEY).agg(F.min(F.struct("host", "event_at", "level")).alias("copy")).select("copy.*")
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("event_at") / 60) * 60)
    counts = per_line.groupBy("host", minute.alias("minute_start")).agg(
        *[F.count(F.when(F.col("level") == lv, 1)).alias(name) for lv, name in LEVEL_COLUMNS.items()],
        F.count(F.lit(1)).alias("total_count"))
    return counts


def with_recent_activity(counts: DataFrame, minutes: int = 15) -> DataFrame:
    """Add the host's ERROR and total counts over the preceding `minutes` minutes (this one included).

    The window is per host and day. The last minutes of a day also stand in
    the next one, where they only add to the sums, so a task never orders more
    than a day of minutes however long the history is.
    """
    t, reach, day = F.unix_seconds("minute_start"), 60 * (minutes - 1), 86400
    spread = counts.withColumn("_day", F.explode(F.sequence(F.floor(t / day), F.floor((t + reach) / day))))
    w = Window.partitionBy("host", "_day").orderBy(t).rangeBetween(-reach, 0)
    return (spread.withColumn("recent_errors", F.sum("error_count").over(w))
                  .withColumn("recent_total", F.sum("total_count").over(w))
                  .where(F.col("_day") == F.floor(t / day)).drop("_day"))


def label_minutes(counts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add `label`: 1 when the host-minute overlaps one of the host's incidents."""
    last = counts.agg(F.max("minute_start")).first()[0]
    if last is None:
        return counts.withColumn("label", F.lit(0))
    # A minute [m, m+60) overlaps [opened, closed) when opened < m + 60 and closed > m, to the microsecond.
    minute = 60_000_000
    o, c = F.unix_micros("opened_at"), F.unix_micros("closed_at")
    lo = F.floor(o / minute)
    hi = F.coalesce(F.ceil(c / minute) - 1, F.lit(int(last.timestamp()) // 60))
    spans = incidents.select("host", F.explode(F.sequence(lo, F.greatest(lo, hi))).alias("m"), o.alias("o"), c.alias("c"))
    hits = spans.where(F.col("c").isNull() | (F.col("c") > F.col("m") * minute)).withColumn("s", F.col("m") * 60)
    labeled = hits.select("host", F.timestamp_seconds("s").alias("minute_start")).distinct().withColumn("label", F.lit(1))
    out = counts.join(labeled, ["host", "minute_start"], "left")
    return out.withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("int"))


FEATURES = ["debug_count", "info_count", "warn_count", "error_count", "total_count", "error_share",
            "recent_errors", "recent_total", "recent_error_share", "error_lift"]


def minute_features(counts: DataFrame, train_before) -> DataFrame:
    """Model features per host-minute, from that host's records only.

    `error_lift` compares the recent ERROR share with the host's own share
    over the training minutes, so hosts with different normal noise levels
    are put on one scale.
    """
    df = with_recent_activity(counts)
    df = (df.withColumn("error_share", F.col("error_count") / F.col("total_count"))
            .withColumn("recent_error_share", F.col("recent_errors") / F.col("recent_total")))
    base = (df.where(F.col("minute_start") < F.lit(train_before)).groupBy("host")
              .agg((F.sum("error_count") / F.sum("total_count")).alias("host_error_share")))
    df = df.join(base, "host", "left")
    lift = F.col("recent_error_share") - F.coalesce(F.col("host_error_share"), F.lit(0.0))
    return df.withColumn("error_lift", lift).drop("host_error_share")


def train_incident_classifier(labeled: DataFrame, train_before, model_path: str | None = None):
    """Fit a class-weighted logistic regression on host-minutes before `train_before`.

    Returns (fitted pipeline, scored test minutes, test AUC or None when the
    test minutes hold only one label). The pipeline is saved to `model_path`.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cutoff = F.lit(train_before)
    train = labeled.where(F.col("minute_start") < cutoff)
    test = labeled.where(F.col("minute_start") >= cutoff)
    stats = train.agg(F.avg("label").alias("p")).first()
    p = stats["p"] or 0.0
    pos_w = (1.0 - p) / p if 0.0 < p < 1.0 else 1.0
    train = train.withColumn("w", F.when(F.col("label") == 1, F.lit(pos_w)).otherwise(F.lit(1.0)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train.withColumn("label", F.col("label").cast("double")))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test.withColumn("label", F.col("label").cast("double")))
    scored = scored.withColumn("incident_probability", vector_to_array("probability")[1])
    labels = scored.agg(F.countDistinct("label")).first()[0]
    auc = None
    if labels == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="incident_probability", labelCol="label",
                                            metricName="areaUnderROC").evaluate(scored)
    log.info("incident classifier test AUC: %s", auc)
    return model, scored, auc


def host_minute_anomaly_scores(counts: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each host-minute's level counts against that host's normal per-minute behaviour.

    Normal behaviour is the host's mean and standard deviation of each level
    count over its active minutes (one small row per host). The score is the
    root mean square of the four z-scores; minutes above `threshold` are
    flagged.
    """
    cols = list(LEVEL_COLUMNS.values())
    stats = counts.groupBy("host").agg(*[F.avg(c).alias(f"{c}_mean") for c in cols],
                                       *[F.stddev_pop(c).alias(f"{c}_sd") for c in cols])
    df = counts.join(stats, "host")
    zs = [(F.col(c) - F.col(f"{c}_mean")) / F.greatest(F.col(f"{c}_sd"), F.lit(1.0)) for c in cols]
    score = F.sqrt(sum(z * z for z in zs) / len(zs))
    out = df.select("host", "minute_start", *cols, "total_count", score.alias("anomaly_score"))
    return out.withColumn("is_anomalous", F.col("anomaly_score") > threshold)


TRAIN_BEFORE = _dt.datetime(2026, 10, 21, tzinfo=_dt.timezone.utc)
