"""Where jobs write intermediate and output folders.

Jobs write under the shared folder named by the session's checkpoint
directory (`spark.checkpoint.dir`), which every executor can reach. A
session without one gets a private folder only in local mode.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; set a private one only for a local session without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logsift-"))
    log.warning("no spark.checkpoint.dir set; using %s for this local session", sc.getCheckpointDir())
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder and return the written table."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the checkpoint directory so later steps do not recompute it."""
    return df.checkpoint(eager=True)
