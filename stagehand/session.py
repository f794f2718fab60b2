"""Session settings the jobs rely on, and the shared folder for intermediate data."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any scale.  AQE coalesces small shuffles,
# splits skewed join partitions (one stadium gig can hold a large share of
# purchase requests) and turns joins into broadcasts only after measuring the
# small side at run time.  Shuffle partitions of about 128 MB and scan splits of
# 256 MB keep tasks well inside executor memory on large inputs; set
# spark.sql.shuffle.partitions high (AQE merges the small ones) on a cluster.
# Times are zoneless wall-clock values, so the session zone is pinned to UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Intermediate tables and stream state go under it, so they survive the loss
    of an executor.  Raises when the session names no such folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder for intermediate data: set spark.checkpoint.dir on the session")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder and read back.

    Unlike ``checkpoint()``, this also forgets how the rows were dealt to tasks, so that a later join shuffles both
    sides and can split a key with very many rows.
    """
    out = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


@contextmanager
def sql_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """One of the session's SQL settings changed for the enclosed steps only."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder of the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        checkpoint_root(spark)
