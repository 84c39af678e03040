"""Spark session settings and the shared checkpoint folder.

The engine is written for a cluster: adaptive execution re-plans shuffles at
run time (coalescing small partitions, splitting skewed join partitions), the
session time zone is UTC so timestamps read the same on every executor, and
Arrow carries the few Python batches that exist (user scorers only).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tonerank",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    On a cluster the folder must be shared storage that every executor can
    reach, so it is never invented here. Only a local-mode session without a
    setting (tests, a laptop) gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a shared folder before running this job on a cluster")
    folder = tempfile.mkdtemp(prefix="tonerank-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for a job's intermediate files."""
    root = checkpoint_dir(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root:
        # Shared object stores and HDFS: Spark writers create the folder.
        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(local_root, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=local_root)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a table in the shared folder, and read it back.

    This cuts the lineage, so that a lost executor costs no earlier step.
    Whoever reads the table gets the same rows, and only the columns it needs.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
