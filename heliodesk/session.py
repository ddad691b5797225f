"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

# Settings the report is tuned for: adaptive execution re-plans joins and partition counts
# from real shuffle sizes and splits skewed join partitions; days are UTC days.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def use_utc(spark: SparkSession) -> None:
    """Make calendar functions (day, month, year) work on UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to the session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    When a local session has none, as in tests, a fresh local folder is set as the checkpoint
    folder first. On a cluster, executors can't share the driver's disk, so the setting is required.
    """
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError:  # a remote (Spark Connect) session has no local context
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise ValueError("set spark.checkpoint.dir to the cluster's shared folder") from None
        return configured
    current = sc.getCheckpointDir()
    if current:
        # Spark places checkpoints in a per-application subfolder; use its parent.
        return current.rsplit("/", 1)[0]
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to the cluster's shared folder")
    local = tempfile.mkdtemp(prefix="heliodesk-")
    sc.setCheckpointDir(local)
    return local


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a named job's tables under the shared folder."""
    return os.path.join(shared_dir(spark), "heliodesk", *parts)


def run_id() -> str:
    """A fresh identifier for one run's output."""
    return uuid.uuid4().hex
