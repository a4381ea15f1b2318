"""Session settings and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: a UTC session, so instants print the same
# everywhere, and adaptive execution (partition coalescing and skew-join
# splitting at run time). Partition overwrite mode and partition value types
# are passed with each write and read instead of being set session-wide.
JOB_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to a running session (runtime SQL settings only)."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor can reach it, so jobs write intermediate tables and
    streaming checkpoints there. Spark's own checkpoint folder for this
    application is also set to it when unset.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`shared_folder` for one run of a job."""
    return f"{shared_folder(spark)}/taxilake/{name}-{uuid.uuid4().hex[:12]}"
