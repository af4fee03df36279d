"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, else one below the warehouse.

    Jobs that must cut lineage or keep output between runs write below it, so
    every executor sees the same files.
    """
    path = (
        spark.conf.get(CHECKPOINT_KEY, None)
        or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared"
    )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for one job's tables below the shared folder.

    With ``fresh`` the folder name carries a new unique suffix, so that
    repeated runs in one session never read each other's files.
    """
    base = f"{shared_dir(spark)}/roadpulse/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


SCALE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.parquet.filterPushdown": "true",
}
"""Session settings for large inputs.

Adaptive execution coalesces the many initial shuffle partitions into
~256 MB ones after each stage, splits skewed join partitions, and turns a
join into a broadcast once the real size of a side is known; 256 MB scan
splits keep each task's input well inside executor memory.
"""


def apply_settings(spark: SparkSession, settings: dict[str, str] | None = None) -> None:
    """Apply ``settings`` (default :data:`SCALE_SETTINGS`) to a running session."""
    for key, value in (settings or SCALE_SETTINGS).items():
        spark.conf.set(key, value)


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone, so spans never shift across daylight-saving changes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds several branches of a plan:
    it is computed once, survives the loss of executors, and its lineage is
    cut so later stages do not replay the work before it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
