"""Intermediate tables of one run: compressed files in the shared folder, removed once nothing reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import job_dir


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Tables:
    """Tables that one run of a job writes and reads back.

    They cut lineage as checkpoints do, survive lost executors, and take less disk: the shuffle files behind a table
    go as soon as it is written.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.count = spark, job_dir(spark, name, fresh=True), 0
        self.paths: dict[int, str] = {}

    def keep(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` and continue from the written copy."""
        path, self.count = f"{self.folder}/{self.count}", self.count + 1
        before = self.spark.conf.get(_FREE_SHUFFLES, "false")
        self.spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            frame.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(_FREE_SHUFFLES, before)
        kept = self.spark.read.schema(frame.schema).parquet(path)
        self.paths[id(kept)] = path
        return kept

    def drop(self, *frames: DataFrame) -> None:
        """Remove tables that :meth:`keep` returned; only once every job that reads them has ended."""
        for frame in frames:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(frame)))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
