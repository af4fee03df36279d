"""Columnar tables in a folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadpulse.schemas import TABLES
from roadpulse.session import use_utc


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the declared schema of ``name``.

    The declared schema avoids inference and a footer scan of every file;
    filters and projections on the result reach the Parquet reader.  The
    session zone is pinned to UTC, so that no wall-clock time shifts.
    """
    use_utc(spark)
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_if_there(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A table that a job keeps between runs; None before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "speed_readings")


def segment_roads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_roads")


def volume_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "volume_counts")


def saved_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_reports")
