"""The readings table over JDBC, read in parallel ranges of a numeric key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadpulse.schemas import READINGS, SOURCE_HEADER


def _ddl(schema: T.StructType) -> str:
    """The types of ``schema`` under both its own and the database's column names."""
    names = {column: source for source, column in SOURCE_HEADER.items()}
    return ", ".join(f"`{name}` {f.dataType.simpleString()}" for f in schema.fields
                     for name in dict.fromkeys([f.name, names.get(f.name, f.name)]))


def named_readings(df: DataFrame, schema: T.StructType = READINGS) -> DataFrame:
    """Rename the database's columns to those of ``schema`` and keep the ones that it declares."""
    df = df.withColumnsRenamed(SOURCE_HEADER)
    return df.select(*[c for c in schema.fieldNames() if c in df.columns])


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    user: str,
    password: str,
    driver: str,
    partition_column: str = "reading_id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
    schema: T.StructType = READINGS,
) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel ranges of ``partition_column``.

    Credentials come as arguments.  Bounds only split the key range; rows
    outside them still land in the first or last range, so none is lost.
    Without bounds the table is read by one task, which suits small tables
    only.  The declared schema fixes the Spark types of the columns read.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("user", user)
        .option("password", password)
        .option("driver", driver)
        .option("fetchsize", fetch_size)
        .option("customSchema", _ddl(schema))
    )
    if lower_bound is not None and upper_bound is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return named_readings(reader.load(), schema)
