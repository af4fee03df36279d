"""Delimited text files: the segment lookup and the traffic volume file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.schemas import LOOKUP_HEADER


NULL_MARKER = "\\N"
"""Field text that stands for a missing value in files this library writes."""


def _read_text(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Every column as text exactly as written; only the NULL marker reads as NULL, an empty field as ''."""
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # The reader turns bare empty fields into NULL, and so would this value, which no text file holds.
        .option("nullValue", "\0")
        .csv(path)
    )
    names = {c: F.col("`" + c.replace("`", "``") + "`") for c in raw.columns}
    return raw.select(*[F.nullif(F.coalesce(c, F.lit("")), F.lit(NULL_MARKER)).alias(name) for name, c in names.items()])


def scan_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a delimited file of unknown columns; every column is text named by the header."""
    return _read_text(spark, path, sep)


def scan_segment_lookup(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    header: Mapping[str, str] = LOOKUP_HEADER,
) -> DataFrame:
    """Read the segment-to-road lookup, all columns as text.

    The header is checked before any row is read: a file lacking one of the
    expected names is rejected rather than read by position.  Columns are
    renamed to ``segment_no``, ``segment`` and ``road``.
    """
    raw = _read_text(spark, path, sep)
    missing = [name for name in header if name not in raw.columns]
    if missing:
        raise ValueError(f"lookup file {path} lacks header column(s) {missing}; found {raw.columns}")
    return raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in header.items()])
