"""Written duration reports read back: single report folders and the run archive."""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.schemas import REPORT_HEADER


def _fields_by_header(spark: SparkSession, path: str, names: list[str], base: str | None = None) -> DataFrame:
    """The fields called ``names`` of every CSV part at ``path``, as text, wherever each part places them.

    Lines are matched with the header of their own part, so parts may order their columns differently and hold
    others besides.  With ``base``, the ``run_stamp`` folders below it become a column.
    """
    reader = spark.read.schema("value string, run_stamp string").option("basePath", base) if base else spark.read
    lines = reader.text(path).withColumn("part", F.col("_metadata.file_path"))
    named = F.lit(True)
    for name in names:
        named &= F.col("value").contains(name)
    headers = lines.where(named).select("part", F.col("value").alias("header")).distinct()
    layouts = {r["header"]: next(csv.reader([r["header"]])) for r in headers.select("header").distinct().collect()}
    other = lines.join(headers, "part", "left_anti").select("value").first()
    if other or not layouts or any(name not in found for found in layouts.values() for name in names):
        raise ValueError(f"report at {path} lacks header column(s) {names}; found {other['value'] if other else list(layouts)}")
    width = max(map(len, layouts.values()))
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    # One row for each file, all of which the driver lists to plan the scan; a broadcast keeps the lines in order.
    parsed = (lines.join(F.broadcast(headers), "part").where("value <> header")
              .withColumn("f", F.from_csv("value", ", ".join(f"f{i} string" for i in range(width)), options)))
    columns = []
    for name in names:
        places = [F.when(F.col("header") == header, F.col(f"f.f{found.index(name)}")) for header, found in layouts.items()]
        columns.append(F.coalesce(*places).alias(name))
    return parsed.select(*(["run_stamp"] if base else []), *columns)


def scan_report_csv(spark: SparkSession, path: str, header: Mapping[str, str] = REPORT_HEADER) -> DataFrame:
    """Read every part file of a report folder by header name, all as text."""
    raw = _fields_by_header(spark, path, list(header))
    return raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in header.items()])


def scan_archive_text(spark: SparkSession, root: str) -> DataFrame:
    """Read all archived runs below ``root`` by header name, all as text, with their ``run_stamp``."""
    raw = _fields_by_header(spark, f"{root}/run_stamp=*", list(REPORT_HEADER), base=root)
    return raw.select("run_stamp", *[F.col(f"`{src}`").alias(dst) for src, dst in REPORT_HEADER.items()])


def scan_report_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read all archived runs below ``root`` as one table with a ``run_stamp`` column.

    Each run lives in ``<root>/run_stamp=<stamp>``; a filter on ``run_stamp``
    prunes the folders that are read.
    """
    return scan_archive_text(spark, root).withColumn("duration_min", F.col("duration_min").try_cast("double"))
