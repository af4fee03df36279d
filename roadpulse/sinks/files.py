"""File sinks.  Every sink replaces earlier output at its own path only."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.schemas import REPORT_HEADER


def _renamed(df: DataFrame, header: Mapping[str, str] | None) -> DataFrame:
    if not header:
        return df
    names = {dst: src for src, dst in header.items()}
    return df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])


def sink_csv(
    df: DataFrame,
    path: str,
    header: Mapping[str, str] | None = None,
    order_by: tuple[str, ...] = (),
) -> None:
    """Write comma-separated text with a header, replacing earlier output at ``path``.

    ``header`` maps file column names to DataFrame columns.  Padding is kept
    as it is.  Spark writes one part per task and readers must take every part.
    With ``order_by`` the rows are sorted across parts: read in order of
    their names, the parts give the whole order.
    """
    out = _renamed(df, header)
    if order_by:
        out = out.orderBy(*[_renamed_col(c, header) for c in order_by])
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _renamed_col(c: str, header: Mapping[str, str] | None):
    names = {dst: src for src, dst in (header or {}).items()}
    return F.col(f"`{names.get(c, c)}`").asc_nulls_first()


def sink_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, fields in column order, NULL written as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def run_stamp(run_at: dt.datetime) -> str:
    """Label of a run: its start time as 'yyyy-MM-dd_HH-mm-ss' (no colon, safe in paths)."""
    return run_at.strftime("%Y-%m-%d_%H-%M-%S")


def sink_run_archive(report: DataFrame, root: str, run_at: dt.datetime) -> str:
    """Keep ``report`` under ``<root>/run_stamp=<stamp>`` and return the stamp.

    Only that run's folder is replaced, also when the new report is empty,
    so a rerun of one run never touches the others; all runs read back as
    one table with ``run_stamp`` as a column.
    """
    stamp = run_stamp(run_at)
    sink_csv(report.select("segment", "start_time", "duration_min"), f"{root}/run_stamp={stamp}",
             header=REPORT_HEADER, order_by=("duration_min", "segment"))
    return stamp


def publish_report(report: DataFrame, report_path: str, archive_root: str, run_at: dt.datetime) -> str:
    """Write a duration report as an ordered CSV at ``report_path`` and keep a copy under the run's stamp.

    The report (one row per segment) should be cached by the caller, so both
    sinks share one computation.  Returns the run stamp.
    """
    sink_csv(report, report_path, header=REPORT_HEADER, order_by=("duration_min", "segment"))
    return sink_run_archive(report, archive_root, run_at)
