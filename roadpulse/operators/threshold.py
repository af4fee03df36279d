"""The threshold-duration report and the spans it is built from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import format_hour_minute, minutes_between
from roadpulse.operators.lookup import only_known
from roadpulse.operators.readings import keyed, with_observed_at

DEFAULT_THRESHOLD = 50.0
"""Speed percentage at or above which a reading counts (the test is inclusive)."""


def above(column: str = "speed_pct", threshold: float = DEFAULT_THRESHOLD):
    """Predicate ``column >= threshold``; NULL fails it.

    The literal keeps the column's own type, so the comparison reaches the
    source scan as a pushed filter.
    """
    return F.col(column) >= F.lit(threshold)


def qualifying_readings(
    readings: DataFrame,
    lookup: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    columns: Sequence[str] = ("observed_text",),
    strict: bool = False,
) -> DataFrame:
    """Known readings at or above the threshold, with trimmed key and ``observed_at``.

    The threshold filter runs on the raw scan (pushed down), the key is
    trimmed, and a semi join against the lookup keeps known segments.  With
    ``strict``, unreadable time text in a qualifying reading fails the job.
    """
    cols = list(dict.fromkeys(["observed_text", *columns]))
    df = keyed(readings.where(above("speed_pct", threshold)), cols)
    return with_observed_at(only_known(df, lookup), strict=strict)


def spans(df: DataFrame, keys: Sequence[str], time_col: str = "observed_at") -> DataFrame:
    """Earliest and latest time per group; NULL times are skipped.

    A plain aggregate: each task reduces its rows to one per group before
    the shuffle, so a segment holding a third of all rows costs no more
    than any other.
    """
    return df.groupBy(*keys).agg(
        F.min(time_col).alias("earliest_at"),
        F.max(time_col).alias("latest_at"),
    )


def report_columns(spans_df: DataFrame, keys: Sequence[str] = ("segment",)) -> DataFrame:
    """Shape spans into report rows: start as 'HH:mm' and the span in minutes."""
    return spans_df.select(
        *keys,
        format_hour_minute("earliest_at").alias("start_time"),
        minutes_between("earliest_at", "latest_at").alias("duration_min"),
    )


def order_report(report: DataFrame, keys: Sequence[str] = ("segment",)) -> DataFrame:
    """Shortest span first, NULL spans before all, ties broken by key."""
    return report.orderBy(F.col("duration_min").asc_nulls_first(), *[F.col(k).asc() for k in keys])


def threshold_report(
    readings: DataFrame,
    lookup: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """For each known segment: first time at or above the threshold, and minutes spanned.

    Columns ``segment``, ``start_time`` ('HH:mm' of the earliest qualifying
    time) and ``duration_min`` (earliest to latest, unrounded; dips below the
    threshold and day changes inside the span count).  Segments whose times
    never parse keep a row with NULL start and duration, unless ``strict``
    lets such text fail the job.
    """
    qual = qualifying_readings(readings, lookup, threshold, strict=strict)
    return order_report(report_columns(spans(qual, ["segment"])))


def threshold_report_timestamps(
    readings: DataFrame,
    lookup: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """The report with the full earliest timestamp ``start_at`` instead of its time of day."""
    qual = qualifying_readings(readings, lookup, threshold)
    return spans(qual, ["segment"]).select(
        "segment",
        F.col("earliest_at").alias("start_at"),
        minutes_between("earliest_at", "latest_at").alias("duration_min"),
    )


def threshold_sweep(
    readings: DataFrame,
    lookup: DataFrame,
    thresholds: Sequence[int] = (50, 60, 70, 80, 90),
) -> DataFrame:
    """The report at several thresholds, in long form (``threshold``, ``segment``, ...).

    One scan and one aggregate serve all thresholds: per segment, conditional
    minima and maxima for every threshold are computed side by side, then
    unpivoted.  Rows never multiply before the shuffle.
    """
    low = min(thresholds)
    df = keyed(readings.where(above("speed_pct", low)), ["observed_text", "speed_pct"])
    df = with_observed_at(only_known(df, lookup))
    aggs = []
    for t in thresholds:
        hit = F.col("speed_pct") >= F.lit(float(t))
        aggs += [
            F.count_if(hit).alias(f"n_{t}"),
            F.min(F.when(hit, F.col("observed_at"))).alias(f"lo_{t}"),
            F.max(F.when(hit, F.col("observed_at"))).alias(f"hi_{t}"),
        ]
    wide = df.groupBy("segment").agg(*aggs)
    per_t = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(int(t)).alias("threshold"),
                    F.col(f"n_{t}").alias("n"),
                    F.col(f"lo_{t}").alias("earliest_at"),
                    F.col(f"hi_{t}").alias("latest_at"),
                )
                for t in thresholds
            ]
        )
    ).alias("t")
    long = wide.select("segment", per_t).select("segment", "t.*").where(F.col("n") > 0)
    return report_columns(long, ["threshold", "segment"]).select("threshold", "segment", "start_time", "duration_min")
