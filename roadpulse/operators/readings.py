"""Cleaning steps every reading-based job starts from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import baseline_mean, parse_observed_time, trim_key
from roadpulse.schemas import WEEK_SPEED_COLUMNS


def keyed(readings: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Readings with the trimmed segment key, keeping only ``columns`` besides it.

    Projecting early keeps shuffles narrow: a 30-column row is cut down to
    what the job needs before any exchange.
    """
    extra = [c for c in columns if c != "segment"]
    return readings.select(trim_key("segment").alias("segment"), *extra)


def with_observed_at(df: DataFrame, source: str = "observed_text", name: str = "observed_at", strict: bool = False) -> DataFrame:
    """Add the parsed observation time; text that does not fit the pattern gives NULL, or fails the job if ``strict``."""
    return df.withColumn(name, parse_observed_time(source, strict=strict))


def with_baseline(df: DataFrame, columns: Sequence[str] = WEEK_SPEED_COLUMNS) -> DataFrame:
    """Add ``baseline_speed``, the mean of the weekly speeds (NULL if one is NULL)."""
    return df.withColumn("baseline_speed", baseline_mean(columns))


def distinct_readings(df: DataFrame) -> DataFrame:
    """One row per ``reading_id``.

    Rows that share a reading_id are whole copies of one load, so their
    projections are equal too and a plain ``distinct`` drops them: a hash
    aggregate that shrinks copies inside each task before the shuffle, and
    spreads rows evenly whatever the segment skew.
    """
    return df.distinct()


def timed_segment_readings(readings: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Distinct readings with trimmed non-NULL segment and parsed, non-NULL observation time."""
    cols = ["reading_id", "observed_text", *[c for c in columns if c not in ("reading_id", "observed_text")]]
    df = keyed(readings.where(F.col("segment").isNotNull() & F.col("observed_text").isNotNull()), cols)
    df = with_observed_at(df).where(F.col("observed_at").isNotNull()).drop("observed_text")
    return distinct_readings(df)


def current_per_slot(
    df: DataFrame,
    keys: Sequence[str] = ("segment", "observed_at"),
    order: Sequence[str] = ("loaded_at", "reading_id"),
) -> DataFrame:
    """Keep one row per ``keys``: the one greatest in ``order`` (latest load wins).

    Built as a ``max`` over a struct that begins with ``order``, so copies
    shrink in a partial aggregate before the shuffle, no group is ever held
    whole, and no value travels twice.
    """
    payload = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *payload)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[f"_best.{c}" for c in df.columns if c not in keys])
