"""Attaching segments to their roads through the lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_MAX_ROWS = 2_000_000
"""Most rows a side may have to be copied to every executor instead of shuffled."""

BROADCAST_MAX_BYTES = 128 * 1024 * 1024
"""Most bytes (of its values) a side may have to be broadcast."""


def _value_bytes(df: DataFrame):
    sizes = [
        F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) if isinstance(f.dataType, T.StringType) else F.lit(8)
        for f in df.schema.fields
    ]
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    return total


def bounded_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven small, else leave it to a shuffle join.

    Rows and value bytes are measured on the (already projected) side, over
    at most ``max_rows + 1`` rows, so the check itself stays cheap whatever
    the side's size.  Above either bound the join falls back to a shuffle
    join, where adaptive execution splits skewed partitions of the large
    side and may still broadcast once real sizes are known.
    """
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(_value_bytes(df))).first()
    if rows <= max_rows and (size or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def known_segments(lookup: DataFrame) -> DataFrame:
    """Distinct segment names of the lookup, as they stand (not trimmed)."""
    return lookup.select("segment").where(F.col("segment").isNotNull()).distinct()


def segment_roads_pairs(lookup: DataFrame) -> DataFrame:
    """Distinct (segment, road) pairs: a segment under several roads counts once per road."""
    return lookup.select("segment", "road").where(F.col("segment").isNotNull()).distinct()


def only_known(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep rows whose trimmed ``segment`` exactly equals a lookup segment.

    A semi join: duplicate lookup lines and segments under several roads
    never multiply rows.
    """
    return df.join(bounded_side(known_segments(lookup)), "segment", "left_semi")


def only_unknown(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep rows whose trimmed ``segment`` matches no lookup segment."""
    return df.join(bounded_side(known_segments(lookup)), "segment", "left_anti")


def with_road(df: DataFrame, lookup: DataFrame, distinct_pairs: bool = False) -> DataFrame:
    """Attach ``road``: one output row per matching lookup row (or distinct pair)."""
    side = segment_roads_pairs(lookup) if distinct_pairs else lookup.select("segment", "road")
    return df.join(bounded_side(side), "segment", "inner")


def with_known_flag(df: DataFrame, lookup: DataFrame, name: str = "known") -> DataFrame:
    """Add a boolean ``known`` column; NULL segments are never known."""
    flags = known_segments(lookup).withColumn(name, F.lit(True))
    return df.join(bounded_side(flags), "segment", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
