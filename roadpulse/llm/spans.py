"""Matches of regular expressions with their places in a text, from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = "array<struct<kind:int,start:int,end:int,match:string,before:string,after:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_totals(sizes: Column) -> Column:
    """Sums of an array of numbers up to each place.

    An array grows by copying it, so the sums are built in blocks of about the root of its length.
    """
    def summed(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x)))

    def joined(blocks: Column) -> Column:
        lasts = summed(F.transform(blocks, lambda b: F.element_at(b, -1)))
        earlier = F.concat(F.array(F.lit(0)), F.slice(lasts, 1, F.greatest(F.size(lasts) - 1, F.lit(0))))
        return F.flatten(F.zip_with(blocks, earlier, lambda b, more: F.transform(b, lambda x: x + more)))

    def blocks(held: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(held))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(held), length), lambda at: summed(F.slice(held, at, length)))

    return _with(sizes, lambda held: _with(blocks(held), joined))


def matches(text: str, pattern: str, kind: int, hint: str) -> Column:
    """All leftmost matches of ``pattern`` that do not overlap: ``kind``, ``start``, ``end``, ``match`` and its neighbours.

    Places are code points, the end exclusive.  The text between matches gives their distances, and the characters
    ``before`` and ``after`` each (empty beside another match or at an end).  ``hint`` is a simpler pattern that every
    matching text has; others are not searched further.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.struct(
        F.length(x).alias("size"), F.substring(x, 1, 1).alias("first"), F.substring(x, -1, 1).alias("last")))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(both: Column) -> Column:
        gaps, found = both["gaps"], both["found"]
        sizes = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("match")), lambda x: x["gap"]["size"] + F.coalesce(F.length(x["match"]), F.lit(0)))
        parts = F.arrays_zip(found.alias("match"), F.slice(running_totals(sizes), 1, F.size(found)).alias("end"),
                             F.slice(gaps, 1, F.size(found)).alias("left"), F.slice(gaps, 2, F.size(found)).alias("right"))
        return F.transform(parts, lambda x: F.struct(
            F.lit(kind).alias("kind"), (x["end"] - F.length(x["match"])).alias("start"), x["end"].alias("end"), x["match"].alias("match"),
            x["left"]["last"].alias("before"), x["right"]["first"].alias("after")))

    return F.when(F.col(text).rlike(hint), _with(F.struct(gaps.alias("gaps"), found.alias("found")), placed)).otherwise(F.array().cast(SPAN))


def with_meeting(spans: DataFrame, others: DataFrame, name: str) -> DataFrame:
    """``spans`` with a flag ``name``: whether one of ``others`` of the same ``row`` covers part of the span.

    Both have ``row``, ``start`` and ``end``.  The furthest end so far and the next start tell it in one pass each
    way, however many spans a text has.
    """
    both = (spans.withColumn("_other", F.lit(False))
            .unionByName(others.select("row", "start", "end", F.lit(True).alias("_other")), allowMissingColumns=True))
    behind = F.max(F.when(F.col("_other"), F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    ahead = F.min(F.when(F.col("_other"), F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    meets = F.coalesce(behind > F.col("start"), F.lit(False)) | F.coalesce(ahead < F.col("end"), F.lit(False))
    return both.withColumn(name, meets).where(~F.col("_other")).drop("_other")


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def written(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
