"""Naming a DataFrame as a view and querying it with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over_view(df: DataFrame, name: str, statement: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``statement`` over it.

    The statement is planned by the same optimizer as DataFrame code, so
    filters and projections in it still reach the source scan.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(statement)


def preview_rows(df: DataFrame, n: int = 20, order: tuple = ()) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``.

    With an order the sort and limit plan as one top-k step: each task keeps
    only its best ``n`` rows before they meet, so no task sorts everything.
    """
    return (df.orderBy(*order) if order else df).limit(n)
