"""Rows as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_to_json(*cols: str) -> Column:
    """One JSON object per row with the given fields in order; NULL fields are written as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
