"""Segment key cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_key(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only.

    Tabs, no-break spaces and case survive, so such names stay distinct from
    the lookup's names, exactly as the matching rules require.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" "))
