"""Numeric expressions over readings, volume counts and saved reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.schemas import WEEK_SPEED_COLUMNS


def baseline_mean(columns: Sequence[str] = WEEK_SPEED_COLUMNS) -> Column:
    """Mean of the weekly speeds: their sum, left to right, over their number.

    One NULL term makes the result NULL; the divisor is always the number of
    columns, never the number of non-NULL values.
    """
    total = reduce(lambda acc, c: acc + F.col(c).cast("double"), columns[1:], F.col(columns[0]).cast("double"))
    return total / F.lit(float(len(columns)))


def parse_decimal_text(col: Column | str) -> Column:
    """A decimal number written as text, surrounding spaces ignored.

    Empty or non-numeric text gives NULL instead of failing the job.
    """
    text = F.col(col) if isinstance(col, str) else col
    return _try_double(F.btrim(text))


def _try_double(text: Column) -> Column:
    # Only plain decimal notation counts as a number; words such as 'NaN' or
    # 'Infinity', which a cast would accept, are treated as unreadable.
    numeric = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(numeric, text.try_cast("double"))


def parse_grouped_count(col: Column | str) -> Column:
    """A whole count written as digits, optionally in dot-separated thousands.

    '1204' and '1.204' both give 1204.  Empty text, '-', or anything else
    gives NULL.
    """
    text = F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" "))
    plain = text.rlike(r"^[0-9]+$")
    grouped = text.rlike(r"^[0-9]{1,3}(\.[0-9]{3})+$")
    return F.when(plain | grouped, F.regexp_replace(text, r"\.", "").try_cast("bigint"))
