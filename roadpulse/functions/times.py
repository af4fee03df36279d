"""Parsing and formatting of the time texts found in readings and reports.

All parsed values are ``timestamp_ntz``: they are wall-clock times of one
road network, so no session zone may shift them.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

OBSERVED_PATTERN = "M/d/yyyy hmmss a"
"""Observation time text: 12-hour clock without colons, e.g. '3/7/2024 31500 PM'."""

COUNTED_PATTERN = "yyyy-MM-dd HH:mm"
"""Start of a traffic counting interval, e.g. '2024-02-13 13:15'."""

RUN_STAMP_PATTERN = "yyyy-MM-dd_HH-mm-ss"
"""Run label of an archived report; it carries no colon so it is safe in paths."""


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_clock(value: dt.datetime | None) -> Column:
    """A time read from a ``timestamp_ntz`` column, as a literal that no session zone shifts."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def parse_time(col: Column | str, pattern: str) -> Column:
    """Read text by an exact pattern into ``timestamp_ntz``; NULL when it does not fit."""
    return F.try_to_timestamp(_c(col), F.lit(pattern)).cast("timestamp_ntz")


def parse_observed_time(col: Column | str = "observed_text", pattern: str = OBSERVED_PATTERN, strict: bool = False) -> Column:
    """Observation time of a reading; NULL gives NULL.

    Other text gives NULL as well, or fails the job if ``strict``.
    """
    parsed = parse_time(col, pattern)
    if not strict:
        return parsed
    unreadable = F.raise_error(F.concat(F.lit("unreadable observation time: "), _c(col))).cast("timestamp_ntz")
    return F.when(_c(col).isNotNull() & parsed.isNull(), unreadable).otherwise(parsed)


def parse_counted_time(col: Column | str = "counted_text") -> Column:
    """Start of a volume counting interval, read exactly as 'yyyy-MM-dd HH:mm'."""
    text = _c(col)
    shape = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$")
    return F.when(shape, parse_time(text, COUNTED_PATTERN))


def parse_run_stamp(col: Column | str = "run_stamp") -> Column:
    """Start time of an archived run from its label."""
    return parse_time(col, RUN_STAMP_PATTERN)


def format_run_stamp(col: Column | str) -> Column:
    """Label a run by its start time, as 'yyyy-MM-dd_HH-mm-ss'."""
    return F.date_format(_c(col), RUN_STAMP_PATTERN)


def format_hour_minute(col: Column | str) -> Column:
    """24-hour time of day without seconds, 'HH:mm'."""
    return F.date_format(_c(col), "HH:mm")


def format_time_of_day(col: Column | str) -> Column:
    """24-hour time of day with seconds, 'HH:mm:ss'."""
    return F.date_format(_c(col), "HH:mm:ss")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock minutes from ``start`` to ``end``, unrounded, as double."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(60_000_000.0)


def day_of(col: Column | str) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_c(col))


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds of a wall-clock time since 1970-01-01 00:00, zone-free."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(col))


def hour_start(col: Column | str) -> Column:
    """The wall-clock time truncated to its hour, kept zone-free."""
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
