"""Column functions shared by every job: keys, times and numbers.

Each function takes and returns Spark ``Column`` objects built from
built-in expressions, so they stay inside whole-stage code generation.
"""

from roadpulse.functions.json import row_to_json
from roadpulse.functions.keys import trim_key
from roadpulse.functions.numbers import (
    baseline_mean,
    parse_decimal_text,
    parse_grouped_count,
)
from roadpulse.functions.times import (
    OBSERVED_PATTERN,
    day_of,
    epoch_seconds,
    format_hour_minute,
    format_run_stamp,
    format_time_of_day,
    hour_start,
    minutes_between,
    parse_counted_time,
    parse_observed_time,
    parse_run_stamp,
    wall_clock,
)

__all__ = [
    "OBSERVED_PATTERN",
    "baseline_mean",
    "day_of",
    "epoch_seconds",
    "format_hour_minute",
    "format_run_stamp",
    "format_time_of_day",
    "hour_start",
    "minutes_between",
    "parse_counted_time",
    "parse_decimal_text",
    "parse_grouped_count",
    "parse_observed_time",
    "parse_run_stamp",
    "row_to_json",
    "trim_key",
    "wall_clock",
]
