"""SQL fragments for the DuckDB statements that restate the jobs' results.

They spell the cleaning rules in plain SQL: the trimmed key, the exact
observation-time pattern, the baseline mean and the text-to-number rules.
"""

from roadpulse.schemas import WEEK_SPEED_COLUMNS

_OBS_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2})([0-9]{2})([0-9]{2}) ([AaPp][Mm])$"


def key(x: str = "segment") -> str:
    """Segment trimmed of U+0020 spaces only."""
    return f"trim({x}, ' ')"


def observed_at(x: str = "observed_text") -> str:
    """Text in the pattern M/d/yyyy hmmss a as a timestamp, else NULL."""

    def g(i: int) -> str:
        return f"regexp_extract({x}, '{_OBS_RE}', {i})"

    hour = f"TRY_CAST({g(4)} AS INTEGER)"
    hour24 = f"(({hour} % 12) + CASE WHEN upper({g(7)}) = 'PM' THEN 12 ELSE 0 END)"
    text = (
        f"{g(3)} || '-' || lpad({g(1)}, 2, '0') || '-' || lpad({g(2)}, 2, '0') || ' ' || "
        f"lpad(CAST({hour24} AS VARCHAR), 2, '0') || ':' || {g(5)} || ':' || {g(6)}"
    )
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_OBS_RE}') AND {hour} BETWEEN 1 AND 12 "
        f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)"
    )


def baseline(cols=WEEK_SPEED_COLUMNS) -> str:
    """Sum of the weekly speeds over their number; NULL if any is NULL."""
    return "((" + " + ".join(cols) + f") / {float(len(cols))})"


def decimal_text(x: str) -> str:
    """Plain decimal text, spaces around ignored, as a double; else NULL."""
    t = f"trim({x}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def grouped_count(x: str) -> str:
    """Digits, or dot-grouped thousands, as a whole number; else NULL."""
    t = f"trim({x}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]+') OR regexp_full_match({t}, '[0-9]{{1,3}}(\\.[0-9]{{3}})+') "
        f"THEN TRY_CAST(replace({t}, '.', '') AS BIGINT) END)"
    )


def counted_at(x: str = "counted_text") -> str:
    """Text exactly 'yyyy-MM-dd HH:mm' as a timestamp, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M') END)"
    )


def minutes(a: str, b: str) -> str:
    """Minutes from a to b, unrounded."""
    return f"(epoch_us({b}) - epoch_us({a})) / 60000000.0"


DEDUP = "(SELECT * FROM speed_readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1)"
"""One row per reading_id (copies share all values)."""
