"""The report against a plain-Python restatement on generated inputs with awkward rows."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadpulse.operators.threshold import threshold_report
from tests.fixtures import lookup_df, reading, readings_df

LOOKUP = [("1", "Segmen 1", "Ruas A"), ("2", "Segmen 2", "Ruas A"), ("2", "Segmen 2", "Ruas B"),
          ("3", " Segmen 3", "Ruas B")]
NAMES = ["Segmen 1", " Segmen 1", "Segmen 1  ", "Segmen 1\t", "segmen 1", "Segmen 2", "Segmen 3", " Segmen 3",
         "Segmen 9", None]
TEXTS = ["7/10/2023 31500 PM", "7/10/2023 115500 PM", "7/11/2023 120500 AM", "7/10/2023 11530 AM",
         "12/31/2023 125959 PM", "7/10/2023 3:15:00 PM", " 7/10/2023 31500 PM", "7/10/2023 01500 AM", None]
PCTS = [None, 10.0, 49.99, 50.0, 75.5, 140.0]

_RE = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2})(\d{2})(\d{2}) ([AP]M)$")


def _parse(text):
    m = _RE.match(text or "")
    if not m:
        return None
    mo, d, y, h, mi, s, ap = m.groups()
    h = int(h)
    if not 1 <= h <= 12:
        return None
    try:
        return dt.datetime(int(y), int(mo), int(d), h % 12 + (12 if ap == "PM" else 0), int(mi), int(s))
    except ValueError:
        return None


def _expected(rows):
    known = {seg for _, seg, _ in LOOKUP}
    spans = {}
    for seg, text, pct in rows:
        if seg is None or pct is None or pct < 50:
            continue
        key = seg.strip(" ")
        if key not in known:
            continue
        spans.setdefault(key, [])
        t = _parse(text)
        if t is not None:
            spans[key].append(t)
    out = set()
    for key, times in spans.items():
        if times:
            out.add((key, min(times).strftime("%H:%M"), (max(times) - min(times)).total_seconds() / 60))
        else:
            out.add((key, None, None))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(TEXTS), st.sampled_from(PCTS)), max_size=25))
def test_report_equals_plain_restatement(spark, rows):
    readings = readings_df(spark, [reading(i, *r) for i, r in enumerate(rows)])
    got = {tuple(r) for r in threshold_report(readings, lookup_df(spark, LOOKUP)).collect()}
    assert got == _expected(rows)
