"""Hand-made inputs with the awkward cases the report must get right."""

import datetime as dt

from pyspark.sql import functions as F

from roadpulse.functions import baseline_mean, parse_grouped_count, parse_observed_time, trim_key
from roadpulse.operators.threshold import threshold_report, threshold_sweep
from tests.fixtures import EDGE_LOOKUP, EDGE_READINGS, EDGE_REPORT, lookup_df, reading, readings_df


def _edge(spark):
    return readings_df(spark, [reading(*r) for r in EDGE_READINGS]), lookup_df(spark, EDGE_LOOKUP)


def test_edge_report_rows_and_order(spark):
    readings, lookup = _edge(spark)
    got = [tuple(r) for r in threshold_report(readings, lookup).collect()]
    assert got == EDGE_REPORT


def test_report_ignores_copies_row_order_and_partitioning(spark):
    readings, lookup = _edge(spark)
    base = sorted(tuple(r) for r in threshold_report(readings, lookup).collect())
    shuffled = readings.unionByName(readings).repartition(5).orderBy(F.rand(3))
    again = sorted(tuple(r) for r in threshold_report(shuffled, lookup.unionByName(lookup)).collect())
    assert again == base


def test_durations_never_negative_and_sweep_monotone(spark):
    readings, lookup = _edge(spark)
    rows = threshold_sweep(readings, lookup).collect()
    assert all(r.duration_min is None or r.duration_min >= 0 for r in rows)
    by_t = {}
    for r in rows:
        by_t.setdefault(r.threshold, {})[r.segment] = r.duration_min
    ts = sorted(by_t)
    for lo, hi in zip(ts, ts[1:]):
        assert set(by_t[hi]) <= set(by_t[lo])
        for seg, d in by_t[hi].items():
            if d is not None and by_t[lo][seg] is not None:
                assert d <= by_t[lo][seg]


def test_time_pattern(spark):
    texts = ["3/7/2024 31500 PM", "3/7/2024 120500 AM", "3/7/2024 11500 AM", "3/7/2024 3:15:00 PM",
             " 3/7/2024 31500 PM", "3/7/2024 01500 AM", "2/30/2024 11500 AM", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_observed_time("t")).collect()]
    assert got == [dt.datetime(2024, 3, 7, 15, 15), dt.datetime(2024, 3, 7, 0, 5), dt.datetime(2024, 3, 7, 1, 15),
                   None, None, None, None, None]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([(" Segmen 2  ",), ("Segmen 1\t",), (" Segmen 3",)], "s string")
    assert [r[0] for r in df.select(trim_key("s")).collect()] == ["Segmen 2", "Segmen 1\t", " Segmen 3"]


def test_baseline_mean_null_and_divisor(spark):
    full = reading(1, "S", None, 1.0, weeks=[float(i) for i in range(1, 13)])
    holed = reading(2, "S", None, 1.0, weeks=[1.0] * 6 + [None] + [1.0] * 5)
    df = readings_df(spark, [full, holed])
    got = [r[0] for r in df.orderBy("reading_id").select(baseline_mean()).collect()]
    assert got == [6.5, None]


def test_grouped_counts(spark):
    texts = ["1204", "1.204", " 37 ", "", "-", "1.20", "12.345.678", "1,204", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_grouped_count("t")).collect()]
    assert got == [1204, 1204, 37, None, None, None, 12345678, None, None]


def test_broadcast_only_below_bounds(spark):
    from roadpulse.operators.lookup import bounded_side

    small = spark.createDataFrame([("Segmen 1", "Ruas A")], "segment string, road string")
    assert "BroadcastHint" in _hint_plan(bounded_side(small)) or "broadcast" in _hint_plan(bounded_side(small)).lower()
    assert "broadcast" not in _hint_plan(bounded_side(small, max_rows=0)).lower()
    assert "broadcast" not in _hint_plan(bounded_side(small, max_bytes=4)).lower()


def _hint_plan(df):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=True)
    return out.getvalue().split("== Optimized Logical Plan ==")[0]
