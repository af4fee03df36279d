"""Percentiles, approximate counts and the outlier-trimmed baseline against brute-force answers."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from roadpulse.plans import statistics
from tests.compare import assert_same, duck
from tests.conftest import data_folders, data_root

FOLDERS = data_folders()


def _distinct_readings(tables):
    return duck(tables, "SELECT * FROM speed_readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1")


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_percentiles(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(statistics.segment_pct_percentiles(spark, tables), tables, statistics.SEGMENT_PCT_PERCENTILES_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_percentiles_independent_of_bucket_width(spark, folder):
    tables = os.path.join(data_root(), folder)
    df = spark.read.parquet(f"{tables}/speed_readings.parquet").where("segment IS NOT NULL AND speed_pct IS NOT NULL")
    df = df.dropDuplicates(["reading_id"]).selectExpr("btrim(segment, ' ') AS segment", "speed_pct")
    a = statistics.exact_percentiles(df, "segment", "speed_pct", bucket_width=0.5).toPandas()
    b = statistics.exact_percentiles(df, "segment", "speed_pct", bucket_width=1000.0).toPandas()
    m = a.merge(b, on="segment")
    assert len(m) == len(a) == len(b)
    assert np.allclose(m.p50_x, m.p50_y) and np.allclose(m.p85_x, m.p85_y)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_percentiles_rank_bound(spark, folder):
    tables = os.path.join(data_root(), folder)
    got = statistics.approx_pct_percentiles(spark, tables).toPandas().set_index("segment")
    raw = duck(tables, "SELECT trim(segment, ' ') AS segment, speed_pct FROM speed_readings "
                       "WHERE segment IS NOT NULL AND speed_pct IS NOT NULL")
    groups = raw.groupby("segment")["speed_pct"]
    assert set(got.index) == set(groups.groups)
    for seg, vals in groups:
        v = np.sort(vals.to_numpy())
        n = len(v)
        assert got.loc[seg, "readings"] == n
        for p, col in ((0.5, "p50"), (0.85, "p85")):
            x = got.loc[seg, col]
            ranks = np.nonzero(v == x)[0] + 1
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1, (seg, p, x)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_counts_within_bounds(spark, folder):
    tables = os.path.join(data_root(), folder)
    got = statistics.approx_daily_segment_counts(spark, tables).toPandas()
    from roadpulse.plans import sql_parts as q
    want = duck(tables, f"SELECT CAST({q.observed_at()} AS DATE) AS day, count(DISTINCT {q.key()}) AS segments, "
                        f"count(DISTINCT reading_id) AS readings FROM speed_readings "
                        f"WHERE segment IS NOT NULL AND {q.observed_at()} IS NOT NULL GROUP BY 1")
    got["day"] = pd.to_datetime(got["day"])
    want["day"] = pd.to_datetime(want["day"])
    m = want.merge(got, on="day", how="outer", suffixes=("", "_got"))
    assert not m.isna().any().any()
    for col in ("segments", "readings"):
        for true, est in zip(m[col], m[f"{col}_got"]):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("folder", FOLDERS)
def test_busy_segments(spark, folder):
    tables = os.path.join(data_root(), folder)
    got = statistics.approx_busy_segments(spark, tables).toPandas().set_index("segment")
    c = duck(tables, "SELECT trim(segment, ' ') AS segment, count(*) AS n FROM speed_readings "
                     "WHERE segment IS NOT NULL GROUP BY 1").set_index("segment")["n"]
    total = c.sum()
    assert set(c[c >= 0.01 * total].index) <= set(got.index)
    assert not (set(got.index) & set(c[c < 0.009 * total].index))
    for seg, row in got.iterrows():
        assert abs(row["rows"] - c[seg]) <= 0.001 * total
        assert math.isclose(row["share"], row["rows"] / total)


def _robust(values: np.ndarray):
    kept = values.astype(float)
    rounds = 0
    while True:
        rounds += 1
        m, s = kept.mean(), kept.std()
        out = np.abs(kept - m) > 3 * s
        if not out.any():
            return len(kept), m, s, rounds
        kept = kept[~out]


@pytest.mark.parametrize("folder", FOLDERS)
def test_robust_hourly_baseline_brute_force(spark, folder):
    tables = os.path.join(data_root(), folder)
    from roadpulse.plans import sql_parts as q
    raw = duck(tables, f"SELECT {q.key()} AS segment, hour({q.observed_at()}) AS hour, speed FROM "
                       f"(SELECT * FROM speed_readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1) "
                       f"WHERE segment IS NOT NULL AND {q.observed_at()} IS NOT NULL AND speed IS NOT NULL")
    got = statistics.robust_hourly_baseline(spark, tables).toPandas().set_index(["segment", "hour"])
    want = {k: _robust(g["speed"].to_numpy()) for k, g in raw.groupby(["segment", "hour"])}
    assert len(got) == len(want)
    for k, (n, m, s, r) in want.items():
        row = got.loc[k]
        assert row["kept"] == n and row["rounds"] == r, (k, row.to_dict(), (n, m, s, r))
        assert math.isclose(row["mean_speed"], m, rel_tol=1e-9) and math.isclose(row["sd_speed"], s, rel_tol=1e-6, abs_tol=1e-9)
