"""Bucketed ordered scans on a hot key: results equal a whole-key window, whatever the bucket width."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def hot(spark):
    # Invented readings: one segment holds most rows, with repeated times and rows without a time.
    rnd = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    rows = []
    rid = 0
    for seg, n in (("hot", 2000), ("a", 40), ("b", 3)):
        for _ in range(n):
            rid += 1
            t = None if rnd.random() < 0.03 else start + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400) // 60 * 60)
            rows.append((rid, seg, t, float(rnd.randrange(0, 100))))
    return spark.createDataFrame(rows, "reading_id long, segment string, t timestamp_ntz, v double")


def test_rolling_mean_counts_many_readings_of_one_second(spark):
    from roadpulse.plans.sequences import rolling_means

    rows = [(i, "Segmen 7", "2024-03-01 10:00:00", float(i % 4)) for i in range(400)]
    rows += [(1000, "Segmen 7", "2024-03-01 10:30:00", None), (1001, "Segmen 7", "2024-03-01 10:30:01", None)]
    df = spark.createDataFrame(rows, "reading_id long, segment string, at string, speed_pct double")
    timed = df.withColumn("observed_at", F.col("at").cast("timestamp_ntz")).drop("at")
    got = {r.reading_id: (r.window_readings, r.window_mean_pct) for r in rolling_means(timed).collect()}
    assert len(got) == 402
    assert got[5] == (400, 1.5) and got[1000] == (401, 1.5) and got[1001] == (2, None)
