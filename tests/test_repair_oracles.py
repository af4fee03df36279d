"""Repair, audit and network jobs against DuckDB statements of the same results."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.readings import timed_segment_readings

from roadpulse.plans import audit, repair, summaries, volume
from tests.test_plans import _plan


def test_stored_summaries_answer_months_and_single_days(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/speed_readings.parquet")
    lookup = spark.read.parquet(f"{sf001}/segment_roads.parquet")
    exact = defaultdict(dict)
    known = timed_segment_readings(readings.where("speed_pct is not null"), ["speed_pct"]).join(lookup.select("segment", "road").distinct(), "segment")
    for r in known.where("road is not null").select("road", "segment", "reading_id", "speed_pct", F.trunc("observed_at", "month").alias("month")).collect():
        exact[r.road, r.month][r.reading_id] = r
    found = {(r.road, r.month): r for r in summaries.daily_sketch_store(spark, sf001).collect()}
    assert set(found) == set(exact)
    for key, rows in exact.items():
        assert found[key].readings == pytest.approx(len(rows), rel=0.05)
        assert found[key].segments == pytest.approx(len({r.segment for r in rows.values()}), rel=0.05)
        for p, value in ((0.5, found[key].p50), (0.85, found[key].p85)):
            assert sum(r.speed_pct < value for r in rows.values()) <= (p + 0.01) * len(rows)
            assert sum(r.speed_pct <= value for r in rows.values()) >= (p - 0.01) * len(rows)

    store = f"{tmp_path}/store"
    summaries.store_daily_summaries(readings, lookup, store)
    before = spark.read.parquet(store).where("day <> '2024-02-10'").count()
    summaries.store_daily_summaries(readings.where("observed_text like '2/10/2024 %' and segment = 'Segmen 7'"), lookup, store)
    after = spark.read.parquet(store)
    assert after.where("day <> '2024-02-10'").count() == before
    assert {r.segments for r in summaries.summarize(after.where(F.col("day") == dt.date(2024, 2, 10)), "road").collect()} == {1}


def weekly_readings(spark):
    """Invented readings that each carry the speeds of the same moment in twelve earlier weeks."""
    at = [f"{day.month}/{day.day}/{day.year} 31500 PM" for day in (dt.date(2024, 3, 26) - dt.timedelta(weeks=i) for i in range(13))]
    return spark.range(40).select(
        F.col("id").alias("reading_id"), F.lit("A").alias("segment"), F.lit(dt.datetime(2024, 3, 27)).alias("loaded_at"), F.lit(at[0]).alias("observed_text"),
        F.lit(50.0).alias("speed"), *(F.lit(at[i]).alias(f"week_time_{i}") for i in range(1, 13)), *(F.lit(40.0 + i).alias(f"week_speed_{i}") for i in range(1, 13)))


def test_a_reading_travels_once_with_all_its_speeds(spark):
    assert [len(r.offers) for r in repair.weekly_values(weekly_readings(spark), 0).collect()] == [13] * 40


def test_carried_speeds_meet_the_measured_ones_of_all_weeks_at_once(spark, tmp_path):
    weekly_readings(spark).write.parquet(f"{tmp_path}/speed_readings.parquet")
    found = repair.weekly_speed_reconciliation(spark, str(tmp_path))
    plan = _plan(found)
    assert {(r.week, r.carried, r.measured) for r in found.collect()} == {(i, 40, 0) for i in range(1, 13)}
    # Readings travel once, by part of the week; the only other exchange is that of the sums.
    moved = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(moved) == 2 and "(segment#" in moved[0] and " week#" in moved[0] and "(segment#" in moved[1] and " part#" in moved[1]
    assert "Join" not in plan


def test_carried_speeds_meet_the_latest_load_and_copies_count_once(spark, tmp_path):
    """Invented readings: one moment measured twice, and a week later a reading, stored twice, that carries its speed."""
    rows = weekly_readings(spark).where("reading_id < 3")
    earlier = (rows.where("reading_id < 2").withColumn("observed_text", F.col("week_time_1")).withColumn("speed", F.lit(40.0) + F.col("reading_id"))
               .select(*(F.lit(None).cast("double").alias(c) if c.startswith("week_speed") else c for c in rows.columns)))
    later = rows.where("reading_id = 2")
    earlier.union(later).union(later).write.parquet(f"{tmp_path}/speed_readings.parquet")
    found = {r.week: r for r in repair.weekly_speed_reconciliation(spark, str(tmp_path)).collect()}
    assert sorted(found) == list(range(1, 13)) and {r.carried for r in found.values()} == {1}
    assert (found[1].measured, found[1].same, found[1].mean_abs_diff) == (1, 1, 0.0)
    assert {found[week].measured for week in range(2, 13)} == {0}


def test_speed_at_count_time_gathers_no_readings_to_drop_copies(spark, tmp_path):
    """An invented reading, stored twice, and a count that starts after it."""
    rows = weekly_readings(spark).where("reading_id = 7")
    rows.union(rows).write.parquet(f"{tmp_path}/speed_readings.parquet")
    spark.createDataFrame([("A", "2024-03-26 15:30", "car", "12")], "segment string, counted_text string, vehicle_class string, vehicle_count string").write.parquet(f"{tmp_path}/volume_counts.parquet")
    found = volume.speed_at_count_time(spark, str(tmp_path))
    assert [(r.vehicles, r.reading_id, r.speed) for r in found.collect()] == [(12, 7, 50.0)]
    assert not [line for line in _plan(found).splitlines() if "Exchange" in line and "reading_id#" in line]
