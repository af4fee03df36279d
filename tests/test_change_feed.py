"""Publishing the report's changes day by day gives the same feed as publishing all at once."""

import datetime as dt

from roadpulse.plans import changes
from roadpulse.schemas import READINGS

DAYS = [dt.date(2024, 3, d) for d in (2, 3, 4, 5)]


def readings(spark, rows):
    """``rows`` of (load day, minute observed after 10 AM, speed percentage) on one segment, made up for the test."""
    full = []
    for number, (day, minute, pct) in enumerate(rows):
        row = dict.fromkeys(READINGS.fieldNames())
        row.update(reading_id=number, segment=" S 1 ", observed_text=f"3/1/2024 10{minute:02d}00 AM", speed_pct=pct,
                   loaded_at=dt.datetime.combine(day, dt.time(23, 59, 59)))
        full.append(tuple(row.values()))
    return spark.createDataFrame(full, READINGS)


def feed(spark, path):
    return [tuple(r)[3:] for r in changes.read_changes(spark, path).orderBy("load_day").collect()]


def test_days_published_one_by_one(spark, tmp_path):
    lookup = spark.createDataFrame([("S 1", "R")], "segment string, road string")
    # The third day only repeats times inside the span, so it changes nothing.
    rows = readings(spark, [(DAYS[0], 10, 60.0), (DAYS[0], 1, 40.0), (DAYS[1], 20, 50.0), (DAYS[2], 15, 70.0), (DAYS[2], 20, 70.0), (DAYS[3], 5, 80.0)])
    expected = [("10:10", 0.0, None, None), ("10:10", 10.0, "10:10", 0.0), ("10:05", 15.0, "10:10", 10.0)]
    whole, daily = f"{tmp_path}/whole", f"{tmp_path}/daily"
    changes.publish_all_changes(rows, lookup, whole)
    for day in DAYS:
        changes.publish_changes(rows, lookup, daily, day)
    assert feed(spark, whole) == feed(spark, daily) == expected

    changes.publish_changes(rows, lookup, whole, DAYS[1])
    assert feed(spark, whole) == expected
    changes.publish_changes(rows.limit(0), lookup, whole, DAYS[1])
    assert feed(spark, whole) == [expected[0], expected[2]]
