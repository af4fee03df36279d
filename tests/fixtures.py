"""Small hand-made inputs for the edge-case and property tests."""

from __future__ import annotations

import datetime as dt

from roadpulse.schemas import READINGS, SEGMENT_ROADS

LOADED = dt.datetime(2023, 7, 12, 0, 0, 0)


def reading(reading_id, segment, observed_text, speed_pct, speed=60.0, weeks=None, loaded_at=LOADED):
    row = {f.name: None for f in READINGS.fields}
    row.update(reading_id=reading_id, segment=segment, observed_text=observed_text, speed_pct=speed_pct,
               speed=speed, loaded_at=loaded_at)
    for i, v in enumerate(weeks if weeks is not None else [float(i) for i in range(1, 13)], start=1):
        row[f"week_speed_{i}"] = v
    return tuple(row[f.name] for f in READINGS.fields)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def lookup_df(spark, rows):
    return spark.createDataFrame(rows, SEGMENT_ROADS)


# The lookup holds Segmen 1..6 once, Segmen 8 under two roads, and a padded ' Segmen 9'.
EDGE_LOOKUP = [
    ("1", "Segmen 1", "Ruas A"), ("2", "Segmen 2", "Ruas A"), ("3", "Segmen 3", "Ruas A"),
    ("4", "Segmen 4", "Ruas B"), ("5", "Segmen 5", "Ruas B"), ("6", "Segmen 6", "Ruas B"),
    ("8", "Segmen 8", "Ruas B"), ("8", "Segmen 8", "Ruas C"), ("9", " Segmen 9", "Ruas C"),
]

# Readings covering the inclusive threshold, trimming, spans over midnight, the
# hour without leading zero, unparsable times, NULLs, case and unknown names.
EDGE_READINGS = [
    (1, "Segmen 1", "7/10/2023 31500 PM", 50.0),
    (2, "Segmen 1", "7/10/2023 32000 PM", 49.99),
    (3, " Segmen 2  ", "7/10/2023 33000 PM", 70.0),
    (4, "Segmen 2", "7/10/2023 32000 PM", 10.0),
    (5, "Segmen 2", "7/10/2023 31500 PM", 60.0),
    (6, "Segmen 3", "7/10/2023 115500 PM", 80.0),
    (7, "Segmen 3", "7/11/2023 120500 AM", 80.0),
    (8, "Segmen 4", "7/10/2023 11500 AM", 55.0),
    (9, "Segmen 4", "7/10/2023 11530 AM", 55.0),
    (10, "Segmen 5", "7/10/2023 3:15:00 PM", 90.0),
    (11, "Segmen 6", "7/10/2023 31500 PM", None),
    (12, "Segmen 8", "7/10/2023 32000 PM", 65.0),
    (13, "Segmen 9", "7/10/2023 31500 PM", 65.0),
    (14, "segmen 1", "7/10/2023 40000 PM", 65.0),
    (15, "Segmen 999", "7/10/2023 31500 PM", 65.0),
    (16, None, "7/10/2023 31500 PM", 65.0),
    (17, "Segmen 1\t", "7/10/2023 31500 PM", 65.0),
]

EDGE_REPORT = [
    ("Segmen 5", None, None),
    ("Segmen 1", "15:15", 0.0),
    ("Segmen 8", "15:20", 0.0),
    ("Segmen 4", "01:15", 0.5),
    ("Segmen 3", "23:55", 10.0),
    ("Segmen 2", "15:15", 15.0),
]
