"""A report consistent with one saved by an earlier run: same rows, formats and order of durations."""

import datetime as dt
import json
import os

from roadpulse.operators.threshold import threshold_report
from roadpulse.schemas import REPORT_HEADER
from roadpulse.sinks import sink_csv, sink_json_lines
from roadpulse.sources import scan_report_csv
from tests.fixtures import lookup_df, reading, readings_df

# The saved report: segment, first time at or above 50 percent, minutes at or above it, as written.
SAVED = [
    ("Segmen 12", "15:20", 0.0),
    ("Segmen 349", "15:20", 0.0),
    ("Segmen 177", "15:15", 5.0),
    ("Segmen 121", "15:15", 5.0),
    ("Segmen 139", "15:25", 5.0),
    ("Segmen 3", "15:15", 5.0),
    ("Segmen 277", "15:25", 5.0),
    ("Segmen 155", "15:15", 5.0),
    ("Segmen 379", "15:20", 10.0),
    ("Segmen 135", "15:15", 15.0),
    ("Segmen 239", "15:15", 15.0),
    ("Segmen 197", "15:15", 15.0),
    ("Segmen 154", "15:15", 15.0),
]

SLOTS = ["31500 PM", "32000 PM", "32500 PM", "33000 PM"]


def _inputs(spark):
    rows, rid = [], 0
    for seg, start, minutes in SAVED:
        first = dt.datetime.strptime(start, "%H:%M")
        for k, slot in enumerate(SLOTS):
            at = dt.datetime(1900, 1, 1, 15, 15) + dt.timedelta(minutes=5 * k)
            inside = first <= at <= first + dt.timedelta(minutes=minutes)
            rid += 1
            rows.append(reading(rid, seg, f"7/10/2023 {slot}", 60.0 if inside else 20.0))
    lookup = [(seg.split()[1], seg, "Ruas A") for seg, _, _ in SAVED]
    return readings_df(spark, rows), lookup_df(spark, lookup)


def test_report_matches_saved_rows(spark):
    readings, lookup = _inputs(spark)
    got = [tuple(r) for r in threshold_report(readings, lookup).collect()]
    assert sorted(got) == sorted(SAVED)
    durations = [d for _, _, d in got]
    assert durations == sorted(durations)


def test_saved_rows_round_trip_to_json(spark, tmp_path):
    readings, lookup = _inputs(spark)
    csv_path, json_path = str(tmp_path / "csv"), str(tmp_path / "json")
    sink_csv(threshold_report(readings, lookup), csv_path, header=REPORT_HEADER,
             order_by=("duration_min", "segment"))
    text = scan_report_csv(spark, csv_path)
    typed = text.selectExpr("segment", "start_time", "CAST(duration_min AS DOUBLE) AS duration_min")
    sink_json_lines(typed, json_path)
    objs = []
    for name in sorted(os.listdir(json_path)):
        if name.startswith("part-"):
            with open(os.path.join(json_path, name)) as fh:
                objs += [json.loads(line) for line in fh if line.strip()]
    assert sorted((o["segment"], o["start_time"], o["duration_min"]) for o in objs) == sorted(SAVED)
    assert all(isinstance(o["duration_min"], float) for o in objs)
