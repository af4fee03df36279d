"""Round trips through the file sinks and readers, and the run archive's rules."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.threshold import threshold_report
from roadpulse.schemas import REPORT
from roadpulse.sinks import sink_csv, sink_json_lines, sink_run_archive
from roadpulse.sources import scan_report_archive, scan_report_csv, scan_segment_lookup
from roadpulse.schemas import REPORT_HEADER
from tests.fixtures import EDGE_LOOKUP, EDGE_READINGS, lookup_df, reading, readings_df

# Rows shaped like a saved report: three start times, durations in whole five-minute steps.
SAVED_SHAPE = [
    ("Segmen 12", "15:20", 0.0), ("Segmen 349", "15:20", 0.0), ("Segmen 3", "15:15", 5.0),
    ("Segmen 121", "15:15", 5.0), ("Segmen 139", "15:25", 5.0), ("Segmen 379", "15:20", 10.0),
    ("Segmen 135", "15:15", 15.0),
]


def _report(spark, rows=SAVED_SHAPE):
    return spark.createDataFrame(rows, REPORT)


def test_report_parts_read_by_name_give_the_order(spark, tmp_path):
    path = str(tmp_path / "report")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sink_csv(_report(spark), path, header=REPORT_HEADER, order_by=("duration_min", "segment"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    assert len(parts) > 1
    durations = []
    for name in parts:
        with open(os.path.join(path, name)) as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "Nama Segment,waktu,Durasi diatas 50%"
        durations += [float(x.rsplit(",", 1)[1]) for x in lines[1:]]
    assert len(durations) == len(SAVED_SHAPE) and durations == sorted(durations)
    back = scan_report_csv(spark, path).select("segment", "start_time", F.col("duration_min").cast("double"))
    assert sorted(map(tuple, back.collect())) == sorted(SAVED_SHAPE)


def test_multi_part_report_loses_no_row(spark, tmp_path):
    path = str(tmp_path / "parts")
    sink_csv(_report(spark).repartition(4), path, header=REPORT_HEADER)
    back = scan_report_csv(spark, path)
    assert back.count() == len(SAVED_SHAPE)


def test_json_lines_write_null_fields(spark, tmp_path):
    path = str(tmp_path / "json")
    sink_json_lines(_report(spark, [("Segmen 5", None, None), ("Segmen 1", "15:15", 0.0)]), path)
    objs = []
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as fh:
                objs += [json.loads(line) for line in fh if line.strip()]
    assert {"segment": "Segmen 5", "start_time": None, "duration_min": None} in objs
    assert {"segment": "Segmen 1", "start_time": "15:15", "duration_min": 0.0} in objs


def test_archive_runs_coexist_and_rerun_replaces_only_itself(spark, tmp_path):
    root = str(tmp_path / "archive")
    first, second = dt.datetime(2024, 4, 1, 6, 0, 0), dt.datetime(2024, 4, 2, 6, 0, 0)
    s1 = sink_run_archive(_report(spark), root, first)
    s2 = sink_run_archive(_report(spark, SAVED_SHAPE[:2]), root, second)
    assert ":" not in s1 and ":" not in s2
    runs = scan_report_archive(spark, root)
    counts = {r.run_stamp: r["count"] for r in runs.groupBy("run_stamp").count().collect()}
    assert counts == {s1: len(SAVED_SHAPE), s2: 2}
    sink_run_archive(_report(spark, []), root, second)
    runs = scan_report_archive(spark, root)
    counts = {r.run_stamp: r["count"] for r in runs.groupBy("run_stamp").count().collect()}
    assert counts == {s1: len(SAVED_SHAPE)}
    sink_run_archive(_report(spark), root, first)
    assert scan_report_archive(spark, root).where(F.col("run_stamp") == s1).count() == len(SAVED_SHAPE)


def test_empty_report_writes_header_only(spark, tmp_path):
    path = str(tmp_path / "empty")
    sink_csv(_report(spark, []), path, header=REPORT_HEADER)
    texts = []
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as fh:
                texts.append(fh.read())
    assert "".join(texts).strip() == "Nama Segment,waktu,Durasi diatas 50%"


def test_lookup_header_is_checked(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("No;Nama Segmen;Nama Ruas\r\n1;Segmen 1;Ruas A\r\n2; Segmen 2;Ruas A\r\n")
    rows = [tuple(r) for r in scan_segment_lookup(spark, str(good)).collect()]
    assert rows == [("1", "Segmen 1", "Ruas A"), ("2", " Segmen 2", "Ruas A")]
    bad = tmp_path / "bad.csv"
    bad.write_text("No;Segment;Nama Ruas\n1;Segmen 1;Ruas A\n")
    with pytest.raises(ValueError):
        scan_segment_lookup(spark, str(bad))


def test_report_from_lookup_file(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_text("No;Nama Segmen;Nama Ruas\r\n" + "".join(f"{a};{b};{c}\r\n" for a, b, c in EDGE_LOOKUP))
    lookup = scan_segment_lookup(spark, str(path))
    readings = readings_df(spark, [reading(*r) for r in EDGE_READINGS])
    direct = threshold_report(readings, lookup_df(spark, EDGE_LOOKUP)).collect()
    assert threshold_report(readings, lookup).collect() == direct


def test_scheduled_job_from_files(spark, tmp_path):
    from roadpulse.plans.history import run_threshold_report_job

    readings_path = str(tmp_path / "readings")
    readings_df(spark, [reading(*r) for r in EDGE_READINGS]).write.parquet(readings_path)
    lookup_path = tmp_path / "lookup.csv"
    lookup_path.write_text("No;Nama Segmen;Nama Ruas\r\n" + "".join(f"{a};{b};{c}\r\n" for a, b, c in EDGE_LOOKUP))
    run_at = dt.datetime(2024, 4, 1, 6, 0, 0)
    stamp = run_threshold_report_job(spark, readings_path, str(lookup_path), str(tmp_path / "report"),
                                     str(tmp_path / "archive"), run_at)
    assert stamp == "2024-04-01_06-00-00"
    from tests.fixtures import EDGE_REPORT
    written = [tuple(r) for part in sorted((tmp_path / "report").glob("part-*"))
               for r in scan_report_csv(spark, str(part)).select("segment", "start_time", F.col("duration_min").cast("double")).collect()]
    assert written == EDGE_REPORT
    archived = scan_report_archive(spark, str(tmp_path / "archive")).where(F.col("run_stamp") == stamp)
    assert archived.count() == len(EDGE_REPORT)


def test_row_to_json_keeps_nulls(spark):
    from roadpulse.functions import row_to_json

    df = _report(spark, [("Segmen 5", None, None)])
    text = df.select(row_to_json("segment", "start_time", "duration_min")).first()[0]
    assert json.loads(text) == {"segment": "Segmen 5", "start_time": None, "duration_min": None}
    assert text.index("segment") < text.index("start_time") < text.index("duration_min")


def test_database_columns_get_their_own_names(spark):
    from roadpulse.schemas import SOURCE_COLUMNS, SOURCE_HEADER
    from roadpulse.sources.jdbc import named_readings

    table = spark.createDataFrame([tuple(map(str, range(len(SOURCE_HEADER) + 1)))], [*reversed(SOURCE_HEADER), "other"])
    row = named_readings(table).first().asDict()
    assert set(row) == set(SOURCE_COLUMNS)
    assert row["speed_pct"] == "0" and row["segment"] == str(len(SOURCE_HEADER) - 1)


def test_times_do_not_shift_in_a_session_of_another_zone(spark, tmp_path):
    from roadpulse.functions import parse_observed_time
    from roadpulse.sources import read_table
    from tests.fixtures import reading, readings_df

    readings_df(spark, [reading(1, "Segmen 1", "3/10/2024 23000 AM", 60.0)]).write.parquet(str(tmp_path / "speed_readings.parquet"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = read_table(spark, str(tmp_path), "speed_readings")
        assert str(rows.select(parse_observed_time()).first()[0]) == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
