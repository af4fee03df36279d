"""Physical plans: pushed filters, pruned scans, broadcast lookups, no Python evaluation,
and no window that holds a whole segment."""

import contextlib
import io
import os

import pytest

from roadpulse.plans import profiles, report, sequences
from tests.conftest import data_root


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_report_plan(spark):
    df = report.threshold_duration_report(spark, os.path.join(data_root(), "sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(speed_pct), GreaterThanOrEqual(speed_pct,50.0)]" in plan
    assert "ReadSchema: struct<segment:string,observed_text:string,speed_pct:double>" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "EvalPython" not in plan
    assert "HashAggregate" in plan


def test_ordered_scans_partition_by_bucket(spark):
    df = sequences.segment_reading_sequence(spark, os.path.join(data_root(), "sf0.01"))
    plan = _plan(df)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        assert "_bucket" in line


def test_sweep_reads_readings_once(spark):
    df = report.threshold_sweep(spark, os.path.join(data_root(), "sf0.01"))
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "speed_pct" in line]
    assert len(scans) == 1
    assert "GreaterThanOrEqual(speed_pct,50.0)" in scans[0]


@pytest.mark.parametrize("job", [profiles.weekly_history_unpivot, profiles.week_time_alignment_check])
def test_copies_are_dropped_without_time_texts(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.01")))
    steps = [line for line in plan.splitlines() if "Aggregate(keys=" in line]
    assert steps and not any("week_time_" in line for line in steps)
