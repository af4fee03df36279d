"""Report jobs against DuckDB statements of the same results."""

import os

import pytest

from roadpulse.plans import report
from tests.compare import assert_same
from tests.conftest import data_folders, data_root

CASES = [
    (report.threshold_duration_report, report.THRESHOLD_DURATION_REPORT_SQL),
    (report.threshold_report_with_timestamp, report.THRESHOLD_REPORT_WITH_TIMESTAMP_SQL),
    (report.threshold_sweep, report.THRESHOLD_SWEEP_SQL),
    (report.threshold_report_daily, report.THRESHOLD_REPORT_DAILY_SQL),
    (report.threshold_report_by_road, report.THRESHOLD_REPORT_BY_ROAD_SQL),
    (report.top_segments_per_road, report.TOP_SEGMENTS_PER_ROAD_SQL),
    (report.segments_never_above_threshold, report.SEGMENTS_NEVER_ABOVE_THRESHOLD_SQL),
    (report.observations_projection, report.OBSERVATIONS_PROJECTION_SQL),
    (report.qualifying_observations, report.QUALIFYING_OBSERVATIONS_SQL),
    (report.enriched_history, report.ENRICHED_HISTORY_SQL),
    (report.road_threshold_timeline, report.ROAD_THRESHOLD_TIMELINE_SQL),
]


@pytest.mark.parametrize("folder", data_folders())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", data_folders())
def test_report_order_and_preview(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(report.threshold_duration_report(spark, tables), tables, report.THRESHOLD_DURATION_REPORT_SQL, ordered=True)
    assert_same(report.shortest_durations_preview(spark, tables), tables, report.SHORTEST_DURATIONS_PREVIEW_SQL, ordered=True)
