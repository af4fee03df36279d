"""Profile and quality jobs against DuckDB statements of the same results."""

import os

import pytest

from roadpulse.plans import profiles, quality
from tests.compare import assert_same
from tests.conftest import data_folders, data_root

CASES = [
    (profiles.segment_pct_histogram, profiles.SEGMENT_PCT_HISTOGRAM_SQL),
    (profiles.segment_hourly_profile, profiles.SEGMENT_HOURLY_PROFILE_SQL),
    (profiles.road_hourly_profile, profiles.ROAD_HOURLY_PROFILE_SQL),
    (profiles.hour_of_day_pivot, profiles.HOUR_OF_DAY_PIVOT_SQL),
    (profiles.segment_weekly_means, profiles.SEGMENT_WEEKLY_MEANS_SQL),
    (profiles.weekly_history_unpivot, profiles.WEEKLY_HISTORY_UNPIVOT_SQL),
    (profiles.week_time_alignment_check, profiles.WEEK_TIME_ALIGNMENT_CHECK_SQL),
    (profiles.segment_peak_hours, profiles.SEGMENT_PEAK_HOURS_SQL),
    (profiles.baseline_deviation, profiles.BASELINE_DEVIATION_SQL),
    (profiles.speed_anomalies, profiles.SPEED_ANOMALIES_SQL),
    (profiles.latest_reading_per_segment, profiles.LATEST_READING_PER_SEGMENT_SQL),
    (profiles.road_segment_rollup, profiles.ROAD_SEGMENT_ROLLUP_SQL),
    (profiles.road_daily_summary, profiles.ROAD_DAILY_SUMMARY_SQL),
    (profiles.segment_daily_coverage, profiles.SEGMENT_DAILY_COVERAGE_SQL),
    (profiles.load_latency_profile, profiles.LOAD_LATENCY_PROFILE_SQL),
    (profiles.redelivery_corrections, profiles.REDELIVERY_CORRECTIONS_SQL),
    (profiles.segment_speed_profile_drift, profiles.SEGMENT_SPEED_PROFILE_DRIFT_SQL),
    (quality.unknown_segments, quality.UNKNOWN_SEGMENTS_SQL),
    (quality.lookup_conflicts, quality.LOOKUP_CONFLICTS_SQL),
    (quality.reading_quality_report, quality.READING_QUALITY_REPORT_SQL),
    (quality.reading_dedup, quality.READING_DEDUP_SQL),
    (quality.readings_quarantine, quality.READINGS_QUARANTINE_SQL),
]


@pytest.mark.parametrize("folder", data_folders())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), tables, sql)
