"""Saved-report jobs against DuckDB statements of the same results."""

import os

import pytest

from roadpulse.plans import history
from tests.compare import assert_same
from tests.conftest import data_folders, data_root

CASES = [
    (history.saved_report_history, history.SAVED_REPORT_HISTORY_SQL),
    (history.report_run_diff, history.REPORT_RUN_DIFF_SQL),
    (history.segment_report_history_stats, history.SEGMENT_REPORT_HISTORY_STATS_SQL),
    (history.report_run_archive, history.REPORT_RUN_ARCHIVE_SQL),
]


@pytest.mark.parametrize("folder", data_folders())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", data_folders())
def test_snapshot_load_keeps_every_row(spark, folder):
    from roadpulse.plans import loads

    tables = os.path.join(data_root(), folder)
    assert_same(loads.readings_snapshot_load(spark, tables), tables, loads.READINGS_SNAPSHOT_LOAD_SQL)
