"""Ordered per-segment jobs against DuckDB window statements of the same results."""

import os

import pytest

from roadpulse.plans import sequences
from tests.compare import assert_same
from tests.conftest import data_folders, data_root

CASES = [
    (sequences.segment_reading_sequence, sequences.SEGMENT_READING_SEQUENCE_SQL),
    (sequences.rolling_mean_pct, sequences.ROLLING_MEAN_PCT_SQL),
    (sequences.sample_gaps, sequences.SAMPLE_GAPS_SQL),
    (sequences.threshold_crossings, sequences.THRESHOLD_CROSSINGS_SQL),
    (sequences.above_threshold_episodes, sequences.ABOVE_THRESHOLD_EPISODES_SQL),
    (sequences.segment_episode_summary, sequences.SEGMENT_EPISODE_SUMMARY_SQL),
    (sequences.five_minute_gap_fill, sequences.FIVE_MINUTE_GAP_FILL_SQL),
]


@pytest.mark.parametrize("folder", data_folders())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), tables, sql)
