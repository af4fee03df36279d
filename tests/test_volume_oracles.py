"""Volume jobs against DuckDB statements of the same results."""

import os

import pytest

from roadpulse.plans import volume
from tests.compare import assert_same
from tests.conftest import data_folders, data_root

CASES = [
    (volume.volume_counts_typed, volume.VOLUME_COUNTS_TYPED_SQL),
    (volume.volume_hourly_totals, volume.VOLUME_HOURLY_TOTALS_SQL),
    (volume.speed_volume_hourly, volume.SPEED_VOLUME_HOURLY_SQL),
    (volume.volume_class_shares, volume.VOLUME_CLASS_SHARES_SQL),
    (volume.volume_quality_report, volume.VOLUME_QUALITY_REPORT_SQL),
    (volume.road_volume_weighted_speed, volume.ROAD_VOLUME_WEIGHTED_SPEED_SQL),
]


@pytest.mark.parametrize("folder", data_folders())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), tables, sql)
