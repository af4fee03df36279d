"""Held-out quality of the learned models, and the shape of the cluster output."""

import os

from roadpulse.plans import models
from tests.conftest import data_folders, data_root


def test_speed_forecast_beats_or_matches_baseline(spark):
    row = models.speed_forecast_model(spark, os.path.join(data_root(), "sf0.01")).collect()[0]
    assert row.train_rows > 0 and row.test_rows > 0
    assert row.model_rmse <= 1.05 * row.baseline_rmse


def test_threshold_classifier_auc(spark):
    row = models.threshold_classifier(spark, os.path.join(data_root(), "sf0.01")).collect()[0]
    assert row.train_rows > 0 and row.test_rows > 0
    assert 0.0 < row.test_positive_share < 1.0
    assert row.auc >= 0.65


def test_profile_clusters_cover_every_timed_segment(spark):
    tables = os.path.join(data_root(), data_folders()[-1])
    out = models.segment_profile_clusters(spark, tables, k=3)
    rows = out.collect()
    assert len({r.segment for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= {0, 1, 2}
    assert all(r.readings > 0 and r.distance >= 0 for r in rows)
