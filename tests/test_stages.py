"""Restartable stages: the clean stage's quality report and the feature stage's tables."""

from __future__ import annotations

import os

from compare import assert_same_rows, duck
from tillwise.operators.cleaning import CLEANED_LINES_SQL
from tillwise.operators.timeseries import DAILY_SERIES_SQL
from tillwise.plans import stages


def test_clean_then_features(spark, small_dir, scratch_dir):
    lines = stages.clean_stage(spark, small_dir, scratch_dir)
    con = duck(small_dir)
    first = assert_same_rows(lines, con, CLEANED_LINES_SQL)
    for part in ("cleaning_audit", "quality_kpis", "ingest_profile", "null_rates"):
        assert spark.read.json(os.path.join(scratch_dir, "quality_report", part)).count() > 0
    # A re-run replaces the tables instead of doubling them.
    again = stages.clean_stage(spark, small_dir, scratch_dir)
    assert again.count() == first

    summary = {r.table: r for r in stages.feature_stage(spark, small_dir, scratch_dir).collect()}
    assert list(summary) == stages.FEATURE_TABLES
    assert summary["train_panel"].snapshots >= 1 and summary["val_panel"].snapshots == 1
    assert summary["scoring_frame"].churn_rate is None and summary["daily_series"].snapshots is None
    assert 0 <= summary["train_panel"].churn_rate <= 1
    daily = stages.feature_tables(spark, small_dir, scratch_dir)["daily_series"]
    assert_same_rows(daily, con, DAILY_SERIES_SQL)
