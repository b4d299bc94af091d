"""Stages on changing, empty and one-sided input; the baseline of level revenue."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from tillwise.operators import timeseries
from tillwise.plans import stages
from tillwise.plans.merge import merge_late_lines


@pytest.fixture
def folder(spark, small_dir):
    """Writes chosen lines of the small extract to a data folder of its own."""
    root = tempfile.mkdtemp(prefix="tillwise-input-")
    lines = spark.read.parquet(os.path.join(small_dir, "invoice_lines.parquet"))
    spark.read.parquet(os.path.join(small_dir, "field_map.parquet")).write.parquet(f"{root}/field_map.parquet")

    def write(condition: str, mode: str = "errorifexists") -> str:
        lines.where(condition).write.mode(mode).parquet(f"{root}/invoice_lines.parquet")
        return root
    return write


def test_changed_input_is_cleaned_again(spark, folder, scratch_dir):
    root = folder("stock_code < '3' and invoice < 'A'")
    before = stages.cleaned_tables(spark, root, scratch_dir).count()
    assert stages.cleaned_tables(spark, root, scratch_dir).count() == before
    folder("stock_code >= '3' and invoice < 'A'", "append")
    assert stages.cleaned_tables(spark, root, scratch_dir).count() > before


def test_extract_without_returns(spark, folder):
    kinds = stages.write_tables(spark, folder("invoice not like 'C%'")).select("kind").distinct().collect()
    assert [k[0] for k in kinds] == ["sale"]


def test_empty_extract(spark, folder):
    root = folder("false")
    assert stages.clean_stage(spark, root).collect() == []
    assert merge_late_lines(spark, root).collect() == []


@pytest.mark.parametrize("revenue", ["100.10", "33.33", "0.07"])
def test_level_revenue_is_no_anomaly(spark, revenue):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(d), revenue if d < 40 else "100.11") for d in range(41)]
    daily = spark.createDataFrame(days, "date date, revenue string").selectExpr(
        "date", "cast(revenue as decimal(38,8)) as revenue")
    rows = timeseries.rolling_baseline(daily).orderBy("date").collect()
    assert all(r["z_score"] is None and not r["is_anomaly"] for r in rows[:40])
    assert rows[40]["z_score"] == math.inf and rows[40]["is_anomaly"]
