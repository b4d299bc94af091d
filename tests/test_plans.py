"""Plan checks: no Python in the hot paths, pushed-down scans, bounded windows."""

from __future__ import annotations
from tillwise.operators.extracts import union_distinct
from tillwise.plans import features, jobs
from tillwise.plans.inputs import LEGACY, typed_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.daily_series(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "invoice_lines" in line]
    assert scan, plan
    assert "source_file" not in scan[0] and "received_at" not in scan[0]


def test_snapshot_windows_are_partitioned(spark, small_dir):
    plan = _plan(features.training_panel(spark, small_dir))
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition" in line:
            assert "customer_id" in line, line


def test_lines_are_not_grouped_where_they_are_read(spark, small_dir):
    """Otherwise a task's memory grows with the part of the file that it reads."""
    for job in (jobs.split_cancellations, jobs.extract_reconciliation, jobs.report_restatements,
                jobs.approx_daily_customers):
        plan = _plan(job(spark, small_dir))
        assert "Aggregate" not in plan[plan.rindex("Exchange"):], plan
    both = union_distinct(typed_lines(spark, small_dir), typed_lines(spark, small_dir, LEGACY))
    plan = _plan(both)
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):], plan
