"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillwise.plans import jobs, scores


def test_daily_customers_close_to_exact(spark, mid_dir):
    approx = jobs.approx_daily_customers(spark, mid_dir)
    exact = jobs.daily_series(spark, mid_dir).select("date", "customers", "revenue", "orders")
    j = approx.join(exact, "date", "full")
    bad = j.where(F.col("customers").isNull() | F.col("customers_approx").isNull()
                  | (F.abs(F.col("customers_approx") - F.col("customers")) > 0.05 * F.col("customers"))
                  | ((F.col("customers") < 20) & (F.col("customers_approx") != F.col("customers"))))
    assert bad.count() == 0


def test_product_counts_close_to_exact(spark, mid_dir):
    approx = jobs.approx_product_customers(spark, mid_dir)
    exact = jobs.product_summary(spark, mid_dir).select("product_id", "customers", "orders")
    j = approx.join(exact, "product_id", "full")
    off = None
    for a, e in (("customers_approx", "customers"), ("orders_approx", "orders")):
        cond = (F.col(a).isNull() | F.col(e).isNull() | (F.abs(F.col(a) - F.col(e)) > 0.05 * F.col(e))
                | ((F.col(e) < 20) & (F.col(a) != F.col(e))))
        off = cond if off is None else off | cond
    assert j.where(off).count() == 0


def test_risk_threshold_rank_bounds(spark, mid_dir):
    thr = scores.approx_risk_threshold(spark, mid_dir)
    s = scores.score_table(spark, mid_dir).dropDuplicates()
    j = s.join(thr, "snapshot_date").groupBy("snapshot_date", "n", "threshold_approx", "at_risk_customers").agg(
        F.count_if(F.col("churn_probability") < F.col("threshold_approx")).alias("below"),
        F.count_if(F.col("churn_probability") <= F.col("threshold_approx")).alias("at_or_below"),
        F.count_if(F.col("churn_probability") >= F.col("threshold_approx")).alias("flagged"),
        F.count_if(F.col("churn_probability") == F.col("threshold_approx")).alias("present"))
    for r in j.collect():
        assert r.below <= 0.905 * r.n and r.at_or_below >= 0.895 * r.n
        assert r.flagged == r.at_risk_customers and r.present > 0
