"""Restated reports, retention, outcomes of warnings, and drifting inputs on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwise.operators.drift import feature_drift
from tillwise.operators.restatements import report_restatements
from tillwise.operators.retention import cohort_retention, risk_outcomes
from tillwise.plans import jobs, model, scores

LINE = ("transaction_id string, date timestamp_ntz, customer_id string, product_id string, product_name string, "
        "quantity decimal(18,4), unit_price decimal(18,4), region string, received_at timestamp")


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _lines(spark, rows):
    """(order, date, customer, product, quantity, received)."""
    return spark.createDataFrame(
        [(o, _at(d), c, p, "MUG", Decimal(q), Decimal(5), "UK", _at(r)) for o, d, c, p, q, r in rows], LINE)


def test_late_and_repeated_lines(spark):
    # The Monday after these days is 2024-03-11.
    lines = _lines(spark, [
        ("1", "2024-03-04 00:00", "7", "10001", 2, "2024-03-05 03:00"),
        ("1", "2024-03-04 00:00", "7", "10001", 2, "2024-04-01 03:00"),     # sent again later
        ("1", "2024-03-04 00:00", "7", "10002", 1, "2024-03-11 07:00"),     # just too late, in a known order
        ("2", "2024-03-10 23:59", "7", "10001", 1, "2024-03-11 06:59:59"),  # just in time
        ("3", "2024-03-09 10:00", None, "10001", 4, "2024-03-20 03:00"),
        ("C4", "2024-03-10 10:00", None, "10001", -1, "2024-03-20 03:00"),
        ("5", "2024-03-05 10:00", None, "POST", 9, "2024-03-06 03:00"),
        ("6", "2024-03-11 00:00", None, "10001", 1, "2024-03-25 03:00"),    # next week, wholly late
        ("C7", "2024-03-20 00:00", None, "10001", -1, "2024-03-21 03:00")])  # a week without sales
    rows = report_restatements(lines).orderBy("report_date").collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2024, 3, 11), 15, 40, 2, 3, 0, -5, pytest.approx(500 / 3)),
        (dt.date(2024, 3, 18), 0, 5, 0, 1, 0, 0, None)]


def test_restated_revenue_never_falls(spark, small_dir):
    rows = jobs.report_restatements(spark, small_dir)
    assert rows.where("final_revenue < reported_revenue or final_orders < reported_orders").isEmpty()
    assert not rows.where("final_revenue > reported_revenue").isEmpty()


def _sales(spark, rows):
    return spark.createDataFrame([(k, c, _at(d), Decimal(v)) for k, c, d, v in rows],
                                 "kind string, customer_id string, date timestamp_ntz, line_revenue decimal(38,8)"
                                 ).withColumn("transaction_id", F.lit("1"))


def test_quiet_months_have_rows(spark):
    sales = _sales(spark, [
        ("sale", "a", "2023-11-30 10:00", 5), ("sale", "a", "2024-01-01 00:00", 7), ("sale", "a", "2024-01-31 00:00", 1),
        ("sale", "b", "2023-11-01 00:00", 2), ("sale", "c", "2024-01-15 00:00", 3),
        ("sale", None, "2024-05-01 00:00", 9), ("return", "b", "2024-04-01 00:00", -2)])
    rows = sorted(tuple(r) for r in cohort_retention(sales).collect())
    first, second = dt.date(2023, 11, 1), dt.date(2024, 1, 1)
    assert rows == [(first, 0, 2, 2, 100.0, 7), (first, 1, 2, 0, 0.0, 0), (first, 2, 2, 1, 50.0, 8), (second, 0, 1, 1, 100.0, 3)]
    assert cohort_retention(sales.limit(0)).collect() == []


def test_cohorts_hold_all_revenue(spark, small_dir):
    known = jobs.cleaned(spark, small_dir).where("kind = 'sale' and customer_id is not null and date is not null")
    rows = jobs.cohort_retention(spark, small_dir)
    assert rows.agg(F.sum("revenue")).first() == known.agg(F.sum("line_revenue")).first()
    assert rows.where("months_since = 0 and retention_pct != 100").isEmpty()


def test_purchases_after_warnings(spark):
    day = dt.date(2024, 1, 1)
    risk = spark.createDataFrame(
        [(day, c, i, i <= 2) for i, c in enumerate(["a", "b", "01", "1", "none"], 1)] + [(dt.date(2024, 1, 3), "a", 1, True)],
        "snapshot_date date, customer_id string, risk_rank long, at_risk boolean")
    sales = _sales(spark, [
        ("sale", "a", "2023-12-31 23:59", 5), ("sale", "a", "2024-03-31 00:00", 5),  # before and after the 90 days
        ("sale", "b", "2024-01-01 00:00", 4), ("sale", "b", "2024-03-30 23:59", 4), ("return", "a", "2024-02-01 00:00", -1),
        ("sale", "1", "2024-02-01 00:00", 6), ("sale", None, "2024-04-01 12:00", 1)])
    rows = sorted(tuple(r) for r in risk_outcomes(risk, sales).collect())
    assert rows == [(day, False, 3, 1, pytest.approx(100 / 3), 6), (day, True, 2, 1, 50.0, 8)]


def test_outcomes_count_every_scored_customer(spark, small_dir):
    found = scores.risk_outcomes(spark, small_dir).groupBy("snapshot_date").agg(F.sum("customers").alias("n"))
    every = scores.revenue_at_risk(spark, small_dir).select("snapshot_date", "customers_scored")
    assert found.count() > 0 and found.join(every, "snapshot_date").where("n != customers_scored").isEmpty()


def test_listed_customers_add_up(spark, small_dir):
    listed = scores.risk_list_changes(spark, small_dir).where("change in ('new', 'still')").groupBy("snapshot_date").count()
    every = scores.revenue_at_risk(spark, small_dir)
    assert listed.count() == every.count() - 1
    assert listed.join(every, "snapshot_date").where("count != at_risk_customers").isEmpty()
    one = scores.risk_scores(spark, small_dir).where("snapshot_date = date'2024-12-20'")
    assert scores.scoring.risk_list_changes(one).isEmpty()


def _drift(spark, train, scoring):
    rows = spark.createDataFrame([("train", float(v)) for v in train] + [("scoring", float(v)) for v in scoring]
                                 + [("validation", 99.0)], "role string, x double")
    return feature_drift(rows, ["x"]).first()


def test_distances_of_distributions(spark):
    assert tuple(_drift(spark, [0, 0, 1, 3], [0, 3])) == ("x", 1.0, 1.5, 0.25)
    assert _drift(spark, [0, 3], [0, 0, 1, 3]).distance == 0.25
    assert _drift(spark, [1, 2, 2], [2, 1, 2, 2, 2, 1]).distance == 0
    assert _drift(spark, [1, 2], [3, 4, 5]).distance == 1
    assert tuple(_drift(spark, [1, 3], [])) == ("x", 2.0, None, None)
    assert tuple(_drift(spark, [], [])) == ("x", None, None, None)


@pytest.mark.parametrize("rounds", [0, -1, 2.5, True, "3", None])
def test_rounds_are_checked_first(spark, rounds):
    with pytest.raises(ValueError, match="rounds"):
        model.churn_model_rounds(spark, "no such folder", rounds)


def test_chosen_number_of_rounds(spark, small_dir):
    rows = model.churn_model_rounds(spark, small_dir, 2)
    assert rows.select("rounds").distinct().collect() == [(2,)]
    assert rows.where("churn_probability between 0 and 1").count() == model.model_features(spark, small_dir).count()
