"""Hand-worked cases: a small CSV drop, one snapshot, and scoring edge cases.

All invoice lines and scores below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwise.operators import cleaning, scoring, snapshots
from tillwise.operators.ingest import coerce_types
from tillwise.sources.mapping import SchemaError, map_columns
from tillwise.sources.tables import read_transactions

# Made-up invoice lines: padding, a trimmed repeat, service codes, a
# cancellation, a zero price, an unreadable date and a comma inside quotes.
CSV = """invoice,invoice_date,customer_no,stock_code,description,quantity,price,country
1001,2020-01-10 10:00:00,1.0,10001, MUG ,2,5.00,UK
1001,2020-01-10 10:00:00,1.0,10001,MUG,2,5.00,UK
1001,2020-01-10 10:00:00,1.0,POST,POSTAGE,1,3.00,UK
1002,2020-01-20 09:00:00,1.0,10002A,"7"" FRAME, RED",1,20.00,UK
1003,2020-03-01 15:00:00,1.0,10001,MUG,6,5.00,France
C1004,2020-03-02 11:00:00,1.0,10001,MUG,-3,5.00,France
C1005,2020-03-02 11:05:00,1.0,POST,POSTAGE,-1,3.00,France
1006,2020-02-15 12:00:00,2.0,10002A,"7"" FRAME, RED",2,20.00,UK
1007,2020-02-15 13:00:00,,10001,MUG,4,5.00,UK
1008,2020-02-16 08:00:00,2.0,10001,MUG,-1,5.00,UK
1009,2020-02-16 08:30:00,2.0,10001,MUG,1,0.00,UK
1010,not a date,3.0,10001,MUG,1,5.00,UK
1011,2020-04-01 00:00:00,1.0,10001,BIG MUG,1,5.00,France
1012,2020-06-30 09:00:00,2.0,10001,BIG MUG,2,5.00,UK
"""

FIELD_MAP = [
    {"extract": "invoice_lines", "canonical_name": c, "source_name": s, "required": r, "date_format": None}
    for c, s, r in [("transaction_id", "invoice", True), ("date", "invoice_date", True),
                    ("customer_id", "customer_no", False), ("product_id", "stock_code", False),
                    ("product_name", "description", False), ("quantity", "quantity", True),
                    ("unit_price", "price", True), ("region", "country", False)]]


@pytest.fixture(scope="module")
def typed(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("drop") / "orders.csv"
    path.write_text(CSV)
    raw = read_transactions(spark, str(path), fmt="csv")
    return coerce_types(map_columns(raw, FIELD_MAP))


def test_missing_input_names_the_path(spark, tmp_path):
    missing = os.path.join(str(tmp_path), "nothing_here.parquet")
    with pytest.raises(FileNotFoundError, match="nothing_here"):
        read_transactions(spark, missing)


def test_header_check_lists_absent_required(spark):
    df = spark.createDataFrame([("1", "x")], "invoice string, other string")
    with pytest.raises(SchemaError) as err:
        map_columns(df, FIELD_MAP)
    assert err.value.missing == ["date", "quantity", "unit_price"]
    assert err.value.header == ["invoice", "other"]


def test_optional_column_absent_becomes_nulls(spark):
    df = spark.createDataFrame([("1", "2020-01-01 00:00:00", "1", "2")],
                               "invoice string, invoice_date string, quantity string, price string")
    out = map_columns(df, FIELD_MAP).collect()[0]
    assert out["region"] is None and out["customer_id"] is None


def test_audit_chain(typed):
    audit = cleaning.cleaning_audit(typed).orderBy("step").collect()
    assert [(r.rule, r.rows_before, r.rows_after) for r in audit] == [
        ("drop_exact_duplicates", 14, 13), ("split_cancellations", 13, 11),
        ("drop_non_product_lines", 11, 10), ("drop_non_positive_quantity", 10, 9),
        ("drop_non_positive_price", 9, 8)]


def test_quality_kpis(typed):
    k = cleaning.quality_kpis(typed).collect()[0]
    assert (k.sales_rows, k.returns_rows, k.returns_dropped) == (8, 1, 1)
    assert k.gross_revenue == Decimal("140") and k.returns_value == Decimal("-15")
    assert k.net_revenue == Decimal("125")
    assert round(k.return_rate_pct, 2) == 10.71 and round(k.retention_pct, 2) == 57.14
    assert (k.orders, k.customers, k.products) == (8, 3, 2)
    assert k.pct_with_customer == 87.5


def _snapshot(typed, cutoff):
    cleaned = cleaning.clean_lines(typed)
    feats = snapshots.snapshot_features(cleaned, [cutoff])
    return snapshots.with_labels(feats, cleaned, [cutoff]), cleaned


def test_snapshot_values(typed):
    cutoff = dt.datetime(2020, 4, 1)
    snap, _ = _snapshot(typed, cutoff)
    rows = {r.customer_id: r for r in snap.collect()}
    one, two = rows["1"], rows["2"]
    assert (one.recency_days, one.tenure_days, one.frequency, one.monetary) == (30, 81, 3, Decimal("60"))
    assert (one.avg_gap_days, one.gap_ratio, one.active_months) == (25.0, 1.2, 2)
    assert (one.returns_value, one.return_rate, one.region, one.churned) == (Decimal("15"), 0.25, "France", 0)
    assert (two.recency_days, two.tenure_days, two.frequency, two.monetary) == (45, 45, 1, Decimal("40"))
    assert (two.avg_gap_days, two.gap_ratio, two.active_months) == (45.0, 1.0, 1)
    assert (two.returns_value, two.return_rate, two.region, two.churned) == (None, 0.0, "UK", 1)


def test_label_window_must_be_complete(typed):
    _, cleaned = _snapshot(typed, dt.datetime(2020, 4, 1))
    _, last = snapshots.sale_bounds(cleaned)
    snapshots.check_label_windows([dt.datetime(2020, 4, 1)], last)
    with pytest.raises(ValueError, match="no labels for"):
        snapshots.check_label_windows([dt.datetime(2020, 4, 2)], last)


def test_features_ignore_sales_at_or_after_cutoff(spark, typed):
    cutoff = dt.datetime(2020, 3, 1)
    before, _ = _snapshot(typed, cutoff)
    extra = spark.createDataFrame(
        [("9999", dt.datetime(2020, 3, 1), "1", "10009", "LATE", Decimal(50), Decimal(9), "Spain")],
        typed.schema)
    after = snapshots.snapshot_features(cleaning.clean_lines(typed.unionByName(extra)), [cutoff])
    cols = [c for c in after.columns]
    assert sorted(map(tuple, before.select(cols).collect())) == sorted(map(tuple, after.select(cols).collect()))


def test_audit_survives_repartitioning(typed):
    a = cleaning.cleaning_audit(typed).orderBy("step").collect()
    b = cleaning.cleaning_audit(typed.repartition(7)).orderBy("step").collect()
    assert a == b


def test_ranking_metrics_worked_example(spark):
    # Made-up scores and labels.
    rows = [("a", 0.9, 1), ("b", 0.8, 0), ("c", 0.7, 1), ("d", 0.7, 0), ("e", 0.2, 1), ("f", 0.1, 0)]
    df = spark.createDataFrame(rows, "customer_id string, churn_probability double, churned int") \
        .withColumn("snapshot_date", F.lit("2024-01-01").cast("date"))
    m = scoring.ranking_metrics(df).collect()[0]
    assert m.roc_auc == pytest.approx(11 / 18)
    assert m.average_precision == pytest.approx(0.7)
    assert m.k == 1 and m.precision_at_k == 1.0


def test_top_k_rounds_half_to_even(spark):
    rows = [(f"c{i:02d}", i / 25, i % 2) for i in range(25)]
    df = spark.createDataFrame(rows, "customer_id string, churn_probability double, churned int") \
        .withColumn("snapshot_date", F.lit("2024-01-01").cast("date"))
    assert scoring.ranking_metrics(df).collect()[0].k == 2


def test_one_class_has_no_auc(spark):
    rows = [(f"c{i}", 0.5, 1) for i in range(4)]
    df = spark.createDataFrame(rows, "customer_id string, churn_probability double, churned int") \
        .withColumn("snapshot_date", F.lit("2024-01-01").cast("date"))
    m = scoring.ranking_metrics(df).collect()[0]
    assert m.roc_auc is None and m.average_precision is None and m.lift == pytest.approx(1.0)


def _risk(spark, values):
    rows = [(f"c{i}", v, 10 + i, 1 + i, Decimal(100 + i), Decimal(i), "UK") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "customer_id string, churn_probability double, recency_days int, "
                                     "frequency int, monetary decimal(18,2), revenue_365d decimal(18,2), "
                                     "region string")
    return scoring.risk_scores(df.withColumn("snapshot_date", F.lit("2024-01-01").cast("date")))


def test_threshold_interpolates_and_ties_flag_more(spark):
    import numpy as np
    values = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.8, 0.8, 0.95]
    risk = _risk(spark, values).collect()
    assert risk[0].threshold == pytest.approx(float(np.quantile(values, 0.9)))
    # h = 10 * 0.9 = 9 lands on a tied 0.8, so all three ties and 0.95 are flagged.
    assert sum(r.at_risk for r in risk) == 4
    tied = _risk(spark, [0.5] * 10).collect()
    assert all(r.at_risk for r in tied)
    ranks = sorted((r.risk_rank, r.customer_id) for r in tied)
    assert [c for _, c in ranks] == sorted(c for _, c in ranks)


def test_sales_slice_filters_and_totals(spark):
    from tillwise.operators.timeseries import sales_slice
    # Made-up regional daily rows.
    rows = [(dt.date(2024, 1, 1), "UK", Decimal("10"), 2, Decimal("5")),
            (dt.date(2024, 1, 1), "France", Decimal("30"), 1, Decimal("3")),
            (dt.date(2024, 1, 2), "UK", Decimal("20"), 0, Decimal("1")),
            (dt.date(2024, 1, 5), "uk", Decimal("99"), 9, Decimal("9"))]
    df = spark.createDataFrame(rows, "date date, region string, revenue decimal(38,8), orders bigint, "
                                     "units decimal(38,4)")
    out = {r.date: r for r in sales_slice(df, "2024-01-01", "2024-01-04", ["UK"]).collect()}
    assert set(out) == {dt.date(2024, 1, 1), dt.date(2024, 1, 2), None}
    assert out[None].revenue == Decimal("30") and out[None].trading_days == 2 and out[None].orders == 2
    assert out[dt.date(2024, 1, 2)].average_order_value == 0.0
    assert out[dt.date(2024, 1, 1)].trading_days is None
    empty = sales_slice(df, regions=["Spain"]).collect()
    assert len(empty) == 1 and empty[0].trading_days == 0 and empty[0].average_order_value == 0.0
