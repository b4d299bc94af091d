"""Snapshot jobs: cutoff schedule, point-in-time features, labels and panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators import snapshots as snap
from tillwise.plans.inputs import cleaned_lines
from tillwise.session import work_path

#: What snapshots need of the cleaned lines.
LINE_COLUMNS = ["kind", "date", "customer_id", "transaction_id", "product_id", "region", "line_revenue"]

ROLES = ("train", "validation", "scoring")


def role_of(cutoffs: list[tuple[dt.datetime, str]]) -> Column:
    expr = None
    for s, role in cutoffs:
        cond = F.col("snapshot_date") == F.lit(s.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return expr if expr is not None else F.lit(None).cast("string")


class SnapshotPlan:
    """Cutoffs of a cleaned-lines frame and the panels built on them."""

    def __init__(self, cleaned: DataFrame, bounds_from: DataFrame | None = None,
                 materialize: bool = True, **params):
        # Every feature part reads the cleaned lines, and filters pushed into
        # each branch would otherwise make each re-parse and re-deduplicate the
        # extract: write them once to the shared work folder, by column, so that
        # each part reads only what it needs.
        if materialize:
            spark = cleaned.sparkSession
            path = work_path(spark, "snapshot_lines", unique=True)
            lines = cleaned.select(*LINE_COLUMNS)
            lines.write.parquet(path)
            cleaned = spark.read.schema(lines.schema).parquet(path)
        self.cleaned = cleaned
        sched_keys = ("churn_window_days", "snapshot_spacing_days", "n_train_snapshots",
                      "min_history_days")
        self.sched_params = {k: v for k, v in params.items() if k in sched_keys}
        self.churn = params.get("churn_window_days", snap.CHURN_WINDOW_DAYS)
        self.lookback = params.get("lookback_days", snap.LOOKBACK_DAYS)
        self.first_sale, self.last_sale = snap.sale_bounds(bounds_from if bounds_from is not None else cleaned)
        self.schedule = snap.schedule_from_bounds(self.first_sale, self.last_sale, **self.sched_params)
        self.scoring = snap.scoring_cutoff(self.last_sale)

    def all_cutoffs(self) -> list[tuple[dt.datetime, str]]:
        out = list(self.schedule)
        if self.scoring is not None:
            out.append((self.scoring, "scoring"))
        return out

    def features(self, cutoffs: list[tuple[dt.datetime, str]], parts=("products", "months", "gaps",
                                                                        "returns")) -> DataFrame:
        dates = sorted({s for s, _ in cutoffs})
        return snap.snapshot_features(self.cleaned, dates, self.lookback, parts)

    def labelled(self, cutoffs: list[tuple[dt.datetime, str]], parts=("products", "months", "gaps",
                                                                       "returns")) -> DataFrame:
        dates = sorted({s for s, _ in cutoffs})
        snap.check_label_windows(dates, self.last_sale, self.churn)
        return snap.with_labels(self.features(cutoffs, parts), self.cleaned, dates, self.churn)

    def training_panel(self) -> DataFrame:
        panel = snap.zero_fill_inputs(self.labelled(self.schedule))
        panel = panel.withColumn("role", role_of(self.schedule))
        return snap.typed_panel(panel, extra=["role"], tail=["churned"])

    def scoring_frame(self) -> DataFrame:
        if self.scoring is None:
            cut = []
        else:
            cut = [(self.scoring, "scoring")]
        return snap.typed_panel(snap.zero_fill_inputs(self.features(cut)))

    def all_snapshots(self) -> DataFrame:
        """The rows of both panels from one pass over the history; store them before ``panels`` parts them."""
        dates = sorted({s for s, _ in self.schedule})
        snap.check_label_windows(dates, self.last_sale, self.churn)
        rows = snap.with_labels(self.features(self.all_cutoffs()), self.cleaned, dates, self.churn)
        return snap.typed_panel(snap.zero_fill_inputs(rows), tail=["churned"])

    def panels(self, snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
        """``training_panel`` and ``scoring_frame`` as parts of stored ``all_snapshots``."""
        panel = snapshots.withColumn("role", role_of(self.schedule)).where("role is not null")
        last = F.lit(self.scoring).cast("timestamp_ntz")
        return (panel.select("role", *snap.PANEL_COLUMNS, "churned"),
                snapshots.where(F.col("snapshot_date") == last).select(*snap.PANEL_COLUMNS))

    def stored_panels(self) -> tuple[DataFrame, DataFrame]:
        """``training_panel`` and ``scoring_frame``, worked out together and written to the shared work folder."""
        rows, spark = self.all_snapshots(), self.cleaned.sparkSession
        path = work_path(spark, "snapshots", unique=True)
        rows.write.parquet(path)
        return self.panels(spark.read.schema(rows.schema).parquet(path))


def _plan(spark: SparkSession, data_dir: str, **params) -> SnapshotPlan:
    return SnapshotPlan(cleaned_lines(spark, data_dir), **params)


def snapshot_schedule(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Validation and training cutoffs with their label-window ends.

    The first and last sale do not change when repeats collapse, so the
    schedule reads the rule-filtered lines without the deduplication shuffle.
    """
    from tillwise.plans.inputs import kept_lines_with_repeats
    return snap.snapshot_schedule(kept_lines_with_repeats(spark, data_dir), **params)


def eligible_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a sale in the year before each cutoff (schedule and scoring)."""
    p = _plan(spark, data_dir)
    return p.features(p.all_cutoffs(), parts=()).select(
        "snapshot_date", "customer_id", "first_purchase", "last_purchase")


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary features of eligible customers at each cutoff."""
    p = _plan(spark, data_dir)
    f = p.features(p.all_cutoffs(), parts=("products",))
    return f.select("snapshot_date", "customer_id", "first_purchase", "last_purchase",
                    F.col("frequency").cast("bigint"), F.col("monetary").cast("decimal(38,8)"),
                    F.col("distinct_products").cast("bigint"), F.col("n_lines").cast("bigint"),
                    "recency_days", "tenure_days", "aov", "lines_per_order")


def purchase_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average whole-day gap between orders and recency relative to it."""
    p = _plan(spark, data_dir)
    return p.features(p.all_cutoffs(), parts=("gaps",)).select(
        "snapshot_date", "customer_id", "avg_gap_days", "gap_ratio")


def trailing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders in the last 90 and 365 days, and active months."""
    p = _plan(spark, data_dir)
    return p.features(p.all_cutoffs(), parts=("months",)).select(
        "snapshot_date", "customer_id", "revenue_90d", F.col("orders_90d").cast("bigint"),
        "revenue_365d", F.col("orders_365d").cast("bigint"), F.col("active_months").cast("bigint"))


def customer_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned value before each cutoff and its share of purchases."""
    p = _plan(spark, data_dir)
    return p.features(p.all_cutoffs(), parts=("returns",)).select(
        "snapshot_date", "customer_id", "returns_value", "return_rate")


def latest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of each eligible customer's latest purchase before each cutoff."""
    p = _plan(spark, data_dir)
    return p.features(p.all_cutoffs(), parts=()).select("snapshot_date", "customer_id", "region")


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """churned = 1 for eligible customers with no purchase in the following window."""
    p = _plan(spark, data_dir)
    return p.labelled(p.schedule, parts=()).select("snapshot_date", "customer_id", "churned")


def training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled snapshots of all training cutoffs and the validation cutoff."""
    return _plan(spark, data_dir).training_panel()


def scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled snapshot of currently eligible customers at the end of the data."""
    return _plan(spark, data_dir).scoring_frame()


def summarize_panels(train_val: DataFrame, scoring: DataFrame) -> DataFrame:
    """Rows, snapshot count and churn rate per role; every role gets a row."""
    both = train_val.select("role", "snapshot_date", "churned").unionByName(
        scoring.select(F.lit("scoring").alias("role"), "snapshot_date",
                       F.lit(None).cast("int").alias("churned")))
    agg = both.groupBy("role").agg(F.count(F.lit(1)).alias("rows"),
                                   F.count_distinct("snapshot_date").alias("snapshots"),
                                   F.avg("churned").alias("churn_rate"))
    roles = train_val.sparkSession.createDataFrame([(r,) for r in ROLES], "role string")
    return (roles.join(agg, "role", "left")
            .select("role", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots"),
                    F.when(F.col("role") != "scoring", F.col("churn_rate")).alias("churn_rate")))


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and churn rate of the training, validation and scoring panels."""
    p = _plan(spark, data_dir)
    return summarize_panels(*p.stored_panels())


def seasonality(train_rows: DataFrame, churn_window_days: int = snap.CHURN_WINDOW_DAYS) -> DataFrame:
    """Churn rate per training cutoff, ranked from the highest.

    One row per training cutoff (at most a dozen), so the ranking window is tiny.
    """
    agg = (train_rows.groupBy("snapshot_date")
           .agg(F.count(F.lit(1)).alias("customers"), (100.0 * F.avg("churned")).alias("churn_pct")))
    agg = agg.withColumn("label_window_end",
                         F.col("snapshot_date") + F.make_dt_interval(F.lit(churn_window_days)))
    w = Window.orderBy(F.col("churn_pct").desc_nulls_last(), "snapshot_date")
    return agg.withColumn("rate_rank", F.row_number().over(w).cast("int"))


def churn_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by training cutoff."""
    panel = _plan(spark, data_dir).training_panel()
    return seasonality(panel.where(F.col("role") == "train"))
