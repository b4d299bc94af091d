"""Query jobs: each takes a session and a data folder and returns a DataFrame.

These are the entry points a data team schedules.  They read the landed
tables of the folder (``invoice_lines``, ``legacy_invoice_lines``,
``field_map``, ``score_runs``), compose the operators with their default
parameters and return lazy results; nothing is collected except small
configuration and scalar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import baskets, cleaning, drivers, extracts, ingest, products, restatements, retention, timeseries
from tillwise.plans.inputs import (
    CURRENT,
    LEGACY,
    cleaned_lines,
    kept_lines_with_repeats,
    profile_columns,
    raw_lines,
    typed_lines,
)
from tillwise.sources.mapping import CANONICAL_COLUMNS, map_columns
from tillwise.sources.tables import read_field_map


# ---------------------------------------------------------------- ingest

def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed invoice lines, every field as text, repeats kept."""
    return raw_lines(spark, data_dir, CURRENT)


def map_columns_job(spark: SparkSession, data_dir: str, extract: str = CURRENT) -> DataFrame:
    """An extract's columns renamed to the canonical names, text unchanged."""
    field_map = read_field_map(spark, data_dir)
    raw = raw_lines(spark, data_dir, extract)
    mapped = map_columns(raw, field_map, extract)
    return mapped.select(*[F.col(c).cast("string").alias(c) for c in CANONICAL_COLUMNS])


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped invoice lines parsed into the typed canonical schema."""
    return typed_lines(spark, data_dir)


def normalize_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw customer number with its canonical customer_id."""
    return ingest.customer_id_map(raw_lines(spark, data_dir))


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, date range, unparsed dates, column coverage and cancellations as read."""
    mapped, missing = profile_columns(spark, data_dir)
    return ingest.ingest_profile(typed_lines(spark, data_dir), mapped, missing)


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share per column before cleaning and in the cleaned sales."""
    typed = typed_lines(spark, data_dir)
    sales = cleaning.clean_lines(typed).where(F.col("kind") == "sale")
    raw = ingest.null_rate_rows(typed, "raw", CANONICAL_COLUMNS)
    clean = ingest.null_rate_rows(sales, "clean",
                                  CANONICAL_COLUMNS + ["line_revenue", "has_customer_id"])
    return ingest.rank_null_rates(raw.unionByName(clean))


def quarantine_bad_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Landed lines with unreadable required fields, with the reasons (written as
    the table ``quarantine``)."""
    from tillwise.plans.stages import quarantine
    return quarantine(spark, data_dir, output_dir)


# ---------------------------------------------------------------- cleaning

def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed lines with their number of copies."""
    return cleaning.deduplicate(typed_lines(spark, data_dir))


def split_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed lines with the cancellation flag."""
    lines = cleaning.deduplicate(typed_lines(spark, data_dir)).drop("copies")
    return cleaning.split_cancellations(lines)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines passing the product, quantity and price rules."""
    lines = cleaning.deduplicate(typed_lines(spark, data_dir)).drop("copies")
    return cleaning.clean_sales(lines)


def clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation lines of real products with signed line revenue."""
    lines = cleaning.deduplicate(typed_lines(spark, data_dir)).drop("copies")
    return cleaning.clean_returns(lines)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after each enabled cleaning rule."""
    return cleaning.cleaning_audit(typed_lines(spark, data_dir))


def quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline quality and revenue figures of the cleaning run."""
    return cleaning.quality_kpis(typed_lines(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales and returns, one row per kept distinct line."""
    return cleaned_lines(spark, data_dir)


# ---------------------------------------------------------------- series

def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, orders, units, customers and returns of trading days."""
    return timeseries.daily_series(cleaned_lines(spark, data_dir))


def daily_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales figures per region."""
    return timeseries.daily_by_region(cleaned_lines(spark, data_dir))


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series scored against the previous 28 trading days."""
    return timeseries.rolling_baseline(daily_series(spark, data_dir))


def revenue_anomalies(spark: SparkSession, data_dir: str, from_date=None, to_date=None) -> DataFrame:
    """Spike and drop days of the rolling baseline."""
    return timeseries.revenue_anomalies(rolling_baseline(spark, data_dir), from_date, to_date)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of evaluated and anomalous trading days."""
    return timeseries.anomaly_summary(rolling_baseline(spark, data_dir))


def regional_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual region-days against each region's own baseline."""
    return timeseries.regional_anomalies(daily_by_region(spark, data_dir))


def sales_slice(spark: SparkSession, data_dir: str, from_date=None, to_date=None, regions=()) -> DataFrame:
    """Daily revenue, orders and units for a date range and regions, with a total row."""
    return timeseries.sales_slice(daily_by_region(spark, data_dir), from_date, to_date, regions)


def slice_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days and regions that sales can be sliced by; repeats don't matter, so none are collapsed."""
    return timeseries.slice_options(kept_lines_with_repeats(spark, data_dir))


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and orders with a sketch-based customer count."""
    return timeseries.approx_daily_customers(cleaned_lines(spark, data_dir))


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late lines changed each week's figures after the Monday report."""
    return restatements.report_restatements(typed_lines(spark, data_dir, keep=("received_at",)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first purchase, and what they buy in each later month."""
    return retention.cohort_retention(cleaned_lines(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each week's revenue changed: volume, price, and products sold in only one of the two weeks."""
    return drivers.revenue_change_drivers(cleaned_lines(spark, data_dir))


# ---------------------------------------------------------------- products

def product_companions(spark: SparkSession, data_dir: str, companions: int = baskets.COMPANIONS) -> DataFrame:
    """The products most often bought in the same order, for every product."""
    return baskets.product_companions(cleaned_lines(spark, data_dir), companions)


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sold product: name, revenue, units, orders, customers and returns."""
    return products.product_summary(cleaned_lines(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str, n: int = products.TOP_N) -> DataFrame:
    """The n best-selling products by revenue."""
    return products.top_products_by_revenue(product_summary(spark, data_dir), n)


def top_products_by_return_rate(spark: SparkSession, data_dir: str, n: int = products.TOP_N,
                                min_orders: int = products.MIN_ORDERS) -> DataFrame:
    """The n most-returned products among those with enough orders."""
    return products.top_products_by_return_rate(product_summary(spark, data_dir), n, min_orders)


def revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue share by product rank."""
    return products.revenue_pareto(product_summary(spark, data_dir))


def approx_product_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product revenue with sketch-based customer and order counts."""
    return products.approx_product_customers(cleaned_lines(spark, data_dir))


# ---------------------------------------------------------------- extracts

def ingest_extracts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Both extracts mapped through field_map, parsed, and combined without repeats.

    Each extract's header is checked against field_map before rows are read;
    the combined canonical lines are written as the table ``canonical_lines``
    inside ``output_dir`` (default a folder under the shared checkpoint folder)
    and returned as re-read.
    """
    from tillwise.session import work_path
    from tillwise.sources.sinks import month_of, read_back, write_table
    current = typed_lines(spark, data_dir, CURRENT)
    legacy = typed_lines(spark, data_dir, LEGACY)
    lines = extracts.union_distinct(current, legacy)
    path = f"{output_dir.rstrip('/')}/canonical_lines" if output_dir else work_path(spark, "canonical_lines", unique=True)
    write_table(lines.withColumn("month", month_of()), path, partition_by=["month"])
    return read_back(spark, path, CANONICAL_COLUMNS)


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month: lines in both extracts, only in the current one, only in the legacy one."""
    return extracts.reconcile_months(typed_lines(spark, data_dir, CURRENT),
                                     typed_lines(spark, data_dir, LEGACY))
