"""Daily series, rolling revenue baselines and anomaly flags.

A daily series has one row per trading day (per group), so it is bounded by
the calendar, not by the number of lines: the rolling windows below run over
at most a few thousand rows per group even when the lines are petabytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Defaults of the rolling baseline.
WINDOW_DAYS = 28
MIN_PERIODS = 14
Z_THRESHOLD = 2.5

def _zero_money():
    return F.lit(0).cast("decimal(38,8)")


def daily_series(cleaned: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per calendar day (and ``by`` group) with a sale: revenue, orders, units,
    known customers and signed returns (0 if none).

    Sales and returns are aggregated in one pass with conditional aggregates;
    returns on a day without sales appear nowhere, matching a left join of
    returns onto sale days.  Lines with a null date (or null ``by`` key) are left out.
    """
    sale = F.col("kind") == "sale"
    dated = cleaned.where(F.col("date").isNotNull())
    for k in by:
        dated = dated.where(F.col(k).isNotNull())
    agg = (dated.groupBy(F.to_date("date").alias("date"), *by)
           .agg(F.count_if(sale).alias("_sale_lines"),
                F.sum(F.when(sale, F.col("line_revenue"))).alias("revenue"),
                F.count_distinct(F.when(sale, F.col("transaction_id"))).alias("orders"),
                F.sum(F.when(sale, F.col("quantity"))).alias("units"),
                F.count_distinct(F.when(sale, F.col("customer_id"))).alias("customers"),
                F.sum(F.when(F.col("kind") == "return", F.col("line_revenue"))).alias("returns_value")))
    return agg.where(F.col("_sale_lines") > 0).select(
        "date", *by,
        F.col("revenue").cast("decimal(38,8)").alias("revenue"),
        "orders",
        F.col("units").cast("decimal(38,4)").alias("units"),
        "customers",
        F.coalesce(F.col("returns_value"), _zero_money()).cast("decimal(38,8)").alias("returns_value"))


def daily_by_region(cleaned: DataFrame) -> DataFrame:
    """Per day and region with a sale: revenue, orders, units and customers."""
    return daily_series(cleaned, by=("region",)).select(
        "date", "region", "revenue", "orders", "units", "customers")


def rolling_baseline(daily: DataFrame, by: tuple[str, ...] = (), window_days: int = WINDOW_DAYS,
                     min_periods: int = MIN_PERIODS, z_threshold: float = Z_THRESHOLD) -> DataFrame:
    """Score each day's revenue against the previous ``window_days`` trading days.

    The baseline is the mean and sample deviation of up to ``window_days``
    preceding rows (the day itself excluded), null while fewer than
    ``min_periods`` precede.  With a flat baseline z is signed infinity when
    revenue differs and null when it equals the mean.
    """
    w = Window.partitionBy(*by).orderBy("date").rowsBetween(-window_days, -1)
    rev = F.col("revenue").cast("double")
    n = F.count(rev).over(w)
    # Flatness is decided on the exact amounts: a mean of equal doubles can differ from them in its last bits.
    level = F.when((F.min("revenue").over(w) == F.max("revenue").over(w)) & (n > 1), F.min("revenue").over(w))
    mean = F.when(n >= min_periods, F.coalesce(level.cast("double"), F.avg(rev).over(w)))
    std = F.when(n >= min_periods, F.when(level.isNotNull(), 0.0).otherwise(F.stddev_samp(rev).over(w)))
    out = daily.withColumns({"expected_revenue": mean, "baseline_std": std, "_level": level})
    z = (F.when(F.col("baseline_std").isNull(), F.lit(None).cast("double"))
         .when(F.col("_level").isNull(), (F.col("revenue").cast("double") - F.col("expected_revenue")) / F.col("baseline_std"))
         .when(F.col("revenue") > F.col("_level"), F.lit(float("inf")))
         .when(F.col("revenue") < F.col("_level"), F.lit(float("-inf"))))
    out = out.withColumn("z_score", z).drop("_level")
    return out.withColumn("is_anomaly",
                          F.coalesce(F.abs(F.col("z_score")) > z_threshold, F.lit(False)))


def flag_direction(baseline: DataFrame) -> DataFrame:
    """Flagged rows with direction and deviation from the expected revenue."""
    return (baseline.where(F.col("is_anomaly"))
            .withColumns({
                "direction": F.when(F.col("z_score") > 0, F.lit("spike")).otherwise(F.lit("drop")),
                "deviation": F.col("revenue").cast("double") - F.col("expected_revenue")}))


def revenue_anomalies(baseline: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Spike and drop days of a rolling baseline, optionally within an inclusive date range."""
    flagged = flag_direction(baseline)
    if from_date is not None:
        flagged = flagged.where(F.col("date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        flagged = flagged.where(F.col("date") <= F.lit(to_date).cast("date"))
    return flagged.select("date", "revenue", "expected_revenue", "z_score", "direction",
                          "deviation", "orders")


def anomaly_summary(baseline: DataFrame) -> DataFrame:
    """Counts of trading days, evaluated days, anomalies, spikes and drops."""
    return baseline.agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.count("z_score").alias("days_evaluated"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.count_if(F.col("is_anomaly") & (F.col("z_score") > 0)).alias("spikes"),
        F.count_if(F.col("is_anomaly") & ~(F.col("z_score") > 0)).alias("drops"))


def regional_anomalies(daily_region: DataFrame, **params) -> DataFrame:
    """Flagged region-days against each region's own rolling baseline."""
    base = rolling_baseline(daily_region, by=("region",), **params)
    return flag_direction(base).select("region", "date", "revenue", "expected_revenue",
                                       "z_score", "direction", "deviation")


def sales_slice(daily_region: DataFrame, from_date=None, to_date=None, regions=()) -> DataFrame:
    """Daily revenue, orders and units over a date range and region list, plus a
    total row (date null) with the number of trading days.

    An empty region list keeps every region.  Orders are summed over regions,
    as the regional table counts them.  The input has one row per day and
    region, so the single-row total is a cheap global aggregate.
    """
    rows = daily_region
    if from_date is not None:
        rows = rows.where(F.col("date") >= F.lit(str(from_date)).cast("date"))
    if to_date is not None:
        rows = rows.where(F.col("date") <= F.lit(str(to_date)).cast("date"))
    if regions:
        rows = rows.where(F.col("region").isin(list(regions)))
    per_day = rows.groupBy("date").agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"),
                                       F.sum("units").alias("units"))
    total = per_day.agg(F.lit(None).cast("date").alias("date"),
                        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
                        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
                        F.count(F.lit(1)).alias("trading_days"))
    both = per_day.withColumn("trading_days", F.lit(None).cast("bigint")).unionByName(total)
    return both.select(
        "date", F.col("revenue").cast("decimal(38,8)").alias("revenue"),
        F.col("orders").cast("bigint").alias("orders"), F.col("units").cast("decimal(38,4)").alias("units"),
        F.col("trading_days").cast("bigint").alias("trading_days"),
        F.coalesce(F.try_divide(F.col("revenue").cast("double"), F.col("orders").cast("double")),
                   F.lit(0.0)).alias("average_order_value"))


def slice_options(cleaned: DataFrame) -> DataFrame:
    """One row: the first and last day with a sale, and the regions that had one, sorted."""
    sales = cleaned.where((F.col("kind") == "sale") & F.col("date").isNotNull())
    return sales.agg(F.to_date(F.min("date")).alias("date_min"), F.to_date(F.max("date")).alias("date_max"),
                     F.sort_array(F.collect_set("region")).alias("regions"))


def approx_daily_customers(cleaned: DataFrame, lg_nom_entries: int = 16) -> DataFrame:
    """Daily revenue and orders with a mergeable distinct-customer estimate.

    A theta sketch is exact while a day has fewer than 2**lg_nom_entries
    customers and stays within about 1% beyond; sketches combine map-side, so
    one hot customer or day does not concentrate work in a task.
    """
    sale = cleaned.where((F.col("kind") == "sale") & F.col("date").isNotNull())
    return (sale.groupBy(F.to_date("date").alias("date"))
            .agg(F.sum("line_revenue").cast("decimal(38,8)").alias("revenue"),
                 F.count_distinct("transaction_id").alias("orders"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_nom_entries))
                 .cast("bigint").alias("customers_approx")))


# ---------------------------------------------------------------- DuckDB statements

def _daily_sql(by: str = "") -> str:
    from tillwise.operators.cleaning import CLEANED_LINES_SQL
    key = f", {by}" if by else ""
    where = f" AND {by} IS NOT NULL" if by else ""
    return f"""
WITH c AS ({CLEANED_LINES_SQL}),
s AS (SELECT CAST(date AS DATE) AS date{key},
             CAST(sum(line_revenue) AS DECIMAL(38,8)) AS revenue,
             count(DISTINCT transaction_id) AS orders,
             CAST(sum(quantity) AS DECIMAL(38,4)) AS units,
             count(DISTINCT customer_id) AS customers
      FROM c WHERE kind = 'sale' AND date IS NOT NULL{where} GROUP BY ALL),
r AS (SELECT CAST(date AS DATE) AS date{key}, sum(line_revenue) AS rv
      FROM c WHERE kind = 'return' AND date IS NOT NULL{where} GROUP BY ALL)
SELECT s.*, CAST(coalesce(r.rv, 0) AS DECIMAL(38,8)) AS returns_value
FROM s LEFT JOIN r USING (date{key})
"""


def _baseline_sql(daily: str, by: str = "") -> str:
    part = f"PARTITION BY {by} " if by else ""
    return f"""
WITH d AS ({daily}),
w AS (SELECT d.*, count(revenue) OVER win AS cnt, avg(CAST(revenue AS DOUBLE)) OVER win AS m,
             stddev_samp(CAST(revenue AS DOUBLE)) OVER win AS sd,
             CASE WHEN min(revenue) OVER win = max(revenue) OVER win AND count(revenue) OVER win > 1
                  THEN min(revenue) OVER win END AS level
      FROM d WINDOW win AS ({part}ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
x AS (SELECT * EXCLUDE (cnt, m, sd),
             CASE WHEN cnt >= 14 THEN coalesce(CAST(level AS DOUBLE), m) END AS expected_revenue,
             CASE WHEN cnt >= 14 THEN CASE WHEN level IS NULL THEN sd ELSE 0 END END AS baseline_std
      FROM w),
z AS (SELECT * EXCLUDE (level), CASE WHEN baseline_std IS NULL THEN NULL
                     WHEN level IS NULL THEN (CAST(revenue AS DOUBLE) - expected_revenue) / baseline_std
                     WHEN revenue > level THEN CAST('inf' AS DOUBLE)
                     WHEN revenue < level THEN CAST('-inf' AS DOUBLE) END AS z_score
      FROM x)
SELECT *, coalesce(abs(z_score) > 2.5, false) AS is_anomaly FROM z
"""


DAILY_SERIES_SQL = _daily_sql()
DAILY_BY_REGION_SQL = (
    "SELECT date, region, revenue, orders, units, customers FROM (" + _daily_sql("region") + ") q")
ROLLING_BASELINE_SQL = _baseline_sql(DAILY_SERIES_SQL)
REVENUE_ANOMALIES_SQL = f"""
SELECT date, revenue, expected_revenue, z_score,
       CASE WHEN z_score > 0 THEN 'spike' ELSE 'drop' END AS direction,
       CAST(revenue AS DOUBLE) - expected_revenue AS deviation, orders
FROM ({ROLLING_BASELINE_SQL}) b WHERE is_anomaly
"""
ANOMALY_SUMMARY_SQL = f"""
SELECT count(*) AS trading_days, count(z_score) AS days_evaluated,
       count(*) FILTER (is_anomaly) AS anomalies,
       count(*) FILTER (is_anomaly AND z_score > 0) AS spikes,
       count(*) FILTER (is_anomaly AND NOT (z_score > 0)) AS drops
FROM ({ROLLING_BASELINE_SQL}) b
"""
REGIONAL_ANOMALIES_SQL = f"""
SELECT region, date, revenue, expected_revenue, z_score,
       CASE WHEN z_score > 0 THEN 'spike' ELSE 'drop' END AS direction,
       CAST(revenue AS DOUBLE) - expected_revenue AS deviation
FROM ({_baseline_sql(DAILY_BY_REGION_SQL, 'region')}) b WHERE is_anomaly
"""

SALES_SLICE_SQL = f"""
WITH d AS ({DAILY_BY_REGION_SQL}),
p AS (SELECT date, sum(revenue) AS revenue, sum(orders) AS orders, sum(units) AS units FROM d GROUP BY date)
SELECT date, CAST(revenue AS DECIMAL(38,8)) AS revenue, CAST(orders AS BIGINT) AS orders,
       CAST(units AS DECIMAL(38,4)) AS units, CAST(NULL AS BIGINT) AS trading_days,
       coalesce(CAST(revenue AS DOUBLE) / nullif(orders, 0), 0) AS average_order_value
FROM p
UNION ALL
SELECT NULL, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,8)), CAST(coalesce(sum(orders), 0) AS BIGINT),
       CAST(coalesce(sum(units), 0) AS DECIMAL(38,4)), count(*),
       coalesce(CAST(sum(revenue) AS DOUBLE) / nullif(sum(orders), 0), 0)
FROM p
"""

SLICE_OPTIONS_SQL = f"""
SELECT (SELECT min(date) FROM ({DAILY_SERIES_SQL}) d) AS date_min,
       (SELECT max(date) FROM ({DAILY_SERIES_SQL}) d) AS date_max,
       coalesce((SELECT list(DISTINCT region ORDER BY region) FROM ({DAILY_BY_REGION_SQL}) r), []) AS regions
"""
