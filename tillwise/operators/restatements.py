"""How much late lines change a weekly report after it was made.

Every distinct line keeps the time it first arrived, and belongs to the report of
the Monday after its date.  A report made at some time holds the lines that had
arrived by then, so one pass gives all reports as they were and as they are now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import safe_ratio
from tillwise.operators.cleaning import CLEANED_LINES_SQL, TYPED_LINES_SQL, by_order, line_revenue, tag_rules
from tillwise.sources.mapping import CANONICAL_COLUMNS

#: Reports are made on Mondays at this hour, on the clock that stamps arrivals.
REPORT_HOUR = 7


def report_restatements(typed: DataFrame, report_hour: int = REPORT_HOUR, **rules) -> DataFrame:
    """Per Monday report: revenue, orders and returns as reported and as known today.

    ``typed`` has a ``received_at`` beside the parsed columns.  A line that is sent
    again later counts from its first arrival.  Weeks without a sale have no row.
    """
    arrived = by_order(typed).groupBy(*CANONICAL_COLUMNS).agg(F.min("received_at").cast("timestamp_ntz").alias("arrived"))
    monday = F.date_add(F.trunc("date", "week"), 7)
    made = monday.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(report_hour))
    lines = tag_rules(arrived, **rules).where("kind is not null and date is not null").select(
        monday.alias("report_date"), "kind", "transaction_id", line_revenue().alias("revenue"),
        F.coalesce(F.col("arrived") < made, F.lit(False)).alias("reported"))

    # By order first: distinct orders are then plain counts.
    orders = lines.groupBy("report_date", "kind", "transaction_id", "reported").agg(F.sum("revenue").alias("revenue"))
    orders = orders.groupBy("report_date", "kind", "transaction_id").agg(
        F.sum(F.when(F.col("reported"), F.col("revenue"))).alias("early"), F.sum("revenue").alias("revenue"),
        F.max("reported").alias("reported"))

    def amount(kind: str, column: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(column))), F.lit(0)).cast("decimal(38,8)")

    order = (F.col("kind") == "sale") & F.col("transaction_id").isNotNull()
    weeks = orders.groupBy("report_date").agg(
        amount("sale", "early").alias("reported_revenue"), amount("sale", "revenue").alias("final_revenue"),
        F.count_if(order & F.col("reported")).alias("reported_orders"), F.count_if(order).alias("final_orders"),
        amount("return", "early").alias("reported_returns"), amount("return", "revenue").alias("final_returns"),
        F.max(F.col("kind") == "sale").alias("sold"))
    change = safe_ratio(F.col("final_revenue") - F.col("reported_revenue"), F.col("reported_revenue"))
    return weeks.where("sold").drop("sold").withColumn("revenue_change_pct", 100 * change)


REPORT_RESTATEMENTS_SQL = f"""
WITH mondays AS (
  SELECT DISTINCT CAST(date_trunc('week', date) AS DATE) + 7 AS report_date
  FROM ({CLEANED_LINES_SQL}) c WHERE kind = 'sale' AND date IS NOT NULL),
t AS ({TYPED_LINES_SQL.replace("FROM invoice_lines", ", received_at FROM invoice_lines")}),
d AS (
  SELECT transaction_id, date, quantity * unit_price AS revenue, min(received_at) AS arrived,
         coalesce(starts_with(transaction_id, 'C'), false) AS is_return
  FROM t WHERE date IS NOT NULL AND regexp_matches(product_id, '^\\d{{5}}')
  GROUP BY transaction_id, date, customer_id, product_id, product_name, quantity, unit_price, region
  HAVING is_return OR (quantity > 0 AND unit_price > 0)),
w AS (
  SELECT report_date, d.*, arrived < report_date + INTERVAL 7 HOUR AS early
  FROM mondays JOIN d ON d.date >= report_date - 7 AND d.date < report_date),
s AS (
  SELECT report_date,
         coalesce(sum(revenue) FILTER (NOT is_return AND early), 0) AS reported_revenue,
         coalesce(sum(revenue) FILTER (NOT is_return), 0) AS final_revenue,
         count(DISTINCT transaction_id) FILTER (NOT is_return AND early) AS reported_orders,
         count(DISTINCT transaction_id) FILTER (NOT is_return) AS final_orders,
         coalesce(sum(revenue) FILTER (is_return AND early), 0) AS reported_returns,
         coalesce(sum(revenue) FILTER (is_return), 0) AS final_returns
  FROM w GROUP BY report_date)
SELECT *, 100.0 * CAST(final_revenue - reported_revenue AS DOUBLE)
          / nullif(CAST(reported_revenue AS DOUBLE), 0) AS revenue_change_pct
FROM s
"""
