"""What customers do later: retention by first month, and purchases after a churn warning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.cleaning import CLEANED_LINES_SQL
from tillwise.operators.scoring import RISK_SCORES_SQL
from tillwise.operators.snapshots import known_sales
from tillwise.session import shared_dir

#: Days after a score within which a purchase disproves the warning.
OUTCOME_DAYS = 90


def cohort_retention(cleaned: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many customers buy, and for how much.

    Every cohort has a row for each month up to the latest sale's, also without
    activity.  Sales are summed by customer and month first, so a customer is a
    few rows at most, one for each month.
    """
    monthly = (known_sales(cleaned).groupBy("customer_id", F.trunc("date", "month").alias("month"))
               .agg(F.sum("line_revenue").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = (monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month")
             .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")))
    # One row for each pair of months; stored, as the grid below is laid out from it.
    shared_dir(cells.sparkSession)
    cells = cells.checkpoint()
    latest = cells.agg(F.max("month").alias("latest"))
    cohorts = cells.where(F.col("month") == F.col("cohort_month")).select("cohort_month", F.col("active").alias("cohort_customers"))
    since = F.months_between("latest", "cohort_month").cast("int")
    grid = (cohorts.crossJoin(F.broadcast(latest))
            .select("cohort_month", "cohort_customers", F.explode(F.sequence(F.lit(0), since)).alias("months_since"))
            .withColumn("month", F.add_months("cohort_month", F.col("months_since"))))
    active = F.coalesce("active", F.lit(0))
    return grid.join(cells, ["cohort_month", "month"], "left").select(
        "cohort_month", "months_since", "cohort_customers", active.alias("active_customers"),
        (100.0 * active / F.col("cohort_customers")).alias("retention_pct"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,8)").alias("revenue"))


def risk_outcomes(risk: DataFrame, cleaned: DataFrame, outcome_days: int = OUTCOME_DAYS) -> DataFrame:
    """Per scoring cutoff and warning: how many customers bought again within ``outcome_days``, and for how much.

    ``risk`` has one row for each cutoff and customer.  Cutoffs whose window goes on
    beyond the latest sale are left out.  Sales are summed by customer and day first,
    so the join meets at most one row for each day, however much a customer buys.
    """
    daily = (cleaned.where("kind = 'sale' and date is not null").groupBy("customer_id", F.to_date("date").alias("day"))
             .agg(F.sum("line_revenue").alias("revenue"), F.max("date").alias("last")))
    shared_dir(daily.sparkSession)
    daily = daily.checkpoint()
    latest = daily.agg(F.max("last").alias("latest"))
    scored = risk.select("snapshot_date", "at_risk", "risk_rank", F.col("customer_id").alias("scored"))
    closed = scored.crossJoin(F.broadcast(latest)).where(
        F.date_add("snapshot_date", outcome_days).cast("timestamp_ntz") <= F.col("latest"))
    later = ((F.col("scored") == F.col("customer_id")) & (F.col("day") >= F.col("snapshot_date"))
             & (F.col("day") < F.date_add("snapshot_date", outcome_days)))
    customers = (closed.join(daily, later, "left").groupBy("snapshot_date", "at_risk", "scored", "risk_rank")
                 .agg(F.sum("revenue").alias("revenue"), F.count("day").alias("days")))
    bought = F.count_if(F.col("days") > 0)
    return customers.groupBy("snapshot_date", "at_risk").agg(
        F.count(F.lit(1)).alias("customers"), bought.alias("bought_again"),
        (100.0 * bought / F.count(F.lit(1))).alias("bought_again_pct"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,8)").alias("revenue_after"))


COHORT_RETENTION_SQL = f"""
WITH s AS (SELECT customer_id, CAST(date_trunc('month', date) AS DATE) AS month, line_revenue
           FROM ({CLEANED_LINES_SQL}) c WHERE kind = 'sale' AND customer_id IS NOT NULL AND date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM s GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_customers FROM f GROUP BY 1),
g AS (SELECT cohort_month, cohort_customers, CAST(unnest(range(
        date_diff('month', cohort_month, (SELECT max(month) FROM s)) + 1)) AS INTEGER) AS months_since FROM n),
a AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
             count(DISTINCT customer_id) AS active, sum(line_revenue) AS revenue
      FROM s JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, cohort_customers, coalesce(active, 0) AS active_customers,
       100.0 * coalesce(active, 0) / cohort_customers AS retention_pct,
       CAST(coalesce(revenue, 0) AS DECIMAL(38,8)) AS revenue
FROM g LEFT JOIN a USING (cohort_month, months_since)
"""

RISK_OUTCOMES_SQL = f"""
WITH s AS (SELECT customer_id, date, line_revenue FROM ({CLEANED_LINES_SQL}) c WHERE kind = 'sale'),
r AS (SELECT snapshot_date, customer_id, at_risk,
             (SELECT sum(line_revenue) FROM s WHERE s.customer_id = r.customer_id AND date >= snapshot_date
              AND date < snapshot_date + INTERVAL 90 DAY) AS revenue
      FROM ({RISK_SCORES_SQL}) r WHERE snapshot_date + INTERVAL 90 DAY <= (SELECT max(date) FROM s))
SELECT snapshot_date, at_risk, count(*) AS customers, count(revenue) AS bought_again,
       100.0 * count(revenue) / count(*) AS bought_again_pct,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,8)) AS revenue_after
FROM r GROUP BY 1, 2
"""
