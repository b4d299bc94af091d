"""Why weekly revenue changed: volume, price, and products sold in only one of two weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.cleaning import CLEANED_LINES_SQL
from tillwise.session import shared_dir


def revenue_change_drivers(cleaned: DataFrame) -> DataFrame:
    """Per seven-day period back from the last sale: revenue, that of the period before, and what made the difference.

    A product sold in both periods changes revenue by its volume, at the old average
    price, and by its price, at the new volume.  The four parts add up to the whole
    change, but for rounding.  Periods without a sale have a row too.  Sales are
    summed by product and day first; without a dated sale there are no rows.
    """
    daily = (cleaned.where("kind = 'sale' and date is not null").groupBy("product_id", F.to_date("date").alias("day"))
             .agg(F.sum("line_revenue").cast("decimal(38,8)").alias("revenue"), F.sum("quantity").cast("decimal(38,4)").alias("units")))
    shared_dir(daily.sparkSession)
    daily = daily.checkpoint()  # the bounds come from it too
    bounds = daily.agg(F.max("day").alias("last"), F.min("day").alias("first"))  # one row
    back = F.floor(F.date_diff("last", "day") / 7)
    weekly = (daily.crossJoin(F.broadcast(bounds)).groupBy("product_id", back.alias("back"))
              .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units")))

    # A product's week counts for itself and, as the one before, for the next week.
    week = F.explode(F.array(F.struct("back", F.lit(True).alias("now")), F.struct((F.col("back") - 1).alias("back"), F.lit(False).alias("now"))))
    pairs = weekly.select("product_id", "revenue", "units", week.alias("week")).groupBy("product_id", "week.back").agg(*[
        F.max(F.when(F.col("week.now") == now, F.col(c))).alias(name)
        for now, c, name in [(True, "revenue", "revenue"), (True, "units", "units"), (False, "revenue", "previous"),
                             (False, "units", "previous_units")]])

    def money(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,8)")

    units, old_units, old_revenue = (F.col(c).cast("double") for c in ("units", "previous_units", "previous"))

    def effect(value: Column) -> Column:
        return F.round(F.coalesce(F.sum(value), F.lit(0.0)), 4)

    weeks = bounds.select("last", F.explode(F.expr(
        "filter(sequence(0, int(date_diff(last, first) / 7)), w -> date_sub(last, 7 * w + 13) >= first)")).alias("back"))
    return (weeks.join(pairs, "back", "left").groupBy(F.date_sub("last", 7 * F.col("back")).alias("week_end")).agg(
        money(F.col("revenue")).alias("revenue"), money(F.col("previous")).alias("previous_revenue"),
        money(F.when(F.col("previous").isNull(), F.col("revenue"))).alias("only_current"),
        money(F.when(F.col("revenue").isNull(), -F.col("previous"))).alias("only_previous"),
        effect((units - old_units) * old_revenue / old_units).alias("volume_effect"),
        effect(F.col("revenue").cast("double") - units * old_revenue / old_units).alias("price_effect")))


REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH s AS (SELECT product_id, CAST(date AS DATE) AS day, quantity, line_revenue
           FROM ({CLEANED_LINES_SQL}) c WHERE kind = 'sale' AND date IS NOT NULL),
b AS (SELECT max(day) AS last, min(day) AS first FROM s),
w AS (SELECT CAST(last - 7 * i AS DATE) AS week_end
      FROM b, (SELECT CAST(unnest(range((SELECT last - first FROM b) // 7 + 1)) AS INTEGER) AS i) n WHERE last - 7 * i - 13 >= first),
c AS (SELECT week_end, product_id, sum(line_revenue) AS r1, CAST(sum(quantity) AS DOUBLE) AS q1
      FROM w JOIN s ON day > week_end - 7 AND day <= week_end GROUP BY 1, 2),
p AS (SELECT week_end, product_id, sum(line_revenue) AS r0, CAST(sum(quantity) AS DOUBLE) AS q0
      FROM w JOIN s ON day > week_end - 14 AND day <= week_end - 7 GROUP BY 1, 2),
j AS (SELECT * FROM c FULL JOIN p USING (week_end, product_id))
SELECT week_end, coalesce(sum(r1), 0) AS revenue, coalesce(sum(r0), 0) AS previous_revenue,
       coalesce(sum(r1) FILTER (r0 IS NULL), 0) AS only_current, coalesce(-sum(r0) FILTER (r1 IS NULL), 0) AS only_previous,
       coalesce(round(sum((q1 - q0) * CAST(r0 AS DOUBLE) / q0), 4), 0) AS volume_effect,
       coalesce(round(sum(CAST(r1 AS DOUBLE) - q1 * CAST(r0 AS DOUBLE) / q0), 4), 0) AS price_effect
FROM w LEFT JOIN j USING (week_end) GROUP BY 1
"""
