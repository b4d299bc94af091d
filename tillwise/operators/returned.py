"""Which purchase each returned unit came from.

Purchases and returns of one customer and product are read in order of time, like
a pile of boxes: a purchase puts its units on top, a return takes units off the top.
Lines are summed by order first, and only customers and products with a return are
read, up to the last one.  A task reads its rows as a stream and holds no more than
the open purchases of one customer and product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.cleaning import CLEANED_LINES_SQL

TRACED_SCHEMA = ("customer_id string, product_id string, return_id string, sale_id string, returned_at timestamp_ntz, "
                 "sold_at timestamp_ntz, units decimal(38,4), value double")

_EVENT = ["customer_id", "product_id", "at", "is_return", "transaction_id", "units", "revenue"]


def trace_returns(cleaned: DataFrame) -> DataFrame:
    """One row per return and purchase that it takes units from; units without a purchase have a null ``sale_id``.

    A return takes from purchases made no later than itself, the latest first.
    ``value`` is the return's (negative) revenue for these units.  Lines without a
    customer or a date are left out, and so are returns without positive units.
    """
    is_return = F.col("kind") == "return"
    events = (cleaned.where("customer_id is not null and date is not null")
              .groupBy("customer_id", "product_id", is_return.alias("is_return"), "transaction_id")
              .agg(F.min("date").alias("at"), F.sum(F.when(is_return, -F.col("quantity")).otherwise(F.col("quantity")))
                   .cast("decimal(38,4)").alias("units"), F.sum("line_revenue").cast("decimal(38,8)").alias("revenue"))
              .where("units > 0").repartition("customer_id", "product_id"))
    last = F.max(F.when(F.col("is_return"), F.col("at"))).over(Window.partitionBy("customer_id", "product_id"))
    needed = events.withColumn("last", last).where(F.col("at") <= F.col("last"))
    return (needed.select(*_EVENT).sortWithinPartitions("customer_id", "product_id", "at", "is_return", "transaction_id")
            .mapInArrow(_take_from_latest, TRACED_SCHEMA))


def _take_from_latest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match sorted purchases and returns; what is open goes on from batch to batch."""
    names = ["customer_id", "product_id", "return_id", "sale_id", "returned_at", "sold_at", "units", "value"]
    kinds = [pa.string()] * 4 + [pa.timestamp("us")] * 2 + [pa.decimal128(38, 4), pa.float64()]
    now, open_purchases = None, []
    for batch in batches:
        found = []
        for customer, product, at, is_return, order, units, revenue in zip(*(c.to_pylist() for c in batch.columns)):
            if (customer, product) != now:
                now, open_purchases = (customer, product), []
            if not is_return:
                open_purchases.append([order, at, units])
                continue
            left = units
            while left:
                sale, sold_at, there = open_purchases[-1] if open_purchases else (None, None, left)
                taken = min(left, there)
                left -= taken
                if taken < there:
                    open_purchases[-1][2] -= taken
                elif open_purchases:
                    open_purchases.pop()
                found.append((customer, product, order, sale, at, sold_at, taken, _share(revenue, taken, units)))
        columns = zip(*found) if found else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def _share(revenue: Decimal | None, taken: Decimal, units: Decimal) -> float | None:
    return None if revenue is None else float(revenue) * float(taken) / float(units)


#: For whole units only.  Every unit has a level in the pile; the event before a return at its level is the purchase.
TRACE_RETURNS_SQL = f"""
WITH e AS (
  SELECT customer_id, product_id, kind = 'return' AS is_return, transaction_id, min(date) AS day,
         CAST(abs(sum(quantity)) AS BIGINT) AS units, sum(line_revenue) AS revenue
  FROM ({CLEANED_LINES_SQL}) c WHERE customer_id IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL HAVING CASE WHEN is_return THEN -sum(quantity) ELSE sum(quantity) END > 0),
l AS (
  SELECT *, sum(CASE WHEN is_return THEN -units ELSE units END) OVER (
              PARTITION BY customer_id, product_id ORDER BY day, is_return, transaction_id) AS height
  FROM e SEMI JOIN (SELECT customer_id, product_id FROM e WHERE is_return) r USING (customer_id, product_id)),
u AS (
  SELECT *, unnest(range(CAST(height - CASE WHEN is_return THEN 0 ELSE units END AS BIGINT),
                         CAST(height + CASE WHEN is_return THEN units ELSE 0 END AS BIGINT))) AS level FROM l),
p AS (
  SELECT *, lag(transaction_id) OVER w AS sale_id, lag(day) OVER w AS sold_at
  FROM u WINDOW w AS (PARTITION BY customer_id, product_id, level ORDER BY day, is_return, transaction_id))
SELECT customer_id, product_id, transaction_id AS return_id, sale_id, day AS returned_at, sold_at,
       CAST(count(*) AS DECIMAL(38,4)) AS units, CAST(any_value(revenue) AS DOUBLE) * count(*) / any_value(units) AS value
FROM p WHERE is_return GROUP BY ALL
"""
