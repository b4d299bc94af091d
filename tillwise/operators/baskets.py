"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.cleaning import CLEANED_LINES_SQL
from tillwise.operators.ranking import top_k_per_group
from tillwise.session import shared_dir

COMPANIONS = 5
#: Products of an order that meet its others in one piece of work.
BLOCK = 256


def product_companions(cleaned: DataFrame, companions: int = COMPANIONS) -> DataFrame:
    """Per product: the ``companions`` others that most orders hold together with it.

    A product counts once per order.  ``lift`` says how many times more orders hold
    both than if the two were bought independently.  Pairs are counted as they are
    found, so what is shuffled grows with the pairs of products, not with those of
    lines.  The products of a large order are dealt into blocks, which meet the whole
    order in tasks of their own; every order counts in full.
    """
    held = (cleaned.where("kind = 'sale' and transaction_id is not null")
            .select("transaction_id", "product_id").distinct())
    shared_dir(held.sparkSession)
    held = held.checkpoint()
    sizes = held.groupBy("transaction_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    sized = held.join(sizes, "transaction_id")
    one = sized.select("transaction_id", F.pmod(F.xxhash64("product_id"), "blocks").cast("int").alias("block"), F.col("product_id").alias("a"))
    other = sized.select("transaction_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                         F.col("product_id").alias("b"))
    pairs = (one.join(other, ["transaction_id", "block"]).where("a < b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together")))
    both = pairs.select("orders_together", F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id")))).alias("pair")
    ).select("pair.*", "orders_together")
    best = top_k_per_group(both, ("product_id",), [("orders_together", False), ("companion_id", True)], companions)

    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    every = sizes.agg(F.count(F.lit(1)).alias("every"))  # one row
    together = F.col("orders_together").cast("double")
    return (best.join(orders, "product_id")
            .join(orders.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("others")), "companion_id")
            .crossJoin(F.broadcast(every))
            .select("product_id", "rank", "companion_id", "orders_together", (100 * together / F.col("orders")).alias("share_pct"),
                    (together * F.col("every") / (F.col("orders").cast("double") * F.col("others"))).alias("lift")))


PRODUCT_COMPANIONS_SQL = f"""
WITH h AS (SELECT DISTINCT transaction_id, product_id FROM ({CLEANED_LINES_SQL}) c
           WHERE kind = 'sale' AND transaction_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM h GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
      FROM h a JOIN h b ON a.transaction_id = b.transaction_id AND a.product_id <> b.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS rank FROM p)
SELECT r.product_id, rank, companion_id, orders_together, 100.0 * orders_together / a.orders AS share_pct,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT transaction_id) FROM h) / (a.orders * b.orders) AS lift
FROM r JOIN n a ON a.product_id = r.product_id JOIN n b ON b.product_id = companion_id WHERE rank <= 5
"""
