"""Connected components by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots; a root is its component's smallest node.

    Large-star and small-star steps by turns move every link closer to the
    smallest node around it, until each component is a star.  Each step joins
    links with one value for each node, so no task holds a node's neighbours.
    """
    links = stored(_pointing_down(links), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _pointing_down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(_pointing_down(small.unionByName(least.withColumnRenamed("least", "b"))), "links")


def _pointing_down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller, without loops."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
