"""Stage tables in the shared folder, and ranks and running totals over large groups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import work_path

#: Rows that one task ranks; more rows make more parts, not larger ones.
ROWS_PER_PART = 100_000


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and read it back.

    Later steps read the stored rows, so a lost executor costs no more than the
    step at hand, and every later read sees the same rows.
    """
    path = work_path(df.sparkSession, name, unique=True)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_bits(n_rows: int, rows_per_part: int = ROWS_PER_PART) -> int:
    """Leading hash bits that cut ``n_rows`` into parts of about ``rows_per_part``."""
    return max(0, math.ceil(math.log2(max(1, n_rows) / rows_per_part)))


def ranked(df: DataFrame, by: Sequence[str], part: Column, order: Sequence[str | Column],
           rank: str, sums: dict[str, str] | None = None) -> DataFrame:
    """Add ``rank`` (from 0) within each ``by`` group, and running totals before each row.

    ``part`` cuts a group into pieces that follow ``order``; only pieces are
    sorted in one task, and the totals of earlier pieces are added to them.  So
    a group that holds most of the table is spread over many tasks.  ``sums``
    maps a column to the name of its total over all earlier rows of the group.
    ``by`` columns must not be null, and ``df`` should be stored.
    """
    sums = sums or {}
    cut = df.withColumn("_part", part)
    totals = cut.groupBy(*by, "_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_sum_{c}") for c in sums])
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n"),
                            *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_sum_{c}")
                              for c in sums])
    inside = Window.partitionBy(*by, "_part").orderBy(*order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    out = (cut.withColumn(rank, F.row_number().over(inside) - 1)
           .withColumns({name: F.coalesce(F.sum(c).over(before), F.lit(0)) for c, name in sums.items()})
           .join(offsets, [*by, "_part"])
           .withColumn(rank, F.col(rank) + F.col("_n"))
           .withColumns({name: F.col(name) + F.col(f"_sum_{c}") for c, name in sums.items()}))
    return out.drop("_part", "_n", *[f"_sum_{c}" for c in sums])
