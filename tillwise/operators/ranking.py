"""Distributed ranks, prefix sums and top-k.

An unpartitioned window (``Window.orderBy(...)`` without ``partitionBy``) moves
every row into one task.  ``global_rank`` instead deals the rows into sorted
ranges once and stores them with their places; the rows and sums of earlier
ranges, totalled in a tiny aggregate, then become each range's offset.  Range
keys include the tie-breaker, so a value shared by a third of the rows still
spreads over many ranges.

Order keys follow Spark's default null placement: nulls first ascending, last
descending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.session import shared_dir


def _sort_exprs(order: list[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def _added(base: Column, more: Column, kind: T.DataType) -> Column:
    """``base + more``, keeping every decimal digit (38-digit operands would lose one)."""
    if isinstance(kind, T.DecimalType):
        kind = T.DecimalType(min(kind.precision, 37), kind.scale)
    return F.coalesce(base.cast(kind), F.lit(0).cast(kind)) + more.cast(kind)


def global_rank(df: DataFrame, order: list[tuple[str, bool]], partition_by: tuple[str, ...] = (),
                rank_col: str = "rank", sum_col: str | None = None, cum_col: str | None = None,
                ranges: int | None = None, sums: dict[str, str] | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n in ``order`` within each ``partition_by`` group (nulls are a group).

    ``order`` must be a total order (end with a unique tie-breaker) for ranks to
    be deterministic.  ``sums`` maps a column to the name of its running total
    through each row (``sum_col``/``cum_col`` is the one-column shorthand).
    Meant for a few large groups (such as score cutoffs); for many small groups
    a plain partitioned window is enough.  ``ranges`` sets the number of ranges,
    by default the session's shuffle partitions, merged where they are small.
    """
    sums = dict(sums or {})
    if sum_col:
        sums[sum_col] = cum_col or f"cum_{sum_col}"
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + _sort_exprs(order)
    dealt = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    shared_dir(df.sparkSession)
    # The id holds the range in its upper bits and the row's place there in the lower 33.
    placed = dealt.sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_range", F.shiftright("_at", 33))

    groups = [F.col(c).alias(f"_g{i}") for i, c in enumerate(partition_by)]
    names = [f"_g{i}" for i in range(len(groups))]
    totals = placed.groupBy(*groups, F.col("_range").alias("_of")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"),
        *[F.sum(c).alias(f"_s{i}") for i, c in enumerate(sums)])
    before = Window.partitionBy(*names).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *names, "_of", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
        *[F.sum(f"_s{i}").over(before).alias(f"_o{i}") for i in range(len(sums))])
    # At most one row for each range and each group, so it is broadcast.
    same = F.col("_range") == F.col("_of")
    for name, c in zip(names, partition_by):
        same = same & F.col(name).eqNullSafe(F.col(c))
    out = placed.join(F.broadcast(offsets), same).withColumn(rank_col, F.col("_at") + F.col("_shift"))
    running = Window.partitionBy(*partition_by, "_range").orderBy("_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    for i, (c, name) in enumerate(sums.items()):
        out = out.withColumn(name, _added(F.col(f"_o{i}"), F.sum(c).over(running), totals.schema[f"_s{i}"].dataType))
    return out.drop("_at", "_range", "_of", "_shift", *names, *[f"_o{i}" for i in range(len(sums))])


def top_k(df: DataFrame, order: list[tuple[str, bool]], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k.

    ``orderBy().limit()`` plans as a distributed take-ordered: each partition
    keeps its best k before the merge, so only k rows per task move.
    """
    best = df.orderBy(*_sort_exprs(order)).limit(k)
    w = Window.orderBy(*_sort_exprs(order))
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: tuple[str, ...], order: list[tuple[str, bool]], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; the window group limit keeps only k rows
    per group and task before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*_sort_exprs(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
