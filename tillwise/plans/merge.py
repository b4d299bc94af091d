"""Merging late-landed lines into stored cleaned tables.

The cleaned lines are stored partitioned by kind and month.  A merge cleans
the new lines, reads only the (kind, month) partitions they touch, drops
lines already stored (equal in all eight parsed columns), and appends the rest.
Re-running a merge finds nothing new and writes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.cleaning import CLEAN_COLUMNS, STORED_LINES_SCHEMA, clean_lines
from tillwise.plans.inputs import typed_lines
from tillwise.session import work_path
from tillwise.sources.mapping import CANONICAL_COLUMNS
from tillwise.sources.sinks import month_of, write_table

#: Default merge instant: this many days before the latest arrival.
DEFAULT_LOOKBACK_DAYS = 30


def _same_line(a: DataFrame, b: DataFrame):
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in CANONICAL_COLUMNS])


def merge_lines(spark: SparkSession, lines_path: str, new_cleaned: DataFrame) -> list[dt.date]:
    """Insert cleaned lines not yet stored into the partitioned table; returns the months of all new lines.

    The new lines are worked out once and kept in the shared work folder.  Only the
    (kind, month) partitions that they touch are read, lines of partitions not stored
    yet are compared with nothing, and stored files are never rewritten.  A merge that
    stopped half-way can be run again: what it had stored by then counts as stored.
    """
    # The other columns follow from the canonical ones, so whole rows are told apart.
    new = new_cleaned.withColumn("month", month_of()).distinct()
    landed = work_path(spark, "new_lines", unique=True)
    write_table(new, landed)
    new = spark.read.schema(new.schema).parquet(landed)
    stored = spark.read.schema(STORED_LINES_SCHEMA).parquet(lines_path)
    touched, filled = ({tuple(r) for r in lines.select("kind", "month").distinct().collect()} for lines in (new, stored))
    if not touched:
        return []
    shared = reduce(lambda x, y: x | y, [(F.col("kind") == k) & F.col("month").eqNullSafe(F.lit(m))
                                         for k, m in touched & filled], F.lit(False))
    e, n = stored.where(shared).alias("e"), new.where(shared).alias("n")
    inserts = n.join(e, _same_line(n, e), "left_anti").select(*CLEAN_COLUMNS, "month")
    inserts = new.where(~shared).select(*CLEAN_COLUMNS, "month").unionByName(inserts)
    write_table(inserts, lines_path, partition_by=["kind", "month"], mode="append")
    return sorted({m for _, m in touched if m is not None})


def merge_into(spark: SparkSession, lines_path: str, new_cleaned: DataFrame) -> int:
    """As ``merge_lines``; returns rows inserted."""
    def rows() -> int:
        return spark.read.schema(STORED_LINES_SCHEMA).parquet(lines_path).count()

    before = rows()
    merge_lines(spark, lines_path, new_cleaned)
    return rows() - before


def merge_late_lines(spark: SparkSession, data_dir: str, instant: dt.datetime | None = None,
                     stage_dir: str | None = None) -> DataFrame:
    """Store the cleaned lines landed before ``instant``, merge those landed at or
    after it, and return the merged tables.

    ``instant`` defaults to 30 days before the latest arrival, so late
    deliveries and re-sent lines fall on both sides of it.
    """
    typed = typed_lines(spark, data_dir, keep=("received_at",))
    if instant is None:
        # Epoch microseconds keep the instant independent of time zones.
        latest = typed.agg(F.unix_micros(F.max("received_at"))).first()[0]
        before_latest = None if latest is None else latest - DEFAULT_LOOKBACK_DAYS * 86_400_000_000
        cut = F.timestamp_micros(F.lit(before_latest).cast("long"))
    else:
        cut = F.lit(str(instant)).cast("timestamp")
    path = (stage_dir or work_path(spark, "merge_late_lines", unique=True)) + "/lines"
    before = clean_lines(typed.where(F.col("received_at") < cut).drop("received_at"))
    write_table(before.withColumn("month", month_of()), path, partition_by=["kind", "month"])
    late = clean_lines(typed.where(F.col("received_at") >= cut).drop("received_at"))
    merge_lines(spark, path, late)
    return spark.read.schema(STORED_LINES_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)
