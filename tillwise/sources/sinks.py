"""Writing result tables and metric documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a table as Parquet, replacing earlier content by default.

    Partitioned tables (for example cleaned lines by month) let later reads
    prune to the months they need and let merges rewrite only changed months.
    """
    if partition_by:
        # Adaptive rebalancing on the partition columns: small partitions are
        # merged (few files per month) and skewed ones split (no single task
        # writes a month holding a third of the rows).
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a written table, optionally keeping only ``columns`` (drops partition helpers)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_json(df: DataFrame, path: str) -> None:
    """Write a small metric document (a handful of rows) as one JSON file."""
    df.coalesce(1).write.mode("overwrite").json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a sorted list (such as a call list) as headed CSV files; their names follow the row order."""
    df.write.mode("overwrite").option("header", True).csv(path)


def month_of(date_col: str = "date"):
    """Partition value for cleaned lines: first day of the line's month (null dates apart)."""
    return F.trunc(F.col(date_col), "month")
