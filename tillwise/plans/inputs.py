"""Loading the landed extracts of a data folder into typed and cleaned lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.cleaning import clean_lines
from tillwise.operators.ingest import coerce_types
from tillwise.sources.mapping import date_format_of, map_columns, mapped_and_missing
from tillwise.sources.tables import read_field_map, read_table, read_transactions, table_path

CURRENT = "invoice_lines"
LEGACY = "legacy_invoice_lines"


def raw_lines(spark: SparkSession, data_dir: str, extract: str = CURRENT) -> DataFrame:
    """The landed rows of an extract, unchanged."""
    if extract == CURRENT:
        return read_transactions(spark, table_path(data_dir, CURRENT))
    return read_table(spark, data_dir, extract)


def typed_lines(spark: SparkSession, data_dir: str, extract: str = CURRENT,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Map an extract through field_map (header checked first) and parse it."""
    field_map = read_field_map(spark, data_dir)
    raw = raw_lines(spark, data_dir, extract)
    mapped = map_columns(raw, field_map, extract, keep=keep)
    return coerce_types(mapped, date_format_of(field_map, extract), keep=keep)


def profile_columns(spark: SparkSession, data_dir: str, extract: str = CURRENT):
    """Mapped canonical names and absent optional names of an extract."""
    field_map = read_field_map(spark, data_dir)
    return mapped_and_missing(raw_lines(spark, data_dir, extract).columns, field_map, extract)


def cleaned_lines(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Cleaned sales and returns (``kind``) of the current extract."""
    return clean_lines(typed_lines(spark, data_dir), **rules)


def kept_lines_with_repeats(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Lines passing the cleaning rules, repeats not yet collapsed.

    Minima and maxima (such as the first and last sale) are the same with or
    without repeats, so bounds are taken from this frame: a map-only scan with
    no deduplication shuffle.
    """
    from tillwise.operators.cleaning import finish_clean, tag_rules
    return finish_clean(tag_rules(typed_lines(spark, data_dir), **rules))


def sales_of(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("kind") == "sale")


def returns_of(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("kind") == "return")
