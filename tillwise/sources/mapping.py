"""Header validation and renaming of source columns to the canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The eight canonical invoice-line columns, in their canonical order.
CANONICAL_COLUMNS = ["transaction_id", "date", "customer_id", "product_id",
                     "product_name", "quantity", "unit_price", "region"]

#: Canonical columns without which no later step can run.
REQUIRED_COLUMNS = ["transaction_id", "date", "quantity", "unit_price"]


class SchemaError(ValueError):
    """An extract lacks required columns; lists them and the real header."""

    def __init__(self, extract: str, missing: list[str], header: list[str]):
        self.missing = missing
        self.header = header
        super().__init__(
            f"extract {extract!r} lacks required columns {missing}; its header is {header}")


def extract_mapping(field_map: list[dict], extract: str) -> list[dict]:
    """The field_map rows of one extract, in stored order."""
    return [r for r in field_map if r["extract"] == extract]


def check_header(columns: list[str], field_map: list[dict], extract: str) -> None:
    """Raise SchemaError if a required canonical name is unmapped or its source is absent."""
    by_name = {r["canonical_name"]: r for r in extract_mapping(field_map, extract)}
    missing = [name for name in REQUIRED_COLUMNS
               if name not in by_name or by_name[name]["source_name"] not in columns]
    if missing:
        raise SchemaError(extract, missing, list(columns))


def mapped_and_missing(columns: list[str], field_map: list[dict], extract: str):
    """Canonical names whose source exists (field_map order) and optional names absent."""
    rows = extract_mapping(field_map, extract)
    mapped = [r["canonical_name"] for r in rows if r["source_name"] in columns]
    missing = [name for name in CANONICAL_COLUMNS
               if name not in REQUIRED_COLUMNS and name not in mapped]
    return mapped, missing


def map_columns(df: DataFrame, field_map: list[dict], extract: str = "invoice_lines",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename an extract's mapped columns to the eight canonical names.

    The header is checked first (schema only, no rows read).  An optional name
    whose source column is absent becomes a string column of nulls; unmapped
    source columns are dropped except those listed in ``keep``.
    """
    check_header(df.columns, field_map, extract)
    by_name = {r["canonical_name"]: r for r in extract_mapping(field_map, extract)}
    cols = []
    for name in CANONICAL_COLUMNS:
        row = by_name.get(name)
        if row is not None and row["source_name"] in df.columns:
            cols.append(F.col(f"`{row['source_name']}`").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    cols.extend(F.col(k) for k in keep)
    return df.select(*cols)


def date_format_of(field_map: list[dict], extract: str) -> str | None:
    """The date layout declared for an extract's date column, if any."""
    for r in extract_mapping(field_map, extract):
        if r["canonical_name"] == "date":
            return r.get("date_format")
    return None
