"""Reading landed extracts and configuration, and writing result tables."""

from tillwise.sources.tables import (
    RAW_INVOICE_SCHEMA,
    read_field_map,
    read_table,
    read_transactions,
    table_path,
)
from tillwise.sources.mapping import CANONICAL_COLUMNS, REQUIRED_COLUMNS, SchemaError, map_columns
from tillwise.sources.sinks import read_back, write_json, write_table

__all__ = [
    "RAW_INVOICE_SCHEMA", "read_field_map", "read_table", "read_transactions", "table_path",
    "CANONICAL_COLUMNS", "REQUIRED_COLUMNS", "SchemaError", "map_columns",
    "read_back", "write_json", "write_table",
]
