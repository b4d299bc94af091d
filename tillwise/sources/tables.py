"""Readers for the landed tables of a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.sources.mapping import SchemaError

#: Declared layout of the current extract: every source field is text, so
#: nothing is inferred ('007' stays '007', '13085.0' stays '13085.0').
RAW_INVOICE_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("customer_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

#: Columns without which an invoice extract is of no use.
REQUIRED_INVOICE_COLUMNS = ["invoice", "invoice_date", "quantity", "price"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; a missing table is an error naming it."""
    path = table_path(data_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"input table {name!r} not found at {path}") from exc


def read_csv_by_name(spark: SparkSession, path: str, columns: list[str], required: list[str],
                     null_values: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read headed CSV files as text, matching ``columns`` by header name in each file.

    Every header is read first (one short read for each file); a file without a
    ``required`` column raises ``SchemaError`` with its real header.  Other
    absent columns are null, and so are empty fields.  Quotes inside values are
    doubled.  Set ``multi_line`` to False where no value holds a line break:
    large files are then split over many tasks.
    """
    files = [r["path"] for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    if not files:
        raise FileNotFoundError(f"no CSV files at {path}")
    reader = spark.read.option("header", True).option("escape", '"')
    if null_values is not None:
        reader = reader.option("nullValue", null_values)
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        header = reader.option("multiLine", False).csv(file).columns
        missing = [c for c in required if c not in header]
        if missing:
            raise SchemaError(file, missing, header)
        layouts.setdefault(tuple(header), []).append(file)
    found = None
    for header, same in layouts.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        rows = reader.option("multiLine", multi_line).schema(schema).csv(same)
        rows = rows.select(*[(F.nullif(F.col(f"`{c}`"), F.lit("")) if c in header else F.lit(None).cast("string"))
                             .alias(c) for c in columns])
        found = rows if found is None else found.unionByName(rows)
    return found


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet",
                      null_values: str | None = None) -> DataFrame:
    """Read landed invoice lines with their declared all-text schema.

    ``fmt`` is ``'parquet'`` for stored extracts or ``'csv'`` for headed CSV
    drops, whose columns may come in any order (see ``read_csv_by_name``).
    Repeats are kept and nothing is trimmed or parsed.  A missing input raises
    ``FileNotFoundError`` naming the path instead of returning an empty frame.
    """
    try:
        if fmt == "csv":
            df = read_csv_by_name(spark, path, RAW_INVOICE_SCHEMA.names, REQUIRED_INVOICE_COLUMNS, null_values)
        else:
            df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"invoice lines not found at {path}") from exc
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in RAW_INVOICE_SCHEMA])


def read_field_map(spark: SparkSession, data_dir: str) -> list[dict]:
    """The column map as a list of dicts, in stored order, one row per (extract, name).

    The map is fixed configuration of a few rows per extract, so it is brought
    to the driver once and applied to the schema before any row is read.
    """
    rows = read_table(spark, data_dir, "field_map").collect()
    seen: set[tuple[str, str]] = set()
    out = []
    for r in rows:
        key = (r["extract"], r["canonical_name"])
        if key in seen:
            continue
        seen.add(key)
        out.append(r.asDict())
    return out
