"""Typing, profiling and quarantine of mapped invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.parsing import (
    legacy_customer_id,
    normalize_customer_id,
    parse_decimal,
    parse_timestamp,
    to_decimal,
    trim_blanks,
)
from tillwise.sources.mapping import CANONICAL_COLUMNS

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _NUMERIC)


def coerce_types(mapped: DataFrame, date_format: str | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse mapped lines into the typed canonical schema.

    date: zone-less timestamp in ``date_format`` (default 'yyyy-MM-dd HH:mm:ss');
    quantity and unit_price: decimal(18,4); customer_id: canonical text (see
    ``normalize_customer_id``); product_name and region trimmed of spaces and
    tabs.  Unreadable values become null.  Numeric source columns (an older
    export) are converted directly, with NaN as null.
    """
    def num(name):
        c = F.col(name)
        return to_decimal(c) if _is_numeric(mapped, name) else parse_decimal(c)

    cust = (legacy_customer_id(F.col("customer_id")) if _is_numeric(mapped, "customer_id")
            else normalize_customer_id(F.col("customer_id")))
    date = (F.col("date").cast("timestamp_ntz")
            if isinstance(mapped.schema["date"].dataType, (T.TimestampType, T.TimestampNTZType))
            else parse_timestamp(F.col("date").cast("string"), date_format))
    return mapped.select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        date.alias("date"),
        cust.alias("customer_id"),
        F.col("product_id").cast("string").alias("product_id"),
        trim_blanks(F.col("product_name").cast("string")).alias("product_name"),
        num("quantity").alias("quantity"),
        num("unit_price").alias("unit_price"),
        trim_blanks(F.col("region").cast("string")).alias("region"),
        *[F.col(k) for k in keep],
    )


def customer_id_map(raw: DataFrame, source: str = "customer_no") -> DataFrame:
    """One row per distinct raw customer number with its canonical customer_id."""
    return (raw.select(F.col(source).alias("customer_no")).where(F.col("customer_no").isNotNull())
            .distinct()
            .select("customer_no", normalize_customer_id(F.col("customer_no")).alias("customer_id")))


def ingest_profile(typed: DataFrame, mapped_columns: list[str], missing_columns: list[str],
                   cancellation_prefix: str = "C") -> DataFrame:
    """One-row profile of what was read, before any cleaning."""
    return typed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
        F.count_if(F.col("date").isNull()).alias("unparsed_dates"),
        F.count_if(F.coalesce(F.col("transaction_id").startswith(cancellation_prefix),
                              F.lit(False))).alias("cancellation_rows"),
    ).select(
        "rows_read", "date_min", "date_max", "unparsed_dates",
        F.array(*[F.lit(c) for c in mapped_columns]).cast("array<string>").alias("mapped_columns"),
        F.array(*[F.lit(c) for c in missing_columns]).cast("array<string>").alias("missing_columns"),
        "cancellation_rows",
    )


def null_rate_rows(df: DataFrame, stage: str, columns: list[str]) -> DataFrame:
    """Null share of each column of one stage, as one row per column (no rank)."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(
        "_n", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(c).alias("nulls")) for c in columns])).alias("s"))
    return stacked.select(
        F.lit(stage).alias("stage"), F.col("s.column_name").alias("column_name"),
        F.try_divide(F.col("s.nulls").cast("double"), F.col("_n").cast("double")).alias("null_rate"))


def rank_null_rates(rates: DataFrame) -> DataFrame:
    """Rank columns by falling null share within each stage (ties by name).

    The input has one row per stage and column, a few dozen rows at most, so a
    window over it is cheap.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("stage").orderBy(F.col("null_rate").desc_nulls_last(), "column_name")
    return rates.withColumn("rank_in_stage", F.row_number().over(w).cast("int"))


def quarantine_lines(raw: DataFrame, typed_required: dict[str, object]) -> DataFrame:
    """Raw lines whose required fields cannot be read, with the sorted failed fields.

    ``typed_required`` maps a canonical field name ('date', 'quantity',
    'unit_price') to the parsed column computed from the raw row.
    """
    reasons = F.array_sort(F.filter(
        F.array(*[F.when(col.isNull(), F.lit(name)) for name, col in sorted(typed_required.items())]),
        lambda x: x.isNotNull()))
    return (raw.withColumn("reasons", reasons)
            .where(F.size("reasons") > 0))


def canonical_select(df: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Keep the eight canonical columns (and any extra ones) in canonical order."""
    return df.select(*CANONICAL_COLUMNS, *extra)


# ---------------------------------------------------------------- DuckDB statements

READ_TRANSACTIONS_SQL = "SELECT * FROM invoice_lines"

MAP_COLUMNS_SQL = """
SELECT invoice AS transaction_id, invoice_date AS date, customer_no AS customer_id,
       stock_code AS product_id, description AS product_name, quantity, price AS unit_price,
       country AS region
FROM invoice_lines
"""

NORMALIZE_CUSTOMER_ID_SQL = r"""
SELECT customer_no,
       nullif(nullif(regexp_replace(regexp_replace(customer_no, '^\s+|\s+$', '', 'g'),
                                    '^([0-9]+)\.0+$', '\1'), ''), 'NA') AS customer_id
FROM (SELECT DISTINCT customer_no FROM invoice_lines WHERE customer_no IS NOT NULL)
"""


def _profile_sql() -> str:
    from tillwise.operators.cleaning import TYPED_LINES_SQL
    return f"""
SELECT count(*) AS rows_read, min(date) AS date_min, max(date) AS date_max,
       count(*) FILTER (date IS NULL) AS unparsed_dates,
       ['transaction_id', 'date', 'customer_id', 'product_id', 'product_name', 'quantity',
        'unit_price', 'region'] AS mapped_columns,
       CAST([] AS VARCHAR[]) AS missing_columns,
       count(*) FILTER (starts_with(transaction_id, 'C')) AS cancellation_rows
FROM ({TYPED_LINES_SQL}) t
"""


def _null_rates_sql() -> str:
    from tillwise.operators.cleaning import CLEAN_SALES_SQL, TYPED_LINES_SQL
    raw_cols = ["transaction_id", "date", "customer_id", "product_id", "product_name", "quantity",
                "unit_price", "region"]
    clean_cols = raw_cols + ["line_revenue", "has_customer_id"]
    parts = [f"SELECT 'raw' AS stage, '{c}' AS column_name, "
             f"CAST(count(*) FILTER ({c} IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_rate FROM r"
             for c in raw_cols]
    parts += [f"SELECT 'clean', '{c}', CAST(count(*) FILTER ({c} IS NULL) AS DOUBLE) / nullif(count(*), 0) FROM s"
              for c in clean_cols]
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH r AS ({TYPED_LINES_SQL}), s AS ({CLEAN_SALES_SQL}), u AS ({union})
SELECT *, CAST(row_number() OVER (PARTITION BY stage ORDER BY null_rate DESC NULLS LAST, column_name)
               AS INTEGER) AS rank_in_stage
FROM u
"""


def _quarantine_sql() -> str:
    return r"""
WITH p AS (
  SELECT *,
         CASE WHEN regexp_matches(invoice_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
              THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS d,
         CASE WHEN regexp_matches(quantity, '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN TRY_CAST(quantity AS DECIMAL(18,4)) END AS q,
         CASE WHEN regexp_matches(price, '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN TRY_CAST(price AS DECIMAL(18,4)) END AS u
  FROM invoice_lines)
SELECT invoice, invoice_date, customer_no, stock_code, description, quantity, price, country,
       source_file, received_at,
       list_filter(['date', 'quantity', 'unit_price'],
                   lambda x: (x = 'date' AND d IS NULL) OR (x = 'quantity' AND q IS NULL)
                        OR (x = 'unit_price' AND u IS NULL)) AS reasons
FROM p WHERE d IS NULL OR q IS NULL OR u IS NULL
"""


INGEST_PROFILE_SQL = _profile_sql()
NULL_RATES_SQL = _null_rates_sql()
QUARANTINE_BAD_LINES_SQL = _quarantine_sql()
