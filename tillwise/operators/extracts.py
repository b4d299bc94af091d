"""Combining and reconciling extracts delivered in different layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.cleaning import by_order, deduplicate
from tillwise.sources.mapping import CANONICAL_COLUMNS


def union_distinct(*typed: DataFrame) -> DataFrame:
    """Distinct canonical lines over several parsed extracts (nulls equal).

    The result does not depend on the order of the extracts.
    """
    frames = [t.select(*CANONICAL_COLUMNS) for t in typed]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return deduplicate(out).drop("copies")


def reconcile_months(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per calendar month: distinct dated lines of each extract, in both, and only in one.

    Both extracts are tagged and grouped on the eight columns in one shuffle,
    instead of a null-safe full outer join.
    """
    tagged = (current.select(*CANONICAL_COLUMNS, F.lit(True).alias("_cur"), F.lit(False).alias("_leg"))
              .unionByName(legacy.select(*CANONICAL_COLUMNS, F.lit(False).alias("_cur"),
                                         F.lit(True).alias("_leg")))
              .where(F.col("date").isNotNull()))
    lines = by_order(tagged).groupBy(*CANONICAL_COLUMNS).agg(F.max("_cur").alias("c"), F.max("_leg").alias("l"))
    return (lines.groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.count_if(F.col("c")).alias("current_lines"),
                 F.count_if(F.col("l")).alias("legacy_lines"),
                 F.count_if(F.col("c") & F.col("l")).alias("in_both"),
                 F.count_if(F.col("c") & ~F.col("l")).alias("only_current"),
                 F.count_if(~F.col("c") & F.col("l")).alias("only_legacy")))


# ---------------------------------------------------------------- DuckDB statements

LEGACY_TYPED_LINES_SQL = r"""
SELECT invoice_no AS transaction_id,
       CASE WHEN regexp_matches(invoice_ts, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$')
            THEN try_strptime(invoice_ts, '%m/%d/%Y %H:%M') END AS date,
       CASE WHEN customer_id IS NOT NULL AND NOT isnan(customer_id)
            THEN CAST(CAST(trunc(customer_id) AS BIGINT) AS VARCHAR) END AS customer_id,
       stock_code AS product_id,
       regexp_replace(description, '^[ \t]+|[ \t]+$', '', 'g') AS product_name,
       CAST(qty AS DECIMAL(18,4)) AS quantity,
       CASE WHEN unit_price IS NOT NULL AND NOT isnan(unit_price)
            THEN TRY_CAST(unit_price AS DECIMAL(18,4)) END AS unit_price,
       regexp_replace(country, '^[ \t]+|[ \t]+$', '', 'g') AS region
FROM legacy_invoice_lines
"""


def _ingest_sql() -> str:
    from tillwise.operators.cleaning import TYPED_LINES_SQL
    return f"SELECT DISTINCT * FROM ({TYPED_LINES_SQL} UNION ALL {LEGACY_TYPED_LINES_SQL}) u"


INGEST_EXTRACTS_SQL = _ingest_sql()


def _reconcile_sql() -> str:
    from tillwise.operators.cleaning import TYPED_LINES_SQL
    return f"""
WITH cur AS (SELECT DISTINCT * FROM ({TYPED_LINES_SQL}) a WHERE date IS NOT NULL),
leg AS (SELECT DISTINCT * FROM ({LEGACY_TYPED_LINES_SQL}) b WHERE date IS NOT NULL),
both_ AS (SELECT * FROM cur INTERSECT SELECT * FROM leg),
m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, 'c' AS k FROM cur
      UNION ALL SELECT CAST(date_trunc('month', date) AS DATE), 'l' FROM leg
      UNION ALL SELECT CAST(date_trunc('month', date) AS DATE), 'b' FROM both_)
SELECT month, count(*) FILTER (k = 'c') AS current_lines, count(*) FILTER (k = 'l') AS legacy_lines,
       count(*) FILTER (k = 'b') AS in_both,
       count(*) FILTER (k = 'c') - count(*) FILTER (k = 'b') AS only_current,
       count(*) FILTER (k = 'l') - count(*) FILTER (k = 'b') AS only_legacy
FROM m GROUP BY month
"""


EXTRACT_RECONCILIATION_SQL = _reconcile_sql()
