"""Deduplication, cancellation split, sale and return rules, and the cleaning audit.

The rules are evaluated once per distinct line: each line is tagged with the
first rule it fails, so the audit, the KPIs and the cleaned tables all come
from a single shuffle (the deduplication) and single aggregates, instead of
one ``count()`` per rule.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.sources.mapping import CANONICAL_COLUMNS

#: Default rule settings.
CANCELLATION_PREFIX = "C"
PRODUCT_CODE_PATTERN = r"^\d{5}"

#: Cleaning rules, in the order they apply, with their audit descriptions.
RULES = [
    ("drop_exact_duplicates", "Collapse lines equal in every parsed column to one copy"),
    ("split_cancellations", "Move cancellation invoices to the returns table"),
    ("drop_non_product_lines", "Drop lines whose product code is not a real product"),
    ("drop_non_positive_quantity", "Drop sale lines with a quantity that is not positive"),
    ("drop_non_positive_price", "Drop sale lines with a unit price not above the floor"),
    ("drop_missing_customer", "Drop sale lines without a known customer"),
]


class OwnRule(NamedTuple):
    """A caller's rule: a sale stays if ``condition``, in SQL over the columns of a cleaned sale, is true."""

    name: str
    description: str
    condition: str


#: An example of a caller's own rules.
KNOWN_REGIONS_ONLY = (OwnRule("drop_unspecified_region", "Drop sale lines without a named region",
                              "region <> 'Unspecified'"),)

CLEAN_COLUMNS = CANONICAL_COLUMNS + ["kind", "line_revenue", "has_customer_id"]

#: Stored layout of cleaned lines (partitioned by kind and month).
STORED_LINES_SCHEMA = ("transaction_id string, date timestamp_ntz, customer_id string, product_id string, "
                       "product_name string, quantity decimal(18,4), unit_price decimal(18,4), region string, "
                       "line_revenue decimal(38,8), has_customer_id boolean, kind string, month date")


def anchored(pattern: str) -> str:
    """Anchor a pattern at the start of the text (``rlike`` searches anywhere)."""
    return f"^(?:{pattern})"


def by_order(typed: DataFrame) -> DataFrame:
    """The rows dealt by order, for grouping by all eight parsed columns without another shuffle.

    Few lines are repeats.  Grouping them where they are read would hold nearly every
    line of a large file in memory, and shuffle as many afterwards.  An order's lines
    stay together, so later totals by order are small before they are shuffled.  The
    date spreads lines without an invoice.
    """
    return typed.repartition("transaction_id", "date")


def deduplicate(typed: DataFrame) -> DataFrame:
    """One row per distinct combination of the eight parsed columns, with ``copies``.

    Null equals null here (grouping semantics).
    """
    return by_order(typed).groupBy(*CANONICAL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def is_return(prefix: str = CANCELLATION_PREFIX) -> Column:
    """Case-sensitive cancellation prefix test; a null invoice is a sale."""
    return F.coalesce(F.col("transaction_id").startswith(prefix), F.lit(False))


def split_cancellations(lines: DataFrame, cancellation_prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Add ``is_return`` by the invoice prefix; no other test is applied."""
    return lines.withColumn("is_return", is_return(cancellation_prefix))


def line_revenue() -> Column:
    """Exact quantity * unit_price."""
    return (F.col("quantity") * F.col("unit_price")).cast("decimal(38,8)")


def enabled_rules(drop_exact_duplicates: bool = True, drop_missing_customer: bool = False,
                  extra_rules: tuple[OwnRule, ...] = ()) -> list[tuple[str, str]]:
    """Names and descriptions of the rules that apply, in order; two rules of one name are an error."""
    left_out = {"drop_exact_duplicates": not drop_exact_duplicates, "drop_missing_customer": not drop_missing_customer}
    names = [name for name, _ in RULES] + [rule.name for rule in extra_rules]
    if len(set(names)) < len(names):
        raise ValueError(f"rule names must differ: {sorted(n for n in set(names) if names.count(n) > 1)}")
    return [r for r in RULES if not left_out.get(r[0])] + [(r.name, r.description) for r in extra_rules]


def tag_rules(lines: DataFrame, cancellation_prefix: str = CANCELLATION_PREFIX,
              product_code_pattern: str | None = PRODUCT_CODE_PATTERN,
              min_unit_price: float = 0, drop_missing_customer: bool = False,
              extra_rules: tuple[OwnRule, ...] = ()) -> DataFrame:
    """Tag each line with ``failed_rule`` (first failing rule, null if kept as a sale)
    and ``kind`` ('sale', 'return' or null when dropped).

    A null in a tested column fails that test.  A null ``product_code_pattern``
    skips the product rule (an extract without product codes).  ``extra_rules``
    follow the standard ones and apply to sales only; a null condition drops the line.
    """
    ret = is_return(cancellation_prefix)
    product_ok = (F.coalesce(F.col("product_id").rlike(anchored(product_code_pattern)), F.lit(False))
                  if product_code_pattern else F.lit(True))
    qty_ok = F.coalesce(F.col("quantity") > 0, F.lit(False))
    price_ok = F.coalesce(F.col("unit_price") > F.lit(min_unit_price), F.lit(False))
    cust_ok = F.col("customer_id").isNotNull() if drop_missing_customer else F.lit(True)
    failed = (F.when(ret, F.lit("split_cancellations"))
              .when(~product_ok, F.lit("drop_non_product_lines"))
              .when(~qty_ok, F.lit("drop_non_positive_quantity"))
              .when(~price_ok, F.lit("drop_non_positive_price"))
              .when(~cust_ok, F.lit("drop_missing_customer")))
    columns = lines.columns
    if extra_rules:
        # Own rules see a cleaned sale, with the columns that cleaning adds.
        lines = lines.withColumns({"kind": F.lit("sale"), "line_revenue": line_revenue(),
                                   "has_customer_id": F.col("customer_id").isNotNull()})
        for rule in extra_rules:
            failed = failed.when(~F.coalesce(F.expr(rule.condition), F.lit(False)), F.lit(rule.name))
    lines = lines.withColumn("failed_rule", failed)
    kind = (F.when(ret & product_ok, F.lit("return"))
            .when(~ret & F.col("failed_rule").isNull(), F.lit("sale")))
    return lines.select(*columns, "failed_rule", kind.alias("kind"))


def finish_clean(tagged: DataFrame) -> DataFrame:
    """Kept lines with ``line_revenue`` and ``has_customer_id`` (null on returns)."""
    return (tagged.where(F.col("kind").isNotNull())
            .select(*CANONICAL_COLUMNS, "kind",
                    line_revenue().alias("line_revenue"),
                    F.when(F.col("kind") == "sale", F.col("customer_id").isNotNull())
                    .alias("has_customer_id")))


def clean_lines(typed: DataFrame, drop_exact_duplicates: bool = True, **rules) -> DataFrame:
    """Cleaned sales and returns of typed lines, one row per kept line, with ``kind``."""
    lines = deduplicate(typed) if drop_exact_duplicates else typed
    return finish_clean(tag_rules(lines, **rules))


def clean_sales(lines: DataFrame, **rules) -> DataFrame:
    """Sale lines passing the product, quantity and price rules (input: distinct lines)."""
    cleaned = finish_clean(tag_rules(lines, **rules))
    return cleaned.where(F.col("kind") == "sale").drop("kind")


def clean_returns(lines: DataFrame, **rules) -> DataFrame:
    """Cancellation lines with a real product code, with signed line revenue."""
    cleaned = finish_clean(tag_rules(lines, **rules))
    return cleaned.where(F.col("kind") == "return").drop("kind", "has_customer_id")


def cleaning_audit(typed: DataFrame, drop_exact_duplicates: bool = True,
                   drop_missing_customer: bool = False, extra_rules: tuple[OwnRule, ...] = (), **rules) -> DataFrame:
    """Rows before and after each enabled rule, in application order.

    One aggregate over the tagged distinct lines yields every count; the steps
    are then laid out from that single row, so no per-rule job is run.
    """
    lines = deduplicate(typed) if drop_exact_duplicates else typed.withColumn("copies", F.lit(1))
    tagged = tag_rules(lines, drop_missing_customer=drop_missing_customer, extra_rules=extra_rules, **rules)
    enabled = enabled_rules(drop_exact_duplicates, drop_missing_customer, extra_rules)
    counts = tagged.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.count_if(F.col("failed_rule") == name).alias(name) for name, _ in enabled
          if name != "drop_exact_duplicates"])
    steps = []
    before = F.col("rows_read")
    for i, (name, desc) in enumerate(enabled, start=1):
        after = F.col("distinct_rows") if name == "drop_exact_duplicates" else before - F.col(name)
        steps.append(F.struct(F.lit(i).alias("step"), F.lit(name).alias("rule"),
                              F.lit(desc).alias("description"),
                              before.cast("bigint").alias("rows_before"),
                              after.cast("bigint").alias("rows_after")))
        before = after
    out = counts.select(F.inline(F.array(*steps)))
    dropped = F.col("rows_before") - F.col("rows_after")
    return out.select(
        F.col("step").cast("int"), "rule", "description", "rows_before", "rows_after",
        dropped.alias("rows_dropped"),
        F.coalesce(F.try_divide(100.0 * dropped, F.col("rows_before").cast("double")),
                   F.lit(0.0)).alias("pct_dropped"))


def quality_kpis(typed: DataFrame, drop_exact_duplicates: bool = True, **rules) -> DataFrame:
    """Headline quality and revenue figures of a cleaning run, in one aggregate."""
    lines = deduplicate(typed) if drop_exact_duplicates else typed.withColumn("copies", F.lit(1))
    tagged = tag_rules(lines, **rules).withColumn("line_revenue", line_revenue())
    sale = F.col("kind") == "sale"
    ret = F.col("kind") == "return"
    agg = tagged.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count_if(sale).alias("sales_rows"),
        F.count_if(ret).alias("returns_rows"),
        F.count_if((F.col("failed_rule") == "split_cancellations") & F.col("kind").isNull())
        .alias("returns_dropped"),
        F.coalesce(F.sum(F.when(sale, F.col("line_revenue"))),
                   F.lit(0).cast("decimal(38,8)")).alias("gross_revenue"),
        F.coalesce(F.sum(F.when(ret, F.col("line_revenue"))),
                   F.lit(0).cast("decimal(38,8)")).alias("returns_value"),
        F.count_distinct(F.when(sale, F.col("transaction_id"))).alias("orders"),
        F.count_distinct(F.when(sale, F.col("customer_id"))).alias("customers"),
        F.count_distinct(F.when(sale, F.col("product_id"))).alias("products"),
        F.count_if(sale & F.col("customer_id").isNotNull()).alias("_with_customer"),
    )
    return agg.select(
        "rows_read", "sales_rows", "returns_rows", "returns_dropped",
        F.try_divide(100.0 * F.col("sales_rows"), F.col("rows_read").cast("double")).alias("retention_pct"),
        F.col("gross_revenue").cast("decimal(38,8)").alias("gross_revenue"),
        F.col("returns_value").cast("decimal(38,8)").alias("returns_value"),
        (F.col("gross_revenue") + F.col("returns_value")).cast("decimal(38,8)").alias("net_revenue"),
        F.coalesce(F.try_divide(100.0 * F.abs(F.col("returns_value")).cast("double"),
                                F.col("gross_revenue").cast("double")), F.lit(0.0)).alias("return_rate_pct"),
        "orders", "customers", "products",
        F.try_divide(100.0 * F.col("_with_customer"), F.col("sales_rows").cast("double"))
        .alias("pct_with_customer"),
    )


# ---------------------------------------------------------------- DuckDB statements
# The same results stated in DuckDB SQL over the landed tables (views named
# invoice_lines, field_map), with the default column map and rules.  Tests run
# these through DuckDB and compare them with the Spark operators.

TYPED_LINES_SQL = r"""
SELECT invoice AS transaction_id,
       CASE WHEN regexp_matches(invoice_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
            THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS date,
       nullif(nullif(regexp_replace(regexp_replace(customer_no, '^\s+|\s+$', '', 'g'),
                                    '^([0-9]+)\.0+$', '\1'), ''), 'NA') AS customer_id,
       stock_code AS product_id,
       regexp_replace(description, '^[ \t]+|[ \t]+$', '', 'g') AS product_name,
       CASE WHEN regexp_matches(quantity, '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN TRY_CAST(quantity AS DECIMAL(18,4)) END AS quantity,
       CASE WHEN regexp_matches(price, '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN TRY_CAST(price AS DECIMAL(18,4)) END AS unit_price,
       regexp_replace(country, '^[ \t]+|[ \t]+$', '', 'g') AS region
FROM invoice_lines
"""

DEDUPLICATED_LINES_SQL = f"""
SELECT transaction_id, date, customer_id, product_id, product_name, quantity, unit_price, region,
       count(*) AS copies
FROM ({TYPED_LINES_SQL}) t
GROUP BY ALL
"""

CLEANED_LINES_SQL = f"""
WITH d AS ({DEDUPLICATED_LINES_SQL}),
k AS (
  SELECT *, coalesce(starts_with(transaction_id, 'C'), false) AS is_return,
         coalesce(regexp_matches(product_id, '^\\d{{5}}'), false) AS product_ok
  FROM d)
SELECT transaction_id, date, customer_id, product_id, product_name, quantity, unit_price, region,
       CASE WHEN is_return THEN 'return' ELSE 'sale' END AS kind,
       CAST(quantity * unit_price AS DECIMAL(38,8)) AS line_revenue,
       CASE WHEN NOT is_return THEN customer_id IS NOT NULL END AS has_customer_id
FROM k
WHERE product_ok AND (is_return OR (coalesce(quantity > 0, false) AND coalesce(unit_price > 0, false)))
"""

CLEAN_SALES_SQL = f"""
SELECT * EXCLUDE (kind) FROM ({CLEANED_LINES_SQL}) c WHERE kind = 'sale'
"""

CLEAN_RETURNS_SQL = f"""
SELECT * EXCLUDE (kind, has_customer_id) FROM ({CLEANED_LINES_SQL}) c WHERE kind = 'return'
"""

SPLIT_CANCELLATIONS_SQL = f"""
SELECT * EXCLUDE (copies), coalesce(starts_with(transaction_id, 'C'), false) AS is_return
FROM ({DEDUPLICATED_LINES_SQL}) d
"""

QUALITY_KPIS_SQL = f"""
WITH c AS ({CLEANED_LINES_SQL}),
r AS (SELECT count(*) AS rows_read FROM invoice_lines),
s AS (SELECT count(*) FILTER (kind = 'sale') AS sales_rows,
             count(*) FILTER (kind = 'return') AS returns_rows,
             coalesce(sum(line_revenue) FILTER (kind = 'sale'), 0) AS gross_revenue,
             coalesce(sum(line_revenue) FILTER (kind = 'return'), 0) AS returns_value,
             count(DISTINCT transaction_id) FILTER (kind = 'sale') AS orders,
             count(DISTINCT customer_id) FILTER (kind = 'sale') AS customers,
             count(DISTINCT product_id) FILTER (kind = 'sale') AS products,
             count(*) FILTER (kind = 'sale' AND customer_id IS NOT NULL) AS with_customer
      FROM c),
x AS (SELECT count(*) AS split FROM ({SPLIT_CANCELLATIONS_SQL}) q WHERE is_return)
SELECT rows_read, sales_rows, returns_rows, split - returns_rows AS returns_dropped,
       100.0 * sales_rows / nullif(rows_read, 0) AS retention_pct,
       CAST(gross_revenue AS DECIMAL(38,8)) AS gross_revenue,
       CAST(returns_value AS DECIMAL(38,8)) AS returns_value,
       CAST(gross_revenue + returns_value AS DECIMAL(38,8)) AS net_revenue,
       coalesce(100.0 * abs(returns_value) / nullif(gross_revenue, 0), 0) AS return_rate_pct,
       orders, customers, products,
       100.0 * with_customer / nullif(sales_rows, 0) AS pct_with_customer
FROM r, s, x
"""


def _audit_sql(more: tuple[tuple[str, str, str], ...] = ()) -> str:
    """The audit of the standard rules and ``more`` ones on sales, as (name, description, condition)."""
    kept = ["NOT is_return", "product_ok", "quantity > 0", "unit_price > 0"]
    names = ["split_cancellations", "drop_non_product_lines", "drop_non_positive_quantity", "drop_non_positive_price"]
    steps = [("drop_exact_duplicates", RULES[0][1], "(SELECT count(*) FROM d)")]
    for i, (name, desc, _) in enumerate([*((n, dict(RULES)[n], "") for n in names), *more], start=1):
        passed = " AND ".join(f"coalesce({c}, false)" for c in [*kept, *(c for *_, c in more)][:i])
        steps.append((name, desc, f"(SELECT count(*) FROM k WHERE {passed})"))
    before = ["(SELECT count(*) FROM invoice_lines)", *(after for *_, after in steps)]
    union = "\nUNION ALL\n".join(
        f"SELECT {i} AS step, '{name}' AS rule, '{desc}' AS description, {b} AS rows_before, {after} AS rows_after"
        for i, ((name, desc, after), b) in enumerate(zip(steps, before), start=1))
    return f"""
WITH d AS ({DEDUPLICATED_LINES_SQL}),
k AS (SELECT *, coalesce(starts_with(transaction_id, 'C'), false) AS is_return,
             coalesce(regexp_matches(product_id, '^\\d{{5}}'), false) AS product_ok FROM d),
s AS ({union})
SELECT CAST(step AS INTEGER) AS step, rule, description, rows_before, rows_after,
       rows_before - rows_after AS rows_dropped,
       coalesce(100.0 * (rows_before - rows_after) / nullif(rows_before, 0), 0) AS pct_dropped
FROM s
"""


CLEANING_AUDIT_SQL = _audit_sql()
CLEAN_WITH_OWN_RULES_SQL = _audit_sql((("drop_missing_customer", dict(RULES)["drop_missing_customer"], "customer_id IS NOT NULL"),
                                       *KNOWN_REGIONS_ONLY))
