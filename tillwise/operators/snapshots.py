"""Point-in-time customer snapshots for churn modelling.

All cutoffs are computed in one plan.  The cutoffs, and the beginnings of the
windows before them, cut time into intervals.  Sales are summed by customer and
interval first; a snapshot is then the sum over the intervals before its cutoff.
So only these totals meet every cutoff, not the sales.
Distinct counts are made exact and cheap by counting first occurrences:
a product or month belongs to a customer's history at cutoff S exactly
when its first date is before S.  Gaps between orders are computed once, with
windows whose size is bounded by the calendar (timestamps per customer-day,
days per customer), never by the number of lines of a hot customer.

``days(a, b)`` is the number of whole 24-hour periods from a to b.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import clip01, safe_ratio
from tillwise.functions.timefn import day_start, whole_days

#: Default schedule and window settings.
CHURN_WINDOW_DAYS = 90
LOOKBACK_DAYS = 365
SNAPSHOT_SPACING_DAYS = 30
N_TRAIN_SNAPSHOTS = 10
MIN_HISTORY_DAYS = 180
TRAILING_WINDOWS = (90, 365)

#: The 14 numeric model inputs, zero-filled in the panels.
MODEL_INPUTS = ["recency_days", "frequency", "monetary", "aov", "tenure_days", "distinct_products",
                "avg_gap_days", "gap_ratio", "revenue_90d", "orders_90d", "revenue_365d",
                "active_months", "return_rate", "lines_per_order"]

PANEL_COLUMNS = ["snapshot_date", "customer_id", "first_purchase", "last_purchase", "frequency",
                 "monetary", "distinct_products", "n_lines", "recency_days", "tenure_days", "aov",
                 "lines_per_order", "avg_gap_days", "gap_ratio", "revenue_90d", "orders_90d",
                 "revenue_365d", "orders_365d", "active_months", "returns_value", "return_rate",
                 "region"]

_FMT = "%Y-%m-%d %H:%M:%S"


# ---------------------------------------------------------------- schedule

def sale_bounds(cleaned: DataFrame) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Earliest and latest dated sale (two scalars brought to the driver)."""
    row = (cleaned.where((F.col("kind") == "sale") & F.col("date").isNotNull())
           .agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first())
    return row["lo"], row["hi"]


def schedule_from_bounds(first_sale, last_sale, churn_window_days: int = CHURN_WINDOW_DAYS,
                         snapshot_spacing_days: int = SNAPSHOT_SPACING_DAYS,
                         n_train_snapshots: int = N_TRAIN_SNAPSHOTS,
                         min_history_days: int = MIN_HISTORY_DAYS) -> list[tuple[dt.datetime, str]]:
    """Validation cutoff E - churn and training cutoffs E - 2*churn - i*spacing,
    kept while at least ``min_history_days`` after the first sale day."""
    if last_sale is None:
        return []
    end = dt.datetime.combine(last_sale.date(), dt.time())
    first = dt.datetime.combine(first_sale.date(), dt.time())
    out = [(end - dt.timedelta(days=churn_window_days), "validation")]
    earliest = first + dt.timedelta(days=min_history_days)
    for i in range(max(0, n_train_snapshots)):
        s = end - dt.timedelta(days=2 * churn_window_days + i * snapshot_spacing_days)
        if s >= earliest:
            out.append((s, "train"))
    return out


def scoring_cutoff(last_sale) -> dt.datetime | None:
    """Midnight of the last sale day: that day's sales fall after the cutoff."""
    if last_sale is None:
        return None
    return dt.datetime.combine(last_sale.date(), dt.time())


def snapshot_schedule(cleaned: DataFrame, churn_window_days: int = CHURN_WINDOW_DAYS,
                      snapshot_spacing_days: int = SNAPSHOT_SPACING_DAYS,
                      n_train_snapshots: int = N_TRAIN_SNAPSHOTS,
                      min_history_days: int = MIN_HISTORY_DAYS) -> DataFrame:
    """The cutoff table (snapshot_date, role, label_end), derived in Spark."""
    sales = cleaned.where((F.col("kind") == "sale") & F.col("date").isNotNull())
    b = sales.agg(day_start(F.min("date")).alias("f"), day_start(F.max("date")).alias("e"))
    b = b.where(F.col("e").isNotNull())
    val = b.select(F.date_add(F.to_date("e"), -churn_window_days).alias("d"),
                   F.lit("validation").alias("role"))
    if n_train_snapshots > 0:
        train = (b.select("f", "e", F.explode(F.sequence(F.lit(0), F.lit(n_train_snapshots - 1))).alias("i"))
                 .select(F.date_add(F.to_date("e"), -(2 * churn_window_days)
                                    - F.col("i") * snapshot_spacing_days).alias("d"),
                         F.lit("train").alias("role"),
                         F.date_add(F.to_date("f"), min_history_days).alias("floor"))
                 .where(F.col("d") >= F.col("floor")).drop("floor"))
        val = val.unionByName(train)
    return val.select(F.col("d").cast("timestamp_ntz").alias("snapshot_date"), "role",
                      F.date_add("d", churn_window_days).cast("timestamp_ntz").alias("label_end"))


# ---------------------------------------------------------------- helpers

def _lit_ts(t: dt.datetime) -> Column:
    return F.lit(t.strftime(_FMT)).cast("timestamp_ntz")


def by_time(time: Column, bounds: list[dt.datetime], values: list[Column]) -> Column:
    """``values[i]`` for a time with i of the sorted ``bounds`` up to it, and the last one for no time.

    Halving the bounds takes a few comparisons for each row, not one for each bound.
    """
    if not bounds:
        return values[0]
    mid = len(bounds) // 2
    return F.when(time < _lit_ts(bounds[mid]), by_time(time, bounds[:mid], values[:mid + 1])).otherwise(
        by_time(time, bounds[mid + 1:], values[mid + 1:]))


def _cutoff_array(cutoffs: list[dt.datetime]) -> Column:
    return F.array(*[_lit_ts(t) for t in cutoffs]) if cutoffs else F.array().cast("array<timestamp_ntz>")


def sums_before(df: DataFrame, time_col: str, cutoffs: list[dt.datetime], **sums: Column) -> DataFrame:
    """Per (cutoff, customer) with rows before the cutoff: ``sums`` over them."""
    # The first cutoff after a row; its total also counts for all later ones.
    ordered = sorted(set(cutoffs))
    until = by_time(F.col(time_col), ordered, [*map(_lit_ts, ordered), F.lit(None).cast("timestamp_ntz")])
    totals = (df.withColumn("_until", until).where("_until is not null").groupBy("customer_id", "_until")
              .agg(*[c.alias(name) for name, c in sums.items()]))
    later = F.explode(F.filter(_cutoff_array(cutoffs), lambda s: s >= F.col("_until"))).alias("snapshot_date")
    return (totals.select("customer_id", later, *sums).groupBy("snapshot_date", "customer_id")
            .agg(*[F.sum(name).alias(name) for name in sums]))


def _days_before(s: Column, days: int) -> Column:
    return s - F.make_dt_interval(F.lit(days))


def known_sales(cleaned: DataFrame) -> DataFrame:
    """Dated sales of known customers: the source of every history."""
    return cleaned.where((F.col("kind") == "sale") & F.col("customer_id").isNotNull()
                         & F.col("date").isNotNull())


# ---------------------------------------------------------------- parts

#: Intervals are bits of a long.
MOST_BOUNDS = 62


def history_facts(sales: DataFrame, cutoffs: list[dt.datetime],
                  windows: tuple[int, ...] = TRAILING_WINDOWS) -> DataFrame:
    """Per (cutoff, customer) with history: purchase bounds, revenue, lines,
    orders, trailing revenue and orders, and the latest region."""
    at_once = MOST_BOUNDS // (1 + len(windows))
    found = None
    for i in range(0, max(1, len(cutoffs)), at_once):
        part = _history(sales, cutoffs[i:i + at_once], windows)
        found = part if found is None else found.unionByName(part)
    return found


def _history(sales: DataFrame, cutoffs: list[dt.datetime], windows: tuple[int, ...]) -> DataFrame:
    bounds = sorted({*cutoffs, *(s - dt.timedelta(days=d) for s in cutoffs for d in windows)})
    # The interval of a time is the number of bounds up to it.
    sales = sales.withColumn("_in", by_time(F.col("date"), bounds, [F.lit(1 << i).cast("long") for i in range(len(bounds) + 1)]))

    def before(time: dt.datetime) -> int:
        return (2 << bounds.index(time)) - 1

    names = ["before", *[f"in{d}" for d in windows]]
    kind = f"array<struct<snapshot_date:timestamp_ntz,{','.join(f'{n}:bigint' for n in names)}>>"
    snapshots = F.array(*[F.struct(_lit_ts(s), F.lit(before(s)), *[
        F.lit(before(s) & ~before(s - dt.timedelta(days=d))) for d in windows]) for s in cutoffs]).cast(kind)

    totals = sales.groupBy("customer_id", "_in", "region").agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.sum("line_revenue").alias("rev"),
        F.count(F.lit(1)).alias("n"))
    # An order counts once wherever any of its lines is; nearly all lie in one interval.
    orders = (sales.where("transaction_id is not null").groupBy("customer_id", "transaction_id")
              .agg(F.bit_or("_in").alias("_in")).groupBy("customer_id", "_in").agg(F.count(F.lit(1)).alias("orders")))
    rows = totals.unionByName(orders, allowMissingColumns=True)
    rows = rows.withColumn("_s", F.explode(F.filter(snapshots, lambda s: F.col("_in").bitwiseAND(s["before"]) != 0)))

    def within(days: int, column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_in").bitwiseAND(F.col(f"_s.in{days}")) != 0, F.col(column))), F.lit(0))

    facts = rows.groupBy(F.col("_s.snapshot_date").alias("snapshot_date"), "customer_id").agg(
        F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("frequency"),
        F.sum("rev").cast("decimal(38,8)").alias("monetary"), F.sum("n").alias("n_lines"),
        *[within(d, "rev").cast("decimal(38,8)").alias(f"revenue_{d}d") for d in windows],
        *[within(d, "orders").alias(f"orders_{d}d") for d in windows],
        F.max(F.when(F.col("region").isNotNull(), F.struct("last", "region"))).alias("latest"))
    return facts.withColumn("region", F.col("latest.region")).drop("latest")


def eligible(facts: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Customers with a sale in [S - lookback, S)."""
    return facts.where(F.col("last_purchase") >= _days_before(F.col("snapshot_date"), lookback_days))


def first_occurrence_counts(df: DataFrame, key: Column, cutoffs: list[dt.datetime],
                            name: str) -> DataFrame:
    """Per (cutoff, customer): distinct ``key`` values whose first date is before S."""
    firsts = (df.where(key.isNotNull()).groupBy("customer_id", key.alias("_k"))
              .agg(F.min("date").alias("_t")))
    return sums_before(firsts, "_t", cutoffs, **{name: F.count(F.lit(1))})


def gap_stats(sales: DataFrame, cutoffs: list[dt.datetime]) -> DataFrame:
    """Per (cutoff, customer): sum and count of whole-day gaps between consecutive orders.

    An order's time is its earliest line.  Orders sharing a timestamp are
    separated by gaps of 0; consecutive distinct timestamps by one gap.  The
    previous timestamp comes from a window over the customer-day and, for a
    day's first timestamp, from a window over the customer's days.
    """
    orders = (sales.where(F.col("transaction_id").isNotNull())
              .groupBy("customer_id", "transaction_id").agg(F.min("date").alias("t")))
    stamps = orders.groupBy("customer_id", "t").agg(F.count(F.lit(1)).alias("k"))
    stamps = stamps.withColumn("day", F.to_date("t"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("t")
    stamps = stamps.withColumn("prev_same_day", F.lag("t").over(in_day))
    days = stamps.groupBy("customer_id", "day").agg(F.max("t").alias("last_t"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = days.withColumn("prev_day_last", F.lag("last_t").over(by_day)).drop("last_t")
    stamps = stamps.join(days, ["customer_id", "day"], "inner")
    prev = F.coalesce(F.col("prev_same_day"), F.col("prev_day_last"))
    stamps = stamps.select(
        "customer_id", "t",
        F.when(prev.isNotNull(), whole_days(prev, F.col("t"))).otherwise(F.lit(0)).alias("gap_sum"),
        (F.col("k") - 1 + F.when(prev.isNotNull(), 1).otherwise(0)).alias("gap_n"))
    return sums_before(stamps, "t", cutoffs, gap_sum=F.sum("gap_sum"), gap_n=F.sum("gap_n"))


def return_values(cleaned: DataFrame, cutoffs: list[dt.datetime]) -> DataFrame:
    """Per (cutoff, customer) with returns before S: the absolute returned value."""
    returns = cleaned.where((F.col("kind") == "return") & F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    sums = sums_before(returns, "date", cutoffs, returned=F.sum("line_revenue"))
    return sums.select("snapshot_date", "customer_id", F.abs("returned").cast("decimal(38,8)").alias("returns_value"))


def future_buyers(sales: DataFrame, cutoffs: list[dt.datetime],
                  churn_window_days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """Distinct (cutoff, customer) with a sale in [S, S + churn window)."""
    window = dt.timedelta(days=churn_window_days)
    customers = sales.groupBy("customer_id").agg(F.count(F.lit(1)), *[
        F.max((F.col("date") >= _lit_ts(s)) & (F.col("date") < _lit_ts(s + window))).alias(f"_{i}")
        for i, s in enumerate(cutoffs)])
    bought = F.array(*[F.when(F.col(f"_{i}"), _lit_ts(s)) for i, s in enumerate(cutoffs)]).cast("array<timestamp_ntz>")
    return customers.select("customer_id", F.explode(F.array_compact(bought)).alias("snapshot_date"), F.lit(1).alias("_active"))


def check_label_windows(cutoffs: list[dt.datetime], last_sale, churn_window_days: int = CHURN_WINDOW_DAYS):
    """Raise if a label window ends after the last sale (guests included)."""
    for s in cutoffs:
        end = s + dt.timedelta(days=churn_window_days)
        if last_sale is None or end > last_sale:
            raise ValueError(
                f"no labels for {s:%Y-%m-%d} yet: sales must reach {end:%Y-%m-%d}, but stop at {last_sale}")


# ---------------------------------------------------------------- derived columns

def rfm_columns(df: DataFrame) -> DataFrame:
    """recency, tenure, order value and lines per order from history facts."""
    s = F.col("snapshot_date")
    return df.withColumns({
        "recency_days": whole_days(F.col("last_purchase"), s),
        "tenure_days": whole_days(F.col("first_purchase"), s),
        "aov": safe_ratio(F.col("monetary"), F.col("frequency")),
        "lines_per_order": safe_ratio(F.col("n_lines"), F.col("frequency")),
    })


def rhythm_columns(df: DataFrame) -> DataFrame:
    """avg_gap_days (tenure when there is no gap) and gap_ratio (0 for a zero gap)."""
    avg = F.when(F.coalesce(F.col("gap_n"), F.lit(0)) > 0,
                 F.col("gap_sum").cast("double") / F.col("gap_n").cast("double")) \
        .otherwise(F.col("tenure_days").cast("double"))
    df = df.withColumn("avg_gap_days", avg)
    return df.withColumn("gap_ratio", F.when(F.col("avg_gap_days") == 0, F.lit(0.0))
                         .otherwise(safe_ratio(F.col("recency_days"), F.col("avg_gap_days"))))


def return_rate_column(df: DataFrame) -> DataFrame:
    """returns_value / monetary clipped to [0, 1]; 0 when undefined."""
    rate = F.coalesce(safe_ratio(F.col("returns_value"), F.col("monetary")), F.lit(0.0))
    rate = F.when(F.isnan(rate), F.lit(0.0)).otherwise(rate)
    return df.withColumn("return_rate", clip01(rate))


# ---------------------------------------------------------------- assembly

def snapshot_features(cleaned: DataFrame, cutoffs: list[dt.datetime],
                      lookback_days: int = LOOKBACK_DAYS, parts: tuple[str, ...] = (
                          "products", "months", "gaps", "returns")) -> DataFrame:
    """Eligible customers at each cutoff with the requested feature parts.

    Every part is aggregated by (snapshot_date, customer_id), so the left joins
    below meet co-partitioned inputs.
    """
    sales = known_sales(cleaned)
    base = rfm_columns(eligible(history_facts(sales, cutoffs), lookback_days))
    keys = ["snapshot_date", "customer_id"]
    if "products" in parts:
        prods = first_occurrence_counts(sales, F.col("product_id"), cutoffs,
                                        "distinct_products")
        base = base.join(prods, keys, "left").withColumn(
            "distinct_products", F.coalesce(F.col("distinct_products"), F.lit(0).cast("bigint")))
    if "months" in parts:
        months = first_occurrence_counts(sales, F.trunc("date", "month"), cutoffs, "active_months")
        base = base.join(months, keys, "left").withColumn(
            "active_months", F.coalesce(F.col("active_months"), F.lit(0).cast("bigint")))
    if "gaps" in parts:
        base = rhythm_columns(base.join(gap_stats(sales, cutoffs), keys, "left"))
    if "returns" in parts:
        base = return_rate_column(base.join(return_values(cleaned, cutoffs), keys, "left"))
    return base


def with_labels(features: DataFrame, cleaned: DataFrame, cutoffs: list[dt.datetime],
                churn_window_days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """Add churned = 1 when the customer has no sale in [S, S + churn window)."""
    buyers = future_buyers(known_sales(cleaned), cutoffs, churn_window_days)
    return (features.join(buyers, ["snapshot_date", "customer_id"], "left")
            .withColumn("churned", F.when(F.col("_active").isNull(), 1).otherwise(0).cast("int"))
            .drop("_active"))


def zero_fill_inputs(df: DataFrame) -> DataFrame:
    """Replace nulls of the 14 model inputs with 0 (returns_value, orders_365d keep nulls)."""
    fills = {}
    for c in MODEL_INPUTS:
        t = df.schema[c].dataType.simpleString()
        fills[c] = F.coalesce(F.col(c), F.lit(0).cast(t))
    return df.withColumns(fills)


def typed_panel(df: DataFrame, extra: list[str] = (), tail: list[str] = ()) -> DataFrame:
    """Panel columns with their declared types."""
    types = {"frequency": "bigint", "monetary": "decimal(38,8)", "distinct_products": "bigint",
             "n_lines": "bigint", "recency_days": "int", "tenure_days": "int", "aov": "double",
             "lines_per_order": "double", "avg_gap_days": "double", "gap_ratio": "double",
             "revenue_90d": "decimal(38,8)", "orders_90d": "bigint", "revenue_365d": "decimal(38,8)",
             "orders_365d": "bigint", "active_months": "bigint", "returns_value": "decimal(38,8)",
             "return_rate": "double"}
    cols = [F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in PANEL_COLUMNS]
    return df.select(*extra, *cols, *tail)


# ---------------------------------------------------------------- DuckDB statements
# Brute-force DuckDB statements of the snapshots (one join of every sale to
# every cutoff it precedes), used by the tests to check the one-plan Spark
# version.  They read the cleaned lines through CLEANED_LINES_SQL.

def _snapshot_sql() -> str:
    from tillwise.operators.cleaning import CLEANED_LINES_SQL
    return f"""
WITH c AS ({CLEANED_LINES_SQL}),
s AS (SELECT * FROM c WHERE kind = 'sale' AND date IS NOT NULL),
ks AS (SELECT * FROM s WHERE customer_id IS NOT NULL),
b AS (SELECT date_trunc('day', min(date)) AS f, date_trunc('day', max(date)) AS e, max(date) AS last FROM s),
cut AS (
  SELECT CAST(e - INTERVAL 90 DAY AS TIMESTAMP) AS snapshot_date, 'validation' AS role FROM b WHERE e IS NOT NULL
  UNION ALL
  SELECT CAST(e - to_days(CAST(180 + 30 * i AS INTEGER)) AS TIMESTAMP), 'train' FROM b, range(10) t(i)
  WHERE e - to_days(CAST(180 + 30 * i AS INTEGER)) >= f + INTERVAL 180 DAY
  UNION ALL
  SELECT CAST(e AS TIMESTAMP), 'scoring' FROM b WHERE e IS NOT NULL),
h AS (SELECT cut.snapshot_date, cut.role, ks.* FROM cut JOIN ks ON ks.date < cut.snapshot_date),
elig AS (SELECT snapshot_date, customer_id FROM h GROUP BY ALL
         HAVING max(date) >= snapshot_date - INTERVAL 365 DAY),
he AS (SELECT h.* FROM h JOIN elig USING (snapshot_date, customer_id)),
base AS (
  SELECT snapshot_date, any_value(role) AS role, customer_id,
         min(date) AS first_purchase, max(date) AS last_purchase,
         count(DISTINCT transaction_id) AS frequency,
         sum(line_revenue) AS monetary,
         count(DISTINCT product_id) AS distinct_products,
         count(*) AS n_lines,
         coalesce(sum(line_revenue) FILTER (date >= snapshot_date - INTERVAL 90 DAY), 0) AS revenue_90d,
         count(DISTINCT transaction_id) FILTER (date >= snapshot_date - INTERVAL 90 DAY) AS orders_90d,
         coalesce(sum(line_revenue) FILTER (date >= snapshot_date - INTERVAL 365 DAY), 0) AS revenue_365d,
         count(DISTINCT transaction_id) FILTER (date >= snapshot_date - INTERVAL 365 DAY) AS orders_365d,
         count(DISTINCT date_trunc('month', date)) AS active_months,
         arg_max(region, (date, region)) FILTER (region IS NOT NULL) AS region
  FROM he GROUP BY snapshot_date, customer_id),
od AS (SELECT snapshot_date, customer_id, transaction_id, min(date) AS t
       FROM he WHERE transaction_id IS NOT NULL GROUP BY ALL),
gaps AS (SELECT snapshot_date, customer_id,
                date_sub('day', lag(t) OVER (PARTITION BY snapshot_date, customer_id ORDER BY t), t) AS g
         FROM od),
gapavg AS (SELECT snapshot_date, customer_id, avg(g) AS gap_mean FROM gaps GROUP BY ALL),
rets AS (SELECT cut.snapshot_date, r.customer_id, abs(sum(r.line_revenue)) AS returns_value
         FROM cut JOIN c r ON r.kind = 'return' AND r.customer_id IS NOT NULL AND r.date < cut.snapshot_date
         GROUP BY ALL),
fut AS (SELECT DISTINCT cut.snapshot_date, ks.customer_id FROM cut JOIN ks
        ON ks.date >= cut.snapshot_date AND ks.date < cut.snapshot_date + INTERVAL 90 DAY),
feat AS (
  SELECT base.*,
         CAST(date_sub('day', last_purchase, snapshot_date) AS INTEGER) AS recency_days,
         CAST(date_sub('day', first_purchase, snapshot_date) AS INTEGER) AS tenure_days,
         CAST(monetary AS DOUBLE) / nullif(frequency, 0) AS aov,
         CAST(n_lines AS DOUBLE) / nullif(frequency, 0) AS lines_per_order,
         coalesce(gapavg.gap_mean, date_sub('day', first_purchase, snapshot_date)) AS avg_gap_days,
         rets.returns_value,
         CASE WHEN fut.customer_id IS NULL THEN 1 ELSE 0 END AS churned
  FROM base LEFT JOIN gapavg USING (snapshot_date, customer_id)
            LEFT JOIN rets USING (snapshot_date, customer_id)
            LEFT JOIN fut USING (snapshot_date, customer_id))
SELECT *,
       CASE WHEN avg_gap_days = 0 THEN 0.0 ELSE recency_days / avg_gap_days END AS gap_ratio,
       least(greatest(coalesce(CAST(returns_value AS DOUBLE) / nullif(CAST(monetary AS DOUBLE), 0), 0), 0), 1)
         AS return_rate
FROM feat
"""


def _zero_filled_sql(where: str) -> str:
    return f"""
SELECT role, snapshot_date, customer_id, first_purchase, last_purchase, frequency, monetary,
       distinct_products, n_lines, recency_days, tenure_days, coalesce(aov, 0) AS aov,
       coalesce(lines_per_order, 0) AS lines_per_order, avg_gap_days, gap_ratio, revenue_90d,
       orders_90d, revenue_365d, orders_365d, active_months, returns_value, return_rate, region, churned
FROM ({_snapshot_sql()}) f WHERE {where}
"""


SNAPSHOT_FEATURES_SQL = _snapshot_sql()
ELIGIBLE_CUSTOMERS_SQL = (
    f"SELECT snapshot_date, customer_id, first_purchase, last_purchase FROM ({SNAPSHOT_FEATURES_SQL}) f")
RFM_FEATURES_SQL = (
    "SELECT snapshot_date, customer_id, first_purchase, last_purchase, frequency, monetary, "
    "distinct_products, n_lines, recency_days, tenure_days, aov, lines_per_order "
    f"FROM ({SNAPSHOT_FEATURES_SQL}) f")
PURCHASE_RHYTHM_SQL = (
    f"SELECT snapshot_date, customer_id, avg_gap_days, gap_ratio FROM ({SNAPSHOT_FEATURES_SQL}) f")
TRAILING_ACTIVITY_SQL = (
    "SELECT snapshot_date, customer_id, revenue_90d, orders_90d, revenue_365d, orders_365d, "
    f"active_months FROM ({SNAPSHOT_FEATURES_SQL}) f")
CUSTOMER_RETURN_RATE_SQL = (
    f"SELECT snapshot_date, customer_id, returns_value, return_rate FROM ({SNAPSHOT_FEATURES_SQL}) f")
LATEST_REGION_SQL = f"SELECT snapshot_date, customer_id, region FROM ({SNAPSHOT_FEATURES_SQL}) f"
CHURN_LABELS_SQL = (
    f"SELECT snapshot_date, customer_id, churned FROM ({SNAPSHOT_FEATURES_SQL}) f WHERE role <> 'scoring'")
TRAINING_PANEL_SQL = _zero_filled_sql("role <> 'scoring'")
SCORING_FRAME_SQL = (
    f"SELECT * EXCLUDE (role, churned) FROM ({_zero_filled_sql(chr(39) + 'scoring' + chr(39) + ' = role')}) z")


def _schedule_sql() -> str:
    from tillwise.operators.cleaning import CLEANED_LINES_SQL
    return f"""
WITH c AS ({CLEANED_LINES_SQL}),
b AS (SELECT date_trunc('day', min(date)) AS f, date_trunc('day', max(date)) AS e
      FROM c WHERE kind = 'sale' AND date IS NOT NULL),
cut AS (
  SELECT CAST(e - INTERVAL 90 DAY AS TIMESTAMP) AS snapshot_date, 'validation' AS role FROM b WHERE e IS NOT NULL
  UNION ALL
  SELECT CAST(e - to_days(CAST(180 + 30 * i AS INTEGER)) AS TIMESTAMP), 'train' FROM b, range(10) t(i)
  WHERE e - to_days(CAST(180 + 30 * i AS INTEGER)) >= f + INTERVAL 180 DAY)
SELECT snapshot_date, role, CAST(snapshot_date + INTERVAL 90 DAY AS TIMESTAMP) AS label_end FROM cut
"""


SNAPSHOT_SCHEDULE_SQL = _schedule_sql()

PANEL_SUMMARY_SQL = f"""
WITH f AS ({SNAPSHOT_FEATURES_SQL}),
r AS (SELECT unnest(['train', 'validation', 'scoring']) AS role)
SELECT r.role, count(f.customer_id) AS rows, count(DISTINCT f.snapshot_date) AS snapshots,
       CASE WHEN r.role <> 'scoring' THEN avg(f.churned) END AS churn_rate
FROM r LEFT JOIN f ON f.role = r.role GROUP BY r.role
"""

CHURN_SEASONALITY_SQL = f"""
SELECT snapshot_date, count(*) AS customers, 100.0 * avg(churned) AS churn_pct,
       CAST(snapshot_date + INTERVAL 90 DAY AS TIMESTAMP) AS label_window_end,
       CAST(row_number() OVER (ORDER BY 100.0 * avg(churned) DESC, snapshot_date) AS INTEGER) AS rate_rank
FROM ({SNAPSHOT_FEATURES_SQL}) f WHERE role = 'train' GROUP BY snapshot_date
"""
