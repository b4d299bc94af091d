"""Restartable pipeline stages: clean -> features -> model -> report.

Each stage reads the tables written by the previous one (running it first
when they are absent) and writes its own under a stage folder, so any stage
can be rerun alone and a lost executor only costs the current stage.  Written
tables are re-read rather than passed on as lineage.

Layout under the stage folder::

    lines/kind=sale|return/month=...   cleaned sales and returns
    quality_report/<part>              audit, KPIs, profile and null rates (JSON)
    quarantine                         unreadable landed lines
    features/<table>                   panels, daily, regional and product tables
    model/...                          churn_scores, daily_baseline, anomalies, metrics
    report/...                         metric document and its narrative-safe copy
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import cleaning, churn, ingest, periods, scoring, segments, timeseries
from tillwise.operators import products, returned
from tillwise.operators.cleaning import CLEAN_COLUMNS, STORED_LINES_SCHEMA
from tillwise.plans.features import SnapshotPlan, seasonality
from tillwise.plans.inputs import CURRENT, cleaned_lines, raw_lines
from tillwise.plans.report import movers, write_document
from tillwise.session import shared_dir, work_path
from tillwise.sources.mapping import (
    CANONICAL_COLUMNS,
    REQUIRED_COLUMNS,
    date_format_of,
    extract_mapping,
    map_columns,
    mapped_and_missing,
)
from tillwise.sources.sinks import month_of, read_back, write_json, write_table
from tillwise.sources.tables import read_csv_by_name, read_field_map, table_path


AUDIT_SCHEMA = ("step int, rule string, description string, rows_before bigint, rows_after bigint, "
                "rows_dropped bigint, pct_dropped double")


class Layout:
    """Paths of one pipeline run."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root}/{name}"

    def part(self, *names: str) -> str:
        return "/".join([self.root, *names])


def _layout(spark: SparkSession, stage_dir: str | None, name: str) -> Layout:
    """The given stage folder, or a new one for this run alone."""
    return Layout(stage_dir or work_path(spark, name, unique=True))


def _files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and time of change of the files in a table's folder (or of the one file)."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    return sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(folder))


def _input_state(spark: SparkSession, data_dir: str) -> str:
    """A digest that changes when a file of the extract or of its column map does."""
    found = [_files(spark, table_path(data_dir, t)) for t in (CURRENT, "field_map")]
    return hashlib.sha256(repr((data_dir, found)).encode()).hexdigest()


def _finish(spark: SparkSession, lay: Layout, stage: str, state: str) -> None:
    """Record that ``stage`` has written all its tables from input in this state."""
    write_json(spark.createDataFrame([(state,)], "state string"), lay.part("finished", stage))


def _finished(spark: SparkSession, lay: Layout, stage: str, data_dir: str) -> bool:
    """Whether a stage folder holds the whole result of ``stage`` for the input as it is now."""
    path = lay.part("finished", stage)
    if not any(name == "_SUCCESS" for name, *_ in _files(spark, path)):
        return False
    recorded = spark.read.schema("state string").json(path).first()
    return recorded is not None and recorded[0] == _input_state(spark, data_dir)


# ---------------------------------------------------------------- clean

def _parse(spark: SparkSession, data_dir: str):
    field_map = read_field_map(spark, data_dir)
    raw = raw_lines(spark, data_dir, CURRENT)
    mapped = map_columns(raw, field_map, CURRENT)            # header checked, no rows read
    mapped_cols, missing_cols = mapped_and_missing(raw.columns, field_map, CURRENT)
    typed = ingest.coerce_types(mapped, date_format_of(field_map, CURRENT))
    return typed, mapped_cols, missing_cols


def clean_stage(spark: SparkSession, data_dir: str, stage_dir: str | None = None,
                cancellation_prefix: str = cleaning.CANCELLATION_PREFIX,
                product_code_pattern: str | None = cleaning.PRODUCT_CODE_PATTERN,
                min_unit_price: float = 0, drop_missing_customer: bool = False,
                drop_exact_duplicates: bool = True,
                extra_rules: tuple[cleaning.OwnRule, ...] = ()) -> DataFrame:
    """Map, parse, deduplicate, split and filter the landed lines; write the
    cleaned sales and returns and the quality report; return the written rows.

    The extract is parsed once.  Its distinct lines, judged and with their number
    of copies, are stored in the shared work folder; the profile, the counts and
    the cleaned tables all come from there, so they agree even if tasks are rerun.
    """
    lay = _layout(spark, stage_dir, "clean_stage")
    enabled = cleaning.enabled_rules(drop_exact_duplicates, drop_missing_customer, extra_rules)
    state = _input_state(spark, data_dir)
    typed, mapped_cols, missing_cols = _parse(spark, data_dir)
    lines = cleaning.deduplicate(typed) if drop_exact_duplicates else typed.withColumn("copies", F.lit(1).cast("bigint"))
    tagged = cleaning.tag_rules(lines, cancellation_prefix=cancellation_prefix,
                                product_code_pattern=product_code_pattern, min_unit_price=min_unit_price,
                                drop_missing_customer=drop_missing_customer, extra_rules=extra_rules)
    judged = work_path(spark, "judged_lines", unique=True)
    write_table(tagged, judged)
    tagged = spark.read.schema(tagged.schema).parquet(judged)

    def rows_with(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))

    counts = tagged.agg(
        rows_with(F.lit(True)).alias("rows_read"), F.min("date").alias("date_min"), F.max("date").alias("date_max"),
        rows_with(cleaning.is_return(cancellation_prefix)).alias("cancellation_rows"),
        *[rows_with(F.col(c).isNull()).alias(f"null_{c}") for c in CANONICAL_COLUMNS],
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.count_if(F.col("failed_rule") == name).alias(name) for name, _ in enabled if name != "drop_exact_duplicates"],
        F.count_if((F.col("failed_rule") == "split_cancellations") & F.col("kind").isNull())
        .alias("returns_dropped")).first()
    kept = cleaning.finish_clean(tagged).withColumn("month", month_of())
    write_table(kept, lay.lines, partition_by=["kind", "month"])
    written = _stored_lines(spark, lay)
    _write_quality_report(spark, lay, written, counts, enabled, mapped_cols, missing_cols)
    _finish(spark, lay, "clean", state)
    return written


def _stored_lines(spark: SparkSession, lay: Layout) -> DataFrame:
    """The written sales and returns; the declared schema also reads a table without rows."""
    return spark.read.schema(STORED_LINES_SCHEMA).parquet(lay.lines).select(*CLEAN_COLUMNS)


def _write_quality_report(spark, lay, written, counts, enabled, mapped_cols, missing_cols):
    rows_read = counts["rows_read"]
    profile = spark.createDataFrame(
        [(rows_read, counts["date_min"], counts["date_max"], counts["null_date"], mapped_cols, missing_cols,
          counts["cancellation_rows"])],
        "rows_read bigint, date_min timestamp_ntz, date_max timestamp_ntz, unparsed_dates bigint, "
        "mapped_columns array<string>, missing_columns array<string>, cancellation_rows bigint")
    steps, before = [], rows_read
    for i, (name, desc) in enumerate(enabled, start=1):
        after = counts["distinct_rows"] if name == "drop_exact_duplicates" else before - counts[name]
        dropped = before - after
        steps.append((i, name, desc, before, after, dropped, 100.0 * dropped / before if before else 0.0))
        before = after
    audit = spark.createDataFrame(steps, AUDIT_SCHEMA)
    sale = F.col("kind") == "sale"
    kpis = written.agg(
        F.count_if(sale).alias("sales_rows"), F.count_if(~sale).alias("returns_rows"),
        F.coalesce(F.sum(F.when(sale, F.col("line_revenue"))), F.lit(0)).cast("decimal(38,8)").alias("gross_revenue"),
        F.coalesce(F.sum(F.when(~sale, F.col("line_revenue"))), F.lit(0)).cast("decimal(38,8)").alias("returns_value"),
        F.count_distinct(F.when(sale, F.col("transaction_id"))).alias("orders"),
        F.count_distinct(F.when(sale, F.col("customer_id"))).alias("customers"),
        F.count_distinct(F.when(sale, F.col("product_id"))).alias("products"),
        F.count_if(sale & F.col("has_customer_id")).alias("_with"))
    kpis = kpis.select(
        F.lit(rows_read).cast("bigint").alias("rows_read"), "sales_rows", "returns_rows",
        F.lit(counts["returns_dropped"]).cast("bigint").alias("returns_dropped"),
        F.try_divide(100.0 * F.col("sales_rows"), F.lit(float(rows_read))).alias("retention_pct"),
        "gross_revenue", "returns_value",
        (F.col("gross_revenue") + F.col("returns_value")).cast("decimal(38,8)").alias("net_revenue"),
        F.coalesce(F.try_divide(100.0 * F.abs(F.col("returns_value")).cast("double"),
                                F.col("gross_revenue").cast("double")), F.lit(0.0)).alias("return_rate_pct"),
        "orders", "customers", "products",
        F.try_divide(100.0 * F.col("_with"), F.col("sales_rows").cast("double")).alias("pct_with_customer"))
    raw_rates = spark.createDataFrame(
        [("raw", c, (counts[f"null_{c}"] / rows_read) if rows_read else None) for c in CANONICAL_COLUMNS],
        "stage string, column_name string, null_rate double")
    clean_rates = ingest.null_rate_rows(written.where(sale), "clean",
                                        CANONICAL_COLUMNS + ["line_revenue", "has_customer_id"])
    rates = ingest.rank_null_rates(raw_rates.unionByName(clean_rates))
    for name, df in [("cleaning_audit", audit), ("quality_kpis", kpis), ("ingest_profile", profile),
                     ("null_rates", rates)]:
        write_json(df, lay.part("quality_report", name))


def cleaned_tables(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """The cleaned lines of a stage folder, running the clean stage if they are absent or the input has changed."""
    lay = _layout(spark, stage_dir, "clean_stage")
    if not _finished(spark, lay, "clean", data_dir):
        clean_stage(spark, data_dir, lay.root)
    return _stored_lines(spark, lay)


def clean_with_own_rules(spark: SparkSession, data_dir: str, stage_dir: str | None = None,
                         extra_rules: tuple[cleaning.OwnRule, ...] = cleaning.KNOWN_REGIONS_ONLY,
                         drop_missing_customer: bool = True, **rules) -> DataFrame:
    """Clean the extract with a client's own rules after the standard ones; write the sales that
    all rules keep and the returns; return the rows before and after each rule."""
    lay = _layout(spark, stage_dir, "clean_with_own_rules")
    clean_stage(spark, data_dir, lay.root, extra_rules=extra_rules, drop_missing_customer=drop_missing_customer, **rules)
    return spark.read.schema(AUDIT_SCHEMA).json(lay.part("quality_report", "cleaning_audit"))


def write_tables(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Write cleaned sales and returns (overwriting) and return both as re-read."""
    lay = _layout(spark, stage_dir, "write_tables")
    return clean_stage(spark, data_dir, lay.root)


def load_csv_extracts(spark: SparkSession, path: str, field_map: list[dict],
                      output_dir: str | None = None, multi_line: bool = True) -> DataFrame:
    """Clean all headed CSV extracts at ``path`` together and write the sales and the returns,
    each in its own folder of the table ``lines`` inside ``output_dir``; both are returned as re-read.

    Columns are matched by the names that ``field_map`` gives, whatever their order.
    Set ``multi_line`` to False where no value holds a line break: large files are then split over many tasks.
    """
    rows = extract_mapping(field_map, CURRENT)
    raw = read_csv_by_name(spark, path, [r["source_name"] for r in rows],
                           [r["source_name"] for r in rows if r["canonical_name"] in REQUIRED_COLUMNS],
                           multi_line=multi_line)
    typed = ingest.coerce_types(map_columns(raw, field_map, CURRENT), date_format_of(field_map, CURRENT))
    root = output_dir.rstrip("/") if output_dir else work_path(spark, "csv_extracts", unique=True)
    # The rows lie evenly after deduplication, so they are written as they are, not dealt out again by kind.
    cleaning.clean_lines(typed).write.mode("overwrite").partitionBy("kind").parquet(f"{root}/lines")
    return spark.read.schema(STORED_LINES_SCHEMA).parquet(f"{root}/lines").select(*CLEAN_COLUMNS)


def trace_returns(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every returned unit with the purchase it came from; written as the table ``traced_returns``
    inside ``output_dir`` (default a folder under the shared checkpoint folder) and returned as re-read."""
    root = output_dir.rstrip("/") if output_dir else work_path(spark, "returns", unique=True)
    write_table(returned.trace_returns(cleaned_lines(spark, data_dir)), f"{root}/traced_returns")
    return spark.read.schema(returned.TRACED_SCHEMA).parquet(f"{root}/traced_returns")


def quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Landed lines whose required fields are unreadable, with sorted reasons; written
    as the table ``quarantine`` inside ``output_dir`` (default a folder under the
    shared checkpoint folder).

    The lines keep their landed columns unchanged; the parsers are the clean
    stage's, applied to the source columns that field_map names.
    """
    from tillwise.functions.parsing import parse_decimal, parse_timestamp
    field_map = read_field_map(spark, data_dir)
    raw = raw_lines(spark, data_dir, CURRENT)
    map_columns(raw, field_map, CURRENT)                    # header check before reading rows
    src = {r["canonical_name"]: r for r in field_map if r["extract"] == CURRENT}
    fmt = date_format_of(field_map, CURRENT)
    parsers = {"date": lambda c: parse_timestamp(c, fmt), "quantity": parse_decimal,
               "unit_price": parse_decimal}
    checks = {name: parse(F.col(f"`{src[name]['source_name']}`"))
              for name, parse in parsers.items() if name in src and src[name]["required"]}
    bad = ingest.quarantine_lines(raw, checks)
    path = f"{output_dir.rstrip('/')}/quarantine" if output_dir else work_path(spark, "quarantine", unique=True)
    write_table(bad, path)
    return read_back(spark, path)


# ---------------------------------------------------------------- features

FEATURE_TABLES = ["train_panel", "val_panel", "scoring_frame", "daily_series", "daily_by_region",
                  "product_summary"]


def feature_stage(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Build and write the panels and the daily, regional and product tables;
    return a row count summary per written table."""
    lay = _layout(spark, stage_dir, "pipeline")
    cleaned = cleaned_tables(spark, data_dir, lay.root)
    state = _input_state(spark, data_dir)
    plan = SnapshotPlan(cleaned, materialize=False)
    # All panels come from stored snapshots, which are built once.
    panels, scoring = plan.stored_panels()
    write_table(panels, lay.part("features", "panels"))
    write_table(panels.where("role = 'train'"), lay.part("features", "train_panel"))
    write_table(panels.where("role = 'validation'"), lay.part("features", "val_panel"))
    write_table(scoring, lay.part("features", "scoring_frame"))
    write_table(timeseries.daily_series(cleaned), lay.part("features", "daily_series"))
    write_table(timeseries.daily_by_region(cleaned), lay.part("features", "daily_by_region"))
    write_table(products.product_summary(cleaned), lay.part("features", "product_summary"))
    _finish(spark, lay, "features", state)
    return feature_summary(spark, lay)


def feature_tables(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> dict[str, DataFrame]:
    """The feature-stage tables of a stage folder, running the stage if they are absent or the input has changed."""
    lay = _layout(spark, stage_dir, "pipeline")
    if not _finished(spark, lay, "features", data_dir):
        feature_stage(spark, data_dir, lay.root)
    return {t: read_back(spark, lay.part("features", t)) for t in FEATURE_TABLES}


def feature_summary(spark: SparkSession, lay: Layout) -> DataFrame:
    tabs = {t: read_back(spark, lay.part("features", t)) for t in FEATURE_TABLES}
    parts = []
    for name in FEATURE_TABLES:
        df = tabs[name]
        panel = name in ("train_panel", "val_panel", "scoring_frame")
        parts.append(df.agg(
            F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"),
            (F.count_distinct("snapshot_date") if panel else F.lit(None)).cast("bigint").alias("snapshots"),
            (F.avg("churned") if name in ("train_panel", "val_panel") else F.lit(None)).cast("double")
            .alias("churn_rate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- model

def model_stage(spark: SparkSession, data_dir: str, stage_dir: str | None = None, **model_params) -> DataFrame:
    """Fit the churn model on the training panel, score current customers, detect
    anomalies, and write scores, baseline, anomalies and model metrics."""
    lay = _layout(spark, stage_dir, "pipeline")
    shared_dir(spark)
    state = _input_state(spark, data_dir)
    tabs = feature_tables(spark, data_dir, lay.root)
    panel = tabs["train_panel"].unionByName(tabs["val_panel"])
    scoring_rows = tabs["scoring_frame"]
    labels = panel.select("snapshot_date", "customer_id", "churned")
    feats = churn.model_features(panel, scoring_rows).checkpoint()
    model = churn.fit_churn_model(feats, labels, **model_params)
    model.save(spark, lay.part("model", "churn_model"))
    probs = churn.score(model, feats)
    current = (probs.where(F.col("role") == "scoring").select("snapshot_date", "customer_id", "churn_probability")
               .join(scoring_rows.select("snapshot_date", "customer_id", "region", "recency_days", "frequency",
                                         "monetary", "revenue_365d", "avg_gap_days", "gap_ratio", "return_rate"),
                     ["snapshot_date", "customer_id"]))
    scores = scoring.rank_and_flag(current)
    write_table(scores, lay.part("model", "churn_scores"))
    baseline = timeseries.rolling_baseline(tabs["daily_series"])
    write_table(baseline, lay.part("model", "daily_baseline"))
    base_back = read_back(spark, lay.part("model", "daily_baseline"))
    write_table(timeseries.revenue_anomalies(base_back), lay.part("model", "anomalies"))
    with_labels = probs.join(labels, ["snapshot_date", "customer_id"], "left")
    metrics = {
        "ranking_metrics": churn.validation_metrics(with_labels),
        "permutation_importance": churn.permutation_importance(model, feats, labels),
        "revenue_at_risk": scoring.revenue_at_risk(read_back(spark, lay.part("model", "churn_scores"))),
        "anomaly_summary": timeseries.anomaly_summary(base_back),
        "churn_seasonality": seasonality(tabs["train_panel"]),
    }
    for name, df in metrics.items():
        write_json(df, lay.part("model", "metrics", name))
    _finish(spark, lay, "model", state)
    return read_back(spark, lay.part("model", "churn_scores")).select(
        "customer_id", "snapshot_date", "churn_probability", "risk_rank", "at_risk")


def churn_scores(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    lay = _layout(spark, stage_dir, "pipeline")
    if not _finished(spark, lay, "model", data_dir):
        model_stage(spark, data_dir, lay.root)
    return read_back(spark, lay.part("model", "churn_scores"))


# ---------------------------------------------------------------- report

def report_stage(spark: SparkSession, data_dir: str, stage_dir: str | None = None,
                 comparison_days: int = periods.COMPARISON_DAYS, top_movers: int = periods.TOP_MOVERS,
                 call_limit: int = 5) -> DataFrame:
    """Period KPIs with distortion flags; writes the metric document (KPIs,
    concentration, cancellation match, movers, current-period anomalies, trading
    days, risk totals, top of the call list) and a narrative-safe copy without
    the withheld metrics, which it names."""
    lay = _layout(spark, stage_dir, "pipeline")
    cleaned = cleaned_tables(spark, data_dir, lay.root)
    p = periods.period_bounds(cleaned, comparison_days)
    kpis = periods.period_kpis(cleaned, p)
    conc = periods.order_concentration(cleaned, p)
    flags = periods.distortion_flags(conc)
    report = kpis.join(flags, "metric", "left")
    scores = churn_scores(spark, data_dir, lay.root)
    segs = segments.rfm_segments(scores)
    pool = scores.join(segs.select("snapshot_date", "customer_id", "segment"), ["snapshot_date", "customer_id"])
    anomalies = read_back(spark, lay.part("model", "anomalies"))
    if p is not None:
        anomalies = anomalies.where(F.col("date").between(p.lit("current_start"), p.lit("current_end")))
    doc = {
        "period_kpis": report,
        "order_concentration": conc,
        "cancellation_match": periods.cancellation_match(cleaned, p, conc),
        "product_movers": movers(cleaned, p, top_movers),
        "anomalies": anomalies,
        "trading_days": periods.trading_days(cleaned, p),
        "risk_totals": scoring.revenue_at_risk(scores),
        "call_list": segments.call_list(pool, call_limit),
    }
    withheld = [r["metric"] for r in flags.where("withheld").collect()]
    write_document(spark, doc, withheld, lay.part("report"))
    written = spark.read.schema(report.schema).json(lay.part("report", "metrics", "period_kpis"))
    return written.select("metric", "current_start", "current_end", "previous_start", "previous_end",
                          "current", "previous", "delta_pct", "delta_pp", "distorted", "withheld")


def full_run(spark: SparkSession, data_dir: str, stage_dir: str | None = None, **model_params) -> DataFrame:
    """Every stage from the landed extract to the period report in one job.

    Each stage writes its tables under the run folder and the next reads them,
    so a failed run restarts from the last completed stage.  Returns one row
    per written table with its stage and row count.
    """
    lay = _layout(spark, stage_dir, "full_run")
    clean_stage(spark, data_dir, lay.root)
    feature_stage(spark, data_dir, lay.root)
    model_stage(spark, data_dir, lay.root, **model_params)
    report_stage(spark, data_dir, lay.root)
    tables = [("clean", "lines", lay.lines, "parquet"),
              ("features", "panels", lay.part("features", "panels"), "parquet"),
              ("features", "scoring_frame", lay.part("features", "scoring_frame"), "parquet"),
              ("features", "daily_series", lay.part("features", "daily_series"), "parquet"),
              ("features", "daily_by_region", lay.part("features", "daily_by_region"), "parquet"),
              ("features", "product_summary", lay.part("features", "product_summary"), "parquet"),
              ("model", "churn_scores", lay.part("model", "churn_scores"), "parquet"),
              ("model", "daily_baseline", lay.part("model", "daily_baseline"), "parquet"),
              ("model", "anomalies", lay.part("model", "anomalies"), "parquet"),
              ("report", "period_kpis", lay.part("report", "metrics", "period_kpis"), "json")]
    parts = []
    for stage, name, path, fmt in tables:
        df = spark.read.parquet(path) if fmt == "parquet" else spark.read.json(path)
        parts.append(df.agg(F.lit(stage).alias("stage"), F.lit(name).alias("table"),
                            F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out
