"""Continuous cleaning of landed extracts, daily revenue upkeep and anomaly alerts.

Extract files are read from a landing folder with a file stream source,
oldest first.  Each micro-batch is parsed and cleaned exactly as in the batch
clean stage, and merged into the stored cleaned lines (partitioned by kind
and month) by an anti-join against the partitions it touches: a line equal
in all eight parsed columns to a stored one is never appended again, however
late it arrives, and replaying a batch after a failure appends nothing twice.
Progress lives in the stream checkpoint, so a stopped job resumes where it
left off.

Late lines are never dropped: rather than a watermark (which would discard
lines arriving up to 60 days late), the daily series is recomputed for the
months a batch touched, and the anomaly alerts, one row per trading day, are
recomputed from the daily series after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.cleaning import CLEAN_COLUMNS, STORED_LINES_SCHEMA, clean_lines
from tillwise.operators.ingest import coerce_types
from tillwise.operators.timeseries import daily_series, revenue_anomalies, rolling_baseline
from tillwise.plans.merge import merge_lines
from tillwise.sources.mapping import date_format_of, map_columns
from tillwise.sources.sinks import write_table
from tillwise.sources.tables import RAW_INVOICE_SCHEMA


class StreamTargets:
    """Output locations of a streaming run."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.lines = f"{self.root}/lines"
        self.daily = f"{self.root}/daily_series"
        self.alerts = f"{self.root}/anomaly_alerts"
        self.checkpoint = f"{self.root}/_checkpoint"


def _empty_tables(spark: SparkSession, targets: StreamTargets) -> dict[str, DataFrame]:
    """Each result table without rows; their schemas hold before any line has been kept."""
    lines = spark.createDataFrame([], STORED_LINES_SCHEMA)
    daily = daily_series(lines.select(*CLEAN_COLUMNS))
    return {targets.lines: lines, targets.daily: daily.withColumn("month", F.trunc("date", "month")),
            targets.alerts: revenue_anomalies(rolling_baseline(daily))}


def _stored(spark: SparkSession, targets: StreamTargets, path: str) -> DataFrame:
    """A result table, also if it has no rows yet and so no file that would tell its columns."""
    return spark.read.schema(_empty_tables(spark, targets)[path].schema).parquet(path)


def _update_daily(spark: SparkSession, targets: StreamTargets, months: list) -> None:
    """Recompute the daily series of the touched months from the stored lines."""
    if not months:
        return
    keep = None
    for m in months:
        cond = F.col("month").eqNullSafe(F.lit(m))
        keep = cond if keep is None else keep | cond
    lines = spark.read.schema(STORED_LINES_SCHEMA).parquet(targets.lines).where(keep).select(*CLEAN_COLUMNS)
    daily = daily_series(lines).withColumn("month", F.trunc("date", "month"))
    (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(targets.daily))


def _update_alerts(spark: SparkSession, targets: StreamTargets) -> None:
    """Recompute alerts from the whole daily series (one row per trading day)."""
    daily = _stored(spark, targets, targets.daily).drop("month")
    alerts = revenue_anomalies(rolling_baseline(daily))
    write_table(alerts, targets.alerts)


def run_landing_stream(spark: SparkSession, landing_glob: str, field_map: list[dict], root: str,
                       with_daily: bool = False, with_alerts: bool = False,
                       max_files_per_trigger: int | None = None, extract: str = "invoice_lines") -> None:
    """Process every extract file now in the landing folder and stop (available-now trigger).

    Call again when more files have landed: the checkpoint under ``root``
    resumes from the first unprocessed file.  Every batch reads the stored months
    that its lines belong to, so a large backlog is best taken in few batches:
    leave ``max_files_per_trigger`` unset, or let it grow with the backlog.
    """
    targets = StreamTargets(root)
    # Appending nothing makes the tables of a first run and leaves those of later runs as they are.
    for path, empty in _empty_tables(spark, targets).items():
        by = [c for c in ("kind", "month") if c in empty.columns]
        empty.limit(0).write.mode("append").partitionBy(*by).parquet(path)
    fmt = date_format_of(field_map, extract)
    reader = spark.readStream.schema(RAW_INVOICE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landing_glob)

    def process(batch: DataFrame, batch_id: int) -> None:
        typed = coerce_types(map_columns(batch, field_map, extract), fmt)
        months = merge_lines(spark, targets.lines, clean_lines(typed))
        if with_daily or with_alerts:
            _update_daily(spark, targets, months)
            if with_alerts:
                _update_alerts(spark, targets)

    query = (raw.writeStream.foreachBatch(process)
             .option("checkpointLocation", targets.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    targets = StreamTargets(root)
    return _stored(spark, targets, targets.lines).select(*CLEAN_COLUMNS)


def stored_daily(spark: SparkSession, root: str) -> DataFrame:
    targets = StreamTargets(root)
    return _stored(spark, targets, targets.daily).drop("month")


def stored_alerts(spark: SparkSession, root: str) -> DataFrame:
    targets = StreamTargets(root)
    return _stored(spark, targets, targets.alerts)
