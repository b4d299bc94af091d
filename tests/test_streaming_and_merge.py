"""Streaming ingestion and late-line merges: final rows equal the batch clean stage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from tillwise.operators.cleaning import CLEANED_LINES_SQL
from tillwise.operators.timeseries import DAILY_SERIES_SQL, REVENUE_ANOMALIES_SQL
from tillwise.plans.merge import merge_into, merge_late_lines, merge_lines
from tillwise.plans.inputs import typed_lines
from tillwise.operators.cleaning import clean_lines
from tillwise.sources.tables import read_field_map, read_transactions, table_path
from tillwise.streaming import ingest as stream


def test_stream_resumes_and_matches_batch(spark, small_dir, scratch_dir):
    raw = read_transactions(spark, table_path(small_dir, "invoice_lines"))
    raw = raw.withColumn("received_month", F.date_format("received_at", "yyyy-MM"))
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    field_map = read_field_map(spark, small_dir)
    first = raw.where(F.col("received_month") < "2023-07")
    rest = raw.where(F.col("received_month") >= "2023-07")
    con = duck(small_dir)
    for part in (first, rest):
        part.write.mode("append").partitionBy("received_month").parquet(landing)
        stream.run_landing_stream(spark, f"{landing}/*/*.parquet", field_map, out, with_alerts=True,
                                  max_files_per_trigger=12)
    assert_same_rows(stream.stored_lines(spark, out), con, CLEANED_LINES_SQL)
    assert_same_rows(stream.stored_daily(spark, out), con, DAILY_SERIES_SQL)
    assert_same_rows(stream.stored_alerts(spark, out), con, REVENUE_ANOMALIES_SQL)
    # Re-landing the same lines (a resend) appends nothing.
    rest.write.mode("append").partitionBy("received_month").parquet(landing)
    stream.run_landing_stream(spark, f"{landing}/*/*.parquet", field_map, out, max_files_per_trigger=12)
    assert_same_rows(stream.stored_lines(spark, out), con, CLEANED_LINES_SQL)


def test_stream_starts_with_nothing_to_keep(spark, small_dir, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    os.makedirs(os.path.join(landing, "part=0"))
    field_map = read_field_map(spark, small_dir)
    raw = read_transactions(spark, table_path(small_dir, "invoice_lines"))
    tables = (stream.stored_lines, stream.stored_daily, stream.stored_alerts)

    def run(lines=None):
        if lines is not None:
            lines.withColumn("part", F.lit(0)).write.mode("append").partitionBy("part").parquet(landing)
        stream.run_landing_stream(spark, f"{landing}/*/*.parquet", field_map, out, with_alerts=True)

    for lines in (None, raw.where("stock_code = 'POST'"), raw.where("invoice_date is null")):
        run(lines)
        assert all(table(spark, out).where("date is not null").isEmpty() for table in tables)
    run(raw)
    con = duck(small_dir)
    for table, sql in zip(tables, (CLEANED_LINES_SQL, DAILY_SERIES_SQL, REVENUE_ANOMALIES_SQL)):
        assert_same_rows(table(spark, out), con, sql)


def test_merge_is_idempotent(spark, small_dir, scratch_dir):
    merged = merge_late_lines(spark, small_dir, stage_dir=scratch_dir)
    con = duck(small_dir)
    assert_same_rows(merged, con, CLEANED_LINES_SQL)
    again = clean_lines(typed_lines(spark, small_dir))
    assert merge_into(spark, os.path.join(scratch_dir, "lines"), again) == 0


def test_merge_works_out_new_lines_once(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    cleaned = clean_lines(typed_lines(spark, small_dir))
    known = cleaned.where("date < '2023-07-01'").withColumn("month", F.trunc("date", "month"))
    known.write.partitionBy("kind", "month").parquet(path)
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = cleaned.count()
    months = merge_lines(spark, path, cleaned.mapInArrow(counted, cleaned.schema))
    assert seen.value == rows
    assert spark.read.parquet(path).count() == rows
    assert months == sorted(r[0] for r in cleaned.select(F.trunc("date", "month")).distinct().collect() if r[0])
