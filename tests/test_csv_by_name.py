"""CSV extracts are matched by header name."""

from __future__ import annotations

import pytest

from tillwise.plans.stages import load_csv_extracts
from tillwise.sources.mapping import SchemaError
from tillwise.sources.tables import read_field_map, read_transactions


def test_each_file_may_order_its_columns_differently(spark, tmp_path):
    # Made-up extract files.
    (tmp_path / "a.csv").write_text('price,invoice,quantity,invoice_date,description\n1.50,7,2,2024-01-02,"two\nlines, ""so"""\n')
    (tmp_path / "b.csv").write_text("invoice,invoice_date,quantity,price,country\n8,2024-01-03,,2.50, UK \n")
    rows = {r["invoice"]: r for r in read_transactions(spark, str(tmp_path), fmt="csv").collect()}
    assert (rows["7"]["price"], rows["7"]["quantity"], rows["7"]["description"]) == ("1.50", "2", 'two\nlines, "so"')
    assert (rows["8"]["price"], rows["8"]["quantity"], rows["8"]["country"]) == ("2.50", None, " UK ")
    assert rows["7"]["country"] is None


def test_absent_required_column_is_named_with_the_real_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("invoice,price,when\n7,1.50,2024-01-02\n")
    with pytest.raises(SchemaError) as error:
        read_transactions(spark, str(tmp_path), fmt="csv")
    assert error.value.missing == ["invoice_date", "quantity"]
    assert error.value.header == ["invoice", "price", "when"]


def test_extracts_without_line_breaks_can_be_split(spark, small_dir, tmp_path):
    # A made-up extract.
    lines = "".join(f"{i},2024-01-02 10:00:00,2,1.50,17,51417,cup\n" for i in range(1, 300))
    (tmp_path / "a.csv").write_text("invoice,invoice_date,quantity,price,customer_no,stock_code,description\n" + lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        loaded = load_csv_extracts(spark, str(tmp_path / "a.csv"), read_field_map(spark, small_dir),
                                   str(tmp_path / "out"), multi_line=False)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert loaded.count() == 299


def test_loaded_lines_are_written_where_repeats_were_collapsed(spark, small_dir, tmp_path):
    field_map = read_field_map(spark, small_dir)
    names = [r["source_name"] for r in field_map if r["extract"] == "invoice_lines"]
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet").select(names)
    lines.write.option("header", True).option("escape", '"').csv(f"{tmp_path}/drop")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        load_csv_extracts(spark, f"{tmp_path}/drop", field_map, str(tmp_path))
    finally:
        spark.conf.set(key, before)
    # Dealt out again by kind, all sales of a small extract would lie in one file.
    assert len(list((tmp_path / "lines" / "kind=sale").glob("*.parquet"))) == int(spark.conf.get("spark.sql.shuffle.partitions"))
