"""Tolerant parsers on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillwise.functions.parsing import (
    legacy_customer_id,
    normalize_customer_id,
    parse_decimal,
    parse_timestamp,
    trim_blanks,
)


def test_timestamps_strict_layout(spark):
    rows = [("2022-01-03 10:00:00",), ("2022-02-30 10:00:00",), ("01/04/2022 15:00",), ("",), (None,),
            ("2022-1-3 10:00:00",), ("31/12/2023 25:61",), ("not a date",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_timestamp(F.col("s"))).collect()]
    assert got == [dt.datetime(2022, 1, 3, 10, 0)] + [None] * 7


def test_timestamps_other_layout(spark):
    rows = [("1/4/2022 5:07",), ("12/31/2022 23:59",), ("2022-01-03 10:00:00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_timestamp(F.col("s"), "M/d/yyyy H:mm")).collect()]
    assert got == [dt.datetime(2022, 1, 4, 5, 7), dt.datetime(2022, 12, 31, 23, 59), None]


def test_decimals(spark):
    rows = [("12",), ("12.0",), ("1.250",), ("-3",), ("",), ("NaN",), ("n/a",), (None,), ("1e3",), (" 5",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_decimal(F.col("s"))).collect()]
    assert got == [Decimal("12"), Decimal("12"), Decimal("1.25"), Decimal("-3"), None, None, None, None,
                   None, None]


def test_customer_ids(spark):
    rows = [("13085.0",), (" 13085 ",), ("13085",), ("007",), ("007.00",), ("",), ("NA",), ("  ",), ("\t42\t",),
            ("AB12",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(normalize_customer_id(F.col("s"))).collect()]
    assert got == ["13085", "13085", "13085", "007", "007", None, None, None, "42", "AB12"]


def test_legacy_customer_ids(spark):
    rows = [(1003616.0,), (None,), (float("nan"),)]
    got = [r[0] for r in spark.createDataFrame(rows, "d double").select(legacy_customer_id(F.col("d"))).collect()]
    assert got == ["1003616", None, None]


def test_trim_spaces_and_tabs_only(spark):
    rows = [(" MUG ",), ("\tCAFÉ\t",), ("   ",), (None,), ("a b",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(trim_blanks(F.col("s"))).collect()]
    assert got == ["MUG", "CAFÉ", "", None, "a b"]


def test_line_breaks_are_no_blanks_and_no_part_of_a_time(spark):
    row = spark.createDataFrame([(" MUG \n", "2022-01-03 10:00:00\n", "24:00")], "name string, time string, hour string").select(
        trim_blanks(F.col("name")), parse_timestamp(F.col("time")),
        parse_timestamp(F.concat(F.lit("2022-01-03 "), "hour", F.lit(":00")))).first()
    assert tuple(row) == ("MUG \n", None, None)
