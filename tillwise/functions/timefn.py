"""Day arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from start to end (not calendar days)."""
    return F.timestamp_diff("DAY", start, end).cast("int")


def day_start(c: Column) -> Column:
    """Midnight of the day of a zone-less timestamp, still zone-less."""
    return F.to_date(c).cast("timestamp_ntz")
