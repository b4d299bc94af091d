"""Null-safe ratios and clipping (ANSI mode raises on division by zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when den is 0 or either side is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or(num: Column, den: Column, default: float) -> Column:
    """num / den, or ``default`` when the ratio is undefined."""
    return F.coalesce(safe_ratio(num, den), F.lit(float(default)))


def clip01(c: Column) -> Column:
    """Clip to [0, 1]; callers coalesce first, since least(1, null) is 1."""
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))
