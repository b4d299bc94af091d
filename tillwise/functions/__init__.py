"""Column expressions shared by the operators: parsing, day arithmetic, ratios."""

from tillwise.functions.parsing import (
    legacy_customer_id,
    normalize_customer_id,
    parse_decimal,
    parse_timestamp,
    to_decimal,
    trim_blanks,
)
from tillwise.functions.numeric import clip01, ratio_or, safe_ratio
from tillwise.functions.timefn import day_start, whole_days

__all__ = [
    "legacy_customer_id", "normalize_customer_id", "parse_decimal", "parse_timestamp",
    "to_decimal", "trim_blanks", "clip01", "ratio_or", "safe_ratio", "day_start", "whole_days",
]
