"""Parsing of landed text into typed canonical columns.

All parsers are null-tolerant: text that cannot be read becomes null instead of
failing the job, which matters because ANSI mode is on by default and a single
unreadable value would otherwise abort a scan of the whole extract.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Canonical money and quantity type: exact decimals, so sums do not depend on
#: how the rows are partitioned.
DECIMAL_TYPE = "decimal(18,4)"

#: Default timestamp layout of the current extract.
DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def trim_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs; an all-blank value becomes ''."""
    return F.btrim(c, F.lit(" \t"))


def parse_decimal(c: Column) -> Column:
    """Decimal text (optional sign, digits, optional fraction) to decimal(18,4).

    Anything else ('', 'NaN', 'n/a', null) is null; '12.0' is 12 and '1.250' is 1.25.
    """
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast(DECIMAL_TYPE))


def to_decimal(c: Column) -> Column:
    """A numeric column to decimal(18,4); NaN and out-of-range values become null."""
    return F.when(~F.isnan(c.cast("double")), c.try_cast(DECIMAL_TYPE))


def parse_timestamp(c: Column, fmt: str | None = None) -> Column:
    """Text to a zone-less timestamp with an exact layout; other text is null.

    The tolerant parse guards the strict one, so impossible dates ('2022-02-30')
    and other layouts give null rather than an error.  Text in the default layout
    is cast, which takes a fraction of the time of parsing by a pattern.
    """
    if (fmt or DEFAULT_TIMESTAMP_FORMAT) == DEFAULT_TIMESTAMP_FORMAT:
        return F.when(c.rlike(_TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))
    pattern = F.lit(fmt)
    readable = F.try_to_timestamp(c, pattern).isNotNull()
    return F.to_timestamp_ntz(F.when(readable, c), pattern)


def normalize_customer_id(c: Column) -> Column:
    """Raw customer number text to its canonical form, or null for a guest.

    Surrounding white space is removed, a zero fraction after digits is dropped
    ('13085.0' -> '13085'), leading zeros are kept, and '' or 'NA' is a guest.
    """
    trimmed = F.btrim(c, F.lit(" \t\n\x0b\f\r"))
    whole = F.when(trimmed.contains("."), F.regexp_replace(trimmed, r"^([0-9]+)\.0+$", "$1")).otherwise(trimmed)
    return F.when((whole != "") & (whole != "NA"), whole)


def legacy_customer_id(c: Column) -> Column:
    """A customer number stored as a float (1003616.0) to its digit text."""
    return F.when(~F.isnan(c.cast("double")), c.try_cast("bigint").cast("string"))
