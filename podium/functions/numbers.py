"""Number reading and display formatting for uploaded files and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number: digits with an optional fraction, or a
# bare fraction, and an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

EXACT = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces, line breaks).

    Inner white space is tried once, at its first character, however long it is.
    """
    return F.regexp_replace(_col(c), r"(?U)^\s++|(?<!\s)\s++$", "")


def decimal_or_zero(c: Column | str) -> Column:
    """Text as an exact decimal(38,6), or 0 for null, junk, NaN or out-of-range values."""
    text = strip_outer_space(c)
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast(EXACT))
    return F.coalesce(value, F.lit(0).cast(EXACT))


def clean_number(c: Column | str) -> Column:
    """Loosely written number: drop every white space character and comma, then read exactly."""
    return decimal_or_zero(F.regexp_replace(_col(c), r"(?U)[\s,]", ""))


def format_number_text(c: Column | str, decimals: int = 3) -> Column:
    """Round half away from zero, then write with thousands commas and no trailing zeros."""
    value = F.round(F.coalesce(_col(c).cast(EXACT), F.lit(0).cast(EXACT)), decimals)
    pattern = "#,##0" + ("." + "#" * decimals if decimals else "")
    return F.call_function("format_number", value, F.lit(pattern))


def format_usd_text(c: Column | str) -> Column:
    """A dollar sign, then the amount with at most two decimals: ``$1,860``, ``$201.5``."""
    return F.concat(F.lit("$"), format_number_text(c, 2))
