"""Helpers for parsing numbers, computing ratios and formatting results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.text import regexp_full_match


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast strings that fully match `pattern`, returning null on a mismatch or failed cast."""
    return F.when(regexp_full_match(text, pattern), as_column(text).try_cast(data_type))


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, allowing leading and trailing spaces.

    Values such as `''`, `n/a`, `12.0` or `1,200` become null, so malformed input never fails a job.
    """
    return cast_if_matches(text, " *[+-]?[0-9]+ *", data_type)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator * 100`, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator) * 100


def currency_label(amount: ColumnOrName, symbol: str = "$") -> Column:
    """Prefix the amount with a currency symbol. Return only the symbol if the amount is null."""
    return F.concat_ws("", F.lit(symbol), as_column(amount).cast("string"))


def format_thousands(number: ColumnOrName) -> Column:
    """Format as an integer with comma thousands separators, rounding half away from zero.

    Zero is displayed as an empty string, as in a printed table.
    """
    rounded = F.round(number)
    return F.when(rounded == 0, "").otherwise(F.format_number(rounded, 0))


def format_fixed(number: ColumnOrName, scale: int = 2) -> Column:
    """Format with exactly `scale` decimal places, using half-even rounding.

    Return null for NaN and infinite values.
    """
    formatted = F.replace(F.format_number(F.bround(number, scale), scale), F.lit(","))
    return F.when(formatted.rlike("[0-9]"), formatted)
