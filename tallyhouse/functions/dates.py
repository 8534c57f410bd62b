"""Date parsing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.numbers import cast_if_matches


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict `yyyy-MM-dd` format, returning null otherwise."""
    return cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def parse_date(value: ColumnOrName, pattern: str | None = None) -> Column:
    """Convert a timestamp or string to a date, using `pattern` if given. Return null if invalid."""
    if pattern is None:
        return as_column(value).try_cast("date")
    return F.try_to_date(value, pattern)
