"""Strict casting of ingested strings to a declared data type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_iso_date, parse_date
from tallyhouse.functions.numbers import parse_integer

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def convert_text(
    text: Column, data_type: str, date_pattern: str | None = None
) -> Column:
    """Cast a string to `data_type`, or null if invalid. Dates are ISO unless `date_pattern` is set.

    Spark's built-in cast is more lenient: it accepts `2021` and `2021-01-01 junk` as dates.
    """
    if data_type in INTEGER_TYPES:
        return parse_integer(text, data_type)
    if data_type == "date":
        return (
            parse_date(text, date_pattern)
            if date_pattern
            else parse_iso_date(F.trim(text))
        )
    return text.try_cast(data_type)
