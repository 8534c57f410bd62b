"""Helpers for splitting, matching and recoding strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column


def regexp_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the regex matches the entire string, including any trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def before_first(text: ColumnOrName, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return F.substring_index(text, separator, 1)


def after_first(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the first separator, or null if there is none."""
    separator_pos = F.instr(text, separator)
    return F.when(separator_pos > 0, F.substr(text, separator_pos + len(separator)))


def split_part_from_right(
    text: ColumnOrName, separator: str, n: int, max_parts: int = 4
) -> Column:
    """Split on `separator` and return the n-th part from the right (1-based).

    Return null if the part is missing or empty, or if the string has more than `max_parts`
    parts, since positions are unreliable when the format is unexpected.
    """
    separator_lit = F.lit(separator)
    within_limit = F.substring_index(text, separator, max_parts) == as_column(text)
    return F.when(
        within_limit, F.nullif(F.split_part(text, separator_lit, F.lit(-n)), F.lit(""))
    )


def strip_chars(text: ColumnOrName, chars: str) -> Column:
    """Trim any of `chars` from both ends of the string."""
    return F.btrim(text, F.lit(chars))


def rtrimmed_length(text: ColumnOrName) -> Column:
    """Return the string length, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def composite_key(*parts: ColumnOrName) -> Column:
    """Concatenate key parts with `_` for display. Results can collide, so never use as a join key."""
    return F.concat_ws("_", *parts)


def recode(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Apply `mapping`, ignoring case and trailing spaces. Unmapped values are unchanged."""
    normalized = F.lower(F.rtrim(text))
    replacements = [
        F.when(normalized == old.rstrip(" ").lower(), new)
        for old, new in mapping.items()
    ]
    return F.coalesce(*replacements, text)
