"""Native column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import unique_column_name, quoted

# Words are delimited by ASCII whitespace. Terms are sequences of letters, marks and digits.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_SCAN_BLOCK_SIZE = 128


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or spaces."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(column(name), F.lit(""))


def word_count(text: Column) -> Column:
    """Return the number of words as a bigint."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def terms(text: Column) -> Column:
    """Tokenize text into lowercase terms, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def shingle_starts(words: Column, width: int) -> Column:
    """Return each shingle's zero-based offset, or an empty array for fewer than `width` words."""
    count = F.size(words) - width + 1
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def shingles(text: Column, width: int) -> Column:
    """Return all shingles of `width` consecutive terms as space-separated strings."""

    def build_shingles(words: Column) -> Column:
        starts = shingle_starts(words, width)
        return F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(words, start + 1, width))
        )

    return evaluate_once(terms(text), build_shingles)


def text_digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of the text, for use as a join key."""
    return F.unhex(F.md5(text))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `func`. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array with `combine`, starting from 0.

    Appending to an array copies it, so the scan runs in blocks rather than as one long fold.
    """

    def scan(items: Column, initial: Column) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), item))

        return F.slice(
            F.aggregate(items, F.array(initial), accumulate), 1, F.size(items)
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))

    return evaluate_once(evaluate_once(values, split_into_blocks), scan_blocks)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of a struct as a column, computing the struct once."""
    temp_col = unique_column_name(df, "_record")
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
