"""Table edits. Each returns a new DataFrame; use `StoredTable` to persist the result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import SALT, null_safe_join, with_salt
from tallyhouse.operators.windows import (
    row_number,
    running_min,
    with_running_aggregates,
)


def add_column(
    df: DataFrame, name: str, data_type: str, value: Column | None = None
) -> DataFrame:
    """Add a column of type `data_type`, null unless `value` is given. Raise if it exists."""
    if name.lower() in map(str.lower, df.columns):
        raise ValueError(f"Column {name} already exists.")
    return df.withColumn(name, F.lit(value).cast(data_type))


def update_columns(
    df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None
) -> DataFrame:
    """Update columns like SQL UPDATE: types are preserved and assignments read the original row."""
    condition = F.lit(True) if where is None else where
    return df.withColumns(
        {
            name: F.when(condition, value.cast(df.schema[name].dataType)).otherwise(
                F.col(name)
            )
            for name, value in assignments.items()
        }
    )


def fill_nulls_from_group(
    df: DataFrame, key: str, column: str, id_col: str
) -> DataFrame:
    """Fill nulls in `column` with the minimum value among rows with the same non-null `key`.

    Only rows that need filling are shuffled in full, on a key salted by `id_col`. The fill values
    come from a map-side aggregate, which avoids a self-join or a window over a hot key.
    """
    needs_fill = F.col(column).isNull() & F.col(key).isNotNull()
    salted = with_salt(df, [id_col])
    fill_values = (
        salted.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min(column).alias(column),
            F.collect_set(F.when(needs_fill, F.col(SALT))).alias(SALT),
        )
        .withColumn(SALT, F.explode(SALT))
    )
    filled = null_safe_join(
        salted.where(needs_fill).drop(column), fill_values, [key, SALT], "left"
    )
    return df.where(~needs_fill).unionByName(filled.drop(SALT))


def number_duplicates(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Add `rn`, the row number by id within each `keys` group, and `kept_id`, its minimum id.

    Null keys compare equal. `df` is scanned several times, as in `with_running_aggregates`.
    """
    return with_running_aggregates(
        df, keys, [id_col], {"kept_id": running_min(id_col), "rn": row_number()}
    )


def find_duplicates(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return all but the first row for each key, with the columns added by `number_duplicates`."""
    return number_duplicates(df, keys, id_col).where(F.col("rn") > 1)
