"""Top-k selection and deduplication, over a whole table or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column, all_not_null, quoted
from tallyhouse.operators.joins import with_group_stats


def descending_order(measure: ColumnOrName, *tie_breakers: str) -> list[Column]:
    """Build a sort order of `measure` descending, then tie breakers ascending, with nulls last."""
    return [as_column(measure).desc_nulls_last(), *map(F.asc_nulls_last, tie_breakers)]


def top_k_rows(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first `k` rows by `order`, with a leading 1-based `sort_position` column.

    Each task keeps only its local top `k`, and the row number window processes just `k` rows.
    """
    position = F.row_number().over(Window.orderBy(*order)).alias("sort_position")
    return df.orderBy(*order).limit(k).select(position, "*")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int = 1,
    position_column: str | None = None,
) -> DataFrame:
    """Return the first `k` rows of each group, with row numbers in `position_column` if given.

    Spark applies the limit before the shuffle, so each task emits at most `k` rows per group.
    This holds for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    name = position_column or "_position"
    numbered = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.where(F.col(name) <= k).drop("_position")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order`. Null keys group together."""
    return _deduplicate_by_key(
        df, keys, F.min_by(_other_columns(df, keys), F.struct(*order))
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order`. Null keys group together."""
    return _deduplicate_by_key(
        df, keys, F.max_by(_other_columns(df, keys), F.struct(*order))
    )


def keep_group_max(
    df: DataFrame, keys: Sequence[str], measure: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Return the rows with the maximum `measure` in each group, including all ties."""
    with_max = with_group_stats(df, keys, {"_highest": F.max(measure)}, salt_columns)
    return with_max.where(F.col(measure) == F.col("_highest")).drop("_highest")


def keep_max_totals(totals: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Single-pass `keep_group_max` for totals over a low-cardinality dimension, such as menu items.

    Each task keeps only its top-ranked rows before the shuffle; a group's ties end up in one task.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*descending_order(measure)))
    return totals.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def top_entity(
    facts: DataFrame, entity_columns: Sequence[str], amount: ColumnOrName
) -> DataFrame:
    """Return the entity with the largest total `amount`. The first entity column is its ID."""
    with_id = facts.where(all_not_null(entity_columns[:1]))
    totals = with_id.groupBy(*entity_columns).agg(F.sum(amount).alias("_total"))
    return (
        totals.orderBy(*descending_order("_total", *entity_columns))
        .limit(1)
        .drop("_total")
    )


def _other_columns(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[quoted(name) for name in df.columns if name not in keys])


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    deduplicated = df.groupBy(*keys).agg(agg_expr.alias("_row")).select(*keys, "_row.*")
    return deduplicated.select(*map(quoted, df.columns))
