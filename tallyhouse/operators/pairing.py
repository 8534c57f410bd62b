"""Pair and compare rows from two versions of a table with duplicate keys.

A join would produce `m x n` rows for a key with `m` old and `n` new rows. Pairing produces
`max(m, n)`. Each pair has an `old` and a `new` struct, one of which is null for an unmatched row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.windows import SlicedWindow, running_sum
from tallyhouse.plans.parallelism import shuffle_width
from tallyhouse.plans.scratch import materialize

SIDES = ("old", "new")


def union_sides(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union both versions, adding a `side` column that identifies each row's source."""
    return old.withColumn("side", F.lit("old")).unionByName(
        new.withColumn("side", F.lit("new"))
    )


def number_occurrences(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `occurrence` to the unioned sides: the row number by `order` within each side and key.

    `order` must be unique within a side and key. `df` is read several times.
    """
    return _add_occurrence(df, SlicedWindow(keys, [*order, "side"]).fitted_to(df))


def pair_numbered(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pair old and new rows that share a key and an `occurrence`.

    Rows are repartitioned by both, which spreads a hot key evenly. The shuffle comes first because
    matching rows rarely share a task, so map-side aggregation would not help. The partition count
    is fixed because a hot key's rows compress so well that adaptive execution would coalesce them.
    """
    num_partitions = shuffle_width(df.sparkSession)
    return _group_into_pairs(
        df.repartition(num_partitions, *keys, "occurrence"), keys, columns
    )


def pair_by_occurrence(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pair each key's i-th old row with its i-th new row, numbered as in `number_occurrences`.

    Non-skewed keys are numbered and paired in one shuffle. Only hot keys, whose rows are numbered
    across several tasks, need a second shuffle to co-locate matching rows.
    """
    unsliced = SlicedWindow(keys, [*order, "side"])
    sliced = unsliced.fitted_to(df)
    is_hot = sliced.in_large_group(df)
    non_skewed = _group_into_pairs(
        _add_occurrence(df.where(~is_hot), unsliced), keys, columns
    )
    if not sliced.cuts:
        return non_skewed
    return non_skewed.union(
        pair_numbered(_add_occurrence(df.where(is_hot), sliced), keys, columns)
    )


def pair_by_similarity(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tiers: Sequence[Sequence[str]],
) -> DataFrame:
    """Pair each key's most similar rows first, so an inserted row does not shift other pairs.

    Each tier lists columns to match on, strictest tier first. Rows that are equal in all of a
    tier's columns are paired, and unmatched rows fall through to the next tier. Any remaining rows
    are paired by position, so a key still yields `max(m, n)` pairs. Every tier matches on
    equality, with no pairwise scoring. `tier` is the tier that matched, or null if unmatched.
    """
    value_columns = [name for name in df.columns if name not in (*keys, "side")]
    is_matched = F.col("old").isNotNull() & F.col("new").isNotNull()

    def match_tier(
        unmatched: DataFrame, match_columns: Sequence[str], tier: int
    ) -> DataFrame:
        pairs = pair_by_occurrence(
            unmatched, [*keys, *match_columns], order, value_columns
        )
        return pairs.select(*keys, *SIDES, F.when(is_matched, tier).alias("tier"))

    matched = []
    for tier, match_columns in enumerate(tiers, start=1):
        pairs = materialize(match_tier(df, match_columns, tier), "pairs")
        matched.append(pairs.where(F.col("tier").isNotNull()))
        df = _unpair(pairs.where(F.col("tier").isNull()), keys)
    return reduce(DataFrame.unionByName, matched, match_tier(df, (), len(tiers) + 1))


def compare_columns(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `old` and `new` with `old_c`, `new_c` and `c_check` for each string column `c`.

    A check is `match` if the strings are exactly equal, else `mismatch`. A missing side is treated
    as `''`. The last column, `complete_match`, is true if every check is a match.
    """
    select_exprs = [quoted(name) for name in pairs.columns if name not in SIDES]
    for name in columns:
        old, new = _side_value_exprs(name)
        select_exprs += [
            f"{old} AS {quoted(f'old_{name}')}",
            f"{new} AS {quoted(f'new_{name}')}",
            f"if({old} = {new}, 'match', 'mismatch') AS {quoted(f'{name}_check')}",
        ]
    checked = pairs.withColumn("complete_match", complete_match(columns))
    return checked.selectExpr(*select_exprs, "complete_match")


def complete_match(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when both sides are equal in all given string columns."""
    return F.expr(
        " AND ".join(f"{old} = {new}" for old, new in map(_side_value_exprs, columns))
    )


def _add_occurrence(df: DataFrame, window: SlicedWindow) -> DataFrame:
    is_old = F.col("side") == "old"
    counts = {
        "_olds": running_sum(is_old.cast("int")),
        "_news": running_sum((~is_old).cast("int")),
    }
    occurrence = F.when(is_old, F.col("_olds")).otherwise(F.col("_news"))
    return window.add(df, counts).withColumn("occurrence", occurrence).drop(*counts)


def _group_into_pairs(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    row = F.struct(*map(quoted, columns))
    sides = [
        F.first(F.when(F.col("side") == side, row), ignorenulls=True).alias(side)
        for side in SIDES
    ]
    return df.groupBy(*keys, "occurrence").agg(*sides)


def _side_value_exprs(name: str) -> list[str]:
    return [f"coalesce({side}.{quoted(name)}, '')" for side in SIDES]


def _unpair(unmatched: DataFrame, keys: Sequence[str]) -> DataFrame:
    side = F.when(F.col("new").isNull(), "old").otherwise("new").alias("side")
    return unmatched.withColumn("row", F.coalesce(*SIDES)).select(*keys, side, "row.*")
