"""Skew-tolerant ordered window functions.

A native Spark window sorts each group in a single task. These operators detect large groups by
sampling, range-partition them into slices of roughly equal size, evaluate the window per slice,
and combine partial aggregates across slices. All other groups are processed without splitting.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType

from tallyhouse.functions.columns import ColumnOrName, as_column, alias_columns
from tallyhouse.operators.joins import HotKeys, key_hash, lookup_join, null_safe_join
from tallyhouse.plans.parallelism import split_count
from tallyhouse.plans.scratch import materialize

SAMPLES_PER_SLICE = 16

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate whose results over two consecutive slices can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return a cumulative sum of non-null values, which is null until the first such value."""
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Return a cumulative minimum of non-null values."""
    return RunningAggregate(as_column(value), F.min, F.least)


def row_number() -> RunningAggregate:
    """Return the 1-based row number within each group, as a bigint."""
    return running_sum(F.lit(1))


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by `keys` and sorted by `order`, with large groups split into slices.

    `order` is ascending with nulls first and must be unique within a group; negate a number to
    sort descending. Empty `keys` treat the whole table as one group. `cuts` holds the slice
    boundaries, which only affect load balancing: any boundaries, or none, give the same result.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    cuts: Sequence[Row] = ()

    def fitted_to(self, df: DataFrame) -> SlicedWindow:
        """Choose evenly spaced slice boundaries for large groups from a fixed-size sample."""
        positioned_df = self._with_position(df)
        position_type = positioned_df.schema["_position"].dataType
        if [field.dataType for field in position_type[len(self.keys) :]] == [
            DateType()
        ]:
            # With one row per calendar day, no group can be large.
            return self
        sample_size = split_count(df.sparkSession) * SAMPLES_PER_SLICE
        sample_df = positioned_df.sample(
            min(1.0, sample_size / max(df.count(), 1)), seed=0
        )
        # Only the sample is numbered, and only the boundaries are collected to the driver.
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy("_position")
        )
        candidates = sample_df.withColumn("_place", row_num).where(
            F.col("_place") % SAMPLES_PER_SLICE == 0
        )
        boundaries = candidates.orderBy("_position").limit(
            2 * sample_size // SAMPLES_PER_SLICE
        )
        columns = key_hash(df, self.keys).alias("group"), F.to_json("_position").alias(
            "position"
        )
        return replace(self, cuts=boundaries.select(*columns).collect())

    def in_large_group(self, df: DataFrame) -> Column:
        return key_hash(df, self.keys).isin({boundary.group for boundary in self.cuts})

    def add(self, df: DataFrame, measures: Mapping[str, RunningAggregate]) -> DataFrame:
        """Add running aggregates over each group, up to and including the current row."""
        if not self.cuts:
            return df.withColumns(
                _running_aggregate_columns(self.keys, self.order, measures)
            )
        is_large = self.in_large_group(df)
        slice_keys = [*self.keys, _SLICE]
        sliced_df = _with_slice(
            self._with_position(df),
            is_large,
            [boundary.position for boundary in self.cuts],
        )
        partial_df = sliced_df.withColumns(
            _running_aggregate_columns(slice_keys, self.order, measures)
        )

        # `offsets_df` has one row per slice of a large group, at most twice the boundary count.
        # This bounds the size of both its window and its broadcast.
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        preceding = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        offsets = {
            f"_before_{name}": measure.aggregate(measure.aggregate(measure.value)).over(
                preceding
            )
            for name, measure in measures.items()
        }
        offsets_df = (
            sliced_df.where(is_large).groupBy(*slice_keys).agg(*alias_columns(offsets))
        )
        totals = {
            name: measure.combine(F.col(f"_before_{name}"), F.col(name))
            for name, measure in measures.items()
        }
        joined_df = null_safe_join(
            partial_df, F.broadcast(offsets_df), slice_keys, "left"
        )
        return joined_df.withColumns(totals).drop(_SLICE, *offsets)

    def _with_position(self, df: DataFrame) -> DataFrame:
        """Add `_position`, a composite sort key of the partition keys and ordering columns."""
        values = enumerate(map(as_column, [*self.keys, *self.order]))
        return df.withColumn(
            "_position", F.struct(*[value.alias(f"_{n}") for n, value in values])
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates over a `SlicedWindow` fitted to `df`.

    `df` is read several times, so materialize it first if it is expensive to compute or
    nondeterministic.
    """
    return SlicedWindow(keys, order_by).fitted_to(df).add(df, measures)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group. See `with_running_aggregates` for the arguments."""
    return with_running_aggregates(df, keys, order_by, {output_col: row_number()})


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName,
    output_col: str,
    *,
    dense: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Rank the rows of each group by one value, ascending with nulls last.

    Ties share a rank and leave gaps, unless `dense` is set. With `where`, only matching rows are
    ranked and the others get null.
    """
    predicate = F.lit(True) if where is None else where
    tagged_df = df.withColumns({"_step": as_column(order_by), "_qualifies": predicate})
    hot_keys = HotKeys(df, keys)
    window = Window.partitionBy(*keys, "_qualifies").orderBy(F.asc_nulls_last("_step"))
    rank = (F.dense_rank() if dense else F.rank()).over(window).cast("bigint")
    ranked_df = tagged_df.where(~hot_keys.include_row()).withColumn(
        output_col, F.when(F.col("_qualifies"), rank)
    )
    if hot_keys.sightings:
        ranked_df = ranked_df.union(
            _rank_distinct_values(
                tagged_df.where(hot_keys.include_row()), keys, output_col, dense
            )
        )
    return ranked_df.drop("_step", "_qualifies")


def _rank_distinct_values(
    df: DataFrame, keys: Sequence[str], output_col: str, dense: bool
) -> DataFrame:
    """Rank distinct values and join back. Unlike slicing, this also distributes large ties."""
    value_counts = (
        df.where("_qualifies").groupBy(*keys, "_step").agg(F.count("*").alias("_rows"))
    )
    weight = F.lit(1) if dense else F.col("_rows")
    measures = {output_col: running_sum(weight)}
    if df.schema["_step"].dataType == DateType():
        # A group has at most one distinct value per calendar day.
        value_counts = value_counts.withColumns(
            _running_aggregate_columns(keys, [F.asc_nulls_last("_step")], measures)
        )
    else:
        nulls_last = [F.col("_step").isNull(), "_step"]
        value_counts = with_running_aggregates(
            materialize(value_counts, "steps"), keys, nulls_last, measures
        )
    ranks_df = materialize(
        value_counts.select(
            *keys, "_step", (F.col(output_col) - weight + 1).alias(output_col)
        )
    )
    join_keys = [*keys, "_step"]
    return lookup_join(
        df, ranks_df, join_keys, "left", match_nulls=True, condition=F.col("_qualifies")
    )


def _running_aggregate_columns(
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, RunningAggregate],
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return {
        name: measure.aggregate(measure.value).over(window)
        for name, measure in measures.items()
    }


def _with_slice(
    df: DataFrame, is_large: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Replace `_position` with the number of boundaries below it, or null outside large groups.

    Uses a binary search with one projection per level, which keeps it eligible for codegen.
    """
    level_type = ArrayType(df.schema["_position"].dataType)
    child_index = F.expr(f"2 * {_SLICE} + if(get(_level, {_SLICE}) < _position, 1, 0)")
    sliced_df = df.withColumn(_SLICE, F.when(is_large, 0))
    for bit in reversed(range(len(boundaries).bit_length())):
        level = F.from_json(
            F.lit(f"[{','.join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])}]"), level_type
        )
        sliced_df = sliced_df.withColumn("_level", level).withColumn(
            _SLICE, child_index
        )
    return sliced_df.drop("_level", "_position")
