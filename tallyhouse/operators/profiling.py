"""Data profiling: table shapes, null and distinct counts, frequencies, shares and histograms."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DoubleType, FloatType, StructField

from tallyhouse.functions.columns import ColumnOrName, as_column, alias_columns, quoted
from tallyhouse.operators.joins import with_group_stats
from tallyhouse.operators.ranking import descending_order, top_k_per_group

ColumnStat = Callable[[Column], Column]


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count and top-level column count."""
    shapes = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, shapes)


def profile_columns(
    df: DataFrame,
    *,
    distinct: bool = False,
    extra: Mapping[str, ColumnStat] | None = None,
) -> DataFrame:
    """Profile all columns in a single aggregation, with one row per column even if `df` is empty.

    The result has `column_no`, `column_name`, `data_type`, `row_count` and `null_count`, then
    one column per `extra` aggregate and, if requested, the exact `distinct_count`. NaN counts as
    null.
    """

    def build_stats(field: StructField) -> Column:
        value = _nan_to_null(field)
        extra_stats = {name: stat(value) for name, stat in (extra or {}).items()}
        return F.struct(F.count(value).alias("known"), *alias_columns(extra_stats))

    index = F.col("pos")
    profile = (
        df.agg(
            F.count("*").alias("row_count"),
            F.array(*map(build_stats, df.schema)).alias("columns"),
        )
        .select("row_count", F.posexplode("columns"))
        .select(
            (index + 1).alias("column_no"),
            F.lit(df.columns)[index].alias("column_name"),
            F.lit([data_type for _, data_type in df.dtypes])[index].alias("data_type"),
            "row_count",
            (F.col("row_count") - F.col("col.known")).alias("null_count"),
            *[f"col.{name}" for name in extra or {}],
        )
    )
    if not distinct:
        return profile
    return profile.join(_distinct_counts(df), "column_no", "left").fillna(
        {"distinct_count": 0}
    )


def value_counts(
    df: DataFrame, column: str, name: str = "count", by: Sequence[str] = ()
) -> DataFrame:
    """Count each value of `column` within each `by` group, excluding null and NaN."""
    non_null = df.where(_nan_to_null(df.schema[column]).isNotNull())
    return non_null.groupBy(*by, quoted(column)).agg(F.count("*").alias(name))


def frequency_tables(
    df: DataFrame,
    expressions: Mapping[str, ColumnOrName],
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run `value_counts` on several expressions in one scan, keyed by `topic` and `value_text`."""
    entries = [
        F.struct(
            F.lit(topic).alias("topic"),
            as_column(value).cast("string").alias("value_text"),
        )
        for topic, value in expressions.items()
    ]
    values = df.select(*by, F.inline(F.array(*entries)))
    return value_counts(values, "value_text", name, [*by, "topic"])


def top_k_shares(
    counts: DataFrame, item: str, measure: str, k: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` items per group, each with its `share_percent` of the top-`k` total."""
    top_items = top_k_per_group(
        counts, by, descending_order(measure, item), k, "sort_position"
    )
    entries = F.collect_list(F.struct(item, measure, "sort_position"))
    return (
        top_items.groupBy(*by)
        .agg(entries.alias("_leaders"), F.sum(measure).alias("_total"))
        .select(*by, F.inline("_leaders"), "_total")
        .withColumn("share_percent", F.try_divide(100 * F.col(measure), "_total"))
        .drop("_total")
    )


def agreement_rate(df: DataFrame, prediction: str, outcome: str) -> DataFrame:
    """Return how often two columns match, as a count and a percentage of non-null outcomes."""
    return df.agg(
        F.count_if(F.col(prediction) == F.col(outcome)).alias("agreements"),
        F.count(outcome).alias("outcomes"),
    ).withColumn(
        "agreement_percent", F.try_divide(100 * F.col("agreements"), "outcomes")
    )


def histogram(
    df: DataFrame, column: str, bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Compute an equal-width histogram over each group's finite values, including empty bins.

    Each bin covers `bin_low <= value < bin_high`, and the last one also includes the maximum. A
    constant column gets a range of width one centred on its value.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    values = df.select(*by, F.col(column).cast("double").alias("_value"))
    counts = value_counts(
        values.where(F.abs(value) < float("inf")), "_value", "_rows", by
    )

    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    bounds = {"_low": F.min(value) - padding, "_high": F.max(value) + padding}

    def bin_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(
            low + index * ((high - low) / bins)
        )

    # Comparing against the bin edges avoids rounding errors from dividing by the bin width.
    bin_numbers = F.sequence(F.lit(0), F.lit(bins - 1))
    assigned_bin = (
        F.size(F.filter(bin_numbers, lambda index: bin_edge(index) <= value)) - 1
    )
    bin_counts = [
        F.sum(F.when(F.col("_bin") == index, F.col("_rows"))) for index in range(bins)
    ]
    bin_no = F.col("pos")
    return (
        with_group_stats(counts, by, bounds, ["_value"])
        .withColumn("_bin", assigned_bin)
        .groupBy(*by, low, high)
        .agg(F.array(*bin_counts).alias("_tallies"))
        .select(*by, low, high, F.posexplode("_tallies"))
        .select(
            *by,
            bin_no.alias("bin_no"),
            bin_edge(bin_no).alias("bin_low"),
            bin_edge(bin_no + 1).alias("bin_high"),
            F.coalesce("col", F.lit(0)).alias("row_count"),
        )
    )


def _nan_to_null(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, DoubleType | FloatType):
        # Adding zero normalises -0.0 to 0.0.
        return F.when(~F.isnan(value), value + 0.0)
    return value


def _distinct_counts(df: DataFrame) -> DataFrame:
    """Count distinct values in all columns with one shuffle of narrow (column, value) pairs."""

    def serialize(field: StructField) -> Column:
        value = _nan_to_null(field)
        return (
            value.cast("string")
            if isinstance(field.dataType, AtomicType)
            else F.to_json(value)
        )

    return (
        df.select(F.posexplode(F.array(*map(serialize, df.schema))))
        .where(F.col("col").isNotNull())
        .groupBy((F.col("pos") + 1).alias("column_no"))
        .agg(F.count_distinct("col").alias("distinct_count"))
    )
