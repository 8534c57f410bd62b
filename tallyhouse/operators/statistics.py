"""Means and medians computed without collecting a group's values into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from tallyhouse.operators.joins import HotKeys, lookup_join
from tallyhouse.operators.windows import running_sum, with_running_aggregates


def filter_above_average(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is strictly greater than the mean of its non-null values."""
    value = F.col(column)
    data_type = df.schema[column].dataType
    if not isinstance(data_type, IntegralType | DecimalType):
        return df.where(value > df.agg(F.avg(value)).scalar())
    # Comparing `value * count` with the sum is exact and avoids rounding the mean.
    decimal = (
        value if isinstance(data_type, DecimalType) else value.cast("decimal(19,0)")
    )
    return df.where(
        decimal * df.agg(F.count(value)).scalar() > df.agg(F.sum(decimal)).scalar()
    )


def median_of_counts(
    counts: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute the exact `median` per group from a frequency table.

    `counts` has one row per distinct value, with its count in `weight`. For an even number of
    values, the median is the mean of the middle two. Nulls are ignored, and groups with no values
    are omitted. `counts` is read several times, as in `with_running_aggregates`.
    """
    non_null = counts.where(F.col(value).isNotNull()).select(*keys, value, weight)
    ranked = with_running_aggregates(
        non_null, keys, [value], {"_through": running_sum(weight)}
    )
    sizes = non_null.groupBy(*keys).agg(F.sum(weight).alias("_size"))
    size = F.col("_size")
    running_count = F.col("_through")
    spans_median = (2 * (running_count - F.col(weight)) <= size) & (
        size <= 2 * running_count
    )
    median_rows = lookup_join(
        ranked,
        sizes,
        keys,
        match_nulls=True,
        condition=spans_median,
        hot=HotKeys(non_null, keys),
    )
    return median_rows.groupBy(*keys).agg(F.avg(value).cast("double").alias("median"))
