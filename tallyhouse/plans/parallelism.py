"""Partitioning and concurrency helpers for maximizing cluster utilization."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.inspection import estimate_max_partitions

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Use several splits per shuffle partition so that hash partitioning distributes them evenly.
SPLITS_PER_PARTITION = 8
MAX_SPLITS = 16_384

# Maximum number of rows one task may produce for a single group.
ROWS_PER_GROUP = 100_000

# Target number of rows per sort or aggregation task.
ROWS_PER_TASK = 500_000

# Part file numbers have five digits, so file names would sort out of order beyond this limit.
MAX_SORTED_PARTS = 100_000


def shuffle_width(spark: SparkSession) -> int:
    """Return the number of partitions needed to fully utilize the cluster."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def split_count(spark: SparkSession) -> int:
    """Return the number of salt buckets or slices used to split skewed groups."""
    return min(SPLITS_PER_PARTITION * shuffle_width(spark), MAX_SPLITS)


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count that uses all cores and keeps each task within `ROWS_PER_TASK`."""
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Hash-partition `df` by `keys`, scaling the partition count with the estimated `rows`.

    Spark sizes tasks by compressed bytes, but narrow rows use many times that in a sort or a hash
    table. Aggregations, windows and joins on the keys reuse this partitioning. A table that fits
    in one task is returned unchanged.
    """
    if rows <= ROWS_PER_TASK:
        return df
    return df.repartition(task_count(df.sparkSession, rows), *keys)


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Ensure a scan has at least one partition per core before expensive per-row work.

    Large tables already have enough partitions and are not shuffled. Streams are always
    repartitioned, since any micro-batch may be a single file.
    """
    if scan.isStreaming:
        return scan.repartition(shuffle_width(scan.sparkSession))
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan if estimate_max_partitions(scan) >= cores else scan.repartition(cores)


def sort_skewed(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Globally sort a table whose sort keys may be skewed.

    Spark sends equal keys to one task. Breaking ties by source partition ID lets it split them.
    The rows are counted first to size the range partitions, as in `repartition_by_row_count`.
    """
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    row_count = df.count()
    if row_count <= ROWS_PER_TASK:
        return tagged_df.orderBy(*order_by, "_source").drop("_source")
    num_partitions = min(task_count(df.sparkSession, row_count), MAX_SORTED_PARTS)
    partitioned_df = tagged_df.repartitionByRange(num_partitions, *order_by, "_source")
    return partitioned_df.sortWithinPartitions(*order_by, "_source").drop("_source")


def repeat_rows(df: DataFrame, count_col: str, group_size: Column) -> DataFrame:
    """Replicate each row by its positive count in `count_col`, then drop that column.

    `group_size` is the output row count of the row's group, which is in a single partition. Large
    groups are repartitioned across all tasks first; other rows are not shuffled.
    """
    tagged_df = df.withColumn("_large", group_size > ROWS_PER_GROUP)
    repeat_count = F.col(count_col)
    offsets = F.explode(F.sequence(F.lit(0), repeat_count - 1, F.lit(ROWS_PER_GROUP)))
    chunks_df = tagged_df.where("_large").withColumn("_start", offsets)
    chunks_df = chunks_df.repartition(
        shuffle_width(df.sparkSession), *chunks_df.columns
    )
    chunks_df = chunks_df.withColumn(
        count_col, F.least(repeat_count - F.col("_start"), F.lit(ROWS_PER_GROUP))
    )
    balanced_df = tagged_df.where(~F.col("_large")).union(chunks_df.drop("_start"))
    repeated_df = balanced_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), repeat_count))
    )
    return repeated_df.drop(count_col, "_large", "_copy")


def coalesce_scan(scan: DataFrame) -> DataFrame:
    """Coalesce the partitions of a large scan, without a shuffle, before aggregating it.

    Each task sends a fixed-size sketch to a single merge task. With a million input splits, the
    combined sketches would overload that task.
    """
    return scan.coalesce(split_count(scan.sparkSession))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each action inherits the caller's job group, so cancelling the caller cancels them all.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
