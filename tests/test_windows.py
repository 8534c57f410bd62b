"""Sliced windows match native Spark windows without sending a whole group to one partition."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import windows
from tallyhouse.plans.inspection import summarize_plan
from tests.support import assert_rows, largest_partition_share, rows


@pytest.fixture
def skewed(spark):
    """Return skewed rows: half with the key `hot`, a sixth null, and the rest in small groups."""
    return spark.range(6000, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 401) END AS key",
        "element_at(array(NULL, '', 'a\"\\\\', 'Ａ', '🍋'), int(id % 5) + 1) AS label",
        "if(id % 7 < 3, NULL, id * 37 % 101 - 50) AS amount",
        "element_at(array(NULL, double('nan'), double('-inf'), 0.5D), int(id % 8 / 2) + 1) AS real",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id % 997 / 1000000) AS moment",
        "if(id % 11 = 0, NULL, date_add(date'2021-01-01', int(id % 40))) AS day",
    )


@pytest.mark.parametrize("keys", [["key"], ["key", "label"], []])
@pytest.mark.parametrize("order", ["label", "real", "moment"])
def test_running_aggregates_match_native_window(skewed, keys, order):
    measures = {
        "place": windows.row_number(),
        "total": windows.running_sum("amount"),
        "lowest": windows.running_min("amount"),
    }
    window = Window.partitionBy(*keys).orderBy(order, "id")
    native_measures = [F.row_number(), F.sum("amount"), F.min("amount")]
    expected_df = skewed.select(
        "id", *[measure.over(window) for measure in native_measures]
    )
    actual_df = windows.with_running_aggregates(skewed, keys, [order, "id"], measures)
    assert actual_df.columns == [*skewed.columns, *measures]
    assert_rows(actual_df.select("id", *measures), rows(expected_df))


def test_hot_key_is_spread_across_partitions(skewed, as_if_large):
    native_row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert largest_partition_share(skewed.withColumn("place", native_row_number)) > 0.5
    assert (
        largest_partition_share(
            windows.with_row_number(skewed, ["key"], ["id"], "place")
        )
        < 0.15
    )


def test_small_groups_need_only_one_shuffle(spark):
    pairs_df = spark.range(5000).withColumn("key", F.floor(F.col("id") / 2))
    assert (
        summarize_plan(
            windows.with_row_number(pairs_df, ["key"], ["id"], "place")
        ).shuffles
        == 1
    )


@pytest.mark.parametrize("order", ["day", "amount"])
@pytest.mark.parametrize("dense", [False, True])
def test_ranks_match_native_window_with_nulls_last(skewed, order, dense):
    rank = F.dense_rank() if dense else F.rank()
    window = Window.partitionBy("key").orderBy(F.asc_nulls_last(order))
    ranked_df = windows.with_rank(skewed, ["key"], order, "place", dense=dense)
    assert_rows(
        ranked_df.select("id", "place"), rows(skewed.select("id", rank.over(window)))
    )


def test_hot_key_with_all_rows_tied_is_ranked_across_partitions(spark, as_if_large):
    ties_df = spark.range(9000, numPartitions=24).selectExpr(
        "id % 2 * id AS key", "id % 2 AS x"
    )
    assert (
        largest_partition_share(windows.with_rank(ties_df, ["key"], "x", "place"))
        < 0.15
    )


@pytest.mark.parametrize("copies", [1, 2000])
def test_only_rows_matching_predicate_are_ranked(table, copies):
    input_rows = [(1, False), (2, True), (2, True), (2, None), (3, True)]
    input_df = table("x int, counts boolean", input_rows * copies)
    ranked_df = windows.with_rank(input_df, [], "x", "place", where=F.col("counts"))
    expected = [(1, None), (2, 1), (2, 1), (2, None), (3, 2 * copies + 1)]
    assert_rows(ranked_df.select("x", "place"), expected * copies)
