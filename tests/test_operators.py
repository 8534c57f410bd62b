"""Tests for editing, ranking, profiling, statistics and graph operators on handcrafted data."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import editing, profiling, ranking
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.statistics import filter_above_average, median_of_counts
from tests.support import assert_rows, largest_partition_share, rows

NAN = float("nan")


def test_update_columns_uses_original_values_and_preserves_types(table):
    df = table("a int, b int", [(1, 2), (5, None)])
    assignments = {"a": F.col("b").cast("string"), "b": F.col("a")}
    updated_df = editing.update_columns(df, assignments, where=F.col("b") > 0)
    assert_rows(updated_df, [(2, 1), (5, None)])


def test_add_column_sets_type_and_rejects_existing_name(table):
    df = table("a int", [(1,)])
    assert editing.add_column(df, "day", "date").dtypes == [
        ("a", "int"),
        ("day", "date"),
    ]
    with pytest.raises(ValueError, match="already exists"):
        editing.add_column(df, "A", "date")


def test_fill_nulls_uses_group_minimum_and_skips_null_keys(table):
    data = [
        (1, "p", None),
        (2, "p", "b"),
        (3, "p", "a"),
        (4, None, None),
        (5, None, "c"),
    ]
    filled_df = editing.fill_nulls_from_group(
        table("id int, key string, x string", data), "key", "x", "id"
    )
    expected = [(1, "p", "a"), *data[1:]]
    assert_rows(filled_df, expected)
    assert_rows(editing.fill_nulls_from_group(filled_df, "key", "x", "id"), expected)


def test_fill_nulls_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(4000).selectExpr(
        "id", "string(id % 1) AS key", "if(id = 7, 'x', NULL) AS x"
    )
    assert (
        largest_partition_share(editing.fill_nulls_from_group(df, "key", "x", "id"))
        < 0.2
    )


def test_deduplication_keeps_lowest_id_including_for_null_keys(table):
    df = table("id int, key string", [(7, None), (3, None), (9, None), (8, "a")])
    assert_rows(ranking.first_per_key(df, ["key"], ["id"]), [(3, None), (8, "a")])
    assert_rows(
        editing.find_duplicates(df, ["key"], "id"), [(7, None, 3, 2), (9, None, 3, 3)]
    )


def test_group_max_keeps_ties_and_top_k_breaks_them(table):
    scores_df = table(
        "key int, id int, x int", [(1, 2, 5), (1, None, 5), (1, 3, 4), (1, 0, None)]
    )
    top_rows = [(1, 2, 5), (1, None, 5)]
    assert_rows(ranking.keep_group_max(scores_df, ["key"], "x", ["id"]), top_rows)
    assert_rows(ranking.keep_max_totals(scores_df, ["key"], "x"), top_rows)
    sort_order = ranking.descending_order("x", "id")
    assert_rows(ranking.top_k_per_group(scores_df, ["key"], sort_order), top_rows[:1])


def test_profile_counts_nan_as_null_and_handles_special_names_and_types(table):
    data = [(NAN, "", ["a, b"]), (0.0, None, ["a", "b"]), (-0.0, " ", None)]
    df = table("`a.b` double, `c d` string, list array<string>", data)
    expected = [
        (1, "a.b", "double", 3, 1, 1),
        (2, "c d", "string", 3, 1, 2),
        (3, "list", "array<string>", 3, 1, 2),
    ]
    assert_rows(profiling.profile_columns(df, distinct=True), expected)
    assert_rows(profiling.value_counts(df, "a.b"), [(0.0, 2)])


def test_agreement_rate_does_not_match_nulls(table):
    df = table("a string, b string", [("x", "x"), ("x", "y"), (None, None)])
    assert_rows(profiling.agreement_rate(df, "a", "b"), [(1, 2, 50.0)])


@pytest.mark.parametrize(
    "values",
    [
        list(range(11)),
        [4, 4, 4],
        [step / 10 for step in range(1, 32)],
        [-7.3, 0.1, 0.7, 113],
    ],
)
def test_histogram_matches_numpy(table, values):
    df = table("x double", [(value,) for value in [*values, None, NAN, float("inf")]])
    counts, edges = np.histogram(values)
    expected = zip(range(10), edges[:-1].tolist(), edges[1:].tolist(), counts.tolist())
    assert_rows(profiling.histogram(df, "x"), expected)


def test_filter_above_average_does_not_round_mean(table):
    large_value = 2**62
    df = table(
        "x bigint", [(large_value,), (large_value + 1,), (large_value + 1,), (None,)]
    )
    assert_rows(filter_above_average(df, "x"), [(large_value + 1,)] * 2)
    assert_rows(
        filter_above_average(table("x bigint", [(large_value + 1,)] * 3), "x"), []
    )


def test_median_of_counts_matches_standard_library(table):
    rng = random.Random(1)
    sizes = {None: 2000, 1: 1, 2: 2, 3: 5, 4: 6}
    groups = {
        key: [rng.randrange(size) for _ in range(size)] for key, size in sizes.items()
    }
    counts = [
        (key, *item)
        for key, values in groups.items()
        for item in Counter(values).items()
    ]
    counts_df = table("key int, x int, n bigint", [*counts, (1, None, 9), (5, None, 1)])
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_rows(median_of_counts(counts_df, ["key"], "x", "n"), expected)


def test_connected_components_handles_long_chain_and_star_graphs(table):
    chain = random.Random(2).sample(range(300), 300)
    star = [(999, leaf) for leaf in range(500, 600)]
    edges_df = table("a int, b int", [*zip(chain, chain[1:]), *star, *star, (700, 700)])
    expected = [(node, 0) for node in range(1, 300)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert sorted(rows(connected_components(edges_df))) == expected
