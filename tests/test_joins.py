"""Tests that salted joins match plain joins and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.plans.inspection import summarize_plan
from tallyhouse.recipes.joins import orders_since_joining
from tests.support import assert_rows, largest_partition_share, rows


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows are duplicates with key 0, a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    return spark.range(18_000, numPartitions=48).selectExpr(key_expr)


@pytest.fixture
def labels(table):
    """Lookup table with duplicate, null and missing keys, and a narrower key type than `facts`."""
    base_rows = [(key, "x") for key in range(400)]
    return table("key int, label string", [(0, "twin"), (None, "none"), *base_rows])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_join_matches_plain_join(
    facts, labels, as_if_large, how, match_nulls
):
    lookup_df = labels.withColumnRenamed("key", "other")
    expected_df = facts.join(
        lookup_df, F.expr("key <=> other" if match_nulls else "key = other"), how
    )
    salted_df = joins.lookup_join(facts, labels, ["key"], how, match_nulls=match_nulls)
    assert_rows(salted_df, rows(expected_df.drop("other")))


def test_lookup_join_reduces_skew_from_duplicate_rows_and_null_keys(
    facts, labels, as_if_large
):
    assert largest_partition_share(facts.join(labels, "key", "left")) > 0.45
    assert (
        largest_partition_share(joins.lookup_join(facts, labels, ["key"], "left")) < 0.2
    )


def test_join_facts_reduces_skew_on_either_side(spark, as_if_large):
    def make_skewed_df(hot_key, id_column):
        return spark.range(0, 30_000, 1, 48).selectExpr(
            f"if(id % 3 = 0, {hot_key}, id) AS key", f"id AS {id_column}"
        )

    left = make_skewed_df(1, "a")
    right = make_skewed_df(2, "b")
    joined_df = joins.join_facts(
        left, right.withColumn("key", F.col("key").cast("int")), ["key"]
    )
    assert_rows(joined_df, rows(left.join(right, "key")))
    assert (
        largest_partition_share(joined_df)
        < 0.12
        < largest_partition_share(left.join(right, "key"))
    )


def test_hot_key_count_scales_with_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "shuffle_width", lambda _: 8000)
    facts_df = spark.range(6_000_000).selectExpr("id % 1500 AS key")
    assert len(joins.HotKeys(facts_df, ["key"]).sightings) == 1500


def test_salted_join_preserves_predicate_pushdown(spark, large_dir, as_if_large):
    plan = summarize_plan(orders_since_joining(spark, large_dir)).text
    assert "_hot_salt" in plan and "IsNotNull(order_date)" in plan


def test_aggregation_reuses_lookup_join_shuffle_without_hot_keys(spark, as_if_large):
    facts_df, lookup_df = (
        spark.range(size).selectExpr("id % 999 AS key") for size in (2000, 50)
    )
    counts_df = joins.lookup_join(facts_df, lookup_df, ["key"]).groupBy("key").count()
    assert summarize_plan(counts_df).shuffles == 2


def test_lookup_join_rejects_keys_with_non_binary_collation(table, as_if_large):
    df = table("x string", [("a",), ("A",)]).select(
        F.collate("x", "UTF8_LCASE").alias("key")
    )
    with pytest.raises(ValueError, match="collation"):
        joins.lookup_join(df, df, ["key"])


def test_group_stats_match_window_aggregate_without_skew(spark, as_if_large):
    df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, NULL, id % 99) AS key")
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    result_df = joins.with_group_stats(df, ["key"], {"total": F.sum("id")}, ["id"])
    assert_rows(result_df, rows(expected_df))
    assert largest_partition_share(result_df) < 0.2


def test_group_stats_without_keys_aggregate_globally(spark):
    result_df = joins.with_group_stats(
        spark.range(3), [], {"total": F.sum("id")}, ["id"]
    )
    assert_rows(result_df, [(0, 3), (1, 3), (2, 3)])


def test_self_join_distributes_hot_key_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 10)
    skewed_df = spark.range(400).withColumn("key", F.when(F.col("id") < 390, "hot"))
    pairs_df = joins.self_join_on_key(skewed_df, "key", "id", F.col("id") % 13 == 0)
    expected = [
        (row, peer) for row in range(0, 390, 13) for peer in range(390) if row != peer
    ]
    assert_rows(pairs_df.select("row.id", "peer.id"), expected)
    assert largest_partition_share(pairs_df) < 0.2


@pytest.mark.parametrize(
    ("direction", "expected"),
    [("after", [("a", 6, 5), ("a", 6, 5)]), ("before", [("a", 6, 7), ("a", 6, 7)])],
)
def test_as_of_join_keeps_ties_and_excludes_exact_matches(table, direction, expected):
    data = [
        ("a", 4),
        ("a", 5),
        ("a", 6),
        ("a", 6),
        ("a", 7),
        ("a", None),
        ("b", 1),
        (None, 9),
    ]
    anchors_df = table(
        "key string, anchor int", [("a", 5), ("a", 7), ("b", 1), (None, 1)]
    )
    facts_df = table("key string, day int", data)
    assert_rows(
        joins.join_as_of(facts_df, anchors_df, "key", "day", "anchor", direction),
        expected,
    )


def test_as_of_join_rejects_unknown_direction(facts):
    with pytest.raises(ValueError, match="direction"):
        joins.join_as_of(facts, facts, "key", "key", "key", "around")
