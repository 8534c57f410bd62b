"""Tests for query plan properties that jobs rely on at scale, and for scratch storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tallyhouse import inventory
from tallyhouse.cricket import queries as cricket
from tallyhouse.cricket.strength import estimate_team_strength
from tallyhouse.epidemic import queries as epidemic
from tallyhouse.housing import queries as housing
from tallyhouse.loyalty import queries as loyalty
from tallyhouse.operators.graph import connected_components
from tallyhouse.plans import scratch
from tallyhouse.plans.inspection import input_fits_broadcast, summarize_plan
from tallyhouse.plans.parallelism import (
    run_concurrently,
    sort_skewed,
    ensure_min_partitions,
)
from tallyhouse.snapshots import queries as snapshots
from tallyhouse.sources.filesystem import SharedPath
from tallyhouse.sources.tables import load_table
from tallyhouse.store import queries as store
from tests.support import largest_partition_share, rows


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (store.senior_employee, 0),
        (loyalty.total_spend, 1),
        (loyalty.first_items, 2),
        (epidemic.peak_deaths, 1),
        (cricket.delivery_frequencies, 1),
        (cricket.delivery_null_profile, 1),
        (housing.price_percentiles, 1),
        (snapshots.unmatched_rows, 1),
        (snapshots.shop_totals, 1),
        (snapshots.hot_keys, 1),
        (snapshots.field_profile, 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_or_nested_loops(
    spark, sample_dir, query, shuffles
):
    plan = summarize_plan(query(spark, sample_dir))
    assert (plan.shuffles, plan.python_steps, plan.nested_loops) == (shuffles, 0, 0)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = summarize_plan(store.top_artists(spark, sample_dir))
    assert plan.scanned_columns == ({"artist_id", "artist_name", "genre_name"},)
    assert "EqualTo(genre_name,Rock)" in plan.text


@pytest.mark.parametrize(
    "query", [inventory.first_lines, store.top_customer, store.top_genre_ties]
)
def test_group_limits_apply_before_shuffle(spark, sample_dir, query):
    assert ", Partial" in summarize_plan(query(spark, sample_dir)).text


@pytest.mark.parametrize(
    "query",
    [
        loyalty.member_ranking,
        store.top_genre,
        store.top_type_by_nation,
        cricket.result_check,
    ],
)
def test_large_tables_are_not_broadcast(spark, sample_dir, as_if_large, query):
    assert "Broadcast" not in summarize_plan(query(spark, sample_dir)).text


def test_size_check_respects_broadcast_threshold(spark, sample_dir, configure):
    menu, orders = (
        load_table(spark, sample_dir, name) for name in ("diner_menu", "diner_orders")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    assert input_fits_broadcast(menu)
    assert not input_fits_broadcast(menu.join(orders, "product_id"))


def test_summarize_plan_detects_cross_join(spark):
    assert summarize_plan(spark.range(2).join(spark.range(2))).nested_loops == 1


def test_ensure_min_partitions_repartitions_only_when_needed(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        ensure_min_partitions(spark.range(9, numPartitions=1)).rdd.getNumPartitions()
        == cores
    )
    assert (
        summarize_plan(
            ensure_min_partitions(spark.range(9, numPartitions=cores + 1))
        ).shuffles
        == 0
    )


def test_sort_skewed_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(6000, numPartitions=24).selectExpr(
        "if(id % 2 = 0, 77, id) AS x"
    )
    assert largest_partition_share(skewed_df.orderBy("x")) >= 0.5
    assert largest_partition_share(sort_skewed(skewed_df, ["x"])) < 0.15
    assert rows(sort_skewed(skewed_df, ["x"])) == sorted(rows(skewed_df))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def _make_stub_session(checkpoint_dir):
    conf = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.warehouse.dir": "hdfs:///tables",
    }
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_scratch_root_uses_checkpoint_dir_with_warehouse_fallback(spark):
    assert (
        scratch.shared_root(_make_stub_session("hdfs:///shared/")) == "hdfs:///shared"
    )
    assert scratch.shared_root(_make_stub_session(None)) == "hdfs:///tables/_scratch"
    assert scratch.scratch_folder(spark, "x").startswith(
        f"{scratch.shared_root(spark)}/"
    )


def test_iterative_algorithms_clean_up_intermediate_tables(spark, table):
    run_dir = SharedPath(spark, scratch.scratch_folder(spark, "x").rpartition("/")[0])
    initial_count = run_dir.count_matching("*")
    components_df = connected_components(
        table("a long, b long", [(n, n + 1) for n in range(9)])
    )
    matches_df = table("team1 string, team2 string, winner string", [("a", "b", "a")])
    ratings_df = estimate_team_strength(matches_df, iterations=3)
    assert run_dir.count_matching("*") == initial_count + 2
    assert components_df.count() == 9 and ratings_df.count() == 2


def test_only_materialized_tables_can_be_released(spark):
    with pytest.raises(KeyError):
        scratch.release(spark.range(1))


def test_temporary_table_is_deleted_on_context_exit(spark):
    with scratch.temporary_table(spark.range(3)) as temp_df:
        files = [SharedPath(spark, path) for path in temp_df.inputFiles()]
        assert temp_df.count() == 3
    assert files and not any(file.exists() for file in files)
