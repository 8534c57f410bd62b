"""Tests for publishing results that are too large for a single partition."""

from __future__ import annotations

from tallyhouse import publishing
from tallyhouse.epidemic import tables as epidemic_tables
from tallyhouse.plans import parallelism
from tallyhouse.sources.tables import load_table
from tallyhouse.store.tables import INVOICES
from tests.support import assert_matches_sql, read_parquet_parts


def test_large_output_is_sorted_in_small_partitions(
    spark, busy_diner, task_rows, empty_dir, tmp_path
):
    empty_dfs = *epidemic_tables.load_all(spark, empty_dir), load_table(
        spark, empty_dir, INVOICES
    )
    publishing.publish_answers(*busy_diner, *empty_dfs, str(tmp_path))
    customer_ids = sorted(order.customer_id for order in busy_diner[0].collect())
    for output_name in (
        "loyalty_report",
        "loyalty_promo_points",
        "loyalty_member_ranking",
    ):
        parts = read_parquet_parts(tmp_path / output_name)
        assert [row["customer_id"] for part in parts for row in part] == customer_ids
        assert max(map(len, parts)) < 2 * task_rows


def test_small_partitions_preserve_published_sort_order(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(parallelism, "task_count", lambda spark, rows: 5)
    published_df = publishing.published_order(spark, awkward_dir)
    assert_matches_sql(published_df, awkward_dir, publishing.PUBLISHED_ORDER_SQL)
