"""Tests that streaming results are correct regardless of batching, restarts and replays."""

from __future__ import annotations

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.snapshots.layout import select_extract_lines
from tallyhouse.sources.filesystem import SharedPath
from tallyhouse.sources.tables import load_table
from tallyhouse.streaming import feeds, sql
from tallyhouse.streaming.queries import SCHEMAS
from tallyhouse.streaming.runner import read_arrivals
from tests.support import assert_matches_sql, assert_rows

NUM_INPUT_BATCHES = 3


def extract_balance(archive, folder):
    return feeds.extract_balance(select_extract_lines(archive), folder)


# Maps each feed to its streaming tables, static tables and reference SQL for the final result.
FEEDS = {
    feeds.loyalty_balances: (["diner_orders"], ["diner_menu"], sql.BALANCES),
    feeds.live_scores: (["cricket_deliveries"], [], sql.INNINGS_SCORES),
    feeds.genre_revenue: (
        ["store_invoices"],
        ["store_tracks"],
        sql.MONTHLY_GENRE_SALES,
    ),
    feeds.continent_totals: (["epi_deaths"], [], sql.CURRENT_CONTINENT_TOTALS),
    feeds.matched_reports: (
        ["epi_deaths", "epi_vaccinations"],
        [],
        sql.REPORTS_WITHIN_A_WEEK,
    ),
    feeds.film_history: (["chart_pages"], [], sql.FILM_HISTORY),
    extract_balance: (["file_lines"], [], sql.SHOP_BALANCE),
}


class FeedHarness:
    """Writes a feed's streaming inputs in three batches and rebuilds the feed for each run."""

    def __init__(self, spark, data_dir, folder, build):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = folder
        self._build = build
        self._streamed, self._fixed, self._sql = FEEDS[build]

    def deliver(self, batch_no):
        for name in self._streamed:
            source_table = pq.read_table(f"{self._data_dir}/{name}.parquet")
            (self._folder / name).mkdir(exist_ok=True)
            # Write to a temporary path and rename so a running stream never reads a partial file.
            temp_file = self._folder / name / "_draft"
            pq.write_table(source_table[batch_no::NUM_INPUT_BATCHES], temp_file)
            temp_file.rename(temp_file.with_name(f"{batch_no}.parquet"))

    def feed(self):
        read_file_by_file = partial(read_arrivals, self._spark, max_bytes_per_batch=1)
        streams = [
            read_file_by_file(str(self._folder / name), SCHEMAS[name])
            for name in self._streamed
        ]
        static_dfs = [
            load_table(self._spark, self._data_dir, name) for name in self._fixed
        ]
        return self._build(*streams, *static_dfs, str(self._folder / "live"))

    def assert_final(self, result_df):
        assert_matches_sql(result_df, self._data_dir, self._sql)


@pytest.mark.parametrize("build", FEEDS, ids=lambda build: build.__name__)
def test_replayed_batch_is_applied_exactly_once(spark, awkward_dir, tmp_path, build):
    harness = FeedHarness(spark, awkward_dir, tmp_path, build)
    harness.deliver(2)
    harness.deliver(0)
    harness.feed().catch_up()
    # Delete the last batch's checkpoint commit to simulate a crash just before it was recorded.
    for commit_file in (tmp_path / "live" / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    harness.deliver(1)
    harness.assert_final(harness.feed().catch_up())


@pytest.mark.parametrize(
    "build",
    [feeds.continent_totals, feeds.live_scores, feeds.matched_reports, extract_balance],
)
def test_recovers_from_failure_between_table_commits(
    spark, awkward_dir, tmp_path, monkeypatch, build
):
    harness = FeedHarness(spark, awkward_dir, tmp_path, build)
    for batch_no in range(NUM_INPUT_BATCHES):
        harness.deliver(batch_no)
    original_create_json = SharedPath.create_json
    commit_attempts = []

    def fail_second_commit_of_second_batch(path, content):
        commit_attempts.append(content)
        if len(commit_attempts) == 4:
            raise OSError("lost")
        original_create_json(path, content)

    monkeypatch.setattr(SharedPath, "create_json", fail_second_commit_of_second_batch)
    with pytest.raises(StreamingQueryException):
        harness.feed().catch_up()
    harness.assert_final(harness.feed().catch_up())


def test_running_feed_picks_up_new_files(spark, awkward_dir, tmp_path):
    harness = FeedHarness(spark, awkward_dir, tmp_path, feeds.loyalty_balances)
    harness.deliver(0)
    feed = harness.feed()
    query = feed.start("100 milliseconds")
    try:
        query.processAllAvailable()
        harness.deliver(1)
        harness.deliver(2)
        query.processAllAvailable()
        [state_operator] = query.lastProgress.stateOperators
        assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    finally:
        query.stop()
    harness.assert_final(feed.read())


@pytest.mark.parametrize("partitions", [3, 8])
def test_balances_are_written_as_one_file_per_bucket(
    spark, table, tmp_path, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    customers = [None, "", *map(str, range(200))]
    day = date(2021, 2, 1)
    orders = [(day, 1), (day, 1), (None, 1), (day, None)]
    orders_df = table(
        SCHEMAS["diner_orders"],
        [(customer, *order) for customer in customers for order in orders],
    )
    menu_df = table(SCHEMAS["diner_menu"], [(1, "sushi", 10)])
    for _ in range(2):
        orders_df.write.mode("append").parquet(str(tmp_path / "orders"))
        stream = read_arrivals(spark, str(tmp_path / "orders"), SCHEMAS["diner_orders"])
        balances_df = feeds.loyalty_balances(
            stream, menu_df, str(tmp_path / "live")
        ).catch_up()
    assert_rows(balances_df, [(customer, 6, 60, 1200, day) for customer in customers])
    buckets = (tmp_path / "live" / "result" / "data").glob("*/key_bucket=*")
    assert [len(list(bucket.glob("part-*"))) for bucket in buckets] == [
        1
    ] * 2 * partitions
