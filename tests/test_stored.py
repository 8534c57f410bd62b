"""Tests for atomic commits and applied-batch tracking in stored tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.operators.merging import merge_aggregates, filter_newer_records
from tallyhouse.sources import stored
from tallyhouse.sources.stored import BatchId, StoredTable
from tests.support import assert_rows

SCHEMA = "key string, x bigint"
INITIAL_ROWS = [("a", 1), ("a", 1), ("b", 2), (None, 3)]


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda **options: StoredTable(spark, str(tmp_path), ["key"], **options)


@pytest.fixture
def started(reopen, table):
    reopen().overwrite(table(SCHEMA, INITIAL_ROWS))
    return reopen()


def test_merge_replaces_all_rows_per_key_with_snapshot_isolation(
    started, reopen, table
):
    snapshot_df = started.read()
    started.merge(table(SCHEMA, [("a", 7), (None, 8), (None, 8), ("c", 9)]))
    started.merge(table(SCHEMA, [("c", 10)]))
    assert_rows(reopen().read(), [("a", 7), ("b", 2), (None, 8), (None, 8), ("c", 10)])
    assert_rows(snapshot_df, INITIAL_ROWS)


def test_replace_writes_only_inserts_updates_and_deletes(
    spark, reopen, table, tmp_path
):
    before = [("same", 1), ("updated", 2), (None, 3)]
    after = [("same", 1), ("updated", None), ("inserted", 4)]
    reopen().overwrite(table(SCHEMA, [*before, ("untouched", 5)]))
    existing_folders = set((tmp_path / "data").iterdir())
    reopen().replace(table(SCHEMA, before), table(SCHEMA, after))
    assert_rows(reopen().read(), [*after, ("untouched", 5)])
    [change_folder] = set((tmp_path / "data").iterdir()) - existing_folders
    changes_df = spark.read.parquet(str(change_folder))
    assert_rows(changes_df.select("key"), [("updated",), ("inserted",), (None,)])


def test_failed_merge_leaves_table_unchanged(spark, started, reopen):
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "'a' AS key", "if(id < 99, id, raise_error('lost')) AS x"
    )
    with pytest.raises(PySparkException):
        started.merge(failing_df, BatchId("doomed"))
    assert not reopen().has_applied(BatchId("doomed"))
    assert_rows(reopen().read(), INITIAL_ROWS)


def test_stale_writer_cannot_overwrite_commit(started, reopen, table):
    reopen().merge(table(SCHEMA, [("b", 5)]))
    with pytest.raises(FileExistsError):
        started.merge(table(SCHEMA, [("b", 6)]))


def test_merge_rejects_schema_mismatch(started, table):
    with pytest.raises(ValueError, match="Cannot merge"):
        started.merge(table("key string, x string", [("a", "1")]))


def test_read_fails_before_first_commit(reopen):
    with pytest.raises(FileNotFoundError):
        reopen().read()


def test_totals_accumulate_once_per_batch_across_compactions(
    reopen, table, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_CHANGE_FOLDERS", 2)
    for batch_no in [0, 1, 1, 2, 0, 3]:
        totals_df = table(SCHEMA, [(None, 1), (f"only {batch_no}", None)])
        merge_aggregates(
            reopen(buckets=1), totals_df, {"x": F.sum}, BatchId("feed", batch_no)
        )
    assert_rows(
        reopen().read(),
        [(None, 4), *[(f"only {batch_no}", None) for batch_no in range(4)]],
    )
    assert len(_get_input_folders(reopen().read())) == 2
    assert len(reopen().unused_folders()) == 3


def test_single_key_batch_reads_and_compacts_only_its_bucket(
    reopen, table, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_CHANGE_FOLDERS", 2)
    reopen(buckets=16).overwrite(table(SCHEMA, [(str(key), 0) for key in range(400)]))
    before = _get_input_folders(reopen().read())
    for version in (1, 2):
        updates_df = filter_newer_records(
            reopen(), table(SCHEMA, [("7", version)]), ["x"]
        )
        assert (
            len({folder.rsplit("/", 1)[1] for folder in _get_input_folders(updates_df)})
            == 1
        )
        reopen().merge(updates_df)
    after = _get_input_folders(reopen().read())
    assert (len(before), len(after), len(before & after)) == (16, 16, 15)
    assert_rows(reopen().read(), [(str(key), 2 * (key == 7)) for key in range(400)])


def _get_input_folders(df):
    return {path.rsplit("/", 1)[0] for path in df.inputFiles()}


def test_interrupted_backfill_resumes_from_first_unapplied_batch(spark, reopen):
    batches = stored.split_backfill_batches(
        spark.range(30).selectExpr("string(id) AS key"), ["key"]
    )
    merged_batch_ids = []

    def merge_batch(table, batch_df, batch_id):
        merged_batch_ids.append(batch_id)
        table.merge(batch_df, batch_id)

    stored.apply_batches(reopen(), batches[:1], merge_batch)
    assert_rows(
        stored.apply_batches(reopen(), batches, merge_batch),
        [(str(key),) for key in range(30)],
    )
    assert merged_batch_ids == [batch_id for batch_id, _ in batches]


@pytest.mark.parametrize("follows", [False, True])
def test_bucketing_is_fixed_by_first_commit(reopen, table, follows):
    reopen(follow_shuffle=follows).overwrite(table(SCHEMA, INITIAL_ROWS))
    reopen(follow_shuffle=not follows).merge(table(SCHEMA, [("a", 7), (None, 8)]))
    assert_rows(reopen().read(), [("a", 7), ("b", 2), (None, 8)])
    assert_rows(reopen().read_matching(table("key string", [("b",)])), [("b", 2)])
