"""Keyed Parquet tables with atomic upserts for batch and streaming jobs.

Parquet files are immutable, so a merge writes only the changed keys to a new folder and then
creates a small commit file listing the active folders. A run that fails before that file exists
leaves the table unchanged, and files that a reader may be using are never rewritten or deleted.
A table supports only one writer at a time.

Every folder is partitioned into buckets by a hash of the key. A batch reads and compacts only the
buckets that it affects.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.joins import lookup_join, null_safe_join
from tallyhouse.plans.parallelism import shuffle_width
from tallyhouse.sources.filesystem import SharedPath

# After this many merges a bucket is compacted into one folder, which keeps reads cheap.
MAX_CHANGE_FOLDERS = 16

_DELETED = "_deleted"
_BUCKET = "key_bucket"


class BatchId(NamedTuple):
    """A batch identifier. Batches from one source must be applied in ascending `number` order."""

    source: str
    number: int = 0


class StoredTable:
    """A table at `path` that supports upserts by key. Null is a valid key value.

    `bucket_by` lists the key columns used for bucketing (default: all); choose columns with low
    cardinality per batch, such as a date. These columns and the number of `buckets` (default: the
    shuffle width) are fixed by the first commit. Set `large_keys` if the number of rows per key
    is unbounded; reads then use skew-aware joins.

    Set `follow_shuffle` if batches come directly from a shuffle on the bucketing keys. A new table
    then aligns its buckets with the shuffle partitions, so each task holds rows for one bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        bucket_by: Sequence[str] | None = None,
        buckets: int | None = None,
        large_keys: bool = False,
        follow_shuffle: bool = False,
    ) -> None:
        if not path:
            raise ValueError("A table folder is required.")
        self.keys = list(keys)
        self._spark = spark
        self._path = path
        self._join = (
            partial(lookup_join, match_nulls=True) if large_keys else null_safe_join
        )
        self._commits = SharedPath(spark, f"{path}/commits").count_matching("*.json")
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._state = {
            "schema": None,
            "bucket_by": list(bucket_by or keys),
            "buckets": buckets
            or (shuffle_partitions if follow_shuffle else shuffle_width(spark)),
            "follows_shuffle": follow_shuffle,
            "folders": {},
            "applied": {},
        }
        if self._commits:
            self._state = self._commit_file(self._commits).read_json()

    def exists(self) -> bool:
        return self._commits > 0

    def has_applied(self, batch_id: BatchId) -> bool:
        return self._state["applied"].get(batch_id.source, -1) >= batch_id.number

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read_buckets(self._state["folders"])

    def read_near(self, wanted: DataFrame) -> DataFrame:
        """Read the buckets that `wanted` hashes to, or all if it lacks a bucketing column."""
        if not self.exists() or not set(self._state["bucket_by"]) <= set(
            wanted.columns
        ):
            return self.read()
        bucket_rows = wanted.select(self._bucket(self._schema())).distinct().collect()
        return self._read_buckets(f"{_BUCKET}={bucket}" for (bucket,) in bucket_rows)

    def read_matching(self, wanted: DataFrame) -> DataFrame:
        """Return rows matching `wanted`, using a null-safe semi join on all of its columns."""
        has_full_key = set(self.keys) <= set(wanted.columns)
        join_fn = self._join if has_full_key else partial(lookup_join, match_nulls=True)
        return join_fn(
            self.read_near(wanted), wanted.distinct(), wanted.columns, "left_semi"
        )

    def overwrite(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self._commit(df.schema, self._write(df), batch_id)

    def merge(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Upsert `df`, replacing all stored rows for each of its keys with all the new rows."""
        self._add_changes(df.withColumn(_DELETED, F.lit(False)), batch_id)

    def replace(
        self, before: DataFrame, after: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        """Apply the diff from the stored rows `before` to `after` as inserts, updates and deletes.

        Both must have one row per key. Unchanged rows are not rewritten.
        """
        values = F.struct(
            *[quoted(name) for name in after.columns if name not in self.keys]
        )
        combined = before.select(*self.keys, values.alias("_before")).unionByName(
            after.select(*self.keys, values.alias("_after")), allowMissingColumns=True
        )
        changes = (
            combined.groupBy(*self.keys)
            .agg(
                *[
                    F.first(side, ignorenulls=True).alias(side)
                    for side in ("_before", "_after")
                ]
            )
            .where(~F.col("_before").eqNullSafe(F.col("_after")))
            .select(*self.keys, "_after.*", F.col("_after").isNull().alias(_DELETED))
        )
        self._add_changes(
            changes.select(*map(quoted, after.columns), _DELETED), batch_id
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced bucket folders, safe to delete once no writer or older reader runs."""
        active_folders = {
            folder for folders in self._state["folders"].values() for folder in folders
        }
        write_ids = SharedPath(self._spark, f"{self._path}/data").names()
        all_folders = {
            folder
            for write_id in write_ids
            for [folder] in self._folders_of(write_id).values()
        }
        return sorted(
            f"{self._path}/{folder}" for folder in all_folders - active_folders
        )

    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"No table has been committed at {self._path}.")
        return StructType.fromJson(self._state["schema"])

    def _bucket(self, schema: StructType) -> Column:
        bucket_cols = [
            F.col(name).cast(schema[name].dataType) for name in self._state["bucket_by"]
        ]
        # `F.hash` is the hash function Spark uses for shuffle partitioning.
        hash_fn = F.hash if self._state.get("follows_shuffle") else F.xxhash64
        return F.pmod(hash_fn(*bucket_cols), F.lit(self._state["buckets"]))

    def _read_buckets(self, buckets: Iterable[str]) -> DataFrame:
        """Read the current rows of `buckets`. A row's version is its folder index in the bucket."""
        histories = [self._state["folders"].get(bucket, []) for bucket in buckets]
        reader = self._spark.read.schema(self._schema().add(_DELETED, "boolean"))
        layers = [
            reader.parquet(*[f"{self._path}/{folder}" for folder in folders if folder])
            for folders in list(zip_longest(*histories)) or [[]]
        ]
        base, *deltas = [
            layer.withColumn("_version", F.lit(n)) for n, layer in enumerate(layers)
        ]
        versions = reduce(DataFrame.unionByName, deltas, base)
        current = versions.where(~F.col(_DELETED).eqNullSafe(True))
        if deltas:
            changes_by_key = reduce(DataFrame.unionByName, deltas).groupBy(*self.keys)
            latest = changes_by_key.agg(F.max("_version").alias("_latest"))
            is_superseded = F.col("_version") < F.col("_latest")
            current = self._join(
                current, latest, self.keys, "left_anti", condition=is_superseded
            )
        return current.drop(_DELETED, "_version")

    def _add_changes(self, changes: DataFrame, batch_id: BatchId | None) -> None:
        upserts = changes.where(~F.col(_DELETED)).drop(_DELETED)
        if not self.exists():
            self.overwrite(upserts, batch_id)
            return
        schema = self._schema()
        if dict(upserts.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"Cannot merge {upserts.schema.simpleString()} into {self._path}."
            )
        folders = dict(self._state["folders"])
        for bucket, new_folders in self._write(changes).items():
            folders[bucket] = folders.get(bucket, []) + new_folders
        self._commit(schema, folders, batch_id)
        if to_compact := [
            bucket
            for bucket, history in folders.items()
            if len(history) > MAX_CHANGE_FOLDERS
        ]:
            compacted = dict.fromkeys(to_compact, []) | self._write(
                self._read_buckets(to_compact)
            )
            self._commit(schema, folders | compacted, None)

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        write_id = uuid.uuid4().hex
        bucketed = df.withColumn(_BUCKET, self._bucket(df.schema))
        if self._state["buckets"] > 1:
            # Rebalance to avoid one file per task per bucket. Large buckets are split.
            bucketed = bucketed.hint("rebalance", _BUCKET)
        bucketed.write.partitionBy(_BUCKET).parquet(f"{self._path}/data/{write_id}")
        return self._folders_of(write_id)

    def _folders_of(self, write_id: str) -> dict[str, list[str]]:
        names = SharedPath(self._spark, f"{self._path}/data/{write_id}").names()
        return {
            name: [f"data/{write_id}/{name}"]
            for name in names
            if name.startswith(_BUCKET)
        }

    def _commit(
        self,
        schema: StructType,
        folders: dict[str, list[str]],
        batch_id: BatchId | None,
    ) -> None:
        applied = self._state["applied"] | (
            {batch_id.source: batch_id.number} if batch_id else {}
        )
        state = self._state | {
            "schema": schema.jsonValue(),
            "folders": folders,
            "applied": applied,
        }
        self._commit_file(self._commits + 1).create_json(state)
        self._commits += 1
        self._state = state

    def _commit_file(self, commit_number: int) -> SharedPath:
        return SharedPath(
            self._spark, f"{self._path}/commits/{commit_number:010d}.json"
        )


Batch = tuple[BatchId, DataFrame]
MergeStep = Callable[[StoredTable, DataFrame, BatchId], None]


def apply_batches(
    table: StoredTable, batches: Iterable[Batch], merge_fn: MergeStep
) -> DataFrame:
    """Merge any batches not yet applied and return the table's current snapshot.

    Rerunning after an interruption resumes from the first unapplied batch.
    """
    for batch_id, batch_df in batches:
        if not table.has_applied(batch_id):
            merge_fn(table, batch_df, batch_id)
    return table.read()


def split_backfill_batches(
    df: DataFrame, hash_cols: Sequence[str], num_batches: int = 3
) -> list[Batch]:
    """Hash-partition `df` into batches, so an interrupted backfill repeats at most one batch."""
    batch_index = F.pmod(F.xxhash64(*hash_cols), num_batches)
    return [
        (
            BatchId(f"backfill {index + 1} of {num_batches}"),
            df.where(batch_index == index),
        )
        for index in range(num_batches)
    ]
