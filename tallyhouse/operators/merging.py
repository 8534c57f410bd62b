"""Strategies for merging a batch into a stored table, touching only the buckets of its keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, null_safe_join
from tallyhouse.operators.ranking import last_per_key
from tallyhouse.plans.scratch import temporary_table
from tallyhouse.sources.stored import BatchId, StoredTable


def filter_newer_records(
    table: StoredTable,
    rows: DataFrame,
    version: Sequence[str],
    raw: DataFrame | None = None,
) -> DataFrame:
    """Return the latest record per table key, unless the stored version is at least as recent.

    Merging the result makes the table independent of batch boundaries and arrival order. If `rows`
    is expensive to compute, also pass the `raw` batch to read the keys from instead.
    """
    latest = last_per_key(rows, table.keys, version)
    if not table.exists():
        return latest
    existing = table.read_matching((rows if raw is None else raw).select(*table.keys))
    row_version = F.struct(*version)
    stored = existing.select(*table.keys, row_version.alias("_stored"))
    return null_safe_join(
        latest, stored, table.keys, "left_anti", row_version <= F.col("_stored")
    )


def initialize_with_origin(table: StoredTable, rows: DataFrame) -> None:
    """Write the initial load for `merge_with_origin` if the table does not exist yet."""
    if not table.exists():
        table.overwrite(rows.withColumn("origin", F.lit("kept")))


def merge_with_origin(table: StoredTable, rows: DataFrame, replaced_label: str) -> None:
    """Upsert `rows`, replacing all stored rows for each key and recording the key's `origin`.

    Keys from the initial load get `replaced_label`, and all others get `inserted`. The label is
    relative to the initial load, so the merge is idempotent.
    """
    existing = table.read_matching(rows.select(*table.keys))
    initial_keys = (
        existing.where(F.col("origin") != "inserted").select(*table.keys).distinct()
    )
    labels = initial_keys.withColumn("origin", F.lit(replaced_label))
    labelled = lookup_join(rows, labels, table.keys, "left", match_nulls=True)
    table.merge(labelled.fillna({"origin": "inserted"}))


def merge_aggregates(
    table: StoredTable,
    totals: DataFrame,
    aggregations: Mapping[str, Callable[[str], Column]],
    batch: BatchId,
) -> None:
    """Merge a batch's totals, one row per table key, into the stored totals exactly once.

    `aggregations` maps each measure to an aggregate function, such as `F.sum` or `F.max`.
    `totals` is read twice.
    """
    if table.has_applied(batch):
        return
    if table.exists():
        unioned = totals.unionByName(table.read_matching(totals.select(*table.keys)))
        agg_exprs = [
            aggregate(name).cast(totals.schema[name].dataType).alias(name)
            for name, aggregate in aggregations.items()
        ]
        totals = unioned.groupBy(*table.keys).agg(*agg_exprs)
    table.merge(totals, batch)


@contextmanager
def first_sightings(
    ledger: StoredTable, rows: DataFrame, batch: BatchId
) -> Iterator[DataFrame]:
    """Yield `rows` with an `is_new` flag, then record the new keys in `ledger` on successful exit.

    `rows` must have one row per ledger key. Writes inside the block commit before the ledger is
    updated, so a batch retried after a failure in between flags the same rows as new.
    """
    with temporary_table(rows, "arrived") as incoming:
        flagged = incoming.withColumn("is_new", F.lit(True))
        if ledger.exists():
            seen = ledger.read_matching(incoming.select(*ledger.keys))
            seen = seen.withColumn("is_new", F.lit(False))
            flagged = null_safe_join(incoming, seen, ledger.keys, "left").fillna(
                {"is_new": True}
            )
        with temporary_table(flagged, "sightings") as staged:
            yield staged
            if not ledger.has_applied(batch):
                ledger.merge(staged.where("is_new").select(*ledger.keys), batch)
