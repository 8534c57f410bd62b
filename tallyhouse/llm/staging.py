"""Materialize intermediate tables and join their results back to a corpus."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import unique_column_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.inspection import input_fits_broadcast
from tallyhouse.plans.scratch import materialize

# Maximum number of Bloom filter rows (two longs each), which bounds the broadcast size.
SCREEN_SLOTS = 1 << 19
# Above this many keys, the Bloom filter's false positive rate exceeds one third.
SCREEN_CAPACITY = 32 * SCREEN_SLOTS

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in shared storage and clean up its shuffle files immediately.

    Otherwise they would stay on the executors' disks until a later garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_value)


def apply_bloom_filter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter out most rows whose key is not in `lookup`, without shuffling `df`.

    The blocked Bloom filter has no false negatives but allows false positives, so an exact join
    must follow. It loses selectivity once `lookup` has tens of millions of keys, leaving the join
    to do all the filtering.
    """
    return df.join(*_build_bloom_filter(lookup, key), "left_semi")


def _build_bloom_filter(lookup: DataFrame, key: str) -> tuple[DataFrame, Column]:
    slot = F.pmod(F.shiftright(F.xxhash64(key), 12), F.lit(SCREEN_SLOTS))
    bit_mask = F.expr(
        f"shiftleft(1L, int(xxhash64({key}) & 63))"
        f" | shiftleft(1L, int(shiftright(xxhash64({key}), 6) & 63))"
    )
    bloom_filter = lookup.groupBy(slot.alias("_slot")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (slot == bloom_filter["_slot"]) & (
        bloom_filter["_bits"].bitwiseAND(bit_mask) == bit_mask
    )
    return F.broadcast(bloom_filter), might_contain


@dataclass(frozen=True)
class AnnotatedDocuments:
    """Documents left-joined to a lookup table. `found` is the matching row as a struct, or null."""

    joined: DataFrame
    found: Column
    working_columns: tuple[str, ...]

    def with_columns(self, columns: Mapping[str, Column]) -> DataFrame:
        """Return the documents with the given columns added or replaced."""
        return self.joined.withColumns(dict(columns)).drop(*self.working_columns)

    def where(self, condition: Column) -> DataFrame:
        """Return the documents matching `condition`, with only their original columns."""
        return self.joined.where(condition).drop(*self.working_columns)


def annotate(docs: DataFrame, key: Column, lookup: DataFrame) -> AnnotatedDocuments:
    """Left-join documents on `key` to the unique `key` column of a materialized `lookup`.

    Most documents have no match. A Bloom filter lets them bypass the join to avoid shuffling their
    texts, unless the lookup is small enough to broadcast or exceeds the filter's capacity. Hot
    keys are salted.
    """
    key_col = unique_column_name(docs, "_key")
    match_col = unique_column_name(docs, "_found")
    keyed_lookup = lookup.select(
        F.col("key").alias(key_col), F.struct(*lookup.columns).alias(match_col)
    )
    keyed_docs = docs.withColumn(key_col, key)
    if input_fits_broadcast(lookup) or lookup.count() > SCREEN_CAPACITY:
        joined = lookup_join(keyed_docs, keyed_lookup, [key_col], "left")
    else:
        bloom_filter = _build_bloom_filter(keyed_lookup, key_col)
        joined = lookup_join(
            keyed_docs.join(*bloom_filter, "left_semi"), keyed_lookup, [key_col], "left"
        )
        joined = joined.union(
            keyed_docs.join(*bloom_filter, "left_anti").withColumn(
                match_col, F.lit(None)
            )
        )
    return AnnotatedDocuments(joined, F.col(match_col), (key_col, match_col))
