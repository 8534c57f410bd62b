"""Skew-resistant joins for data where one key holds a large share of the rows.

No broadcast hints are used: Spark broadcasts a side only after checking its size, and
shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.columns import (
    unique_column_name,
    alias_columns,
    all_not_null,
    quoted,
)
from tallyhouse.plans.inspection import input_fits_broadcast
from tallyhouse.plans.parallelism import shuffle_width, split_count
from tallyhouse.plans.scratch import materialize

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

SALT = "_salt"

# Every task collects the set of salts each group uses, so that set has to stay small.
MAX_GROUP_SALTS = 1024

# Sample fraction for hot key detection, and the sampled row count a hot key must exceed.
HOT_KEY_SAMPLE = 0.01
MIN_SIGHTINGS = 10

ROWS_PER_TILE = 1000


def key_hash(reference_df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns after casting them to their types in `reference_df`.

    Spark hashes strings byte by byte, so keys with a non-binary collation, such as a
    case-insensitive one, are rejected.
    """
    types = {key: reference_df.schema[key].dataType for key in keys}
    for key, data_type in types.items():
        if isinstance(data_type, StringType) and not data_type.isUTF8BinaryCollation():
            raise ValueError(
                f"The key {key} has a collation; normalise its text instead."
            )
    return F.xxhash64(F.lit(0), *[F.col(key).try_cast(types[key]) for key in keys])


@dataclass
class HotKeys:
    """Detects keys in `facts` that would each fill more than half a shuffle partition.

    Keys are sampled on first use and the result is cached. A hot key that the sample misses is
    still joined correctly, just without salting.
    """

    facts: DataFrame
    keys: Sequence[str]

    @cached_property
    def sightings(self) -> dict[int, int]:
        """The sampled row count of each hot key, indexed by key hash."""
        hashed = self.facts.select(key_hash(self.facts, self.keys).alias("key_hash"))
        counts = hashed.sample(HOT_KEY_SAMPLE, seed=0).rollup("key_hash").count()
        # At most this many keys can each fill half a partition.
        max_hot_keys = 2 * shuffle_width(self.facts.sparkSession)
        # The rollup's grand total sorts first, followed by the most frequent keys.
        frequent = counts.where(F.col("count") > MIN_SIGHTINGS).orderBy(F.desc("count"))
        top_counts = dict(frequent.limit(max_hot_keys + 1).collect())
        threshold = top_counts.pop(None, 0) / max_hot_keys
        return {key: count for key, count in top_counts.items() if count > threshold}

    def include_row(self) -> Column:
        return key_hash(self.facts, self.keys).isin(list(self.sightings))


def with_salt(df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
    """Add a salt column computed from a hash of `salt_columns`.

    The salt is deterministic per row, so a retried task partitions its rows the same way.
    """
    num_salts = min(split_count(df.sparkSession), MAX_GROUP_SALTS)
    return df.withColumn(SALT, F.pmod(F.xxhash64(*salt_columns), num_salts))


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on null-safe key equality and an optional extra condition.

    A null-safe join shuffles on derived keys, so it shares no partitioning with an upstream or
    downstream aggregation. Only then can adaptive execution split a skewed partition.
    """
    return _join_on(left, right, keys, "<=>", how, condition)


def _join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    eq_op: Literal["=", "<=>"],
    how: JoinType,
    condition: Column | None = None,
) -> DataFrame:
    aliases = {key: unique_column_name(left, f"_right_{key}") for key in keys}
    matches = F.expr(
        " AND ".join(f"{quoted(key)} {eq_op} {quoted(aliases[key])}" for key in keys)
    )
    if condition is not None:
        matches &= condition
    return left.join(right.withColumnsRenamed(aliases), matches, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    *,
    match_nulls: bool = False,
    condition: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join `facts`, whose join keys may be skewed, to a lookup table.

    A small `lookup` is left for Spark to broadcast. Otherwise fact rows with hot keys are salted
    by input partition ID, which spreads even identical rows and is stable across task retries.
    Only lookup rows with hot keys are replicated to every salt. Pass `hot` to reuse a sample, or
    to sample a cheaper source of the same keys.

    Spark does not push filters down past the salt, so filter `facts` before the join.
    """
    eq_op = "<=>" if match_nulls else "="
    if not match_nulls:
        lookup = lookup.where(all_not_null(keys))
        if how in ("inner", "left_semi"):
            facts = facts.where(all_not_null(keys))
    hot = hot or HotKeys(facts, keys)
    if input_fits_broadcast(lookup) or not hot.sightings:
        return _join_on(facts, lookup, keys, eq_op, how, condition)

    salt = unique_column_name(facts, "_hot_salt")
    num_salts = F.when(hot.include_row(), split_count(facts.sparkSession)).otherwise(1)
    salted = facts.withColumn(salt, F.spark_partition_id() % num_salts)
    replicated = lookup.withColumn(salt, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _join_on(salted, replicated, [*keys, salt], eq_op, how, condition).drop(salt)


def join_facts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join two large tables, either of which may have hot keys.

    For each hot key, the side with more rows is salted and the other side is replicated.
    """
    left, right = left.where(all_not_null(keys)), right.where(all_not_null(keys))
    if input_fits_broadcast(left) or input_fits_broadcast(right):
        return _join_on(left, right, keys, "=", "inner")
    right_keys = right.select(
        *[F.col(key).try_cast(left.schema[key].dataType) for key in keys]
    )
    samples = [HotKeys(left, keys), HotKeys(right_keys.toDF(*keys), keys)]
    left_counts, right_counts = (sample.sightings for sample in samples)
    left_hot = [
        key for key, count in left_counts.items() if count >= right_counts.get(key, 0)
    ]
    right_hot = [
        key for key, count in right_counts.items() if count > left_counts.get(key, 0)
    ]
    if not left_hot and not right_hot:
        return _join_on(left, right, keys, "=", "inner")

    salt = unique_column_name(left, "_hot_salt")
    num_salts = split_count(left.sparkSession)

    def add_salt(
        df: DataFrame, to_salt: list[int], to_replicate: list[int]
    ) -> DataFrame:
        hashed = key_hash(left, keys)
        start = F.when(
            hashed.isin(to_salt), F.spark_partition_id() % num_salts
        ).otherwise(0)
        stop = F.when(hashed.isin(to_replicate), num_salts - 1).otherwise(F.col(salt))
        return df.withColumn(salt, start).withColumn(
            salt, F.explode(F.sequence(salt, stop))
        )

    sides = add_salt(left, left_hot, right_hot), add_salt(right, right_hot, left_hot)
    return _join_on(*sides, [*keys, salt], "=", "inner").drop(salt)


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, Column],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Add group-level aggregates to every row, like an unordered window.

    A window would shuffle each group into a single task. Instead, groups are aggregated map-side
    and joined back on a salted key. `salt_columns` should vary within a large group. A group's
    aggregates are replicated only to the salts its rows use, so the replicas never outnumber the
    rows. Null keys form a group, and empty `keys` aggregates the whole table.
    """
    if not keys:
        return df.withColumns(
            {name: df.agg(stat).scalar() for name, stat in stats.items()}
        )
    salted = with_salt(df, salt_columns)
    replicated_stats = (
        salted.groupBy(*keys)
        .agg(*alias_columns(stats), F.collect_set(SALT).alias(SALT))
        .withColumn(SALT, F.explode(SALT))
    )
    return null_safe_join(salted, replicated_stats, [*keys, SALT], "left").drop(SALT)


def self_join_on_key(df: DataFrame, key: str, row_id: str, where: Column) -> DataFrame:
    """Self-join each row that matches `where` to every other row with the same non-null key.

    Returns two struct columns, `row` and `peer`. Each key produces `rows x peers` output rows, so
    use this only to preview rare rows. A large key's cross product is partitioned into a grid of
    tiles, and each task processes only its own tiles. The partition count is fixed because
    adaptive execution sizes tasks by their input and would coalesce the tiles again.
    """
    spark = df.sparkSession

    def count_tiles(row_count: Column) -> Column:
        return F.least(F.ceil(row_count / ROWS_PER_TILE), F.lit(split_count(spark)))

    grid_sizes = df.groupBy(key).agg(
        count_tiles(F.count_if(where)).alias("row_tiles"),
        count_tiles(F.count("*")).alias("peer_tiles"),
    )
    joined = lookup_join(df, grid_sizes.where(F.col("row_tiles") > 0), [key])
    tile_keys = [key, "row_tile", "peer_tile"]

    def tile(rows: DataFrame, side: str, other: str) -> DataFrame:
        return rows.select(
            key,
            F.pmod(F.xxhash64(row_id), F.col(f"{side}_tiles")).alias(f"{side}_tile"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_tiles") - 1)).alias(
                f"{other}_tile"
            ),
            F.struct(*map(quoted, df.columns)).alias(side),
        ).repartition(shuffle_width(spark), *tile_keys)

    pairs = tile(joined.where(where), "row", "peer").join(
        tile(joined, "peer", "row"), tile_keys
    )
    return pairs.where(F.col("row")[row_id] != F.col("peer")[row_id]).select(
        "row", "peer"
    )


def join_as_of(
    facts: DataFrame,
    anchors: DataFrame,
    key: str,
    fact_time: str,
    anchor_time: str,
    direction: Literal["after", "before"],
    hot: HotKeys | None = None,
) -> DataFrame:
    """As-of join: per key, keep the facts at the nearest time strictly after or before an anchor.

    All facts tied at that time are kept, once for each of the key's anchors whose time condition
    they satisfy. The facts are shuffled at most once, for the join. Each task then emits only its
    local nearest rows, and the overall nearest are chosen from those candidates.
    """
    time = F.col(fact_time)
    if direction == "after":
        nearest = F.min(time)
        order = time.asc()
        matches = time > F.col(anchor_time)
    elif direction == "before":
        nearest = F.max(time)
        order = time.desc()
        matches = time < F.col(anchor_time)
    else:
        raise ValueError(
            f"Unknown direction {direction!r}; choose 'after' or 'before'."
        )
    joined = lookup_join(
        facts.where(time.isNotNull()), anchors, [key], condition=matches, hot=hot
    )
    rank = F.rank().over(Window.partitionBy(key, "_task").orderBy(order))
    ranked = joined.withColumn("_task", F.spark_partition_id()).withColumn(
        "_rank", rank
    )
    candidates = materialize(ranked.where(F.col("_rank") == 1), "nearest")
    with_nearest = with_group_stats(candidates, [key], {"_nearest": nearest}, ["_task"])
    return with_nearest.where(time == F.col("_nearest")).drop(
        "_task", "_rank", "_nearest"
    )
