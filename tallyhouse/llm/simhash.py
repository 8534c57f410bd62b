"""Near-duplicate detection using SimHash and the generalised pigeonhole principle.

If the 64 bits are split into m partitions whose thresholds sum to `distance - m + 1`, any two
fingerprints within Hamming distance `distance` are within the threshold in at least one partition.
A threshold of -1 skips its partition. Thresholds are allocated per fingerprint to avoid partitions
with many candidates. See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import column
from tallyhouse.llm.linking import LinkComparator, find_collision_components, with_root
from tallyhouse.llm.staging import annotate, store
from tallyhouse.llm.tokens import map_text_batches
from tallyhouse.operators.joins import lookup_join, with_group_stats
from tallyhouse.plans.scratch import release

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Candidate counts are estimated from exact histograms over subpartitions of at most this many bits.
HISTOGRAM_BITS = 16
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 100
FINGERPRINTS_PER_BLOCK = 1024

_SHINGLE_BATCH_SIZE = 1 << 16


def assign_simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, hex `fingerprint` and `component_id` of each input row.

    Fingerprints within Hamming distance `max_distance` are linked, with no false negatives.
    `component_id` is the smallest id in the row's connected component, and is null only if all ids
    in it are null. Null texts and texts without words have fingerprint zero, so they form one
    group. Grouping depends only on the text, even for rows that share an id.
    """
    rows = _with_canonical_key(docs, shingle_words, max_distance, id_col, text_col)
    return rows.select(
        F.col("key.id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each `assign_simhash_groups` group.

    Null ids sort last. Ties are broken by a hash of the row, and identical rows are kept once.
    """
    rows = _with_canonical_key(docs, shingle_words, max_distance, id_col, text_col)
    key_counts = rows.groupBy(
        "key", (F.col("key") == F.col("keeper")).alias("stays")
    ).count()
    duplicate_keys = store(
        key_counts.where("NOT stays OR count > 1").drop("count"), "surplus"
    )
    key = _row_key(id_col, text_col)
    annotated = annotate(docs, key, duplicate_keys)
    unique_docs = annotated.where(annotated.found.isNull())
    if duplicate_keys.where("stays").isEmpty():
        return unique_docs
    row_struct = F.struct(*map(column, docs.columns))
    tied_rows = annotated.where(annotated.found["stays"]).select(
        key.alias("key"), row_struct.alias("row")
    )
    deduplicated = tied_rows.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lower-cased, and shingles are weighted by frequency. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            [_simhash(data, shingle_words) for data in text_bytes], pa.int64()
        )

    return map_text_batches(text, hash_batch, "bigint")


def find_hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    partitions: int | None = None,
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Find connected components by Hamming distance, mapping each `node` to its `root`.

    The input must be materialized and have distinct `fingerprint` values. `partitions` defaults to
    the number of bit partitions with the lowest estimated cost for the input size.
    """
    index = PigeonholeIndex.fit(fingerprints, max_distance, partitions)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from index.entries(batch["fingerprint"].to_numpy().view(np.uint64))

    def make_verifier(payloads: pa.Array) -> Callable[[int, int], np.ndarray]:
        values = payloads.to_numpy().view(np.uint64)
        return lambda start, end: (
            np.bitwise_count(values[start:end, None] ^ values[start:end])
            <= max_distance
        )

    schema = "bucket bigint, node bigint, probes boolean, indexed boolean"
    entries = store(
        fingerprints.select("fingerprint").mapInArrow(generate_entries, schema),
        "probes",
    )
    comparator = LinkComparator(make_verifier, block_size)
    roots = find_collision_components(entries.withColumn("load", F.lit(1)), comparator)
    release(entries)
    return roots


@dataclass(frozen=True)
class SubpartitionHistogram:
    """The fraction of fingerprints at each Hamming distance from each value of a subset of bits."""

    bits: Sequence[int]
    share_at_distance: np.ndarray


@dataclass(frozen=True)
class PigeonholeIndex:
    """Bit partitions, each split into subpartitions with histograms over all fingerprints."""

    partitions: Sequence[Sequence[SubpartitionHistogram]]
    size: int
    max_distance: int

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, max_distance: int, partitions: int | None = None
    ) -> PigeonholeIndex:
        """Collect fixed-size statistics: a 64x64 correlation matrix and subpartition histograms."""
        num_fingerprints = fingerprints.count()
        num_partitions = partitions or choose_partition_count(
            num_fingerprints, max_distance
        )
        bit_groups = group_correlated_bits(
            _compute_bit_correlations(fingerprints, num_fingerprints), num_partitions
        )
        subpartitions = [
            np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))
            for bits in bit_groups
        ]
        histograms = iter(
            _build_histograms(
                fingerprints, list(chain.from_iterable(subpartitions)), max_distance
            )
        )
        return cls(
            [list(islice(histograms, len(group))) for group in subpartitions],
            num_fingerprints,
            max_distance,
        )

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Return thresholds with one row per partition and one column per fingerprint."""
        costs = [
            self._probe_costs(histograms, values) for histograms in self.partitions
        ]
        return allocate_thresholds(np.stack(costs))

    def entries(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Index each fingerprint in all partitions, and probe the keys within its thresholds."""
        for histograms, threshold in zip(self.partitions, self.thresholds(values)):
            bits = [bit for histogram in histograms for bit in histogram.bits]
            keys = values & _bit_mask(bits)
            yield _build_entry_batch(keys, values, threshold >= 0, indexed=True)
            for radius in range(1, threshold.max(initial=0) + 1):
                flip_masks = np.array(
                    [
                        _bit_mask(flipped_bits)
                        for flipped_bits in combinations(bits, radius)
                    ]
                )
                should_probe = threshold >= radius
                probe_keys = (keys[should_probe, None] ^ flip_masks).ravel()
                probe_nodes = np.repeat(values[should_probe], len(flip_masks))
                yield _build_entry_batch(
                    probe_keys,
                    probe_nodes,
                    np.ones(len(probe_keys), bool),
                    indexed=False,
                )

    def _probe_costs(
        self, histograms: Sequence[SubpartitionHistogram], values: np.ndarray
    ) -> np.ndarray:
        """Estimate the cost of each threshold from -1 up, assuming independent subpartitions."""
        radii = range(self.max_distance + 1)
        distance_pmf = np.zeros((len(radii), len(values)))
        distance_pmf[0] = 1
        for histogram in histograms:
            subpartition_pmf = histogram.share_at_distance[
                :, _extract_bits(values, histogram.bits)
            ]
            distance_pmf = np.stack(
                [
                    (distance_pmf[: r + 1] * subpartition_pmf[r::-1]).sum(axis=0)
                    for r in radii
                ]
            )
        width = sum(len(histogram.bits) for histogram in histograms)
        probe_counts = np.array([[math.comb(width, radius)] for radius in radii], float)
        costs = np.cumsum(self.size * distance_pmf + PROBE_COST * probe_counts, axis=0)
        return np.vstack([np.zeros(len(values)), costs])


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds with no false negatives for a batch of fingerprints.

    `costs[p, u, f]` is the cost of threshold `u - 1` in partition p for fingerprint f. Each
    fingerprint's units u must sum to the maximum u. This is a knapsack problem, solved by dynamic
    programming over the partitions.
    """
    _, num_levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(num_levels)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining = np.full(num_fingerprints, num_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(num_fingerprints)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def group_correlated_bits(correlations: np.ndarray, num_groups: int) -> list[list[int]]:
    """Greedily cluster the most correlated bits into `num_groups` evenly sized groups."""
    abs_correlations = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_groups in range(num_groups, 0, -1):
        group_size = len(unassigned) // remaining_groups
        group = [
            unassigned.pop(
                abs_correlations[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < group_size:
            group.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but produce fewer random collisions.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        budgets = [
            len(split)
            for split in np.array_split(range(max_distance + 1), num_partitions)
        ]
        num_probes = sum(
            math.comb(width, radius) for budget in budgets for radius in range(budget)
        )
        return num_probes * (PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, min(max_distance + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def _row_key(id_col: str, text_col: str) -> Column:
    return F.struct(
        column(id_col).alias("id"), F.xxhash64(column(text_col)).alias("version")
    )


def _with_canonical_key(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `key`, its `fingerprint` and its group's canonical key (`keeper`)."""
    fingerprint_expr = fingerprint(column(text_col), shingle_words).alias("fingerprint")
    rows = store(
        docs.select(_row_key(id_col, text_col).alias("key"), fingerprint_expr),
        "fingerprints",
    )
    sort_key = F.struct(F.col("key.id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = store(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first")), "classes"
    )
    roots = find_hamming_components(distinct_fingerprints, max_distance)
    components = store(
        with_root(distinct_fingerprints, roots, "fingerprint", "root"), "rooted"
    )
    canonical_keys = with_group_stats(
        components, ["root"], {"keeper": F.min("first")["key"]}, ["fingerprint"]
    )
    canonical_keys = store(canonical_keys.select("fingerprint", "keeper"), "keepers")
    release(distinct_fingerprints, roots, components)
    return lookup_join(rows, canonical_keys, ["fingerprint"])


def _simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _bit_mask(bits: Sequence[int]) -> np.uint64:
    return np.uint64(sum(1 << int(bit) for bit in bits))


def _extract_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the selected bits of each value into a small integer."""
    selected_bits = (values[:, None] >> np.array(bits, np.uint64)) & np.uint64(1)
    return selected_bits.astype(np.int64) @ (1 << np.arange(len(bits)))


def _build_entry_batch(
    keys: np.ndarray, nodes: np.ndarray, is_probe: np.ndarray, indexed: bool
) -> pa.RecordBatch:
    columns = [
        keys.view(np.int64),
        nodes.view(np.int64),
        is_probe,
        np.full(len(keys), indexed),
    ]
    return pa.record_batch(columns, ["bucket", "node", "probes", "indexed"])


def _compute_bit_correlations(
    fingerprints: DataFrame, num_fingerprints: int
) -> np.ndarray:
    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            bits = (
                (batch[0].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)) & 1
            ).astype(float)
            pair_counts += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(pair_counts.size), "both": pair_counts.ravel()}
        )

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        count_bit_pairs, "cell bigint, both double"
    )
    joint_probs = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    for cell, pair_count in partial_counts.groupBy("cell").sum("both").collect():
        joint_probs.flat[cell] = pair_count / max(num_fingerprints, 1)
    mean = joint_probs.diagonal()
    std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    return (joint_probs - np.outer(mean, mean)) / np.outer(std, std)


def _build_histograms(
    fingerprints: DataFrame, bit_sets: Sequence[Sequence[int]], max_distance: int
) -> list[SubpartitionHistogram]:
    masks = [int(_bit_mask(bits).view(np.int64)) for bits in bit_sets]
    masked = F.array(*[F.col("fingerprint").bitwiseAND(mask) for mask in masks])
    value_counts = (
        fingerprints.select(F.posexplode(masked))
        .groupBy("pos", "col")
        .count()
        .toArrow()
    )
    subpartition_ids, values, counts = (
        field.to_numpy() for field in value_counts.columns
    )
    histograms = []
    for subpartition_id, bits in enumerate(bit_sets):
        selected = subpartition_ids == subpartition_id
        distance_pmf = np.zeros((max_distance + 1, 1 << len(bits)), np.float32)
        distance_pmf[0, _extract_bits(values[selected].view(np.uint64), bits)] = (
            counts[selected] / counts[selected].sum()
        )
        for bit in range(len(bits)):
            distance_pmf[1:] += distance_pmf[
                :-1, np.arange(distance_pmf.shape[1]) ^ (1 << bit)
            ]
        histograms.append(SubpartitionHistogram(list(map(int, bits)), distance_pmf))
    return histograms
