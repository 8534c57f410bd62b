"""Test SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import queries, simhash
from tallyhouse.llm.staging import store
from tallyhouse.sources.tables import load_table
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_colliding_columns_preserved,
    replace_words,
    generate_text,
    smallest_reachable,
    add_colliding_columns,
    words_of,
)
from tests.support import assert_rows, rows


def _reference_simhash(text):
    words = words_of(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _find_cluster_roots(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return smallest_reachable(fingerprints, edges)


def _reference_duplicate_groups(docs):
    fingerprints = [_reference_simhash(text) for _, text in docs]
    roots = _find_cluster_roots(set(fingerprints), 3)
    min_id_by_root = {}
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        if doc_id is not None:
            min_id_by_root[roots[fingerprint]] = min(
                doc_id, min_id_by_root.get(roots[fingerprint], doc_id)
            )
    return [
        (row[0], f"{fingerprint:016x}", min_id_by_root.get(roots[fingerprint]))
        for row, fingerprint in zip(docs, fingerprints)
    ]


def _generate_clustered_fingerprints(size, seed):
    """Generate signed fingerprints, about half within a small Hamming distance of one centre."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(0, 5)) for _ in range(size))
    clustered = {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    return sorted(
        value - 2**63
        for value in clustered | {rng.getrandbits(64) for _ in range(size)}
    )


def test_query_matches_brute_force(spark, sample_dir):
    docs = rows(load_table(spark, sample_dir, "documents").select("doc_id", "text"))
    assert_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        _reference_duplicate_groups(docs),
    )


def test_edge_case_groups_match_brute_force(table):
    assert_rows(
        simhash.assign_simhash_groups(
            add_colliding_columns(table(DOCS_SCHEMA, EDGE_CASE_ROWS))
        ),
        _reference_duplicate_groups(EDGE_CASE_ROWS),
    )


@pytest.mark.parametrize(("partitions", "distance"), [(4, 3), (2, 3), (3, 5)])
def test_bucket_splitting_preserves_connected_components(table, partitions, distance):
    fingerprints = _generate_clustered_fingerprints(250, partitions)
    stored_fingerprints = store(
        table("fingerprint bigint", [(value,) for value in fingerprints]), "test"
    )
    components_df = simhash.find_hamming_components(
        stored_fingerprints, distance, partitions=partitions, block_size=8
    )
    assert_rows(
        components_df,
        [
            pair
            for pair in _find_cluster_roots(fingerprints, distance).items()
            if pair[0] != pair[1]
        ],
    )


def test_skips_skewed_bit_partition_and_raises_other_thresholds(spark):
    fingerprints_df = spark.range(40_000).selectExpr(
        "shiftleft(xxhash64(id), 16) + id % 2 * 65535 AS f"
    )
    index = simhash.PigeonholeIndex.fit(
        store(fingerprints_df.toDF("fingerprint"), "test"), 3
    )
    thresholds = index.thresholds(
        fingerprints_df.limit(50).toArrow()["f"].to_numpy().view(np.uint64)
    )
    assert sorted(index.partitions[0][0].bits) == list(range(16))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_threshold_allocation_minimises_cost():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for query_costs, thresholds in zip(costs.T, simhash.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            allocations, key=lambda allocation: query_costs[allocation, range(3)].sum()
        )


def test_partition_count_decreases_as_fingerprint_count_grows():
    assert [simhash.choose_partition_count(10**power, 3) for power in (5, 8, 11)] == [
        4,
        3,
        2,
    ]


def test_deduplication_keeps_one_row_per_group(table):
    text = generate_text("original", 3000)
    near_duplicates = [
        (5, replace_words(text, {7: "changed"})),
        (3, text.upper()),
        (4, text),
        (None, text),
    ]
    docs_df = add_colliding_columns(
        table(DOCS_SCHEMA, [*near_duplicates, *EDGE_CASE_ROWS])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_colliding_columns_preserved(deduplicated_df.collect())
    expected_ids = [3, 9000, *range(9003, 9010), 9100, 9101, 9101, None]
    assert_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_empty_input_returns_no_groups(table):
    assert rows(simhash.assign_simhash_groups(table(DOCS_SCHEMA, []))) == []
