"""Tests for the helpers shared by the corpus operators."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import staging
from tallyhouse.llm.automaton import SuffixAutomaton
from tallyhouse.llm.expressions import exclusive_scan
from tallyhouse.llm.fitting import collect_sample
from tallyhouse.llm.linking import find_connected_components, contract_to_stars
from tallyhouse.llm.staging import annotate, apply_bloom_filter
from tallyhouse.llm.tokens import split_words
from tests.llm.support import smallest_reachable, add_colliding_columns, words_of
from tests.support import largest_partition_share, rows

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.text(" \n\x0b\x1f abé😀"), max_size=5))
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(texts, pa.string()))
    decoded = words.vocabulary.take(words.codes).to_pylist()
    assert [decoded[a:b] for a, b in pairwise(words.first)] == list(
        map(words_of, texts)
    )
    assert [
        words.data[a:b].decode() for a, b in zip(words.starts, words.ends)
    ] == decoded


@no_deadline
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_return_longest_suffix_match_lengths(references, text):
    def longest_match_length(end):
        matches = (
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in ref for ref in references)
        )
        return max(matches, default=0)

    lengths = [
        length for _, length in SuffixAutomaton(references).matching_statistics(text)
    ]
    assert lengths == [longest_match_length(end) for end in range(1, len(text) + 1)]


@no_deadline
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9))))
def test_star_contraction_maps_nodes_to_component_minimum(edges):
    expected = smallest_reachable(range(-9, 10), edges)
    stars = dict(contract_to_stars(np.array(edges, np.int64).reshape(-1, 2)).tolist())
    assert stars == {node: root for node, root in expected.items() if node != root}


def test_connected_components_merge_across_partitions(table):
    rng = random.Random(1)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)]
    components = find_connected_components(
        table("a long, b long", edges).repartition(4), links_per_task=15
    )
    expected = smallest_reachable(range(80), edges)
    assert dict(rows(components)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_exclusive_scan_carries_totals_across_blocks(table):
    arrays = [list(range(size)) for size in (0, 1, 127, 128, 129, 700)]
    df = table("v array<int>", [(array,) for array in arrays])
    result = df.select(exclusive_scan(F.col("v"), lambda acc, x: acc + x))
    assert rows(result) == [([0, *accumulate(array)][:-1],) for array in arrays]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in apply_bloom_filter(
            spark.range(50_000), spark.range(500), "id"
        ).collect()
    }
    assert set(range(500)) <= retained_ids and len(retained_ids) < 520


@pytest.mark.parametrize("capacity", [0, staging.SCREEN_CAPACITY])
def test_annotate_splits_hot_key_with_or_without_bloom_filter(
    spark, as_if_large, monkeypatch, capacity
):
    monkeypatch.setattr(staging, "SCREEN_CAPACITY", capacity)
    keys = spark.range(0, 60_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 500)) AS k"
    )
    docs = add_colliding_columns(keys)
    annotated = annotate(docs, F.col("k"), spark.range(100).toDF("key"))
    result = annotated.with_columns({"known": annotated.found.isNotNull()})
    assert result.columns == [*docs.columns, "known"]
    assert largest_partition_share(result.select("known")) < 0.2
    assert dict(rows(result.groupBy("known").count())) == {True: 20_066, False: 39_934}


def test_sample_is_bounded_and_independent_of_row_order(table):
    examples = [("many", f"text {n:03}") for n in range(200)] + [
        ("huge", "x" * 500)
    ] * 2
    samples = [
        collect_sample(table("group string, text string", ordered), 80)
        for ordered in (examples, examples[::-1])
    ]
    assert samples[0] == samples[1]
    assert [len(row.text) for row in samples[0]] == [80] + [8] * 10
