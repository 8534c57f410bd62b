"""Tests for source mixing: quota allocation, min-cost flow and seeded document sampling."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing, queries
from tallyhouse.llm.flow import allocate_capped_shares, solve_min_cost_flow
from tallyhouse.llm.mixing import cycling_weights, mix_sources
from tallyhouse.plans.inspection import summarize_plan
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    add_colliding_columns,
    words_of,
)
from tests.support import assert_rows, rows

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def test_capped_shares_redistribute_excess():
    weights = {"a": 6, "b": 3, "c": 1}
    caps = {"a": 10, "b": 50, "c": 1000, "d": 1000}
    assert allocate_capped_shares(100, weights, caps) == {
        "a": 10,
        "b": 50,
        "c": 40,
        "d": 0,
    }
    assert allocate_capped_shares(9999, weights, caps) == {
        "a": 10,
        "b": 50,
        "c": 1000,
        "d": 0,
    }


def test_allocates_shared_documents_to_minimize_repetition():
    supply = {("a", "b"): 100, ("a",): 100, ("b",): 100}
    flows = solve_min_cost_flow(supply, {"a": 100, "b": 200}, max_epochs=4)
    assert flows == {(("a",), "a"): 100, (("a", "b"), "b"): 100, (("b",), "b"): 100}


@pytest.mark.parametrize(("first", "second"), [(3, 30), (10, 12), (20, 21), (32, 16)])
def test_flow_cost_matches_brute_force_minimum(first, second):
    supply = {("a", "b"): 8, ("a",): 8, ("b",): 8}
    allocated = Counter()
    for (pattern, _), words in solve_min_cost_flow(
        supply, {"a": first, "b": second}, 2
    ).items():
        allocated[pattern] += words
    splits = [
        (first - x, x + y, second - y)
        for x in range(first + 1)
        for y in range(second + 1)
    ]
    min_cost = min(
        sum(words**2 for words in split) for split in splits if max(split) <= 16
    )
    assert allocated.total() == first + second
    assert sum(words**2 for words in allocated.values()) == min_cost


def test_overlapping_sources_respect_max_epochs(table):
    memberships = [["a", "b"], ["b", "a", "a"], ["c"], []]
    docs = table(
        f"{DOCS_SCHEMA}, source array<string>",
        [(n, "w w", memberships[n % 4]) for n in range(40)],
    )
    mix = mix_sources(docs, {"a": 3, "b": 3, "c": 1, None: 1}, budget=2)
    assert mix.targets == {"a": 60, "b": 60, "c": 20, None: 20}
    assert_rows(
        mix.manifest().select("id", "copies"), [(n, 1 + (n % 4 < 2)) for n in range(40)]
    )


def test_skewed_sources_meet_targets_regardless_of_partitioning(spark, monkeypatch):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + id % 37) AS text",
        "if(id % 3 = 0, 0, id % 7) AS source",
    )

    def build_mix(df, seed):
        mix = mix_sources(df, cycling_weights([3, 1, 2]), budget=0.9, seed=seed)
        return mix, mix.manifest().select(
            "id", "taken", F.col("sources")[0]["source"].alias("own")
        )

    mix, manifest = build_mix(docs, 1)
    assert dict(rows(manifest.groupBy("own").sum("taken"))) == pytest.approx(
        mix.targets, abs=3
    )
    assert summarize_plan(mix.documents()).shuffles == 0
    assert sorted(rows(build_mix(docs, 2)[1])) != sorted(rows(manifest))
    monkeypatch.setattr(mixing, "BITS_PER_PASS", 2)
    assert_rows(build_mix(docs.repartition(5), 1)[1], rows(manifest))


def test_edge_case_rows_are_replicated_according_to_manifest(table):
    rows_with_source = [
        (*row, [None, "é", "Z"][(row[0] or 0) % 3]) for row in EDGE_CASE_ROWS
    ]
    mix = queries.training_mix(
        add_colliding_columns(table(DOCS_WITH_SOURCE_SCHEMA, rows_with_source))
    )
    manifest = mix.manifest().collect()
    mixed_docs = mix.documents().collect()
    sizes = Counter((doc_id, len(words_of(text))) for doc_id, text in EDGE_CASE_ROWS)
    assert Counter((row.id, row.size) for row in manifest) == sizes
    expected = Counter(
        (row.id, epoch) for row in manifest for epoch in range(row.copies)
    )
    assert Counter((row.doc_id, row.epoch) for row in mixed_docs) == expected
    assert all(row.copies <= 2 * bool(row.size) for row in manifest)
    assert_colliding_columns_preserved(mixed_docs)


def test_assigns_source_weights_in_code_point_order_with_nulls_last(table):
    docs = table(
        DOCS_WITH_SOURCE_SCHEMA,
        [(n, "w " * 90, source) for n, source in enumerate([None, "a", "é", "Z"])],
    )
    assert queries.training_mix(docs).targets == {
        "Z": 180,
        "a": 60,
        "é": 120,
        None: 180,
    }
    with pytest.raises(ValueError, match="patterns"):
        mix_sources(docs, {}, max_patterns=3)


def test_empty_input_produces_empty_mix(table):
    mix = queries.training_mix(table(DOCS_WITH_SOURCE_SCHEMA, []))
    assert rows(mix.manifest()) == rows(mix.documents()) == []


def test_source_mix_query_meets_targets_within_tolerance(spark, sample_dir):
    by_source = queries.source_mix(spark, sample_dir).groupBy(
        "source", "source_size", "target"
    )
    _, sizes, targets, total_words, sampled_words = zip(
        *rows(by_source.sum("size", "taken"))
    )
    assert sizes == total_words and sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert sampled_words == pytest.approx(targets, rel=0.01)
