"""Tests for containment search, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import re

import pytest

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_leaks,
)
from tallyhouse.plans.inspection import summarize_plan
from tallyhouse.sources.tables import load_table
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    replace_words,
    generate_text,
    shingle_set,
    add_colliding_columns,
)
from tests.support import assert_rows, rows

ITEMS_SCHEMA = "item_id bigint, text string"


def _brute_force_overlaps(docs, items):
    def build_shingle_sets(records):
        return [
            (key, shingle_set(re.findall(r"[^\W_]+", (text or "").lower()), 5))
            for key, text in records
        ]

    shingled_items = build_shingle_sets(set(items))
    return [
        (doc_id, item_id, len(doc & item), len(item), len(doc & item) / len(item))
        for doc_id, doc in build_shingle_sets(docs)
        for item_id, item in shingled_items
        if item and len(doc & item) / len(item) >= 0.8
    ]


def test_benchmark_leaks_query_matches_brute_force(spark, sample_dir):
    docs = rows(load_table(spark, sample_dir, "documents").select("doc_id", "text"))
    expected = _brute_force_overlaps(
        docs, rows(load_table(spark, sample_dir, "benchmark"))
    )
    assert expected
    assert_rows(queries.benchmark_leaks(spark, sample_dir), expected)


def test_find_leaks_matches_brute_force_near_threshold_and_on_edge_cases(table):
    items = [
        (size, generate_text(size, size)) for size in (5, 6, 9, 14, 29, 54, 104, 504)
    ]
    docs = [
        (
            1,
            f"{generate_text('filler', 50_000)} {items[3][1].upper().replace(' ', ', ')}",
        ),
        *EDGE_CASE_ROWS,
    ]
    for size, text in items:
        min_words = math.ceil(0.8 * (size - 4)) + 4
        variants = [
            " ".join(text.split()[:length])
            for length in (min_words - 1, min_words, size)
        ]
        variants += [
            replace_words(text, {size // 2: "other"}),
            f"{text} {text} {items[0][1]}",
        ]
        docs += enumerate(variants, 10 * size)
    docs += [(None, items[2][1]), docs[0]]
    items += [items[1], (None, items[1][1]), (1, None), (2, ""), (3, "two words")]
    leaks = find_leaks(
        add_colliding_columns(table(DOCS_SCHEMA, docs)),
        add_colliding_columns(table(ITEMS_SCHEMA, items)),
    )
    assert_rows(leaks, _brute_force_overlaps(docs, items))


def test_boilerplate_causes_no_extra_candidates_or_missed_leaks(table, monkeypatch):
    boilerplate = "which of the following statements is true of"
    items = [(n, f"{boilerplate} {generate_text(n, 26)}") for n in range(100)]
    docs = [(n, f"{boilerplate} {generate_text(-n, 26)}") for n in range(1, 100)]
    docs += [(100 + n, " ".join(text.split()[:28])) for n, text in items]
    original_verify = decontamination._verified
    candidate_counts = []

    def verify_spy(texts, benchmark_items, pairs, rule):
        candidate_counts.append(pairs.count())
        return original_verify(texts, benchmark_items, pairs, rule)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    leaks = find_leaks(table(DOCS_SCHEMA, docs), table(ITEMS_SCHEMA, items))
    assert_rows(leaks, [(100 + n, n, 24, 30, 0.8) for n in range(100)])
    assert candidate_counts == [100]


def test_sketching_tokenises_each_text_once_regardless_of_item_sizes(
    table, monkeypatch
):
    original_store, plans = decontamination.store, {}

    def store_spy(df, label):
        plans[label] = summarize_plan(df).text
        return original_store(df, label)

    monkeypatch.setattr(decontamination, "store", store_spy)
    items = [(size, generate_text(size, size)) for size in (10, 20, 40, 80)]
    find_leaks(
        original_store(table(DOCS_SCHEMA, items), "docs"), table(ITEMS_SCHEMA, items)
    )
    assert plans["probes"].count("regexp_extract_all") == 1


def test_drops_only_contaminated_rows(table):
    item = generate_text("item", 20)
    docs = add_colliding_columns(
        table(DOCS_SCHEMA, [(9101, item), (None, f"quoting {item}"), *EDGE_CASE_ROWS])
    )
    clean_docs = drop_contaminated(docs, table(ITEMS_SCHEMA, [(1, item)]))
    assert clean_docs.columns == docs.columns
    assert_rows(clean_docs.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert_colliding_columns_preserved(clean_docs.collect())


def test_empty_inputs_produce_no_leaks(table):
    records = [(1, generate_text(1, 20))]
    assert rows(find_leaks(table(DOCS_SCHEMA, []), table(ITEMS_SCHEMA, records))) == []
    assert (
        rows(drop_contaminated(table(DOCS_SCHEMA, records), table(ITEMS_SCHEMA, [])))
        == records
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_sketch_miss_rate_is_bounded_for_every_item_size(threshold):
    rule = ContainmentRule(threshold)
    for size in range(1, 600):
        sketch_size, min_hits = rule.sketch_shape(size.bit_length() - 1)
        sketch_size, overlap = min(sketch_size, size), math.ceil(
            threshold * size - 1e-9
        )
        misses = sum(
            math.comb(overlap, n) * math.comb(size - overlap, sketch_size - n)
            for n in range(min_hits)
        )
        assert misses / math.comb(size, sketch_size) <= rule.miss_rate
