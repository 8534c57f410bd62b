"""Tests for paragraph and passage deduplication."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.paragraphs import DeduplicationRules, remove_duplicate_text
from tallyhouse.sources.tables import load_table
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_colliding_columns_preserved,
    replace_words,
    generate_text,
    shingle_set,
    smallest_reachable,
    add_colliding_columns,
    words_of,
)
from tests.support import rows

PARAGRAPH = generate_text("paragraph", 60)
PASSAGE = generate_text("passage", 50, "äöüßéè")
EDGE = generate_text("edge", 49)
CASES = {
    1: f"{generate_text(1, 30)}\n{PARAGRAPH}",
    2: f"Über\n{PARAGRAPH.upper()}\nlast line",
    3: replace_words(PARAGRAPH, {20: "once"}),
    4: replace_words(PARAGRAPH, {20: "once", 40: "twice"}),
    5: replace_words(PARAGRAPH, {10: "far", 30: "too", 50: "different"}),
    6: f"{generate_text(6, 200)} {PASSAGE} {generate_text(-6, 200)}",
    7: f"{generate_text(7, 90)} {PASSAGE.replace(' ', chr(10), 3)} {generate_text(-7, 90)}",
    8: f"a short shared heading\n{generate_text(8, 60)}\n{generate_text(8, 60)}",
    9: f"a short shared heading\n{generate_text(9, 60)}",
    10: EDGE,
    11: replace_words(EDGE, {24: "exactly-at-the-threshold"}),
}


def wrapped(text: str, width: int, line_end: str = "\n") -> str:
    words = text.split()
    return line_end.join(
        " ".join(words[n : n + width]) for n in range(0, len(words), width)
    )


# Synthetic cases: (original, candidate duplicate, expected candidate text after deduplication).
SHORT_LINES = {
    "two lines": (
        wrapped(generate_text("a", 30), 15),
        wrapped(generate_text("a", 30), 15),
        "",
    ),
    "near copy of a short text": (
        generate_text("b", 20),
        replace_words(generate_text("b", 20), {19: "x"}),
        "",
    ),
    "one shingle": (generate_text("c", 5), generate_text("c", 5), ""),
    "no shingle": (
        generate_text("d", 4),
        wrapped(generate_text("d", 4).upper(), 2),
        "",
    ),
    "one word": ("word", "word", ""),
    "wrapped near copy": (
        generate_text("e", 60),
        f"{generate_text(1, 20)}\n\n{wrapped(replace_words(generate_text('e', 60), {30: 'x'}), 9)}\n\n{generate_text(2, 20)}",
        f"{generate_text(1, 20)}\n\n\n{generate_text(2, 20)}",
    ),
    "spaced lines": (
        wrapped(generate_text("f", 60), 6, "\r\n\r\n"),
        wrapped(replace_words(generate_text("f", 60), {30: "x"}), 8, "\n\n")
        + f"\n{generate_text(3, 30)}",
        generate_text(3, 30),
    ),
    "long and short line": (
        wrapped(generate_text("g", 45), 26),
        wrapped(generate_text("g", 45), 26),
        "",
    ),
    "one line broken in two": (
        generate_text("h", 45),
        wrapped(generate_text("h", 45), 25),
        "",
    ),
    "too different": (
        generate_text("i", 20),
        *[replace_words(generate_text("i", 20), {10: "x"})] * 2,
    ),
    "other order": ("left right", "right left", "right left"),
}


@pytest.fixture(scope="module")
def results(table):
    docs = table(
        DOCS_SCHEMA, [*CASES.items(), (2, CASES[2]), (None, PARAGRAPH), *EDGE_CASE_ROWS]
    )
    return remove_duplicate_text(add_colliding_columns(docs)).collect()


@pytest.fixture(scope="module")
def by_id(results):
    return {row.doc_id: row for row in results}


def test_keeps_duplicate_paragraph_in_document_with_lowest_id(by_id):
    assert (by_id[1].text, by_id[1].has_repeat, by_id[1].n_removed_words) == (
        CASES[1],
        True,
        0,
    )
    assert (by_id[2].text, by_id[2].kept_in) == ("Über\nlast line", [1])
    ((start, end),) = by_id[2].removed_spans
    assert CASES[2].encode()[start:end].decode() == PARAGRAPH.upper()


def test_clusters_near_duplicates_transitively(by_id):
    assert [(by_id[n].text, by_id[n].kept_in) for n in (3, 4)] == [("", [1])] * 2
    assert (by_id[11].n_removed_words, by_id[11].kept_in) == (49, [10])


def test_removes_embedded_duplicate_passage(by_id):
    assert by_id[6].text == CASES[6] and by_id[7].kept_in == [6]
    assert 40 <= by_id[7].n_removed_words <= 50
    assert by_id[7].text.startswith(generate_text(7, 90)) and by_id[7].text.endswith(
        generate_text(-7, 90)
    )


def test_rows_not_flagged_as_duplicates_are_unchanged(results):
    expected = [(n, CASES[n]) for n in (5, 8, 9)] + [(None, PARAGRAPH), *EDGE_CASE_ROWS]
    actual = [row for row in results if not row.has_repeat]
    assert sorted((row[:2] for row in actual), key=repr) == sorted(expected, key=repr)
    assert all(
        row.removed_spans == row.kept_in == [] and row.n_removed_words == 0
        for row in actual
    )
    assert [row.text for row in results if row.doc_id == 2] == ["Über\nlast line"] * 2
    assert_colliding_columns_preserved(results)


@pytest.fixture(scope="module")
def short_line_pairs(table):
    texts = [text for case in SHORT_LINES.values() for text in case[:2]]
    deduplicated = sorted(
        remove_duplicate_text(table(DOCS_SCHEMA, list(enumerate(texts)))).collect()
    )
    return dict(
        zip(SHORT_LINES, zip(deduplicated[0::2], deduplicated[1::2]), strict=True)
    )


@pytest.mark.parametrize("case", SHORT_LINES)
def test_deduplicates_short_lines_and_short_texts(short_line_pairs, case):
    (original, candidate, expected), (original_row, candidate_row) = (
        SHORT_LINES[case],
        short_line_pairs[case],
    )
    assert (original_row.text, candidate_row.text) == (original, expected)
    assert (
        original_row.has_repeat == candidate_row.has_repeat == (expected != candidate)
    )
    assert candidate_row.kept_in == (
        [original_row.doc_id] if expected != candidate else []
    )


def test_near_duplicate_clusters_match_brute_force(table):
    rng = random.Random(0)
    base_text = generate_text("crowd", 120)
    edits = [
        {rng.randrange(120): "x" for _ in range(rng.randint(1, 4))} for _ in range(150)
    ]
    texts = [replace_words(base_text, replacements) for replacements in edits]
    shingles = [shingle_set(text.split(), 5) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8
    ]
    rules = DeduplicationRules(block_size=6, passage_words=1000, recall=0.9999)
    deduplicated = remove_duplicate_text(
        table(DOCS_SCHEMA, list(enumerate(texts))), rules
    ).collect()
    canonical_ids = {
        row.doc_id: min([row.doc_id, *row.kept_in]) for row in deduplicated
    }
    assert canonical_ids == smallest_reachable(range(len(texts)), edges)
    assert 1 < len(set(canonical_ids.values())) < len(texts)


def test_repeated_text_query_detects_all_duplicate_fifty_word_passages(
    spark, sample_dir
):
    texts = dict(
        rows(load_table(spark, sample_dir, "documents").select("doc_id", "text"))
    )
    seen = set()
    for row in sorted(queries.repeated_text(spark, sample_dir).collect()):
        words = words_of(ascii_lower(texts[row.doc_id]))
        passages = set(map(hash, shingle_set(words, 50)))
        assert row.n_removed_words >= 40 or seen.isdisjoint(passages)
        assert len(words_of(row.text)) == len(words) - row.n_removed_words
        seen |= passages


def test_repeated_text_query_empties_exact_duplicates(spark, sample_dir):
    texts = dict(
        rows(load_table(spark, sample_dir, "documents").select("doc_id", "text"))
    )
    seen = set()
    for row in sorted(queries.repeated_text(spark, sample_dir).collect()):
        assert texts[row.doc_id] not in seen or not words_of(row.text)
        seen.add(texts[row.doc_id])
    assert len(seen) < len(texts)


def test_lsh_banding_meets_target_recall():
    bands, rows_per_band = DeduplicationRules().banding()
    assert (
        1 - (1 - 0.8**rows_per_band) ** bands
        >= 0.99
        > 0.05
        > 1 - (1 - 0.3**rows_per_band) ** bands
    )
    with pytest.raises(ValueError, match="recall"):
        DeduplicationRules(max_hashes=2).banding()


def test_empty_input_returns_no_rows(table):
    assert rows(remove_duplicate_text(table(DOCS_SCHEMA, []))) == []
