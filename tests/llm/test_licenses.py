"""Tests for detecting license mentions and matching reformatted or edited license notices."""

from __future__ import annotations

import random
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.license_texts import PHRASES, TEMPLATES
from tallyhouse.llm.licenses import LicenseScanner, scan_licenses
from tallyhouse.sources.tables import load_table
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_colliding_columns_preserved,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_rows, rows

MIT = dict(TEMPLATES)["mit"]


def _tokenise(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def _find_license_mentions(text):
    words = _tokenise(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (label, offset)
        for offset, word in enumerate(words)
        for phrase, label in phrases
        if word == phrase[0] and words[offset : offset + len(phrase)] == phrase
    ]


def _notices(table, texts, scanner=None):
    results = scan_licenses(
        table(DOCS_SCHEMA, list(enumerate(texts))), scanner
    ).collect()
    return [row.notices for row in results]


def test_mentions_match_brute_force_search(table):
    rng = random.Random(0)
    fragments = [
        *PHRASES,
        "CC-BY",
        "cc",
        "the",
        "general public",
        "license",
        "mité",
        "under",
        "x",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)]
    docs = [*enumerate(["ends with mit", "license starts", *texts]), *EDGE_CASE_ROWS]
    results = scan_licenses(add_colliding_columns(table(DOCS_SCHEMA, docs))).collect()
    expected = [
        (len(_tokenise(text)), _find_license_mentions(text)) for _, text in docs
    ]
    assert [(row.n_words, row.mentions) for row in results] == expected
    assert_colliding_columns_preserved(results)


def test_distinguishes_similar_license_templates(table):
    commented = [text.upper().replace("\n", "\n * ") for _, text in TEMPLATES]
    notices = _notices(
        table,
        [
            f"{generate_text(1, 7)} /* {text} */ {generate_text(2, 9)}"
            for text in commented
        ],
    )
    assert notices == [
        [(label, 7, 7 + len(_tokenise(text)), 1.0)] for label, text in TEMPLATES
    ]


def test_chains_matches_across_edits_only_when_ordered_and_nearby(table):
    words = MIT.split()
    prefix = " ".join(words[:40])
    suffix = " ".join(words[40:])
    texts = [
        MIT.replace("any person", "every single user").replace("sublicense,", ""),
        f"{MIT} {MIT}",
        prefix,
        f"{suffix} {prefix}",
        f"{prefix} {generate_text(1, 100)} {suffix}",
    ]
    edited, duplicated, *others = _notices(table, texts)
    assert [notice.label for notice in edited + duplicated] == ["mit"] * 3
    assert 0.9 < edited[0].coverage < 1 and others == [[], [], []]


def test_handles_custom_templates_and_empty_input(table):
    scanner = LicenseScanner({}, [("house", "for members of this house only")])
    assert _notices(table, ["For members of this house only!"], scanner) == [
        [("house", 0, 6, 1.0)]
    ]
    assert _notices(table, []) == [] and _notices(table, [None]) == [[]]
    with pytest.raises(ValueError):
        LicenseScanner({}, [("short", "two words")])


def test_license_findings_query_summarizes_mentions(spark, sample_dir):
    def summarize_mentions(text):
        labels, offsets = (
            zip(*mentions) if (mentions := _find_license_mentions(text)) else ((), ())
        )
        bounds = min(offsets, default=None), max(offsets, default=None)
        return (
            len(_tokenise(text)),
            len(offsets),
            *bounds,
            ",".join(sorted(set(labels))),
        )

    docs = rows(load_table(spark, sample_dir, "documents").select("doc_id", "text"))
    findings = queries.license_findings(spark, sample_dir)
    assert_rows(
        findings.drop("labels", "score"),
        [(doc_id, *summarize_mentions(text)) for doc_id, text in docs],
    )
    outcomes = set(rows(findings.select("base_labels", "labels", "score")))
    assert {
        ("", "", 0),
        ("cc-by", "cc-by,cc-by-nc", 1),
        ("", "all-rights-reserved", 1),
    } < outcomes
