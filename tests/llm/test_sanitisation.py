"""Test PII detection against reference regexes and term disclosure risk on a synthetic corpus.

All addresses, numbers and names in these tests are synthetic.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.sanitisation import (
    DisclosurePolicy,
    find_personal_data,
    revealing_terms,
    sanitise,
)
from tallyhouse.sources.tables import load_table
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_rows, rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LENIENT_POLICY = DisclosurePolicy(generalise_at=0.85)


def _is_valid(kind, candidate):
    digits = [int(char) for char in reversed(candidate) if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        luhn_sum = sum(digits[0::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _find_pii_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if _is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def corpus(table):
    """Build four distinct texts about one person, three near-duplicates about another, and filler."""
    texts = [
        f"the Quorvath ward7 xyzzy {generate_text(n, 40)} Ann@clinic.example"
        for n in range(4)
    ]
    texts += [
        f"the rutty stuvy sultry twisty 10.0.0.1 {word}" for word in ("a", "b", "c")
    ]
    texts += [
        "the 😀 Quorvath, of ward7",
        "the rutty road",
        "ann at the clinic, for example 10.0.1",
    ]
    texts += [f"the {generate_text(n, 10)}" for n in range(10, 100)]
    return table(DOCS_SCHEMA, list(enumerate(texts)))


def test_disclosure_is_mutual_information_over_information_content(corpus):
    def compute_disclosure(joint_count, term_count, entity_count):
        return math.log(100 * joint_count / (term_count * entity_count)) / math.log(
            100 / entity_count
        )

    results_by_term = {
        row.term: row[1:] for row in revealing_terms(corpus, LENIENT_POLICY).collect()
    }
    assert results_by_term["xyzzy"] == (1, True) and results_by_term["stuvy"] == (
        1,
        False,
    )
    assert results_by_term["quorvath"] == (
        pytest.approx(compute_disclosure(4, 5, 4)),
        True,
    )
    assert results_by_term["rutty"] == (
        pytest.approx(compute_disclosure(3, 4, 3)),
        False,
    )
    assert results_by_term.keys().isdisjoint(["the", *generate_text(0, 40).split()])


def test_terms_are_removed_or_generalised(corpus):
    texts = dict(rows(sanitise(corpus, LENIENT_POLICY)))
    assert texts[0] == f"the [NAME] [NUMBER]  {generate_text(0, 40)} [EMAIL]"
    assert texts[4] == "the [WORD]    [IP] a"
    assert texts[7] == "the 😀 [NAME], of [NUMBER]"
    assert texts[8] == "the rutty road" and texts[50] == f"the {generate_text(50, 10)}"


def test_rare_terms_cooccurring_with_common_email_are_not_flagged(table):
    texts = [
        f"{generate_text(n // 2, 5)} {n} {'help@desk.example' * (n < 100)}"
        for n in range(300)
    ]
    terms_df = revealing_terms(table(DOCS_SCHEMA, list(enumerate(texts))))
    assert {row.term for row in terms_df.collect()} == {"help", "desk", "example"}


def test_protected_terms_are_treated_as_identifiers(table):
    texts = [f"Zorn quux {generate_text(n, 30)}" for n in range(3)] + [
        "just ZORN",
        *map(str, range(50)),
    ]
    policy = DisclosurePolicy(protected_terms=["Zorn"])
    spans_by_doc = dict(
        rows(
            find_personal_data(table(DOCS_SCHEMA, list(enumerate(texts))), policy).drop(
                "text"
            )
        )
    )
    assert spans_by_doc[0] == [("term", 0, 4), ("term", 5, 9)] and spans_by_doc[3] == [
        ("term", 5, 9)
    ]


def test_pii_spans_match_reference_regexes(table):
    rng = random.Random(0)
    fragments = [
        *"a@._-+ (😀é\n",
        "1",
        "25",
        "256",
        "007",
        "1.2.",
        "x.y",
        "4242 4242 4242",
        "+1 555",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "0000255.1.1.1",
        "+4242 4242 4242",
        "9.9.9.9, " * 400,
    ]
    results = find_personal_data(table(DOCS_SCHEMA, list(enumerate(texts)))).collect()
    for row in results:
        assert [span for span in row.spans if span.kind in PATTERNS] == _find_pii_spans(
            row.text
        )
    assert {span.kind for row in results for span in row.spans} >= set(PATTERNS)


def test_sanitise_handles_edge_cases_long_inputs_and_overlapping_spans(table):
    expected_redactions = {
        "call +4242 4242 4242 now": "call [PHONE] now",
        "é a@b.c, " * 20_000: "é [EMAIL], " * 20_000,
        "a@b" + ".c" * 100_000: "[EMAIL]",
    }
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        (1, "1" * 200_000),
        (2, "1 " * 100_000),
        (3, "x" * 200_000 + " @"),
    ]
    docs_df = add_colliding_columns(
        table(
            DOCS_SCHEMA, [*unchanged_rows, *((0, text) for text in expected_redactions)]
        )
    )
    result_df = sanitise(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows(
        result_df.select("doc_id", "text"),
        [*unchanged_rows, *((0, text) for text in expected_redactions.values())],
    )
    assert_colliding_columns_preserved(result_df.drop("text").collect())


def test_empty_input_returns_no_rows(table):
    assert rows(find_personal_data(table(DOCS_SCHEMA, []))) == []


def test_query_returns_pii_counts_and_span_hash(spark, sample_dir):
    def summarise_spans(text):
        spans = _find_pii_spans(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        return *counts, hashlib.sha256(serialised.encode()).hexdigest()

    docs = rows(load_table(spark, sample_dir, "documents").select("doc_id", "text"))
    result_df = queries.personal_data(spark, sample_dir)
    assert_rows(
        result_df.drop("spans"),
        [(doc_id, *summarise_spans(text)) for doc_id, text in docs],
    )
