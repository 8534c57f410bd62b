"""Test quality metrics against a reference implementation and the line model on held-out data."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.quality import fit_line_model, assess_quality, viterbi
from tallyhouse.sources.tables import load_table
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    generate_text,
    add_colliding_columns,
    words_of,
)
from tests.support import assert_rows, rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def _reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    word_chars = sum(map(len, words))
    return (
        len(words),
        word_chars,
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def _generate_page(seed, sentence_count, menu_count):
    """Return a page of sentences followed by menus, and its per-line content labels.

    Each section includes a single-word line that can only be classified from adjacent lines.
    """
    body = [
        generate_text((seed, n), 30).capitalize() + "." for n in range(sentence_count)
    ]
    menu = [
        generate_text((seed, -n - 1), 10).replace(" ", " | ") for n in range(menu_count)
    ]
    lines = [
        body[0],
        generate_text(seed, 1),
        *body[1:],
        menu[0],
        generate_text(-seed - 1, 1),
        *menu[1:],
    ]
    return "\n".join(lines), [True] * (sentence_count + 1) + [False] * (menu_count + 1)


@pytest.fixture(scope="module")
def model(table):
    pages = [(n, *_generate_page(n, 2 + n % 5, 2 + n % 3)) for n in range(60)]
    train_df = add_colliding_columns(
        table(f"{DOCS_SCHEMA}, lines array<boolean>", [*pages, (None, None, None)])
    )
    return fit_line_model(train_df, train_df, "lines")


def test_labels_lines_in_context_and_keeps_documents_by_content_share(table, model):
    docs_df = table(
        DOCS_SCHEMA,
        [(1, "\n" + _generate_page(100, 3, 2)[0]), (2, _generate_page(101, 2, 90)[0])],
    )
    article, menu_page = assess_quality(docs_df, model).collect()
    assert article.boilerplate_lines == [5, 6, 7] and article.content_share == 91 / 130
    assert article.kept and not menu_page.kept and not menu_page.base_failed


def test_edge_case_metrics_match_reference(table, model):
    boundary_texts = [
        "a b a b a",
        "a b",
        "a b a",
        "a\na\n\n\na \na\r\n<é>",
        generate_text(1, 49),
        generate_text(1, 50),
    ]
    docs = [*EDGE_CASE_ROWS, *enumerate(boundary_texts)]
    result_df = assess_quality(
        add_colliding_columns(table(DOCS_SCHEMA, docs)).withColumn("kept", F.lit("x")),
        model,
    )
    assert_rows(
        result_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *_reference_metrics(text)) for doc_id, text in docs],
    )
    assert result_df.where("base_failed AND kept").isEmpty()
    assert_colliding_columns_preserved(result_df.collect())


def test_query_metrics_match_reference(spark, sample_dir):
    docs = rows(load_table(spark, sample_dir, "documents").select("doc_id", "text"))
    metrics_df = queries.quality_verdicts(spark, sample_dir).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_rows(
        metrics_df, [(doc_id, *_reference_metrics(text)) for doc_id, text in docs]
    )


def test_classifies_held_out_documents(spark, large_dir):
    docs_df, labels_df = (
        load_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    fitted_model = fit_line_model(docs_df, labels_df.where("doc_id % 2 = 0"), "quality")
    result_df = assess_quality(
        docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), fitted_model
    )
    by_label = result_df.where("NOT base_failed").groupBy("quality")
    retention_rates = dict(rows(by_label.agg(F.avg(F.col("kept").cast("int")))))
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.05


def test_keeps_single_paragraph_between_header_and_footer(table):
    def add_header_and_footer(*paragraphs):
        return "\n".join(["Welcome to our site.", *paragraphs, "Welcome to our site."])

    def generate_sentence(seed):
        return generate_text(seed, 60).capitalize() + "."

    good_pages = [
        add_header_and_footer(*(generate_sentence((n, k)) for k in range(12)))
        for n in range(60)
    ]
    boilerplate = [
        [generate_text((-n, k), 30).replace(" ", " | ") for k in range(6)]
        for n in range(1, 41)
    ]
    bad_pages = [
        add_header_and_footer(
            *lines[:3], *[generate_sentence(n)] * (n < 20), *lines[3:]
        )
        for n, lines in enumerate(boilerplate)
    ]
    labelled_rows = [
        (n, text, int(n < len(good_pages)))
        for n, text in enumerate(good_pages + bad_pages)
    ]
    train_df = table(f"{DOCS_SCHEMA}, quality int", labelled_rows)
    fitted_model = fit_line_model(train_df, train_df, "quality")
    result = assess_quality(
        table(DOCS_SCHEMA, [(1, add_header_and_footer(generate_sentence("unseen")))]),
        fitted_model,
    ).first()
    assert result.kept and result.boilerplate_lines == [0, 2]


def test_lines_default_to_content_without_training_data(table):
    empty_df = table(f"{DOCS_SCHEMA}, quality int", [])
    default_model = fit_line_model(empty_df, empty_df, "quality")
    assert (
        assess_quality(table(DOCS_SCHEMA, [(1, generate_text(1, 60))]), default_model)
        .first()
        .kept
    )
    assert rows(
        assess_quality(table(DOCS_SCHEMA, [(1, None)]), default_model).select("kept")
    ) == [(False,)]
    assert rows(assess_quality(empty_df, default_model)) == []


def test_viterbi_matches_brute_force():
    rng = random.Random(0)
    for length in [0, 1, 2, *[7] * 30]:
        emissions = [rng.gauss() for _ in range(length)]
        transitions = [[rng.gauss(), rng.gauss()] for _ in range(2)]

        def score_path(path):
            emission_score = sum(
                score for score, label in zip(emissions, path) if label
            )
            return emission_score + sum(transitions[a][b] for a, b in pairwise(path))

        assert tuple(viterbi(emissions, transitions)) == max(
            product((0, 1), repeat=length), key=score_path
        )
