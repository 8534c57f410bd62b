"""Tests for language identification: cross-parsing correctness and accuracy on held-out texts."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.language import (
    LanguageReference,
    fit_language_model,
    identify_languages,
    segment_texts,
    filter_by_language,
)
from tallyhouse.llm.tokens import segment_sums
from tallyhouse.sources.tables import load_table, get_table_path
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_rows, rows

ALPHABETS = {"aa": "abcde", "bb": "defgh", "el": "αβγδε"}


@pytest.fixture(scope="module")
def model(table):
    labelled = [
        (generate_text(n, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(12)
    ]
    edge_cases = [
        (generate_text("mislabelled", 80, "abcde"), "bb"),
        (None, "xx"),
        ("123", "xx"),
        ("zz", None),
    ]
    return fit_language_model(
        add_colliding_columns(table("text string, lang string", labelled + edge_cases))
    )


def _reference_phrase_count(references, text):
    phrase_count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and any(
            text[start : end + 1] in ref for ref in references
        ):
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


def _compute_phrase_counts(references, texts):
    segments, bounds = segment_texts([text.encode() for text in texts])
    return segment_sums(
        LanguageReference.of("xx", references).phrase_counts(segments), bounds
    ).tolist()


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=1), min_size=1),
    st.text("abcd"),
    st.integers(0, 300),
)
def test_phrase_counts_match_greedy_parse(references, text, repeats):
    texts = [text, text * repeats, text]
    assert _compute_phrase_counts(references, texts) == [
        _reference_phrase_count(references, doc) for doc in texts
    ]


def test_phrases_span_segments_but_not_texts():
    references = [generate_text("known", 600), "xxx"]
    texts = [
        references[0],
        references[0][:512],
        references[0][512:],
        "",
        "x" * 30_000,
        generate_text("unseen", 3000),
    ]
    expected = [1, 1, 1, 0, 10_000, _reference_phrase_count(references, texts[-1])]
    assert _compute_phrase_counts(references, texts) == expected


def test_prediction_uses_full_text(table, model):
    texts = [
        generate_text("new", 30, ALPHABETS["el"]).upper(),
        generate_text("start", 500, ALPHABETS["aa"])
        + generate_text("rest", 5000, ALPHABETS["bb"]),
        generate_text("mislabelled", 80, ALPHABETS["aa"]),
    ]
    predictions = identify_languages(table(DOCS_SCHEMA, list(enumerate(texts))), model)
    assert rows(predictions.select("lang_pred")) == [("el",), ("bb",), ("aa",)]


def test_only_texts_without_letters_are_undetermined(table, model):
    docs = add_colliding_columns(table(DOCS_SCHEMA, [*EDGE_CASE_ROWS, (1, "́ 😀 ²")]))
    predictions = identify_languages(
        docs.withColumn("score", F.lit("replaced")), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for row in predictions:
        assert row.lang_pred in (
            ALPHABETS if any(map(str.isalpha, row.text or "")) else {"und"}
        )
        assert 0 <= row.score <= (row.lang_pred != "und")
    assert_colliding_columns_preserved(predictions)


def test_filters_out_unknown_scripts_and_unselected_languages(table, model):
    texts = [
        generate_text(50, 40, ALPHABETS["aa"]),
        generate_text(51, 40, ALPHABETS["bb"]),
        "привет мир",
        None,
    ]
    docs = table(DOCS_SCHEMA, list(enumerate(texts)))
    assert rows(filter_by_language(docs, model)) == [(0, texts[0]), (1, texts[1])]
    assert rows(filter_by_language(docs, model, languages=["bb"])) == [(1, texts[1])]


def test_label_with_minimal_training_data_does_not_cause_misclassification(table):
    labelled = [(generate_text(n, 200, ALPHABETS["aa"]), "aa") for n in range(10)] + [
        ("a", "stray")
    ]
    fitted_model = fit_language_model(table("text string, lang string", labelled))
    unseen_docs = table(
        DOCS_SCHEMA, [(1, generate_text("unseen", 50, ALPHABETS["aa"]))]
    )
    assert rows(
        filter_by_language(unseen_docs, fitted_model, languages=["aa"])
    ) == rows(unseen_docs)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(table):
    docs = table(
        "text string, lang string", [("same words", "bb"), ("same words", "aa")]
    )
    for examples, expected_lang in ((docs, "aa"), (docs.limit(0), "und")):
        fitted_model = fit_language_model(examples)
        assert (
            rows(identify_languages(docs, fitted_model).drop("text", "lang"))
            == [(expected_lang, 0.0)] * 2
        )
        assert rows(identify_languages(docs.limit(0), fitted_model)) == []


def test_language_predictions_query_is_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = queries.language_predictions(spark, sample_dir)
    docs = load_table(spark, sample_dir, "documents").join(predictions, "doc_id")
    assert (
        docs.where("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        > 0.98
    )

    masked_lang = F.when(F.col("held_out"), "zz").otherwise(F.col("lang")).alias("lang")
    docs.select("doc_id", "text", masked_lang).write.parquet(
        get_table_path(str(tmp_path), "documents")
    )
    assert_rows(queries.language_predictions(spark, str(tmp_path)), rows(predictions))
