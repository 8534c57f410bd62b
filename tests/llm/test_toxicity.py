"""Test the ordinal regression model for toxicity severity on held-out data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.toxicity import fit_severity_model, predict_toxicity
from tallyhouse.sources.tables import load_table
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    generate_text,
    add_colliding_columns,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, severity int"

# Synthetic insults in increasing order of severity, starting with no insult.
INSULTS = ["", "sturp", "vorzt", "wruzzy"]


def _generate_document_text(doc_id):
    return f"{generate_text(doc_id, 20)} {INSULTS[doc_id % 4]} {generate_text(-doc_id, doc_id % 7)}"


@pytest.fixture(scope="module")
def model(table):
    docs_df = table(
        DOCS_SCHEMA,
        [*((n, _generate_document_text(n)) for n in range(200)), *EDGE_CASE_ROWS],
    )
    edge_case_labels = [(None, 3), (5, None), (7, 0), (9000, 3), (9001, 0), (77777, 1)]
    labels_df = table(
        LABELS_SCHEMA, [*((n, n % 4) for n in range(200)), *edge_case_labels]
    )
    return fit_severity_model(
        add_colliding_columns(docs_df), add_colliding_columns(labels_df), "severity"
    )


def test_predicts_four_grades_with_ordered_thresholds(table, model):
    assert list(model.grades) == [0, 1, 2, 3] and list(model.thresholds) == sorted(
        model.thresholds
    )
    held_out_df = table(
        DOCS_SCHEMA, [(n, _generate_document_text(n)) for n in range(500, 540)]
    )
    for row in predict_toxicity(held_out_df, model).collect():
        assert row.grade == row.doc_id % 4 == pytest.approx(row.severity, abs=0.2)
        assert row.toxic == (row.grade > 0) == (row.p_toxic > 0.5)


def test_detects_case_and_suffix_variants_at_end_of_long_text(table, model):
    docs_df = table(DOCS_SCHEMA, [(1, f"{generate_text(1, 3000)} “WRUZZY”, wruzzies!")])
    assert predict_toxicity(docs_df, model).first().toxic


def test_edge_case_rows_are_not_flagged_as_toxic(table, model):
    docs_df = add_colliding_columns(table(DOCS_SCHEMA, EDGE_CASE_ROWS)).withColumn(
        "toxic", F.lit("replaced")
    )
    predictions = predict_toxicity(docs_df, model).collect()
    assert [row.toxic for row in predictions] == [False] * len(EDGE_CASE_ROWS)
    assert_colliding_columns_preserved(predictions)


@pytest.mark.parametrize(("labels", "grade"), [([], 0), ([(1, 2)], 2)])
def test_predicts_constant_with_fewer_than_two_grades(table, labels, grade):
    docs_df = table(DOCS_SCHEMA, [(1, "some text")])
    constant_model = fit_severity_model(
        docs_df, table(LABELS_SCHEMA, labels), "severity", split_top_grade=2
    )
    assert rows(
        predict_toxicity(docs_df, constant_model).select("severity", "grade")
    ) == [(grade, grade)]
    assert rows(predict_toxicity(table(DOCS_SCHEMA, []), constant_model)) == []


def test_classifies_held_out_documents(spark, large_dir):
    docs_df, labels_df = (
        load_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    fitted_model = fit_severity_model(
        docs_df, labels_df.where("doc_id % 4 > 0"), "toxic", split_top_grade=2
    )
    held_out_df = labels_df.where("doc_id % 4 = 0").select(
        "doc_id", F.col("toxic").alias("truth")
    )
    predictions_df = predict_toxicity(docs_df.join(held_out_df, "doc_id"), fitted_model)
    positive_rates = dict(
        rows(predictions_df.groupBy("truth").agg(F.avg(F.col("toxic").cast("int"))))
    )
    assert list(fitted_model.grades) == [0, 1, 2]
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_query_grades_every_document(spark, sample_dir):
    predictions = queries.toxicity_grades(spark, sample_dir).collect()
    assert len(predictions) == load_table(spark, sample_dir, "documents").count()
    assert {row.grade for row in predictions} == {0, 1, 2}
