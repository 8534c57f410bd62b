"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import language, licenses, quality, simhash, staging, toxicity
from tallyhouse.plans.inspection import summarize_plan
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.tables import load_table, get_table_path
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    generate_text,
    add_colliding_columns,
)

BENCHMARK_ITEM = generate_text("item", 20)


@pytest.fixture
def folder_of(table, tmp_path):
    def write_input_tables(docs):
        has_metadata = F.col("doc_id") % 5 > 0
        columns = {
            "lang": F.when(has_metadata, "en"),
            "source": F.when(has_metadata, "web"),
            "n_chars": F.length("text").cast("bigint"),
        }
        docs_df = add_colliding_columns(table(DOCS_SCHEMA, docs).withColumns(columns))
        docs_df.write.parquet(get_table_path(str(tmp_path), "documents"))
        benchmark_df = table("item_id bigint, text string", [(1, BENCHMARK_ITEM)])
        benchmark_df.write.parquet(get_table_path(str(tmp_path), "benchmark"))
        return str(tmp_path)

    return write_input_tables


def test_each_stage_processes_previous_stage_output(spark, folder_of):
    # The email address is synthetic.
    injected_docs = [
        (30, generate_text(1, 80)),
        (31, f"{generate_text(31, 80)} {BENCHMARK_ITEM}"),
        (32, f"{generate_text(32, 80)} a@b.cd"),
    ]
    data_dir = folder_of(
        [
            *((n, generate_text(n, 80)) for n in range(30)),
            *injected_docs,
            *EDGE_CASE_ROWS,
        ]
    )
    docs_df = load_table(spark, data_dir, "documents")
    rows_by_stage = {}
    schema = docs_df.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = docs_df.collect()
    ids_by_stage = {
        name: [row.doc_id for row in stage_rows]
        for name, stage_rows in rows_by_stage.items()
    }

    assert {9000, 9001, 9002, 9006}.isdisjoint(ids_by_stage["language_id"])
    assert set(ids_by_stage["language_id"]) - set(
        ids_by_stage["simhash_near_dedup"]
    ) == {30}
    assert ids_by_stage["simhash_near_dedup"].count(9100) == 1
    assert set(ids_by_stage["simhash_near_dedup"]) - set(
        ids_by_stage["benchmark_decontamination"]
    ) == {31}
    assert (
        set(ids_by_stage["pii"])
        == set(ids_by_stage["benchmark_decontamination"])
        >= {*range(30), 9009, None}
    )
    assert [row.text for row in rows_by_stage["pii"] if row.doc_id == 32] == [
        f"{generate_text(32, 80)} [EMAIL]"
    ]
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["pii"])
    assert {row.epoch for row in rows_by_stage["source_mixing"]} == {0, 1}
    assert_colliding_columns_preserved(rows_by_stage["source_mixing"])


def test_pipeline_handles_empty_corpus(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).collect() == []


def test_decontamination_and_sanitisation_avoid_python_udfs_and_nested_loops(
    spark, folder_of, monkeypatch
):
    data_dir = folder_of([(1, BENCHMARK_ITEM)])
    plans = []

    def record_plan_and_materialize(df, label):
        plans.append(summarize_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(staging, "materialize", record_plan_and_materialize)
    for stage in (corpus_pipeline.decontaminate, corpus_pipeline.remove_personal_data):
        record_plan_and_materialize(
            stage(spark, load_table(spark, data_dir, "documents"), data_dir), "result"
        )
    assert len(plans) > 10 and not any(
        plan.python_steps or plan.nested_loops for plan in plans
    )


def test_models_unpickle_without_package_installed(tmp_path):
    models = [
        language.LanguageModel,
        language.LanguageReference,
        licenses.LicenseScanner,
    ]
    models += [
        quality.LineModel,
        simhash.PigeonholeIndex,
        toxicity.OrdinalSeverityModel,
    ]
    load_script = "import pickle, sys; sys.modules['tallyhouse'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(models)
    subprocess.run(
        [sys.executable, "-c", load_script], input=pickled, cwd=tmp_path, check=True
    )
