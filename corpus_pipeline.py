"""Build a training mix from raw documents in five stages, persisting each stage's output.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns, including any extra ones. Null ids and sources are treated as regular
values, text is never truncated, and empty input produces empty output.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language import fit_language_model, filter_by_language
from tallyhouse.llm.queries import training_mix
from tallyhouse.llm.sanitisation import sanitise
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.staging import store
from tallyhouse.plans.parallelism import ensure_min_partitions
from tallyhouse.plans.scratch import release
from tallyhouse.session import build_session
from tallyhouse.sources.sinks import save_results
from tallyhouse.sources.tables import load_table


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on `lang` and drop documents it cannot confidently classify.

    Documents whose text is null or has no letters are dropped. Rows with a null `lang` are still
    classified, but if every `lang` is null there are no training labels and all rows are dropped.
    """
    return filter_by_language(ensure_min_partitions(docs), fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping a single copy of the row with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the `benchmark` table. Null or empty text is kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and sensitive terms, then recompute `n_chars`. No rows are dropped."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and `epoch`, excluding documents with no words."""
    return training_mix(docs).documents()


STAGES = [
    ("language_id", filter_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii", remove_personal_data),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, staging each result as Parquet in shared storage."""
    docs = load_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    """Run the pipeline on a data directory and save the result as `training_mix`."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    args = parser.parse_args()
    training_mix_df = run(build_session(), args.data_folder)
    save_results({"training_mix": training_mix_df}, args.output_folder)


if __name__ == "__main__":
    main()
