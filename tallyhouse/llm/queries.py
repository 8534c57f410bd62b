"""Queries that run each corpus operator with production settings on a table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.identifiers import IDENTIFIER_TYPES
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.mixing import SamplingPlan, cycling_weights, mix_sources
from tallyhouse.llm.paragraphs import remove_duplicate_text
from tallyhouse.llm.quality import fit_line_model, assess_quality
from tallyhouse.llm.sanitisation import find_personal_data
from tallyhouse.llm.simhash import assign_simhash_groups
from tallyhouse.llm.toxicity import fit_severity_model, predict_toxicity
from tallyhouse.llm.urls import ALLOW, BLOCK, Rule, host_edges, classify_urls
from tallyhouse.plans.parallelism import ensure_min_partitions
from tallyhouse.sources.tables import load_table

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def training_mix(docs: DataFrame) -> SamplingPlan:
    """Plan a mix with cycling source weights 3, 1, 2, a 150% word budget and at most two epochs."""
    return mix_sources(docs, cycling_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that also appear in a document with a smaller id."""
    return remove_duplicate_text(_load_documents(spark, data_dir)).select(
        "doc_id", "has_repeat", "n_removed_words", "kept_in", "removed_spans", "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-trigram SimHash and its group within Hamming distance 3."""
    return assign_simhash_groups(
        _load_documents(spark, data_dir), shingle_words=3, max_distance=3
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on `labels` and predict each document's expected severity, from 0 (harmless) to 2."""
    docs = _load_documents(spark, data_dir)
    labels = load_table(spark, data_dir, "labels")
    model = fit_severity_model(docs, labels, "toxic", split_top_grade=2)
    return predict_toxicity(docs, model).select(
        "doc_id", "severity", "grade", "p_toxic", "toxic"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix and its source's target."""
    source = F.col("sources")[0]
    return (
        training_mix(_load_documents(spark, data_dir))
        .manifest()
        .select(
            F.col("id").alias("doc_id"),
            "size",
            source["size"].alias("source_size"),
            source["target"].alias("target"),
            "taken",
            "copies",
            source["source"].alias("source"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = _load_documents(spark, data_dir)
    model = fit_line_model(docs, load_table(spark, data_dir, "labels"), "quality")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = assess_quality(docs, model)
    return assessed.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to host reputation."""
    pages = load_table(spark, data_dir, "pages")
    classified = classify_urls(pages, URL_RULES, host_edges(pages))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = _load_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document mentions (`base_labels`) and mentions or quotes (`labels`).

    `score` is the document's highest coverage of any license phrase or template.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    mention_score = (F.size("mentions") > 0).cast("double")
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        F.greatest(mention_score, F.array_max("notices.coverage")).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document covers at least 80% of the item."""
    return find_leaks(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII findings for each document.

    Includes identifier counts by kind, a digest of their spans, and all spans as `kind:start:end`.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *[span[field] for field in fields])
        )
        return F.array_join(formatted, ",")

    kind_names = [kind.name for kind in IDENTIFIER_TYPES]
    return find_personal_data(_load_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in kind_names
        ],
        F.sha2(format_spans(filter_spans(*kind_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(load_table(spark, data_dir, "documents"))
