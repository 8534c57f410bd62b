"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

Each text gets one linear score over sparse features: the log counts of predictive words and stems,
and its log length. All thresholds share this score: P(grade > k) = sigmoid(score - threshold k).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import column, shingles, expand_struct
from tallyhouse.llm.fitting import sample_labelled_texts, minimise_with_adam
from tallyhouse.llm.staging import store
from tallyhouse.llm.tokens import (
    ALPHANUMERIC,
    TokenBatch,
    first_seen,
    normalise_case_and_symbols,
    group_into_lists,
    map_text_batches,
    factorise_pairs,
    records,
    split_words,
)
from tallyhouse.plans.scratch import release

# Minimum z-score of a term's association with high grades for it to be selected as a feature.
MIN_TREND = 3.0
STEM_CHARS = 5

_FEATURES = "array<struct<feature: bigint, value: double>>"
_PREDICTION = "severity double, grade int, p_toxic double, toxic boolean"
_MIN_THRESHOLD_GAP = 0.01


@dataclass(frozen=True)
class OrdinalSeverityModel:
    """Ordinal model with a weight per term, a length weight and thresholds between adjacent grades."""

    terms: Sequence[str]
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the expected `severity`, the median `grade`, `p_toxic` and `toxic`.

        `p_toxic` is the probability of a grade above 0, and `toxic` is true when it exceeds 0.5.
        Null is treated as empty text, which has no features and a linear score of 0.
        """
        return map_text_batches(text, self._predict, _PREDICTION)

    def _predict(self, texts: pa.Array) -> pa.Array:
        scores = _SparseMatrix.of(
            _extract_features(self.terms, texts), len(self.weights)
        ).times(self.weights)
        cumulative_probs = _sigmoid(
            np.append(self.thresholds, np.inf) - scores[:, None]
        )
        grade_probs = np.diff(cumulative_probs, prepend=0, axis=1)
        grade = self.grades[(cumulative_probs < 0.5).sum(axis=1)].astype(np.int32)
        return records(
            severity=(grade_probs * self.grades).sum(axis=1),
            grade=grade,
            p_toxic=grade_probs[:, self.grades > 0].sum(axis=1),
            toxic=grade > 0,
        )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    *,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    penalty: float = 0.2,
    split_top_grade: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> OrdinalSeverityModel:
    """Fit a severity model on at most `max_examples` labelled documents. Grade 0 is non-toxic.

    At most `max_terms` terms are selected in Spark, and only their counts are collected to the
    driver. Term weights are constrained to be non-negative, so polite words never offset abuse,
    and the L1 `penalty` keeps them sparse.

    Binary labels carry no severity information. If `split_top_grade` is above 1, examples with the
    highest grade are binned into that many grades by score quantile, and the model is refitted.

    If the examples have only one grade, the model always predicts it. With no examples, it always
    predicts grade 0.
    """
    examples = sample_labelled_texts(
        docs, labels, grade_col, max_examples, id_col, text_col
    )
    examples = store(_deduplicate_by_minhash(examples), "examples")
    terms = _select_predictive_terms(examples, max_terms)
    features = map_text_batches(
        F.col("text"), partial(_extract_features, terms), _FEATURES
    )
    training_data = examples.select(
        "label", F.xxhash64("text").alias("order"), features.alias("row")
    )
    training_data = training_data.toArrow().sort_by(
        [("order", "ascending"), ("label", "ascending")]
    )
    release(examples)

    matrix = _SparseMatrix.of(training_data["row"].combine_chunks(), len(terms) + 1)
    targets = training_data["label"].to_numpy().copy()
    model = OrdinalSeverityModel(terms, *_fit_ordinal(matrix, targets, penalty))
    if split_top_grade > 1 and len(model.grades) > 1:
        is_top_grade = targets == model.grades[-1]
        scores = matrix.times(model.weights)[is_top_grade]
        bin_edges = np.quantile(scores, np.arange(1, split_top_grade) / split_top_grade)
        targets[is_top_grade] += np.searchsorted(bin_edges, scores).astype(
            targets.dtype
        )
        model = OrdinalSeverityModel(terms, *_fit_ordinal(matrix, targets, penalty))
    return model


def predict_toxicity(
    docs: DataFrame, model: OrdinalSeverityModel, text_col: str = "text"
) -> DataFrame:
    """Score each row's full text and add the four `OrdinalSeverityModel.predict` fields as columns."""
    return expand_struct(docs, model.predict(column(text_col)))


@dataclass(frozen=True)
class _SparseMatrix:
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, rows: pa.ListArray, num_features: int) -> _SparseMatrix:
        feature_ids, values = (field.to_numpy() for field in rows.flatten().flatten())
        return cls(
            rows.value_parent_indices().to_numpy(),
            feature_ids,
            values,
            (len(rows), num_features),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.feature], self.shape[0])

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.feature, self.value * residuals[self.row], self.shape[1]
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _tokenize(texts: pa.Array) -> TokenBatch:
    return split_words(normalise_case_and_symbols(texts), ALPHANUMERIC)


def _term_variants(tokens: TokenBatch) -> list[pa.Array]:
    """Return two terms for each vocabulary word: the word itself and its stem followed by `*`."""
    return [
        tokens.vocabulary,
        pc.utf8_replace_slice(tokens.vocabulary, STEM_CHARS, 1 << 31, "*"),
    ]


def _distinct_terms(texts: pa.Array) -> pa.Array:
    tokens = _tokenize(texts)
    encoded = pa.concat_arrays(_term_variants(tokens)).dictionary_encode()
    term_ids = encoded.indices.to_numpy().reshape(2, -1).T[tokens.codes].ravel()
    text_ids = np.repeat(tokens.text_of_word(), 2)
    is_first = first_seen(factorise_pairs(text_ids, term_ids))
    return group_into_lists(
        encoded.dictionary.take(term_ids[is_first]).cast(pa.string()),
        text_ids[is_first],
        len(texts),
    )


def _extract_features(terms: Sequence[str], texts: pa.Array) -> pa.Array:
    tokens = _tokenize(texts)
    vocabulary = pa.array(terms, pa.large_string())
    length_feature_id = len(terms)
    num_features = len(terms) + 1
    row_offsets = tokens.text_of_word() * num_features
    indices = [row_offsets + length_feature_id]
    for variant in _term_variants(tokens):
        feature_ids = (
            pc.index_in(variant, vocabulary).fill_null(-1).to_numpy()[tokens.codes]
        )
        indices.append((row_offsets + feature_ids)[feature_ids >= 0])
    indices, counts = np.unique(np.concatenate(indices), return_counts=True)
    return group_into_lists(
        records(feature=indices % num_features, value=np.log1p(counts)),
        indices // num_features,
        len(texts),
    )


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash.

    Near-duplicates usually share a MinHash. Counting each would make all their words look predictive.
    """
    hashes = F.transform(
        shingles(F.col("text"), 5), lambda shingle: F.xxhash64(shingle)
    )
    minhash = F.coalesce(F.array_min(hashes), F.xxhash64("text")).alias("family")
    hashed_examples = examples.select(F.col("label").cast("int"), "text", minhash)
    return (
        hashed_examples.groupBy("label", "family")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most associated with higher grades, by maximum z-score over grade thresholds."""
    label_counts = sorted(examples.groupBy("label").count().collect())
    total = count_above = sum(count for _, count in label_counts)
    z_scores = []
    for grade, count in label_counts[:-1]:
        count_above -= count
        base_rate = count_above / total
        term_rate = F.avg((F.col("label") > grade).cast("int"))
        z_scores.append(
            (term_rate - base_rate)
            * F.sqrt(F.count("*") / (base_rate * (1 - base_rate)))
        )
    if not z_scores:
        return []
    terms = F.explode_outer(
        map_text_batches(F.col("text"), _distinct_terms, "array<string>")
    )
    by_term = examples.select("label", terms.alias("term")).dropna().groupBy("term")
    max_z_score = F.round(F.array_max(F.array(*z_scores)), 6).alias("trend")
    significant_terms = by_term.agg(max_z_score).where(F.col("trend") >= MIN_TREND)
    return [
        row.term
        for row in significant_terms.orderBy(F.desc("trend"), "term")
        .limit(max_terms)
        .collect()
    ]


def _fit_ordinal(
    matrix: _SparseMatrix, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit by penalised maximum likelihood and return the weights, grades and thresholds."""
    num_features = matrix.shape[1]
    grades, grade_indices, counts = np.unique(
        targets, return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return (
            np.zeros(num_features),
            grades if len(grades) else np.zeros(1, int),
            np.empty(0),
        )
    is_term = np.arange(num_features) < num_features - 1
    gaps = _MIN_THRESHOLD_GAP * np.arange(len(grades) - 1)

    def gradient(params: np.ndarray) -> np.ndarray:
        thresholds = np.concatenate([[-np.inf], params[num_features:], [np.inf]])
        scores = matrix.times(params[:num_features])
        lower_cdf = _sigmoid(thresholds[grade_indices] - scores)
        upper_cdf = _sigmoid(thresholds[grade_indices + 1] - scores)
        gap_grad = 1 / np.expm1(np.diff(thresholds))[grade_indices]
        threshold_grad = np.bincount(
            grade_indices, lower_cdf + gap_grad, len(thresholds)
        )
        threshold_grad -= np.bincount(
            grade_indices + 1, 1 - upper_cdf + gap_grad, len(thresholds)
        )
        weight_grad = (
            matrix.transposed_times(1 - lower_cdf - upper_cdf) + penalty * is_term
        )
        return np.append(weight_grad, threshold_grad[1:-1])

    def project(params: np.ndarray) -> np.ndarray:
        # Keep the first threshold positive so texts without predictive terms get the lowest grade.
        weights = np.where(
            is_term, params[:num_features].clip(0), params[:num_features].clip(max=0)
        )
        shifted_thresholds = np.maximum(
            params[num_features:] - gaps, _MIN_THRESHOLD_GAP
        )
        return np.append(weights, np.maximum.accumulate(shifted_thresholds) + gaps)

    empirical_cdf = np.cumsum(counts)[:-1] / len(targets)
    initial_params = project(
        np.append(np.zeros(num_features), np.log(empirical_cdf / (1 - empirical_cdf)))
    )
    fitted_params = minimise_with_adam(
        gradient, initial_params, steps=600, rate=0.2, project=project
    )
    return fitted_params[:num_features], grades, fitted_params[num_features:]
