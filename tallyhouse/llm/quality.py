"""Quality filtering with count-based heuristics and a linear-chain CRF for boilerplate detection.

The conditional random field (Lafferty et al., 2001) scores each line from its surface features and
the labels of adjacent lines. Viterbi decoding labels each line as content or boilerplate, and the
fraction of words on content lines determines whether the document is kept.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.llm.expressions import column, expand_struct
from tallyhouse.llm.fitting import (
    collect_sample,
    sample_labelled_texts,
    minimise_with_adam,
)
from tallyhouse.llm.staging import store
from tallyhouse.llm.tokens import (
    TokenBatch,
    first_seen,
    group_into_lists,
    map_text_batches,
    sizes_to_segment_ids,
    factorise_pairs,
    records,
    segment_sums,
    slice_strings,
    split_words,
)
from tallyhouse.plans.scratch import release

# With document-level labels, a line is boilerplate if it has at most TEMPLATE_LINE_WORDS words
# and appears in at least TEMPLATE_LINE_TEXTS examples.
TEMPLATE_LINE_WORDS = 20
TEMPLATE_LINE_TEXTS = 5

# Longer texts are split into chains of this many lines for training, but never for decoding.
_TRAINING_CHAIN_LENGTH = 32
_RIDGE_PENALTY = 0.1

_BYTE_CLASSES = (
    _OTHER,
    _SPACE,
    _CONTINUATION,
    _CAPITAL,
    _DIGIT,
    _SYMBOL,
    _SHOUT,
    _STOP,
) = range(8)
_BYTES_BY_CLASS = {
    _SPACE: string.whitespace.encode(),
    _CONTINUATION: bytes(range(0x80, 0xC0)),
    _CAPITAL: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _SYMBOL: b"#*$%&|<>",
    _SHOUT: b"!?",
    _STOP: b".",
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class, members in _BYTES_BY_CLASS.items()
            if byte in members
        ),
        _OTHER,
    )
    for byte in range(256)
)

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature weights for the content label and `transitions[previous, next]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def measure(self, text: Column) -> Column:
        """Return a struct of `assess_quality` counts, `content_share` and `boilerplate_lines`."""
        return map_text_batches(text, self._measure, _METRICS_SCHEMA)

    def _measure(self, texts: pa.Array) -> pa.Array:
        lines = _LineFeatures.of(texts)
        scores = (lines.features * self.weights).sum(axis=1).tolist()
        transitions = self.transitions.tolist()
        bounds = lines.bounds.tolist()
        paths = (
            viterbi(scores[start:end], transitions)
            for start, end in zip(bounds, bounds[1:])
        )
        is_content = np.array([label for path in paths for label in path], bool)
        totals = {
            name: segment_sums(count, lines.bounds)
            for name, count in lines.counts.items()
        }
        content_words = segment_sums(lines.counts["n_words"] * is_content, lines.bounds)
        boilerplate = lines.number[~is_content].astype(np.int32)
        return records(
            **totals,
            content_share=content_words / np.maximum(totals["n_words"], 1),
            boilerplate_lines=group_into_lists(
                boilerplate, lines.text[~is_content], len(texts)
            ),
        )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    *,
    max_examples: int = 4_000,
    bytes_per_class: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LineModel:
    """Fit the CRF on `bytes_per_class` of text per class, sampled from `max_examples` documents.

    A label is either an array of per-line flags (true for content) or one document-level flag.
    With document-level labels, all lines of a low-quality document are labelled boilerplate, as
    are short lines shared by many examples. Low-quality documents may still contain good
    paragraphs, so long lines that an initial fit predicts as content are relabelled before
    refitting. With no training examples, the model labels every line as content.
    """
    examples = sample_labelled_texts(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    has_line_labels = isinstance(examples.schema["label"].dataType, ArrayType)
    doc_label = F.array_max("label") if has_line_labels else F.col("label")
    examples = store(
        examples.withColumn("group", doc_label.cast("boolean")).dropna(), "examples"
    )
    sample = collect_sample(examples, bytes_per_class)
    release(examples)

    line_labels = (
        [row.label for row in sample]
        if has_line_labels
        else _derive_line_labels(sample)
    )
    lines = _LineFeatures.of(pa.array([row.text for row in sample], pa.string()))
    if any(
        len(row_labels) <= row.text.count("\n")
        for row_labels, row in zip(line_labels, sample)
    ):
        raise ValueError("A text has more lines than labels.")
    positions = zip(lines.text, lines.number)
    targets = np.array(
        [bool(line_labels[text_id][line_no]) for text_id, line_no in positions], int
    )
    if not has_line_labels:
        weights, _ = _fit_crf(lines.features, targets, lines.bounds)
        targets |= (lines.features @ weights > 0) & (
            lines.counts["n_words"] > TEMPLATE_LINE_WORDS
        )
    return LineModel(*_fit_crf(lines.features, targets, lines.bounds))


def assess_quality(
    docs: DataFrame,
    model: LineModel,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics and filter flags to every row. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs more than once;
    - `boilerplate_lines` (zero-based) and `content_share`, the fraction of words on other lines;
    - `base_failed`: the text has too few words or too high a percentage of repeated words;
    - `kept`: the base checks pass and `content_share` is at least `min_content_share`.

    Blank lines are not labelled. Null and empty texts have all-zero counts and fail.
    """
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    passed = ~base_failed & (F.col("content_share") >= min_content_share)
    with_metrics = expand_struct(docs, model.measure(column(text_col)))
    return with_metrics.withColumns({"base_failed": base_failed, "kept": passed})


def viterbi(
    scores: Sequence[float], transitions: Sequence[Sequence[float]]
) -> list[bool]:
    """Decode the best binary label sequence from label 1's emission scores. Ties favour label 1."""
    if not scores:
        return []
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    best_0, best_1, backpointers = 0.0, scores[0], []
    for score in scores[1:]:
        candidates_0 = best_0 + trans_00, best_1 + trans_10
        candidates_1 = best_0 + trans_01, best_1 + trans_11
        backpointers.append(
            (candidates_0[1] >= candidates_0[0], candidates_1[1] >= candidates_1[0])
        )
        best_0 = max(candidates_0)
        best_1 = max(candidates_1) + score
    path = [best_1 >= best_0]
    for backpointer in reversed(backpointers):
        path.append(backpointer[path[-1]])
    return path[::-1]


@dataclass(frozen=True)
class _LineFeatures:
    """Text index, line number, counts and features for each non-blank line in a batch."""

    text: np.ndarray
    number: np.ndarray
    bounds: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _LineFeatures:
        words = split_words(texts)
        starts = words.line_starts()
        first_word = np.searchsorted(words.starts, starts)
        first_line = np.searchsorted(starts, words.text_starts)
        non_blank = np.flatnonzero(np.diff(first_word))
        text_ids = sizes_to_segment_ids(np.diff(first_line))[non_blank]

        byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
        bins = (
            np.repeat(np.arange(len(starts) - 1) * len(_BYTE_CLASSES), np.diff(starts))
            + byte_classes
        )
        class_counts = np.bincount(bins, minlength=len(starts) * len(_BYTE_CLASSES))
        class_counts = class_counts.reshape(-1, len(_BYTE_CLASSES))[non_blank]
        line_codes = (
            slice_strings(words.data, starts)
            .take(non_blank)
            .dictionary_encode()
            .indices.to_numpy()
        )

        n_words = np.diff(first_word)[non_blank]
        n_chars = (
            class_counts.sum(axis=1)
            - class_counts[:, _SPACE]
            - class_counts[:, _CONTINUATION]
        )
        is_duplicate = ~first_seen(factorise_pairs(text_ids, line_codes))
        n_repeat_words = segment_sums(_repeated_window_mask(words), first_word)[
            non_blank
        ]
        base_features = np.column_stack(
            [
                np.ones(len(non_blank)),
                n_words <= TEMPLATE_LINE_WORDS,
                np.minimum(n_chars / n_words, 20) / 10,
                np.sqrt(class_counts[:, _CAPITAL:] / n_chars[:, None]),
                n_repeat_words / n_words,
                is_duplicate,
                byte_classes[words.starts[first_word[non_blank]]] == _CAPITAL,
                byte_classes[words.ends[first_word[non_blank + 1] - 1] - 1] == _STOP,
                np.diff(text_ids, prepend=-1) > 0,
                np.diff(text_ids, append=len(texts)) > 0,
            ]
        )
        # Long lines are stronger evidence, so add length-scaled features to outweigh neighbours.
        features = np.hstack(
            [base_features, base_features * np.log(n_words)[:, None] / 4]
        )
        counts = {
            "n_words": n_words,
            "word_chars": n_chars,
            "n_symbols": class_counts[:, _SYMBOL],
            "n_dup_lines": is_duplicate,
            "n_repeat_words": n_repeat_words,
        }
        bounds = np.searchsorted(non_blank, first_line)
        return cls(text_ids, non_blank - first_line[text_ids], bounds, counts, features)


def _repeated_window_mask(words: TokenBatch) -> np.ndarray:
    # Token ids are scoped to each text, so a trigram that spans two texts is always unique.
    token_ids = factorise_pairs(words.text_of_word(), words.codes)
    trigrams = factorise_pairs(
        factorise_pairs(token_ids[:-2], token_ids[1:-1]), token_ids[2:]
    )
    starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    mask = np.zeros(len(token_ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _derive_line_labels(sample: Sequence[Row]) -> list[list[bool]]:
    doc_lines = [row.text.split("\n") for row in sample]
    doc_frequencies = Counter(line for lines in doc_lines for line in set(lines))
    templates = {
        line
        for line, count in doc_frequencies.items()
        if count >= TEMPLATE_LINE_TEXTS and len(line.split()) <= TEMPLATE_LINE_WORDS
    }
    doc_labels = [row.group for row in sample]
    return [
        [label and line not in templates for line in lines]
        for label, lines in zip(doc_labels, doc_lines)
    ]


def _fit_crf(
    features: np.ndarray, targets: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the conditional log-likelihood, whose gradient is observed minus expected counts."""
    chain_positions = (
        np.arange(len(targets)) - np.repeat(bounds[:-1], np.diff(bounds))
    ) % _TRAINING_CHAIN_LENGTH
    indices_by_step = [
        np.flatnonzero(chain_positions == step)
        for step in range(1, _TRAINING_CHAIN_LENGTH)
    ]
    non_initial = np.flatnonzero(chain_positions > 0)
    observed_transitions = np.bincount(
        2 * targets[non_initial - 1] + targets[non_initial], minlength=4
    )

    def normalise(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        transitions = np.exp(params[-4:].reshape(2, 2))
        emissions = np.column_stack(
            [np.ones(len(targets)), np.exp(features @ params[:-4])]
        )
        forward = normalise(emissions)
        backward = np.ones_like(emissions)
        for idx in indices_by_step:
            forward[idx] = normalise((forward[idx - 1] @ transitions) * emissions[idx])
        for idx in reversed(indices_by_step):
            backward[idx - 1] = normalise(
                (emissions[idx] * backward[idx]) @ transitions.T
            )
        pair_scores = (
            forward[non_initial - 1, :, None]
            * transitions
            * (emissions * backward)[non_initial, None, :]
        )
        transition_grad = (
            normalise(pair_scores.reshape(-1, 4)).sum(axis=0) - observed_transitions
        )
        weight_grad = (normalise(forward * backward)[:, 1] - targets) @ features
        return np.append(weight_grad, transition_grad) + _RIDGE_PENALTY * params

    fitted_params = minimise_with_adam(
        compute_gradient, np.zeros(features.shape[1] + 4), steps=250, rate=0.3
    )
    return fitted_params[:-4], fitted_params[-4:].reshape(2, 2)
