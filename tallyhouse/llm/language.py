"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. The
phrase count, multiplied by the bits needed to encode a phrase's offset and length, estimates the
text's cross-entropy under that language. The language with the lowest estimate is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.automaton import ROOT, SuffixAutomaton
from tallyhouse.llm.expressions import column, expand_struct
from tallyhouse.llm.fitting import collect_sample
from tallyhouse.llm.tokens import (
    normalise_case_and_symbols,
    sizes_to_offsets,
    map_text_batches,
    records,
    segment_sums,
)

Example = tuple[str, str]

UNDETERMINED = "und"

# Texts are parsed in full, in segments of this size so that thousands can be vectorised together.
SEGMENT_BYTES = 256
# Number of preceding bytes used to predict a segment's initial state.
CONTEXT_BYTES = 64

# Bits to encode a phrase's length, in addition to its offset in the reference text.
LENGTH_BITS = 8

_CHUNK_BYTES = 8 << 20
_PADDING = b"\0"
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalpha() else _SPACE for byte in range(256)
)


@dataclass(frozen=True)
class LanguageReference:
    """The suffix automaton for one language, stored as (state, byte, next state) rows."""

    language: str
    bits_per_phrase: float
    edges: np.ndarray

    @classmethod
    def of(cls, language: str, texts: Sequence[str]) -> LanguageReference:
        sequences = _normalise_texts(pa.array(texts, pa.string()))
        transitions = SuffixAutomaton(sequences).moves
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        bits_per_phrase = math.log2(sum(map(len, sequences))) + LENGTH_BITS
        return cls(language, bits_per_phrase, np.array(edges, np.int32))

    def phrase_counts(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases starting in each byte column, treating the columns as one text.

        Greedy parses from different offsets converge quickly, so all columns are parsed at once
        from a predicted state. Only the mispredicted columns are then reparsed sequentially.
        """
        byte_codes, table = self._transitions()
        table_view = memoryview(table)

        def parse_segments(
            initial_states: np.ndarray, rows: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            state = initial_states
            n_phrases = np.zeros_like(initial_states)
            for next_bytes in rows:
                entry = table.take(state + byte_codes.take(next_bytes))
                state = entry >> 1
                n_phrases = n_phrases + (entry & 1)
            return state, n_phrases

        def parse_segment(state: int, segment: np.ndarray) -> tuple[int, int]:
            n_phrases = 0
            for symbol in byte_codes.take(segment).tolist():
                entry = table_view[state + symbol]
                state = entry >> 1
                n_phrases = n_phrases + (entry & 1)
            return state, n_phrases

        predicted_states, _ = parse_segments(
            np.zeros(segments.shape[1], np.int32), segments[-CONTEXT_BYTES:]
        )
        end_states, counts = parse_segments(np.roll(predicted_states, 1), segments)
        # Padding always resets to the root state, so corrections never propagate to the next text.
        for index in np.flatnonzero(end_states != predicted_states).tolist():
            while end_states[index] != predicted_states[index]:
                state = predicted_states[index] = int(end_states[index])
                index += 1
                end_states[index], counts[index] = parse_segment(
                    state, segments[:, index]
                )
        return counts

    def _transitions(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a byte-to-code lookup and a flat transition table indexed by state and code."""
        states, symbols, targets = self.edges.T
        alphabet = np.flatnonzero(np.bincount(symbols))
        width = len(alphabet) + 2
        byte_codes = np.ones(256, np.int32)
        byte_codes[0], byte_codes[alphabet] = 0, np.arange(2, width)

        # Each entry is twice the next state's table offset, plus 1 if a new phrase starts.
        restart_row = np.ones(width, np.int32)
        restart_row[byte_codes[symbols[states == ROOT]]] += (
            2 * width * targets[states == ROOT]
        )
        table = np.tile(restart_row, (targets.max() + 1, 1))
        table[states, byte_codes[symbols]] = 2 * width * targets + (states == ROOT)
        table[:, byte_codes[0]] = 0
        return byte_codes, table.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one reference per trained language, sorted by language name."""

    references: Sequence[LanguageReference]

    def predict(self, text: Column) -> Column:
        """Predict the language from the text alone, returning a struct of `lang_pred` and `score`.

        The score is the fraction of bits the best language saves over the runner-up, or over
        byte-by-byte encoding if that is cheaper. It is near 0 for mixed-language text or an unknown
        script. Ties score 0 and are broken by language name. Returns `und` and 0 if the text is
        null or has no letters, or if the model is empty.
        """
        return map_text_batches(
            text, self.predict_all, "lang_pred string, score double", _CHUNK_BYTES
        )

    def predict_all(self, texts: pa.Array) -> pa.Array:
        """Predict languages for an Arrow array of non-null texts. See `predict`."""
        if not self.references:
            undetermined = pa.repeat(UNDETERMINED, len(texts))
            return records(lang_pred=undetermined, score=np.zeros(len(texts)))
        normalised = _normalise_texts(texts)
        sizes = np.fromiter(map(len, normalised), np.int64)
        segments, offsets = segment_texts(normalised)

        counts = [
            segment_sums(ref.phrase_counts(segments), offsets)
            for ref in self.references
        ]
        phrase_bits = np.array([[ref.bits_per_phrase] for ref in self.references])
        bits = np.stack(counts) * phrase_bits
        best, runner_up = np.sort(np.vstack([bits, sizes * phrase_bits.min()]), axis=0)[
            :2
        ]

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = pa.array([UNDETERMINED, *(ref.language for ref in self.references)])
        return records(
            lang_pred=labels.take(has_letter * (bits.argmin(axis=0) + 1)),
            score=has_letter * (runner_up - best) / np.maximum(runner_up, 1),
        )


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    reference_bytes: int = 50_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on a sample of about `reference_bytes` of distinct texts per language.

    Rows with a null language or no letters are ignored. Label noise is filtered by two-fold
    cross-validation: misclassified texts are dropped, unless that would remove a whole language.
    """
    examples = labelled_docs.select(
        column(lang_col).cast("string").alias("group"), column(text_col).alias("text")
    ).where(F.col("group").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = [
        (row.group, row.text) for row in collect_sample(examples, reference_bytes)
    ]
    folds = sample[0::2], sample[1::2]
    misclassified = _find_misclassified(*folds) | _find_misclassified(*reversed(folds))
    validated_langs = {language for language, _ in set(sample) - misclassified}
    return _build_model(
        [ex for ex in sample if ex not in misclassified or ex[0] not in validated_langs]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` columns. See `LanguageModel.predict` for their definitions."""
    return expand_struct(docs, model.predict(column(text_col)))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.05,
    languages: Sequence[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows scoring at least `min_score` for one of `languages` (default: any in the model)."""

    def is_accepted(prediction: Column) -> Column:
        language = prediction["lang_pred"]
        is_allowed = (
            language != UNDETERMINED
            if languages is None
            else language.isin(list(languages))
        )
        return is_allowed & (prediction["score"] >= min_score)

    return docs.where(is_accepted(model.predict(column(text_col))))


def segment_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pad every text and split it into byte columns. Return the columns and per-text offsets."""
    counts = [len(text) // SEGMENT_BYTES + 1 for text in texts]
    padded = b"".join(
        text.ljust(n * SEGMENT_BYTES, _PADDING) for text, n in zip(texts, counts)
    )
    segments = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()
    return segments, sizes_to_offsets(np.array(counts))


def _build_model(examples: Sequence[Example]) -> LanguageModel:
    by_language = groupby(examples, lambda example: example[0])
    references = [
        LanguageReference.of(language, [text for _, text in group])
        for language, group in by_language
    ]
    return LanguageModel(references)


def _find_misclassified(
    holdout: Sequence[Example], training: Sequence[Example]
) -> set[Example]:
    """Fit on `training` and return misclassified `holdout` examples, ignoring unseen languages."""
    trained_langs = {language for language, _ in training}
    predictions = _build_model(training).predict_all(
        pa.array([text for _, text in holdout], pa.string())
    )
    results = zip(holdout, predictions.field("lang_pred").to_pylist())
    return {
        example
        for example, pred in results
        if example[0] in trained_langs and example[0] != pred
    }


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Convert texts to lower-case UTF-8, replacing each run of non-letters with a single space."""

    def collapse_spaces(text: bytes) -> bytes:
        while len(collapsed := text.replace(b"  ", b" ")) < len(text):
            text = collapsed
        return text

    normalised = (
        normalise_case_and_symbols(texts)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    return [collapse_spaces(text.translate(_LETTERS_ONLY)) for text in normalised]
