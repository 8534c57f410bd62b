"""Detect license notices with a word-level generalised suffix automaton.

Each text is streamed through the automaton to find the longest match ending at each position.
Sufficiently long matches are aligned to the templates that contain them and chained in order,
so a notice is still detected after being rewrapped, commented out or lightly edited.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.automaton import SuffixAutomaton
from tallyhouse.llm.expressions import column, expand_struct
from tallyhouse.llm.license_texts import PHRASES, TEMPLATES
from tallyhouse.llm.tokens import (
    ALPHANUMERIC,
    TokenBatch,
    map_text_batches,
    records,
    segment_sums,
    split_words,
)

_SCAN_SCHEMA = (
    "n_words bigint, mentions array<struct<label: string, word: bigint>>, notices array<struct<"
    "label: string, first_word: bigint, end_word: bigint, coverage: double>>"
)


class _Match(NamedTuple):
    """A match of `length` words at offset `word` in the text and offset `place` in a template."""

    word: int
    place: int
    length: int


class _MatchChain(NamedTuple):
    """An ordered chain of matches, stored as its covered word count, start and last match."""

    covered: int
    first_word: int
    last: _Match


class LicenseScanner:
    """Match license phrases and templates with a suffix automaton, and chain matches into notices.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    match needs at least `min_match` words, and matches are chained across gaps of up to `max_gap`
    words of text. A chain is a notice if it covers at least `min_coverage` of its template.
    """

    def __init__(
        self,
        phrases: Mapping[str, str] = PHRASES,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        *,
        min_match: int = 3,
        max_gap: int = 20,
        min_coverage: float = 0.8,
    ) -> None:
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        tokens = _tokenise(
            pa.array([*phrases, *(text for _, text in templates)], pa.string())
        )
        sequences = [
            tokens.codes[start:end].tolist() for start, end in pairwise(tokens.first)
        ]
        phrase_seqs = sequences[: len(phrases)]
        template_seqs = sequences[len(phrases) :]
        if not all(phrase_seqs) or any(len(seq) < min_match for seq in template_seqs):
            raise ValueError(
                f"A phrase needs a word, and a template needs {min_match}."
            )
        self._vocabulary = tokens.vocabulary
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._templates = [
            (label, len(seq)) for (label, _), seq in zip(templates, template_seqs)
        ]
        self._phrase_openers = [seq[0] for seq in phrase_seqs]

        # For each state, index the phrases ending there and the template offsets of its suffix.
        self._phrases = defaultdict(list)
        self._places = defaultdict(list)
        for label, seq in zip(phrases.values(), phrase_seqs):
            *_, (state, length) = automaton.matching_statistics(seq)
            self._phrases[state].append((label, length))
        for template_id, seq in enumerate(template_seqs):
            for state, length in automaton.matching_statistics(seq):
                if length >= min_match:
                    suffix = automaton.suffix_state(state, min_match)
                    self._places[suffix].append((template_id, length - min_match))
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.length.__getitem__
        ):
            self._phrases[state] += self._phrases[automaton.link[state]]
            self._places[state] += self._places[automaton.link[state]]

    def scan(self, text: Column) -> Column:
        """Return a struct of `n_words`, `mentions` and `notices`. See `scan_licenses`."""
        return map_text_batches(text, self._scan, _SCAN_SCHEMA)

    def _scan(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenise(texts)
        mentions = [[]] * len(texts)
        notices = [[]] * len(texts)
        for text_id, runs in groupby(self._known_runs(tokens), lambda run: run[0]):
            mentions[text_id], notices[text_id] = self._stream(run[1:] for run in runs)
        label_field = ("label", pa.string())
        int_type = pa.int64()
        notice_fields = [
            label_field,
            ("first_word", int_type),
            ("end_word", int_type),
            ("coverage", pa.float64()),
        ]
        return records(
            n_words=np.diff(tokens.first),
            mentions=pa.array(
                mentions, pa.list_(pa.struct([label_field, ("word", int_type)]))
            ),
            notices=pa.array(notices, pa.list_(pa.struct(notice_fields))),
        )

    def _known_runs(self, tokens: TokenBatch) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, word offset, symbols) for each in-vocabulary run that could match.

        Out-of-vocabulary words reset the automaton to its root, so everything else can be skipped.
        """
        code_to_symbol = (
            pc.index_in(tokens.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        symbols = code_to_symbol[tokens.codes]
        positions = np.flatnonzero(symbols >= 0)
        text_ids = np.searchsorted(tokens.first, positions, "right") - 1
        symbols = symbols[positions]
        bounds = np.append(
            np.flatnonzero(np.diff(positions + text_ids, prepend=-2) > 1),
            len(positions),
        )
        n_phrase_starts = segment_sums(np.isin(symbols, self._phrase_openers), bounds)
        for run in np.flatnonzero(
            (np.diff(bounds) >= self.min_match) | (n_phrase_starts > 0)
        ):
            start, end = bounds[run], bounds[run + 1]
            first_word = int(positions[start] - tokens.first[text_ids[start]])
            yield text_ids[start], first_word, symbols[start:end].tolist()

    def _stream(
        self, runs: Iterable[tuple[int, list[int]]]
    ) -> tuple[list[tuple], list[tuple]]:
        mentions = []
        seeds_by_template = defaultdict(list)
        for first_word, symbols in runs:
            statistics = self._automaton.matching_statistics(symbols)
            for end, (state, match_length) in enumerate(statistics, first_word + 1):
                for label, phrase_length in self._phrases[state]:
                    if phrase_length <= match_length:
                        mentions.append((label, end - phrase_length))
                if match_length >= self.min_match:
                    for template_id, template_pos in self._places[state]:
                        seeds_by_template[template_id].append(
                            (end - self.min_match, template_pos)
                        )
        return sorted(mentions, key=lambda mention: mention[::-1]), self._notices(
            seeds_by_template
        )

    def _notices(
        self, seeds_by_template: Mapping[int, list[tuple[int, int]]]
    ) -> list[tuple]:
        """Select non-overlapping notices, ranked by covered minus uncovered template words."""
        candidates = []
        for template_id, seeds in seeds_by_template.items():
            label, template_length = self._templates[template_id]
            for covered, first_word, last in self._chains(self._maximal_matches(seeds)):
                if covered / template_length >= self.min_coverage:
                    notice = (
                        label,
                        first_word,
                        last.word + last.length,
                        covered / template_length,
                    )
                    candidates.append((template_length - 2 * covered, notice))
        notices, used_positions = [], set()
        for _, notice in sorted(candidates):
            if used_positions.isdisjoint(span := range(notice[1], notice[2])):
                used_positions.update(span)
                notices.append(notice)
        return sorted(notices, key=lambda notice: notice[1])

    def _maximal_matches(self, seeds: Sequence[tuple[int, int]]) -> Iterator[_Match]:
        """Merge seeds that are consecutive in both the text and the template."""
        seed_set = set(seeds)
        for text_pos, template_pos in seeds:
            if (text_pos - 1, template_pos - 1) not in seed_set:
                extension = 0
                while (
                    text_pos + extension + 1,
                    template_pos + extension + 1,
                ) in seed_set:
                    extension += 1
                yield _Match(text_pos, template_pos, self.min_match + extension)

    def _chains(self, matches: Iterable[_Match]) -> Iterator[_MatchChain]:
        """Yield the best chain ending at each match. `matches` must be sorted by text offset."""
        active: list[_MatchChain] = []
        for match in matches:
            min_end = match.word - self.max_gap
            active = [
                chain
                for chain in active
                if chain.last.word + chain.last.length >= min_end
            ]
            best = _MatchChain(match.length, match.word, match)
            for covered, first_word, last in active:
                overlap = last.length - min(
                    match.word - last.word, match.place - last.place
                )
                if overlap < min(last.length, match.length):
                    gain = match.length - max(overlap, 0)
                    best = max(best, _MatchChain(covered + gain, first_word, match))
            active.append(best)
            yield best


def scan_licenses(
    docs: DataFrame, scanner: LicenseScanner | None = None, text_col: str = "text"
) -> DataFrame:
    """Add `n_words`, `mentions` and `notices` columns. Word offsets are zero-based.

    A mention has a phrase's `label` and start offset `word`. A notice has a template's `label`, the
    span from `first_word` to `end_word` (exclusive), and the fraction of the template covered. Both
    lists are sorted by offset. Null or empty text gives zero words and empty lists.
    """
    return expand_struct(docs, (scanner or LicenseScanner()).scan(column(text_col)))


def _tokenise(texts: pa.Array) -> TokenBatch:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)
