"""Deduplicate text across documents using paragraph-level MinHash LSH.

Paragraphs that collide in a band are verified by exact Jaccard similarity and clustered into
connected components. Paragraph matching misses passages embedded in otherwise different text, so
these are found by winnowing: every span of `passage_words` words is fingerprinted by its
minimum-hash window of `window_words` words. Identical windows also form clusters, as do whole
texts with identical word sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.expressions import column
from tallyhouse.llm.linking import LinkComparator, find_collision_components, with_root
from tallyhouse.llm.staging import annotate, apply_bloom_filter, store
from tallyhouse.llm.tokens import (
    TokenBatch,
    first_seen,
    group_into_lists,
    sizes_to_offsets,
    map_text_batches,
    sizes_to_segment_ids,
    factorise_pairs,
    concatenate_ranges,
    records,
    split_words,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.scratch import release

# A block holds `block_size` paragraphs of up to this many words, or fewer if they are longer.
_NOMINAL_WORDS = 256
_MATRIX_COLUMNS = 4096
_SEED = 20_240_229
_HASH_BASE = 0x9E3779B97F4A7C15

_UNITS_SCHEMA = "array<struct<unit: bigint, start: int, end: int, words: int, bands: array<bigint>>>"
_SPAN_REMOVAL_SCHEMA = "text string, removed_spans array<struct<start: int, end: int>>, n_removed_words bigint"


@dataclass(frozen=True)
class DeduplicationRules:
    """Duplicate detection settings. Text is ASCII-lowercased and split on whitespace.

    A paragraph is a line of at least `min_words` words, or consecutive shorter lines that reach
    that total. Short lines are merged up to the next blank line, then across blank lines if still
    too short. A text below `min_words` is a single paragraph. Short fragments next to a paragraph,
    such as headings, are removed only as part of a duplicate passage or text.

    Two paragraphs are linked if the Jaccard similarity of their shingles is at least `similarity`.
    Such a pair collides with probability at least `recall`, using at most `max_hashes` hash
    functions. A word-for-word duplicate of a text is always removed in full, regardless of length.
    A verbatim duplicate of `passage_words` words is always detected at any position and removed,
    leaving at most `passage_words - window_words` words at either end. `block_size` only controls
    how the work is partitioned.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    min_words: int = 25
    recall: float = 0.99
    max_hashes: int = 64
    passage_words: int = 50
    window_words: int = 40
    block_size: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.min_words:
            raise ValueError("A paragraph must be long enough to hold a shingle.")
        if not 0 < self.window_words <= self.passage_words:
            raise ValueError("A passage must be long enough to hold a window.")

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows per band) that meet `recall` with the fewest false positives."""

        def collision_probability(
            similarity: np.ndarray | float, shape: tuple[int, int]
        ) -> np.ndarray | float:
            return 1 - (1 - similarity ** shape[1]) ** shape[0]

        shapes = [
            (bands, rows)
            for rows in range(1, self.max_hashes + 1)
            for bands in range(1, self.max_hashes // rows + 1)
            if collision_probability(self.similarity, (bands, rows)) >= self.recall
        ]
        if not shapes:
            raise ValueError(
                f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
            )
        below_threshold = np.linspace(0, self.similarity, 100)
        return min(
            shapes,
            key=lambda shape: collision_probability(below_threshold, shape).mean(),
        )


def remove_duplicate_text(
    docs: DataFrame,
    rules: DeduplicationRules = DeduplicationRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate text, retaining it only in each cluster's document with the smallest id.

    Returns every input row with its text deduplicated and these columns added:

    - `has_repeat`: whether it shares text with another document, removed or not;
    - `removed_spans`: end-exclusive UTF-8 byte ranges removed from the original text;
    - `n_removed_words`: the number of words removed;
    - `kept_in`: the sorted ids of the documents selected to retain the removed text.

    Rows with the same id are treated as one document, and duplicates within a document are
    preserved. Rows with a null id, null text or no words are returned unchanged. A fully
    duplicated text may become empty.
    """
    key = F.struct(
        column(id_col).alias("id"), F.hash(column(text_col)).alias("version")
    )
    text = F.make_valid_utf8(column(text_col))
    texts = docs.where(column(id_col).isNotNull()).select(
        key.alias("key"), text.alias("text")
    )
    annotated = annotate(docs, key, _find_duplicate_spans(texts, rules))
    spans = annotated.found["spans"]
    deduplicated = _cut(F.when(F.size(spans) > 0, text).cast("binary"), spans)
    return annotated.with_columns(
        {
            text_col: F.coalesce(deduplicated["text"], column(text_col)),
            "has_repeat": annotated.found.isNotNull(),
            "removed_spans": deduplicated["removed_spans"],
            "n_removed_words": deduplicated["n_removed_words"],
            "kept_in": F.coalesce(annotated.found["kept_in"], F.array()),
        }
    )


def _find_duplicate_spans(texts: DataFrame, rules: DeduplicationRules) -> DataFrame:
    """Return the sorted `spans` to remove and the `kept_in` ids for each `key` with duplicates."""
    extracted = map_text_batches(
        F.col("text"),
        partial(_extract_dedup_units, rules, rules.banding()),
        _UNITS_SCHEMA,
    )
    units = texts.select("key", F.inline_outer(extracted)).where(
        F.col("unit").isNotNull()
    )
    units = store(units, "units")
    is_window = F.col("words") == 0
    roots = _cluster_paragraphs(units.where(F.size("bands") > 0), texts, rules)

    span_cols = ["key", "unit", "start", "end"]
    clustered = with_root(
        units.where(~is_window).select(span_cols), roots, "unit", "unit"
    )
    clustered = store(clustered, "paragraph-clusters")
    occurrences = clustered.unionByName(units.where(is_window).select(span_cols))
    id_ranges = occurrences.groupBy("unit").agg(
        F.min("key.id").alias("keeper"), F.max("key.id").alias("to")
    )
    shared_units = store(
        id_ranges.where(F.col("keeper") != F.col("to")).drop("to"), "shared-units"
    )
    candidates = store(
        apply_bloom_filter(occurrences, shared_units, "unit"), "repeated-units"
    )
    release(units, roots, clustered)

    should_remove = F.col("key.id") != F.col("keeper")
    by_document = lookup_join(candidates, shared_units, ["unit"]).groupBy("key")
    duplicates = by_document.agg(
        F.sort_array(
            F.collect_set(F.when(should_remove, F.struct("start", "end")))
        ).alias("spans"),
        F.sort_array(F.collect_set(F.when(should_remove, F.col("keeper")))).alias(
            "kept_in"
        ),
    )
    duplicates = store(duplicates, "repeats")
    release(shared_units, candidates)
    return duplicates


def _cluster_paragraphs(
    paragraphs: DataFrame, texts: DataFrame, rules: DeduplicationRules
) -> DataFrame:
    """Cluster distinct paragraphs, re-fetching text only for those with an LSH collision."""
    distinct = store(paragraphs.dropDuplicates(["unit"]), "paragraphs")
    nodes = distinct.withColumnRenamed("unit", "node")
    intermediates = [distinct]

    def fetch_texts(requested_nodes: DataFrame) -> DataFrame:
        by_document = nodes.join(requested_nodes, "node", "left_semi").groupBy("key")
        spans = by_document.agg(
            F.collect_list(F.struct("node", "start", "end")).alias("places")
        )
        intermediates.append(spans := store(spans, "colliding-paragraphs"))
        text_bytes = texts.select("key", F.col("text").cast("binary").alias("data"))
        matched_docs = lookup_join(
            apply_bloom_filter(text_bytes, spans, "key"), spans, ["key"]
        )
        payload = F.substring("data", F.col("start") + 1, F.col("end") - F.col("start"))
        exploded = matched_docs.select("data", F.inline("places"))
        return exploded.groupBy("node").agg(
            F.first(payload.cast("string")).alias("payload")
        )

    entries = nodes.select(
        F.explode("bands").alias("bucket"),
        "node",
        F.greatest("words", F.lit(_NOMINAL_WORDS)).alias("load"),
        F.lit(True).alias("probes"),
        F.lit(True).alias("indexed"),
    )
    verifier = partial(_make_jaccard_verifier, rules)
    comparator = LinkComparator(
        verifier, rules.block_size * _NOMINAL_WORDS, fetch_texts
    )
    roots = find_collision_components(entries, comparator)
    release(*intermediates)
    return roots


def _make_span_hasher(
    words: TokenBatch,
) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """Return a function that hashes word spans, given their starts and sizes, using prefix sums."""
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, vocabulary)), np.uint64
    )
    n_words = len(words.codes)
    prefix_sums = np.zeros(n_words + 1, np.uint64)
    np.cumsum(
        hashes[words.codes] * np.full(n_words, _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(n_words, pow(_HASH_BASE, -1, 1 << 64), np.uint64).cumprod()
    return (
        lambda starts, sizes: (prefix_sums[starts + sizes] - prefix_sums[starts])
        * inverse_powers[starts]
    )


def _extract_dedup_units(
    rules: DeduplicationRules, banding: tuple[int, int], texts: pa.Array
) -> pa.Array:
    """Extract each text's deduplication units: paragraphs, the full text and winnowed windows.

    Only paragraphs have `bands`. Windows have `words` set to 0.
    """
    words = split_words(pc.ascii_lower(texts))
    hash_spans = _make_span_hasher(words)

    first_word, sizes = _split_paragraphs(words, rules)
    shingle_counts = sizes - rules.shingle_words + 1
    bands = _compute_band_keys(
        hash_spans(concatenate_ranges(first_word, shingle_counts), rules.shingle_words),
        shingle_counts,
        *banding,
    )

    # A text that is exactly one paragraph needs no full-text unit, as the hashes would be equal.
    text_sizes = np.diff(words.first)
    paragraph_text_ids = np.searchsorted(words.first, first_word, "right") - 1
    full_text_ids = np.setdiff1d(
        np.flatnonzero(text_sizes),
        paragraph_text_ids[sizes == text_sizes[paragraph_text_ids]],
    )
    first_word = np.append(first_word, words.first[full_text_ids])
    sizes = np.append(sizes, text_sizes[full_text_ids])

    window_hashes, window_starts, window_ends = _winnow_windows(
        words, hash_spans, rules
    )
    starts = np.append(first_word, window_starts)
    ends = np.append(first_word + sizes, window_ends)
    text_ids = np.searchsorted(words.first, starts, "right") - 1
    units = records(
        unit=np.append(hash_spans(first_word, sizes), window_hashes).view(np.int64),
        start=(words.starts[starts] - words.text_starts[text_ids]).astype(np.int32),
        end=(words.ends[ends - 1] - words.text_starts[text_ids]).astype(np.int32),
        words=np.append(sizes, np.zeros_like(window_starts)).astype(np.int32),
        bands=group_into_lists(
            bands.ravel(),
            sizes_to_segment_ids(np.full(len(bands), banding[0])),
            len(starts),
        ),
    )
    order = np.argsort(text_ids, kind="stable")
    return group_into_lists(units.take(order), text_ids[order], len(texts))


def _split_paragraphs(
    words: TokenBatch, rules: DeduplicationRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each paragraph with at least one shingle."""

    def merge_short_segments(bounds: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        long_enough = np.diff(bounds) >= rules.min_words
        return np.union1d(
            np.append(bounds[:-1][long_enough], bounds[1:][long_enough]), breaks
        )

    line_offsets = np.searchsorted(words.starts, words.line_starts())
    blank_lines = line_offsets[:-1][np.diff(line_offsets) == 0]
    bounds = merge_short_segments(
        merge_short_segments(line_offsets, np.append(blank_lines, words.first)),
        words.first,
    )
    sizes = np.diff(bounds)
    is_text_boundary = np.isin(bounds, words.first)
    is_paragraph = sizes >= np.where(
        is_text_boundary[:-1] & is_text_boundary[1:],
        rules.shingle_words,
        rules.min_words,
    )
    return bounds[:-1][is_paragraph], sizes[is_paragraph]


def _compute_band_keys(
    shingle_hashes: np.ndarray, shingle_counts: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Compute one row of LSH band keys per paragraph from the concatenated shingle hashes."""
    keys = np.zeros((len(shingle_counts), bands), np.uint64)
    values = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
    offsets = sizes_to_offsets(shingle_counts)[:-1]
    for hash_idx in range(bands * rows):
        coefficient = xxhash.xxh64_intdigest(hash_idx.to_bytes(4), _SEED) | 1
        permuted = values * np.uint32(coefficient & 0xFFFFFFFF) + np.uint32(
            coefficient >> 32
        )
        keys[:, hash_idx // rows] += np.minimum.reduceat(permuted, offsets) * np.uint64(
            coefficient
        )
    return keys.view(np.int64)


def _winnow_windows(
    words: TokenBatch,
    hash_spans: Callable[[np.ndarray, int], np.ndarray],
    rules: DeduplicationRules,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and the start and end word offsets of each passage's minimum-hash window."""
    passage_starts = concatenate_ranges(
        words.first[:-1], (np.diff(words.first) - rules.passage_words + 1).clip(0)
    )
    if not len(passage_starts):
        return np.empty(0, np.uint64), passage_starts, passage_starts
    width = rules.window_words
    hashes = hash_spans(np.arange(len(words.codes) - width + 1), width)
    candidates = np.lib.stride_tricks.sliding_window_view(
        hashes, rules.passage_words - width + 1
    )
    selected = passage_starts + candidates.argmin(axis=1)[passage_starts]
    # Adjacent passages usually select the same window, or equal overlapping ones in periodic text.
    same_run = (np.diff(hashes[selected]) == 0) & (np.diff(selected) < width)
    first = selected[np.append(True, ~same_run)]
    last = selected[np.append(~same_run, True)]
    return ~hashes[first], first, last + width


def _make_jaccard_verifier(
    rules: DeduplicationRules, paragraphs: pa.Array
) -> Callable[[int, int], np.ndarray]:
    """Build an exact Jaccard verifier. Shingles are factorised, not hashed, to avoid collisions."""
    words = split_words(pc.ascii_lower(paragraphs))
    shingle_counts = np.diff(words.first) - rules.shingle_words + 1
    shingle_starts, paragraph_ids = concatenate_ranges(
        words.first[:-1], shingle_counts
    ), sizes_to_segment_ids(shingle_counts)
    shingles = words.codes[shingle_starts]
    for step in range(1, rules.shingle_words):
        shingles = factorise_pairs(shingles, words.codes[shingle_starts + step])
    distinct = first_seen(factorise_pairs(paragraph_ids, shingles))
    paragraph_ids, shingles = paragraph_ids[distinct], shingles[distinct]
    sizes = np.bincount(paragraph_ids, minlength=len(paragraphs))
    offsets = sizes_to_offsets(sizes)

    def compute_adjacency(start: int, end: int) -> np.ndarray:
        block = slice(offsets[start], offsets[end])
        intersections = _count_pairwise_intersections(
            paragraph_ids[block] - start, shingles[block], end - start
        )
        np.fill_diagonal(intersections, sizes[start:end])
        return (
            intersections / (sizes[start:end, None] + sizes[start:end] - intersections)
            >= rules.similarity
        )

    return compute_adjacency


def _count_pairwise_intersections(
    set_ids: np.ndarray, items: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute the intersection size of each pair of sets as an incidence matrix product."""
    _, item_ids, item_counts = np.unique(items, return_inverse=True, return_counts=True)
    is_shared = item_counts[item_ids] > 1
    set_ids = set_ids[is_shared]
    col_ids = (np.cumsum(item_counts > 1) - 1)[item_ids[is_shared]]
    n_cols = np.count_nonzero(item_counts > 1)
    intersections = np.zeros((n_sets, n_sets))
    for chunk_start in range(0, n_cols, _MATRIX_COLUMNS):
        in_chunk = (col_ids >= chunk_start) & (col_ids < chunk_start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (n_sets, min(n_cols - chunk_start, _MATRIX_COLUMNS)), np.float32
        )
        incidence[set_ids[in_chunk], col_ids[in_chunk] - chunk_start] = 1
        intersections += incidence @ incidence.T
    return intersections


def _cut(data: Column, spans: Column) -> Column:
    result_type = to_arrow_type(StructType.fromDDL(_SPAN_REMOVAL_SCHEMA))

    @F.arrow_udf(_SPAN_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(span_lists.value_lengths().fill_null(0).to_numpy())
        starts, ends = (
            span_lists.flatten().field(name).to_numpy() for name in ("start", "end")
        )
        results = [
            (
                _remove_spans(text.as_py(), starts[low:high], ends[low:high])
                if low < high
                else (None, [], 0)
            )
            for text, low, high in zip(texts, offsets, offsets[1:])
        ]
        return pa.array(results, result_type)

    return remove_spans_udf(data, spans)


def _remove_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[str, list[tuple[int, int]], int]:
    """Merge overlapping or adjacent sorted spans and remove each with its trailing separator."""
    max_ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > max_ends[:-1] + 1
    starts = starts[np.append(True, has_gap)]
    ends = max_ends[np.append(has_gap, True)]
    spans = list(zip(starts.tolist(), ends.tolist()))
    retained_chunks, position = [], 0
    for start, end in spans:
        retained_chunks.append(data[position:start])
        keep_newline = (
            data[end : end + 1] == b"\n" and data[start - 1 : start] not in b"\n"
        )
        position = end if keep_newline else end + 1
    n_removed_words = sum(len(data[start:end].split()) for start, end in spans)
    return (
        b"".join([*retained_chunks, data[position:]]).decode(),
        spans,
        n_removed_words,
    )
