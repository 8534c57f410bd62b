"""Vectorised processing of text columns in chunks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sized so that the arrays built from one chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 20

LINE_FEED = 0x0A

# Lookup tables for `bytes.translate` that map word bytes to 1 and delimiters to 0.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))


def map_text_batches(
    text: Column,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `batch_fn` to chunks of whole texts in an Arrow UDF, treating nulls as empty."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        bounds = chunk_bounds(pc.binary_length(texts).to_numpy(), chunk_bytes)
        return pa.concat_arrays([batch_fn(texts[start:end]) for start, end in bounds])

    return apply_in_chunks(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) bounds of chunks that exceed `limit` by at most their last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)])


def concatenate_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a UTF-8 buffer of all texts, each followed by a line feed, and their offsets."""
    data = b"\n".join(
        [*texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False), b""]
    )
    return data, sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)


def normalise_case_and_symbols(texts: pa.Array) -> pa.Array:
    """Lower-case Unicode text and replace non-ASCII characters, except letters and marks, with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " ")


@dataclass(frozen=True)
class TokenBatch:
    """The words of a batch of texts, flattened and dictionary-encoded.

    Word `i` is `data[starts[i]:ends[i]]`, which equals `vocabulary[codes[i]]`. Text `t` has the
    words from `first[t]` to `first[t + 1]`, and its bytes begin at `text_starts[t]`.
    """

    data: bytes
    text_starts: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def text_of_word(self) -> np.ndarray:
        return sizes_to_segment_ids(np.diff(self.first))

    def line_starts(self) -> np.ndarray:
        """Return the start offset of each line in `data`, followed by the last line's end offset."""
        return np.append(
            0, np.flatnonzero(np.frombuffer(self.data, np.uint8) == LINE_FEED) + 1
        )


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> TokenBatch:
    """Split texts into maximal runs of the bytes flagged in the `word_bytes` lookup table."""
    data, text_starts = concatenate_texts(texts)
    is_word_byte = np.frombuffer(data.translate(word_bytes), np.bool_)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    words_and_delimiters = slice_strings(data, np.append(boundaries, len(data)))
    encoded = words_and_delimiters.take(
        np.arange(0, len(boundaries), 2)
    ).dictionary_encode()
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    codes = encoded.indices.to_numpy().astype(np.int64)
    first_word_indices = np.searchsorted(starts, text_starts)
    return TokenBatch(
        data, text_starts, first_word_indices, starts, ends, codes, encoded.dictionary
    )


def slice_strings(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the strings between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def factorise_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct (left, right) pair of codes as an integer, in order of first occurrence."""
    return (
        pa.array((left << 32) | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def first_seen(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each code from `factorise_pairs`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to offsets, including the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given consecutive segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concatenate_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive offsets. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(
    items: np.ndarray | pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Group items into `num_groups` lists. `group_ids` must be sorted in ascending order."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, items)
