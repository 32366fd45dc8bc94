"""Vectorized word tokenization and hashing for Arrow batches of text."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tierline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    splitmix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = string.whitespace

# Process texts in slices of about this size to bound memory use per task.
SLICE_BYTES = 3 * 2**19

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return one or more row slices of about ``slice_bytes`` bytes each, never splitting a text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    slice_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Apply ``func`` to each slice and concatenate the results, one value per text."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in iter_slices(texts, slice_bytes)]
    )


class Words:
    """A tokenized batch of texts, with words stored as byte spans. Nulls are treated as empty.

    ``data`` holds the newline-terminated UTF-8 texts, and ``text_bounds`` holds their byte offsets.
    Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds the word offsets of each text.
    """

    def __init__(self, texts: pa.Array, separators: str = WHITE_SPACE):
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.text_bounds = lengths_to_offsets(pc.binary_length(lines).to_numpy())
        content = (
            lines.buffers()[2][: self.text_bounds[-1]].to_pybytes()
            if len(lines)
            else b""
        )
        self.data = np.frombuffer(content, np.uint8)
        self._eights = np.ndarray(
            len(content) + 1, "<u8", content + bytes(8), strides=(1,)
        )

        is_word_byte = bytes(chr(byte) not in separators for byte in range(256))
        in_word = np.frombuffer(b"\0" + content.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return offsets_to_row_indices(self.bounds)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        lengths = self.ends[indices] - self.starts[indices]
        word_bytes = self.data[concat_ranges(self.starts[indices], lengths)]
        return to_binary_array(word_bytes, lengths_to_offsets(lengths)).view(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each full byte span, processed in 8-byte blocks."""
        lengths = ends - starts
        hashes = splitmix64(
            self._eights[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_spans = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_spans] - 1) // 8
        block_indices = concat_ranges(1, extra_blocks)
        offsets = np.repeat(starts[long_spans], extra_blocks) + 8 * block_indices
        blocks = (
            self._eights[offsets]
            & LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_spans], extra_blocks) - offsets, 8)
            ]
        )
        block_hashes = splitmix64(
            splitmix64(blocks) + block_indices.view(np.uint64) * GOLDEN_RATIO
        )
        hashes[long_spans] += row_sums(
            block_hashes, lengths_to_offsets(extra_blocks), np.uint64
        )
        return splitmix64(hashes + lengths.view(np.uint64))


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every sliding window of ``window_size`` values in a row."""
    rolling_hashes = hashes
    for shift in range(1, window_size):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO + hashes[shift:]
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    return splitmix64(rolling_hashes[starts]), starts


class WordCache:
    """Memoize an expensive per-word function by word hash, using about ``capacity`` bytes.

    Entries are never evicted: word frequencies are so skewed that the first words seen cover most
    of any later text.
    """

    # Compute cache misses in chunks small enough to fit in the CPU cache.
    PART_BYTES = 2**15

    def __init__(
        self, func: Callable[[list[str]], pa.Array], capacity: int = 24 * 2**20
    ):
        self._compute = func
        self._capacity = capacity
        self._values = func([])
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def look_up(self, words: Words) -> pa.Array:
        """Return the function's value for each word, computing it on a cache miss."""
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        slots = np.searchsorted(self._hashes, hashes)
        is_cached = slots < len(self._hashes)
        is_cached[is_cached] = self._hashes[slots[is_cached]] == hashes[is_cached]
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)

        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        uncached_words = words.spelled(word_indices[misses])
        computed = map_slices(
            lambda chunk: self._compute(chunk.to_pylist()),
            uncached_words,
            self.PART_BYTES,
        )
        values = pa.concat_arrays(
            [self._values.take(self._places[slots[hits]]), computed]
        )
        value_indices = np.empty(len(hashes), np.int32)
        value_indices[np.concatenate([hits, misses])] = np.arange(len(hashes))

        if (
            self._values.nbytes + self._hashes.nbytes + self._places.nbytes
            < self._capacity
        ):
            new_indices = len(self._values) + np.arange(len(misses))
            self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
            self._places = np.insert(self._places, slots[misses], new_indices)
            self._values = pa.concat_arrays([self._values, computed])
        return values.take(value_indices[codes])
