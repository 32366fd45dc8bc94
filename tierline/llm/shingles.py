"""Compute word shingles as sorted hash arrays, along with their bitmap signatures."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierline.llm.arrays import to_binary_array, lengths_to_offsets, row_sums
from tierline.llm.words import Words, window_hashes


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct 64-bit hashes in ``values``, delimited by ``bounds`` offsets."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a signed 64-bit hash of each set."""
        return row_sums(self.values, self.bounds, np.uint64).view(np.int64)

    def bitmaps(self) -> pa.Array:
        """Build a bitmap per set, sized at 2 to 4 bits per shingle. Each shingle flips one bit.

        Shared shingles flip the same bits, so the Hamming distance between two bitmaps is a lower
        bound on the size of the sets' symmetric difference. Widths are powers of two; see
        :func:`fold_bitmaps`.
        """
        widths = 4 << np.frexp(np.maximum(self.sizes, 16))[1].astype(np.int64) - 1
        offsets = lengths_to_offsets(widths)
        bit_indices = self.values.view(np.int64) & np.repeat(widths - 1, self.sizes)
        flip_counts = np.bincount(
            bit_indices + np.repeat(offsets[:-1], self.sizes), minlength=offsets[-1]
        )
        return to_binary_array(
            np.packbits(flip_counts.astype(np.uint8) & 1), offsets // 8
        )


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles, after lowercasing ASCII letters.

    A text with fewer words yields a single shingle of all its words. One with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0)
    values, _ = window_hashes(
        padded, lengths_to_offsets(words.counts + pad_lengths), width
    )

    offsets = lengths_to_offsets(np.maximum(words.counts + pad_lengths - width + 1, 0))
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return ShingleSets(
        values[is_first[:-1]], lengths_to_offsets(row_sums(is_first, offsets))
    )


def fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold bitmaps to the narrowest width and return them as rows of 64-bit words."""
    width = min(map(len, bitmaps)) // 8
    reshaped = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, width) for bitmap in bitmaps
    )
    return np.array([np.bitwise_xor.reduce(blocks) for blocks in reshaped])


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the exact intersection size of two sorted, non-empty sets."""
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
