"""NumPy helpers for ragged arrays, represented as flat values and row ``offsets``."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or zero for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][is_nonempty], dtype=dtype
    )
    return sums


def to_padded_matrix(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert a ragged array to a matrix with at least one column, padded with -1."""
    lengths = np.diff(offsets)
    matrix = np.full((len(lengths), lengths.max(initial=1)), -1)
    matrix[offsets_to_row_indices(offsets), concat_ranges(0, lengths)] = values
    return matrix


def top_k_indices(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values in each row, in no particular order."""
    k = min(k, matrix.shape[1])
    return np.argpartition(matrix, -k, axis=1)[:, -k:]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, which must not contain nulls."""
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the raw bytes of each row as an Arrow binary array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows by a non-null ``key``, including across batch boundaries."""
    pending_slices, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        ):
            if pending_slices and keys[start] != current_key:
                yield pa.concat_batches(pending_slices)
                pending_slices = []
            pending_slices.append(batch.slice(start, end - start))
            current_key = keys[start]
    if pending_slices:
        yield pa.concat_batches(pending_slices)
