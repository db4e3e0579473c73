"""NumPy helpers for hashing and ragged arrays. A ragged array is stored as flat values plus row boundary offsets."""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. The input values must already be well mixed."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = values[:num_windows].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += values[shift : shift + num_windows]
    return mix64(hashes)


def read_uint64_windows(data: bytes) -> np.ndarray:
    """Read a big-endian uint64 at every byte offset, zero-padding past the end of ``data``."""
    return np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,))


def counts_to_offsets(counts: ArrayLike) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_row_indices(counts: ArrayLike) -> np.ndarray:
    """Return the row index of each flat value, given the row lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: ArrayLike, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each pair of ``starts`` and ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows])
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
