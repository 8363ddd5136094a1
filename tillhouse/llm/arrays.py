"""NumPy and Arrow array utilities shared by the executor-side code of several operators."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of 64-bit values."""
    mixed = left.view(np.uint64) * _GOLDEN
    mixed += right.view(np.uint64)
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_rows(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Compute a 64-bit hash of each row across zero or more columns."""
    hashes = np.full(num_rows, _MIX)
    for column in columns:
        hashes = combine_hashes(hashes, column)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given consecutive segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. A vectorised sort is several times faster than the hash-based `np.unique`."""
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in `value_set`, or -1 if absent."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def sorted_index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Binary search `value_set` for each value, returning the index of any occurrence, or -1 if absent.

    Uses far less memory than `index_in` when `value_set` is large.
    """
    set_order = np.append(np.argsort(value_set), -1)
    query_order = np.argsort(values)
    indices = np.empty(len(values), np.int64)
    indices[query_order] = set_order[
        np.searchsorted(value_set[set_order[:-1]], values[query_order])
    ]
    return (
        np.where(value_set[indices] == values, indices, -1)
        if len(value_set)
        else indices
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
