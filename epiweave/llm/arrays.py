"""NumPy helpers for tasks that process variable-length rows stored as flattened arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` items starting at each position. Trailing windows are truncated."""
    combined = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        combined[:-step] *= GOLDEN_GAMMA
        combined[:-step] += hashes[step:]
    return mix64(combined)


def key_hashes(word_hashes: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """Hash each row's composite key, given as columns of dictionary-encoded words."""
    hashes = word_hashes[keys[0]]
    for codes in keys[1:]:
        hashes = hashes * GOLDEN_GAMMA + word_hashes[codes]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes, sorting is many times faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def find_first_indices(
    values: np.ndarray | pa.Array, keys: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value's first occurrence in ``keys``, or -1 if it is absent."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(keys)).fill_null(-1).to_numpy()
    )


def equi_join_indices(
    left_keys: np.ndarray, right_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of every pair of equal keys."""
    order = np.argsort(right_keys)
    offsets = run_offsets(right_keys[order])
    run_indices = find_first_indices(left_keys, right_keys[order[offsets[:-1]]])
    matched = np.flatnonzero(run_indices >= 0)
    counts = np.diff(offsets)[run_indices[matched]]
    return (
        np.repeat(matched, counts),
        order[concat_ranges(offsets[run_indices[matched]], counts)],
    )


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def build_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists. The values must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )
