"""Build enhanced suffix arrays (Abouelhoda, Kurtz and Ohlebusch, 2004) for batches of texts with NumPy."""

from __future__ import annotations

import numpy as np

from epiweave.llm.arrays import parent_indices, run_offsets

_CELLS_PER_BATCH = 1 << 20


class SuffixArray:
    """A suffix array over a batch of texts, with suffixes grouped by text and sorted within each text.

    Attributes:
        symbols: The concatenated texts, delimited by unique negative sentinels.
        starts: The start offset of each text in ``symbols``.
        order: The suffix array, mapping rank to suffix position.
        ranks: The inverse suffix array, mapping suffix position to rank.
        lcp: For each rank, the length of the longest common prefix with the previous suffix, or 0 if the two
            belong to different texts.
    """

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        text_indices = np.concatenate([[0], parent_indices(lengths + 1)])
        self.starts = np.cumsum(lengths + 1) - lengths
        self.symbols = -1 - np.arange(len(text_indices), dtype=np.int32)
        self.symbols[np.arange(len(codes)) + parent_indices(lengths) + 1] = codes
        self._sort(text_indices << 32 | self.symbols.view(np.uint32))

    def _sort(self, keys: np.ndarray) -> None:
        """Sort suffixes by prefix doubling. Tied suffixes share their group's first rank; only ties are re-sorted."""
        size = len(keys)
        self.order, self.ranks, self.lcp = (
            np.arange(size),
            np.empty(size, np.int64),
            np.zeros(size, np.int32),
        )
        tied, width = np.arange(size), 0
        while len(tied):
            key_order = np.argsort(keys)
            suffixes = self.order[tied][key_order]
            group_offsets = run_offsets(keys[key_order])
            group_sizes = np.diff(group_offsets)
            group_ranks = np.repeat(tied[group_offsets[:-1]], group_sizes)
            self.order[tied], self.ranks[suffixes] = suffixes, group_ranks
            width = 2 * width or 1
            self.lcp[tied[tied > group_ranks]] = width
            is_tied = np.repeat(group_sizes > 1, group_sizes)
            tied = tied[is_tied]
            keys = group_ranks[is_tied] << 32 | self.ranks[suffixes[is_tied] + width]
        self._complete_lcp()

    def _complete_lcp(self) -> None:
        """Compute exact LCP values. Sorting rounds them down to a power of two, so 0 and 1 are already exact.

        If both suffixes are preceded by the same symbol, the LCP is one less than at the previous position. The
        remaining (irreducible) values are computed by direct comparison and sum to O(n log n) (Kärkkäinen,
        Manzini and Puglisi, 2009).
        """
        positions = np.flatnonzero(self.lcp[self.ranks] > 1)
        predecessors = self.order[self.ranks[positions] - 1]
        run_bounds = run_offsets(
            positions - np.arange(len(positions)), predecessors - positions
        )
        run_starts = run_bounds[:-1]
        match_ends = positions[run_starts] + self.agreement(
            positions[run_starts], predecessors[run_starts], 1
        )
        self.lcp[self.ranks[positions]] = (
            np.repeat(match_ends, np.diff(run_bounds)) - positions
        )

    def agreement(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """Return the match length for each pair of distinct positions, scanning forwards (step 1) or backwards (-1)."""
        lengths, active, width = np.zeros(len(left), np.int64), np.arange(len(left)), 2
        while len(active):
            width = max(min(2 * width, _CELLS_PER_BATCH // len(active)), 1)
            offsets = step * (lengths[active, None] + np.arange(width))
            left_symbols, right_symbols = (
                self.symbols.take(side[active, None] + offsets, mode="clip")
                for side in (left, right)
            )
            mismatches = left_symbols != right_symbols
            has_mismatch = mismatches.any(axis=1)
            lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active = active[~has_mismatch]
        return lengths

    def branchings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the (child start, child end, interval end) ranks for all but the last child of each LCP interval.

        The depth of the interval is the ``lcp`` value at the child's end.
        """
        splits = np.flatnonzero(self.lcp)
        depths = self.lcp[splits]
        padded_lcp = np.append(self.lcp, np.int32(0))
        last = len(padded_lcp) - 1
        return (
            last - _next_below(padded_lcp[::-1], last - splits, depths + 1),
            splits,
            _next_below(padded_lcp, splits, depths),
        )


def _next_below(
    values: np.ndarray, positions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """For each position, return the next index whose value is below the corresponding bound.

    The last value must be below all bounds. Queries not resolved by the adjacent value recurse on pairwise minima.
    """
    result = positions + 1
    unresolved = np.flatnonzero(values[result] >= bounds)
    if len(unresolved):
        values = np.append(values, values[-1:])
        bounds = bounds[unresolved]
        minima = np.minimum(values[:-1:2], values[1::2])
        pair_starts = 2 * _next_below(minima, positions[unresolved] >> 1, bounds)
        result[unresolved] = pair_starts + (values[pair_starts] >= bounds)
    return result
