"""Query-aware LSH with collision counting (Huang et al., 2015) within one *cell* (partition) of vectors.

A cell has one sorted array per random projection. A vector *collides* with a query in an array if it lies in a
window centred on the query's projection. Vectors that collide in enough arrays are scored exactly. If the current
top results are outside the search radius, the windows are widened (virtual rehashing) without rebuilding the index.
An extra coordinate reduces inner product search to nearest neighbour search (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NUM_PROJECTIONS = 256

_HALF_WINDOW = 1.5
_RADIUS_GROWTH_FACTOR = 1.15
# Oversizing the windows by up to this factor is cheaper than a second collision-counting pass.
_SINGLE_PASS_RATIO = 1.03
_MIN_RADIUS = 0.01
_NUM_PAGES = 128
_PILOT_SAMPLE_SIZE = 16
_ROUNDING_TOLERANCE = 1e-9

_MIN_SPLIT_SIZE = 128
_SPLIT_SAMPLE_SIZE = 512
# The best split of a normal distribution explains 2 / pi of its variance. Much more indicates separate clusters.
_CLEAR_SPLIT_THRESHOLD = 0.75
_CANDIDATE_SPLIT_RATIO = 0.8
# Far larger than any projection of a unit vector, so arrays offset by multiples of this can be searched as one array.
_ARRAY_SPACING = 1e4


def to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def stable_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms without overflow or underflow on extreme components."""
    max_abs = abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def project(vectors: np.ndarray, longest: float | None = None) -> np.ndarray:
    """Project queries, or a cell's vectors if their maximum norm ``longest`` is given. Each row is one projection."""
    norms = stable_norms(vectors)
    scales = norms if longest is None else np.full(len(vectors), longest)
    points = np.column_stack(
        [np.sqrt(1 - (norms / scales) ** 2), vectors / scales[:, None]]
    )
    return (
        np.random.default_rng(0).standard_normal((points.shape[1], NUM_PROJECTIONS)).T
        @ points.T
    )


def collision_threshold(miss_chance: float) -> int:
    """Return the collision threshold with a false negative rate of at most about ``miss_chance`` within the radius."""
    prob = 2 * NormalDist().cdf(_HALF_WINDOW) - 1
    collision_dist = NormalDist(
        NUM_PROJECTIONS * prob, math.sqrt(NUM_PROJECTIONS * prob * (1 - prob))
    )
    return math.floor(collision_dist.inv_cdf(miss_chance))


def scores_to_radii(
    scores: np.ndarray, norms: np.ndarray, longest: float
) -> np.ndarray:
    """Convert inner product scores to distances in a cell's transformed space, given the query ``norms``."""
    return np.sqrt(np.maximum(2 - 2 * scores / norms / longest, _MIN_RADIUS**2))


def windows_reach(
    centres: np.ndarray,
    norms: np.ndarray,
    floors: np.ndarray,
    threshold: int,
    longest: float,
    lows: np.ndarray,
    highs: np.ndarray,
) -> np.ndarray:
    """Check whether each query's windows overlap enough of a cell's ranges for a vector to meet its minimum score."""
    half_widths = _HALF_WINDOW * scores_to_radii(floors, norms, longest)
    overlaps = (centres + half_widths >= lows[:, None]) & (
        centres - half_widths <= highs[:, None]
    )
    return (overlaps.sum(axis=0) >= threshold) & (
        floors / norms / longest <= 1 + _ROUNDING_TOLERANCE
    )


def partition_into_cells(vectors: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Yield each cell's row indices, bisecting along the best projection while a cell is too large or has a gap."""
    projected = project(vectors, stable_norms(vectors).max()).astype(np.float32)
    stack = [np.arange(len(vectors))]
    while stack:
        rows = stack.pop()
        if len(rows) > min(most, _MIN_SPLIT_SIZE):
            axis, pivot, explained = _find_best_split(
                projected[:, rows[:: math.ceil(len(rows) / _SPLIT_SAMPLE_SIZE)]]
            )
            if explained > _CLEAR_SPLIT_THRESHOLD or len(rows) > most:
                is_left = (
                    projected[axis, rows] <= pivot
                    if explained
                    else np.arange(len(rows)) < len(rows) // 2
                )
                stack += [rows[is_left], rows[~is_left]]
                continue
        yield rows


def _find_best_split(projected: np.ndarray) -> tuple[int, np.float64, float]:
    """Return the projection index and value to split on, and the highest explained variance ratio of any split.

    Among splits with high explained variance, the widest gap is preferred because it keeps clusters intact.
    """
    values = np.sort(projected, axis=1).astype(np.float64)
    centred = values - values.mean(axis=1, keepdims=True)
    size = values.shape[1]
    centred /= np.maximum(
        np.linalg.norm(centred, axis=1, keepdims=True), np.finfo(float).tiny
    )
    n_left = np.arange(1, size)
    gaps = np.diff(centred)
    explained = (
        centred.cumsum(axis=1)[:, :-1] ** 2
        * size
        / (n_left * (size - n_left))
        * (gaps > 0)
    )
    axis, pos = np.unravel_index(
        (gaps * (explained >= _CANDIDATE_SPLIT_RATIO * explained.max())).argmax(),
        explained.shape,
    )
    return axis, values[axis, pos : pos + 2].mean(), explained.max()


@dataclass(frozen=True)
class Cell:
    """Vectors ordered by ``ids``, with each sorted projection stored as a page per vector and a range per page."""

    ids: np.ndarray
    vectors: np.ndarray
    pages: np.ndarray
    page_lows: np.ndarray
    page_highs: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Cell:
        projected = project(vectors, stable_norms(vectors).max())
        page_size = max(math.ceil(len(ids) / _NUM_PAGES), 4)
        order = np.argsort(projected, axis=1)
        page_starts = np.arange(0, len(ids), page_size)
        pages = np.empty(projected.shape, np.uint8)
        np.put_along_axis(pages, order, np.arange(len(ids)) // page_size, axis=1)
        page_bounds = (page_starts, np.minimum(page_starts + page_size, len(ids)) - 1)
        lows, highs = (
            np.take_along_axis(projected, order[:, idx], axis=1).astype(np.float32)
            for idx in page_bounds
        )
        return cls(ids, vectors, pages, lows, highs)

    @classmethod
    def from_bytes(cls, data: bytes) -> Cell:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(
            buffer := io.BytesIO(),
            **{field.name: getattr(self, field.name) for field in fields(self)},
        )
        return buffer.getvalue()

    def summary(self) -> dict[str, float | np.ndarray]:
        """Return the statistics used for query routing, such as the coordinate ``spread`` and projection ranges."""
        max_norm = stable_norms(self.vectors).max()
        return {
            "size": len(self.ids),
            "longest": max_norm,
            "mean": (self.vectors / len(self.ids)).sum(axis=0),
            "spread": np.sqrt((self.vectors / max_norm).var(axis=0).mean()) * max_norm,
            "lows": self.page_lows[:, 0].astype(np.float64),
            "highs": self.page_highs[:, -1].astype(np.float64),
        }


class CollisionCounter:
    """Searches a cell using prefix bitmaps, each marking the vectors in all preceding pages.

    The vectors in a window are the difference of two bitmaps, so collisions are counted 64 vectors at a time.
    """

    def __init__(self, cell: Cell, k: int, miss_chance: float):
        self.ids = cell.ids
        self._vectors = cell.vectors
        self._k = k
        self._threshold = collision_threshold(miss_chance)
        norms = stable_norms(cell.vectors)
        self._longest = norms.max()
        self._shifts = _ARRAY_SPACING * np.arange(NUM_PROJECTIONS)[:, None]
        self._lows, self._highs = (cell.page_lows + self._shifts).ravel(), (
            cell.page_highs + self._shifts
        ).ravel()
        indices = np.arange(len(cell.ids), dtype=np.uint64)
        self._before = np.zeros(
            (
                NUM_PROJECTIONS,
                cell.page_lows.shape[1] + 1,
                math.ceil(len(indices) / 64),
            ),
            np.uint64,
        )
        for bitmaps, pages in zip(self._before, cell.pages):
            np.add.at(
                bitmaps, (pages + 1, indices >> 6), np.uint64(1) << (indices & 63)
            )
        np.cumsum(self._before, axis=1, out=self._before)

        # The initial radius is the median k-th neighbour distance over a small sample of the cell's own vectors.
        sample = slice(None, None, math.ceil(len(indices) / _PILOT_SAMPLE_SIZE))
        radii = scores_to_radii(
            self._kth_best(cell.vectors[sample] @ cell.vectors.T),
            norms[sample],
            self._longest,
        )
        self._first_radius = np.fmax(np.median(radii), _MIN_RADIUS)

    def _kth_best(self, scores: np.ndarray) -> np.ndarray:
        scored = (row[row > -np.inf] for row in scores)
        return np.array(
            [
                (
                    np.partition(row, -self._k)[-self._k]
                    if len(row) >= self._k
                    else -np.inf
                )
                for row in scored
            ]
        )

    def verified(
        self, queries: np.ndarray, excluded: np.ndarray, floors: np.ndarray
    ) -> np.ndarray:
        """Return each query's exact inner products with its candidates, and minus infinity for all other vectors.

        If a query already has k results from other cells, its minimum score in ``floors`` caps the search radius.
        """
        norms = stable_norms(queries)
        centres = project(queries)
        visited = excluded.copy()
        n_dims = min(queries.shape[1], self._vectors.shape[1])
        scores = np.full(visited.shape, -np.inf)
        active = np.arange(len(queries))
        radii = scores_to_radii(floors, norms, self._longest)
        radii = np.where(
            radii <= self._first_radius * _SINGLE_PASS_RATIO, radii, self._first_radius
        )
        while len(active):
            for query, is_candidate in zip(
                active, self._frequent(centres[:, active], radii)
            ):
                candidates = np.flatnonzero(is_candidate & ~visited[query])
                scores[query, candidates] = (
                    self._vectors[candidates, :n_dims] * queries[query, :n_dims]
                ).sum(axis=1)
                visited[query, candidates] = True
            max_radii = scores_to_radii(
                np.maximum(self._kth_best(scores[active]), floors[active]),
                norms[active],
                self._longest,
            )
            is_active = ~((max_radii <= radii) | visited[active].all(axis=1))
            active = active[is_active]
            radii = np.fmin(radii * _RADIUS_GROWTH_FACTOR, max_radii)[is_active]
        return scores

    def best(
        self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (query index, id, score) for each query's top k that meet its minimum score; smaller ids win ties."""
        scores = self.verified(queries, query_ids[:, None] == self.ids, floors)
        cutoffs = np.maximum(
            self._kth_best(scores), floors * (1 - np.sign(floors) * _ROUNDING_TOLERANCE)
        )
        query_idx, vector_idx = np.nonzero(
            (scores >= cutoffs[:, None]) & (scores > -np.inf)
        )
        order = np.lexsort([-scores[query_idx, vector_idx], query_idx])
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < self._k
        ]
        return (
            query_idx[top_k],
            self.ids[vector_idx[top_k]],
            scores[query_idx[top_k], vector_idx[top_k]],
        )

    def _frequent(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a mask of the (query, vector) pairs whose collision count meets the threshold."""
        axes = np.arange(NUM_PROJECTIONS)[:, None]
        half_widths = np.fmin(_HALF_WINDOW * radii, _ARRAY_SPACING / 4)
        page_offsets = axes * (self._before.shape[1] - 1)
        start = (
            np.searchsorted(self._highs, centres + self._shifts - half_widths)
            - page_offsets
        )
        end = (
            np.searchsorted(self._lows, centres + self._shifts + half_widths, "right")
            - page_offsets
        )
        candidates = _threshold_bitmaps(
            self._before[axes, end] ^ self._before[axes, start], self._threshold
        )
        return np.unpackbits(
            candidates.view(np.uint8),
            axis=1,
            count=len(self._vectors),
            bitorder="little",
        ).view(bool)


def _threshold_bitmaps(bitmaps: np.ndarray, threshold: int) -> np.ndarray:
    """Return the bits set in at least ``threshold`` bitmaps. The number of bitmaps must be a power of two.

    Counts are bit-sliced (one bitmap per binary digit) and reduced by adding the two halves until one count remains.
    """
    planes = [bitmaps]
    while half := len(planes[0]) // 2:
        sums, carry = [], np.uint64(0)
        for plane in planes:
            partial_sum = plane[:half] ^ plane[half:]
            partial_carry = plane[:half] & plane[half:]
            sums.append(partial_sum ^ carry)
            carry = partial_carry | partial_sum & carry
        planes = [*sums, carry]
    meets_threshold = ~np.uint64(0)
    for bit, (plane,) in enumerate(planes):
        meets_threshold = (
            plane & meets_threshold if threshold >> bit & 1 else plane | meets_threshold
        )
    return meets_threshold
