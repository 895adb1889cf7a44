"""Executor-side candidate screening and verification for the tiles of the Jaccard similarity join.

A tile is a pair of blocks, ``low`` and ``high``, of the texts in one ``bucket``, whose last byte is its LSH band.
Input rows must be sorted by tile and ``block``. Pairs are never shuffled: both steps emit at most one row per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epiweave.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from epiweave.llm.minhash import NO_BAND, SimilarityConfig
from epiweave.llm.texts import slices

TILE = ("bucket", "low", "high")

_CELLS_PER_BATCH = 250_000


def _tile_offsets(members: pa.Table) -> np.ndarray:
    return run_offsets(*(members[name].to_numpy() for name in TILE))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    pending_batches = []
    for batch in batches:
        members = pa.Table.from_batches([*pending_batches, batch])
        last_tile_start = _tile_offsets(members)[-2]
        pending_batches = members[last_tile_start:].to_batches()
        if last_tile_start:
            yield members[:last_tile_start]
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _find_candidate_pairs(
    similarity: SimilarityConfig, members: pa.Table
) -> np.ndarray:
    """Return the sorted row index pairs that each tile is responsible for and that remain after pruning."""
    tile_offsets = _tile_offsets(members)
    rows = np.arange(len(members))
    tile_ids = parent_indices(np.diff(tile_offsets))
    block_offsets = run_offsets(tile_ids, members["block"].to_numpy())
    is_diagonal = members["low"].to_numpy() == members["high"].to_numpy()
    right_starts = np.where(
        is_diagonal, rows + 1, np.repeat(block_offsets[1:], np.diff(block_offsets))
    )
    pair_counts = tile_offsets[tile_ids + 1] - right_starts
    band_values = similarity.band_values(members["signature"].combine_chunks())
    min_matches = similarity.needed_matches()
    band = members["bucket"].to_numpy() & 255
    band[band == NO_BAND] = -1
    slacks = members["slack"].fill_null(0).to_numpy()
    candidates = []
    crowd_ids, family_ids = (
        _encode_groups(members[name]) for name in ("crowd", "family")
    )
    for chunk in batch_slices(pair_counts, _CELLS_PER_BATCH):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        # Pairs with the same ``crowd`` are handled by that group's dedicated buckets. Those buckets skip
        # guaranteed matches and defer pairs with the same ``family`` to that group's own buckets.
        same_crowd = crowd_ids[left] == crowd_ids[right]
        needs_verification = (slacks[left] + slacks[right] < 0) & (
            family_ids[left] != family_ids[right]
        )
        should_compare = np.where(
            band[left] < 0, same_crowd & needs_verification, ~same_crowd
        )
        candidates.append(
            similarity.prune(
                band_values,
                np.stack([left, right])[:, should_compare],
                band,
                min_matches,
            ).astype(np.int32)
        )
    return _drop_seen_pairs(members, np.hstack(candidates))


def _encode_groups(groups: pa.ChunkedArray) -> np.ndarray:
    """Dictionary-encode group keys, assigning a unique negative code to each null."""
    codes = groups.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    return np.where(codes < 0, -1 - np.arange(len(codes), dtype=np.int32), codes)


def _iter_pairs_by_tile(
    members: pa.Table, pairs: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (start, stop, pairs) for each tile that has pairs, with pair indices relative to the tile's start."""
    offsets = _tile_offsets(members)
    for start, stop, tile_pairs in zip(
        offsets,
        offsets[1:],
        np.split(pairs, np.searchsorted(pairs[0], offsets[1:-1]), axis=1),
    ):
        if tile_pairs.size:
            yield start, stop, tile_pairs - start


def _drop_seen_pairs(members: pa.Table, pairs: np.ndarray) -> np.ndarray:
    buckets = pc.list_flatten(members["earlier"]).to_numpy()
    if not len(buckets):
        return pairs
    earlier_buckets = np.split(
        buckets,
        lengths_to_offsets(
            pc.list_value_length(members["earlier"]).fill_null(0).to_numpy()
        )[1:-1],
    )
    unseen_pairs = [
        start
        + tile_pairs[
            :, _intersection_sizes(earlier_buckets[start:stop], *tile_pairs) == 0
        ]
        for start, stop, tile_pairs in _iter_pairs_by_tile(members, pairs)
    ]
    return np.hstack([pairs[:, :0], *unseen_pairs])


def screen(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each tile that appear in at least one candidate pair."""
    for members in _rebatch_by_tile(batches):
        is_candidate = np.zeros(len(members), bool)
        is_candidate[_find_candidate_pairs(similarity, members)] = True
        yield from members.filter(is_candidate).to_batches()


def verify(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check candidate pairs against the Jaccard threshold and yield the matched members of each tile.

    ``links`` counts the rows a member matches in the tile, including their duplicates. ``peer`` is the smallest
    node in its connected component within the tile.
    """
    for members in _rebatch_by_tile(batches):
        shingle_sets = [
            shingles
            for texts in slices(members["text"])
            for shingles in similarity.shingle_sets(texts)
        ]
        (p, q), sizes = similarity.ratio, np.array(
            [len(shingles) for shingles in shingle_sets]
        )
        nodes = members["node"].to_numpy()
        copy_counts = members["copies"].to_numpy()
        labels = nodes.copy()
        link_counts = np.zeros(len(members), np.int64)
        for start, stop, tile_pairs in _iter_pairs_by_tile(
            members, _find_candidate_pairs(similarity, members)
        ):
            overlaps = _intersection_sizes(shingle_sets[start:stop], *tile_pairs)
            left, right = tile_pairs[
                :,
                q * overlaps >= p * (sizes[start + tile_pairs].sum(axis=0) - overlaps),
            ]
            np.add.at(link_counts[start:stop], left, copy_counts[start:stop][right])
            np.add.at(link_counts[start:stop], right, copy_counts[start:stop][left])
            _propagate_min_labels(labels[start:stop], left, right)
        yield pa.record_batch(
            {"node": nodes, "peer": labels, "links": link_counts}
        ).filter(link_counts > 0)


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets, using bitmaps of the items found in more than one set."""
    sizes = np.array([len(items) for items in sets])
    _, item_ids, item_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = item_counts[item_ids] > 1
    bit_indices = (np.cumsum(item_counts > 1) - 1)[item_ids[is_shared]].astype(
        np.uint64
    )
    bitmaps = np.zeros(
        (len(sets), np.count_nonzero(item_counts > 1) // 64 + 1), np.uint64
    )
    np.add.at(
        bitmaps,
        (parent_indices(sizes)[is_shared], bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63),
    )
    overlaps = np.empty(len(left), np.int64)
    batch_size = max(_CELLS_PER_BATCH // bitmaps.shape[1], 1)
    for start in range(0, len(left), batch_size):
        chunk = slice(start, start + batch_size)
        overlaps[chunk] = np.bitwise_count(
            bitmaps[left[chunk]] & bitmaps[right[chunk]]
        ).sum(axis=1)
    return overlaps


def _propagate_min_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Propagate the minimum label through each connected component, updating ``labels`` in place."""
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
