"""A Bloom filter cascade for exact membership tests over a known universe of keys.

The first level contains the listed keys. The second contains the first level's false positives in the universe,
the third contains the listed keys that are false positives of the second, and so on until a level has no false
positives (Larisch et al., "CRLite", 2017). The cascade grows linearly with the list but only logarithmically with
the universe, so it fits in each task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or

from epiweave.llm.arrays import GOLDEN_GAMMA, build_list_array, mix64
from epiweave.workspace import materialize

MAX_BYTES = 128 << 20

_MIN_PROBES = 4


def _probe_positions(
    keys: pa.Array, seed: int, num_probes: int, num_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and bit mask of every key for each of ``num_probes`` probes."""
    key_bytes = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    state = np.fromiter(
        map(xxhash.xxh3_64_intdigest, key_bytes, repeat(seed)), np.uint64, len(keys)
    )
    for _ in range(num_probes):
        state = mix64(state + GOLDEN_GAMMA)
        yield ((state >> 6) % num_words).astype(np.int64), np.uint64(1) << (state & 63)


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    probes: int
    bits: np.ndarray

    def may_hold(self, keys: pa.Array) -> np.ndarray:
        matches = np.ones(len(keys), bool)
        for word, bit in _probe_positions(keys, self.seed, self.probes, len(self.bits)):
            matches &= self.bits[word] & bit != 0
        return matches


@dataclass(frozen=True)
class BloomFilterCascade:
    levels: tuple[BloomFilter, ...]

    def holds(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. A key is listed if it matches an odd number of levels before its first miss."""
        is_listed = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.may_hold(keys.take(candidates))]
            is_listed[candidates] ^= True
        return is_listed

    def listed_among(self, keys: Column) -> Column:
        """Filter an array column to the listed keys. Keys outside the universe may be false positives."""

        @arrow_udf("array<string>")
        def filter_listed(key_lists: pa.Array) -> pa.Array:
            encoded = key_lists.flatten().dictionary_encode()
            is_listed = self.holds(encoded.dictionary)[encoded.indices.to_numpy()]
            row_indices = pc.list_parent_indices(key_lists).to_numpy()
            return build_list_array(
                key_lists.flatten().filter(is_listed),
                row_indices[is_listed],
                len(key_lists),
            )

        return filter_listed(keys)


def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomFilterCascade:
    """Build a cascade from the ``key`` column of ``listed``, with no false positives for any ``key`` in ``universe``.

    Duplicate keys are allowed, and nulls are ignored. The universe is only scanned; just the few
    keys that match the first level are shuffled.

    Raises:
        ValueError: If the cascade would exceed ``max_bytes``. The default fits tens of millions of keys.
    """
    included = materialize(listed.select("key").dropna().distinct(), "cascade")
    excluded = universe.select("key").dropna()
    levels = []
    included_count = included.count()
    excluded_count = excluded.count()
    while included_count:
        num_probes = max(
            math.ceil(math.log2(1 + excluded_count / included_count)), _MIN_PROBES
        )
        num_words = math.ceil(included_count * num_probes / math.log(2) / 64)
        if 8 * num_words + sum(level.bits.nbytes for level in levels) > max_bytes:
            raise ValueError(
                f"The list needs a cascade of over {max_bytes} bytes; raise max_bytes or split the list"
            )
        levels.append(_build_filter(included, len(levels), num_probes, num_words))
        false_positives = _apply_filter(excluded, levels[-1])
        if len(levels) == 1:
            false_positives = false_positives.distinct().subtract(included)
        included, excluded = materialize(false_positives, "cascade"), included
        included_count, excluded_count = included.count(), included_count
    return BloomFilterCascade(tuple(levels))


def _build_filter(
    keys: DataFrame, seed: int, num_probes: int, num_words: int
) -> BloomFilter:
    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_bits = np.zeros(num_words, np.uint64)
        for batch in batches:
            for word, bit in _probe_positions(
                batch["key"], seed, num_probes, num_words
            ):
                np.bitwise_or.at(local_bits, word, bit)
        yield pa.record_batch(
            {
                "word": np.flatnonzero(local_bits),
                "bits": local_bits[local_bits != 0].view(np.int64),
            }
        )

    merged = (
        keys.mapInArrow(set_bits, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    table = merged.toArrow()
    bits = np.zeros(num_words, np.int64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy()
    return BloomFilter(seed, num_probes, bits.view(np.uint64))


def _apply_filter(keys: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    @arrow_udf("boolean")
    def might_contain(batch: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.may_hold(batch.fill_null("")))

    return keys.filter(might_contain("key"))
