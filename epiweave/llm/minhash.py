"""MinHash signatures of word shingles, with band-by-band Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search" (2012). Each MinHash value is stored as one byte, following Li and König (2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epiweave.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    window_hashes,
)
from epiweave.llm.texts import texts_to_bytes, split_words

# The low byte of a bucket id is its band index, or this sentinel if the bucket does not come from an LSH band.
NO_BAND = 255

_BAND_BYTES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about one in a million for pairs exactly at the threshold, and
    far lower above it. A lower threshold needs fewer ``rows`` for the same recall; see ``miss_chance``.

    Attributes:
        threshold: The minimum Jaccard similarity of two texts' shingle sets for them to be linked.
        shingle_words: Lower-cased words per shingle. A shorter text is one shingle.
        tolerance: A pair is pruned once its probability of reaching the threshold falls below this.
        bands, rows: Texts are candidates if all ``rows`` values match in any one of the ``bands``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7
    bands: int = 48
    rows: int = 6

    def __post_init__(self):
        if not (0 < self.threshold < 1 and self.shingle_words > 0):
            raise ValueError(
                "threshold must lie between 0 and 1, and a shingle needs a word"
            )
        if not (0 < self.bands <= NO_BAND and 0 < self.rows <= _BAND_BYTES):
            raise ValueError(
                f"A signature has 1 to {NO_BAND} bands of 1 to {_BAND_BYTES} rows"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that every code path links a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def miss_chance(self) -> float:
        """Return the probability that a pair exactly at the threshold collides in no band."""
        return (1 - self.threshold**self.rows) ** self.bands

    def _shingles(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all shingle hashes and the shingle count of each text."""
        words = split_words(pc.utf8_lower(texts))
        hashes = words.hashes()
        lengths = words.counts()
        starts = words.offsets[:-1]
        counts = np.where(
            lengths > 0, np.maximum(lengths - self.shingle_words + 1, 1), 0
        )
        shingles = window_hashes(hashes, self.shingle_words)
        for length in range(1, self.shingle_words):
            offsets = starts[lengths == length]
            shingles[offsets] = window_hashes(
                hashes[concat_ranges(offsets, np.full(len(offsets), length))], length
            )[::length]
        return shingles[concat_ranges(starts, counts)], counts

    def shingle_sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        shingles, counts = self._shingles(texts)
        return [
            distinct(text_shingles)
            for text_shingles in np.split(shingles, np.cumsum(counts)[:-1])
        ]

    def shingle_lists(self, texts: pa.StringArray) -> pa.ListArray:
        return pa.array(
            [shingle_set.view(np.int64) for shingle_set in self.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    def sketch(self, texts: pa.StringArray) -> pa.StructArray:
        """Compute each text's MinHash ``signature`` and its number of ``shingles``."""
        shingles, counts = self._shingles(texts)
        shingles = shingles.astype(np.uint32)
        starts = lengths_to_offsets(counts)[:-1][counts > 0]
        multipliers = (
            mix64(
                np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).astype(np.uint32)
            | 1
        )
        signatures = np.zeros((len(texts), len(multipliers)), np.uint8)
        permuted = np.empty_like(shingles)
        for column, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts
            )
            signatures[counts > 0, column] = min_hashes * GOLDEN_GAMMA >> 56
        packed = pa.array(
            [signature.tobytes() for signature in signatures], pa.binary()
        )
        return pa.StructArray.from_arrays([packed, counts], ["signature", "shingles"])

    @cache
    def needed_matches(self) -> tuple[int, ...]:
        """Return the minimum cumulative match count a pair needs after each band to stay within ``tolerance``.

        Assumes a uniform prior on similarity and a 1/256 collision probability for different shingles.
        """
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) / 256
        meets_threshold = similarity >= min(self.threshold, similarity[-1])
        min_matches, matches = [], 0
        for compared in range(self.rows, self.bands * self.rows + 1, self.rows):
            while matches < compared:
                log_likelihood = matches * np.log(match_prob) + (
                    compared - matches
                ) * np.log1p(-match_prob)
                posterior = np.exp(log_likelihood - log_likelihood.max())
                if posterior[meets_threshold].sum() >= self.tolerance * posterior.sum():
                    break
                matches += 1
            min_matches.append(matches)
        return tuple(min_matches)

    def band_values(self, signatures: pa.Array) -> np.ndarray:
        """Pack the signatures into one 64-bit integer per band and text."""
        padded = np.zeros((self.bands, len(signatures), _BAND_BYTES), np.uint8)
        padded[:, :, : self.rows] = (
            texts_to_bytes(signatures)[0]
            .reshape(-1, self.bands, self.rows)
            .swapaxes(0, 1)
        )
        return padded.view(np.uint64)[:, :, 0]

    def prune(
        self,
        values: np.ndarray,
        pairs: np.ndarray,
        bucket_bands: np.ndarray,
        min_matches: tuple[int, ...],
    ) -> np.ndarray:
        """Return the candidate ``pairs`` that reach ``min_matches`` after every band.

        Similar texts collide in many bands. To deduplicate pairs, each is kept only if its bucket's band is the
        first in which its texts match. ``bucket_bands`` holds that band per text, or -1 if the bucket has none.
        """
        left, right = pairs
        matches = np.zeros(len(left), np.int16)
        bucket_bands = bucket_bands[left]
        for band, band_hashes in enumerate(values):
            is_different = (band_hashes[left] ^ band_hashes[right]).view(np.uint8) != 0
            mismatches = np.bitwise_count(is_different.view(np.uint64))
            matches += self.rows - mismatches
            is_canonical = (band > bucket_bands) | (
                (mismatches == 0) == (band == bucket_bands)
            )
            keep_idx = np.flatnonzero(is_canonical & (matches >= min_matches[band]))
            left = left[keep_idx]
            right = right[keep_idx]
            matches = matches[keep_idx]
            bucket_bands = bucket_bands[keep_idx]
        return np.stack([left, right])
