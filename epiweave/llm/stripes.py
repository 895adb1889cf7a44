"""Count frequent phrases with the stripes pattern (Lin and Dyer, 2010): one map of next-word counts per prefix.

Each task builds stripes for its own texts, and stripes with the same prefix are then summed element-wise. Each
pass over the texts extends the phrases by one word. A phrase is never more frequent than its subphrases, so a pass
only counts phrases whose prefix and suffix were both frequent in the previous pass (Apriori pruning). Tasks check
this with a size-bounded Bloom filter, whose false positives add work but never change a count.

Stripes are merged in size-bounded shuffle buckets (*lanes*), and are packed many to a row (a *packet*) for the
shuffle. With many lanes, the shuffle runs in several stages with partial aggregation at each, so rows stay well
packed at any scale. To avoid skew, the stripe of a hot prefix is salted into *parts* by a hash of the next word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    ltrim,
    map_from_arrays,
    octet_length,
    spark_partition_id,
    unhex,
)

from epiweave.llm.arrays import (
    key_hashes,
    build_list_array,
    lengths_to_offsets,
    find_first_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from epiweave.llm.columns import apply_per_group
from epiweave.llm.texts import texts_to_bytes, hash_words, split_by_byte_mask
from epiweave.operators.joins import union_tables
from epiweave.workspace import materialize

# Delimiters that a phrase cannot span.
BREAKS = b".,;:!?\n\x0b\x0c\r"
MAX_FILTER_BYTES = 64 << 20
# A prefix gets one part per 1/PARTS share of all occurrences, so fewer than PARTS prefixes are salted.
PARTS = 1024
WORDS_PER_LANE = 2_000_000
# Minimum and maximum fan-out of a task's stripes in one shuffle stage.
FAN_OUT = (256, 1024)

_IS_BREAK = np.array([byte in BREAKS for byte in range(256)])
_IN_WORD = np.array([byte not in BREAKS + b" \t" for byte in range(256)])
_BYTES_AT_ONCE = 4 << 20
_BYTES_PER_WORD = 6
_FILTER_BYTES_PER_PHRASE = 4

# Sentinel for any other follower of a prefix: a delimiter, or a word that cannot form a frequent phrase.
# Words are lowercased, so they cannot collide with this sentinel or with a language tag.
_OTHER = "X"
_TAG = "L"

# ``words`` serializes each stripe in order as its language tag, its prefix and its followers (counted in ``sizes``).
_PACKETS = "lane long, origin long, words string, sizes array<int>, counts array<long>"
_MERGED = (
    "tag string, prefix string, total long, words array<string>, counts array<long>"
)


def count_stripes(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Compute stripes from non-null ``lang`` and ``text`` columns, for prefixes of 0 to ``max_words`` - 1 words.

    Each row is one part of the stripe for a ``lang`` and space-joined ``prefix``. ``followers`` maps next words
    seen at least ``min_count`` times to their counts, while ``total`` includes all followers. The totals of a
    frequent prefix's parts sum to its occurrence count; the empty prefix occurs before every word.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    pass_dfs = []
    known = _FrequentPhrases.of_no_words(total_bytes // _BYTES_PER_WORD)
    while known:
        pass_dfs.append(
            materialize(
                _run_counting_pass(_with_language_tag(texts), known, min_count),
                "stripes",
            )
        )
        known = len(pass_dfs) < max_words and _FrequentPhrases.of(
            _with_language_tag(explode_stripes(pass_dfs[-1])),
            len(pass_dfs),
            filter_bytes,
        )
    return union_tables(pass_dfs)


def explode_stripes(stripes_df: DataFrame) -> DataFrame:
    """Return one row per ``lang`` and frequent ``phrase``, with its ``count``."""
    exploded_df = stripes_df.select(
        "lang", "prefix", explode("followers").alias("word", "count")
    )
    return exploded_df.select(
        "lang", ltrim(concat_ws(" ", "prefix", "word")).alias("phrase"), "count"
    )


def _with_language_tag(rows: DataFrame) -> DataFrame:
    """Replace ``lang`` with a hex-encoded ``tag``, so that any language name tokenizes as a single word."""
    return rows.withColumn("tag", concat(lit(_TAG), F.hex("lang"))).drop("lang")


def _run_counting_pass(
    texts: DataFrame, known: _FrequentPhrases, min_count: int
) -> DataFrame:
    target_lanes = max(
        known.occurrences * (known.length + 2) / WORDS_PER_LANE, FAN_OUT[0]
    )
    num_stages = math.ceil(math.log(target_lanes, FAN_OUT[1]))
    fan_out = math.ceil(target_lanes ** (1 / num_stages))
    source_df = texts.withColumn("origin", spark_partition_id().cast("long"))
    packets_df = source_df.mapInArrow(
        partial(_build_local_stripes, known, fan_out), _PACKETS
    )
    for stage in range(1, num_stages):
        packets_df = packets_df.withColumn(
            "origin", col("origin") % fan_out ** (num_stages - stage)
        )
        packets_df = apply_per_group(
            packets_df,
            ["lane", "origin"],
            partial(_combine_stripes, known, fan_out ** (stage + 1)),
            _PACKETS,
        )
    merged_df = apply_per_group(
        packets_df, ["lane"], partial(_reduce_stripes, known, min_count), _MERGED
    )
    lang = unhex(ltrim("tag", lit(_TAG))).cast("string").alias("lang")
    return merged_df.select(
        lang, "prefix", "total", map_from_arrays("words", "counts").alias("followers")
    )


def _build_local_stripes(
    known: _FrequentPhrases, lanes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), _BYTES_AT_ONCE
        ):
            stripes = _Phrases(batch["tag"][chunk], batch["text"][chunk]).stripes(known)
            yield from stripes.packets(lanes, batch["origin"][0]).to_batches()
    pa.default_memory_pool().release_unused()


def _combine_stripes(
    known: _FrequentPhrases, lanes: int, packets: pa.Table
) -> pa.Table:
    return _Stripes.merged(packets, known).packets(lanes, packets["origin"][0])


def _reduce_stripes(
    known: _FrequentPhrases, min_count: int, packets: pa.Table
) -> pa.Table:
    return _Stripes.merged(packets, known).frequent(min_count)


class _Phrases:
    """A tokenized batch of texts, with each word's language tag and its distance in words to the next delimiter."""

    def __init__(self, tags: pa.StringArray, texts: pa.StringArray):
        texts = pc.ascii_lower(texts)
        tags = tags.dictionary_encode()
        words = split_by_byte_mask(texts, _IN_WORD)
        self._vocabulary = pa.concat_arrays(
            [words.vocabulary, tags.dictionary, pa.array([_OTHER])]
        )
        self._codes, self._word_hashes = words.codes, hash_words(self._vocabulary)
        self._tags = np.repeat(tags.indices.to_numpy(), words.counts()) + len(
            words.vocabulary
        )
        break_offsets = np.flatnonzero(
            np.frombuffer(
                texts_to_bytes(texts)[0].tobytes().translate(_IS_BREAK.tobytes()), bool
            )
        )
        is_segment_start = np.zeros(len(words.codes) + 1, bool)
        is_segment_start[np.searchsorted(words.starts, break_offsets)] = (
            is_segment_start[words.offsets]
        ) = True
        segment_offsets = np.flatnonzero(is_segment_start)
        self._room = np.repeat(
            segment_offsets[1:], np.diff(segment_offsets)
        ) - np.arange(len(words.codes))

    def keys(self, length: int) -> list[np.ndarray]:
        """Return code columns for the tag and the ``length`` words starting at each position."""
        return [self._tags, *(np.roll(self._codes, -i) for i in range(length))]

    def hashes(self, length: int) -> np.ndarray:
        return key_hashes(self._word_hashes, self.keys(length))

    def stripes(self, known: _FrequentPhrases) -> _Stripes:
        may_be_frequent = known.may_hold(self.hashes(known.length)) & (
            self._room >= known.length
        )
        can_extend = np.roll(may_be_frequent, -1) & (self._room > known.length)
        followers = np.where(
            can_extend, np.roll(self._codes, -known.length), len(self._vocabulary) - 1
        )
        keys = [codes[may_be_frequent] for codes in self.keys(known.length)]
        followers = followers[may_be_frequent]
        return _Stripes(self._vocabulary, self._word_hashes, known, keys, followers)


class _Stripes:
    """A batch of stripes, stored as flat entries sorted by stripe. Words are compared by value, never by hash.

    Args:
        keys: One column of codes for the tag and one for each prefix word. Duplicate keys are merged.
        sizes, counts: The number of ``followers`` per key and the count of each follower. Both default to 1.
    """

    def __init__(
        self,
        vocabulary: pa.StringArray,
        word_hashes: np.ndarray,
        known: _FrequentPhrases,
        keys: list[np.ndarray],
        followers: np.ndarray,
        sizes: np.ndarray | int = 1,
        counts: np.ndarray | int = 1,
    ):
        stripe_ids = np.zeros(len(keys[0]), np.int64)
        for codes in keys:
            stripe_ids = (
                pa.array(stripe_ids << 32 | codes)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        representative_rows = np.empty(stripe_ids.max(initial=-1) + 1, np.int64)
        representative_rows[stripe_ids] = np.arange(len(stripe_ids))
        self._vocabulary = vocabulary
        self._keys = [codes[representative_rows] for codes in keys]

        entries = np.repeat(stripe_ids, sizes) << 32 | followers
        order = np.argsort(entries)
        run_starts = run_offsets(entries[order])[:-1]
        self._stripes, self._followers = np.divmod(entries[order[run_starts]], 1 << 32)
        self._counts = np.add.reduceat(
            np.broadcast_to(counts, len(order))[order], run_starts
        )

        hashes = key_hashes(word_hashes, self._keys)
        self._parts = known.parts_of(hashes)
        self._lots = (
            hashes[self._stripes]
            + word_hashes[self._followers] % self._parts[self._stripes]
        )

    @classmethod
    def merged(cls, packets: pa.Table, known: _FrequentPhrases) -> _Stripes:
        words = split_by_byte_mask(packets["words"].combine_chunks(), _IN_WORD)
        key_width = known.length + 1
        sizes, counts = (
            pc.list_flatten(packets[name]).to_numpy() for name in ("sizes", "counts")
        )
        starts = lengths_to_offsets(sizes + key_width)[:-1]
        keys = [words.codes[starts + i] for i in range(key_width)]
        followers = words.codes[concat_ranges(starts + key_width, sizes)]
        return cls(
            words.vocabulary,
            words.vocabulary_hashes(),
            known,
            keys,
            followers,
            sizes,
            counts,
        )

    def packets(self, lanes: int, origin: pa.Scalar) -> pa.Table:
        """Serialize the stripes into one row per lane. Using a multiple of ``lanes`` subdivides each lane."""
        sort_keys = np.sort(
            (self._lots % np.uint64(lanes)).view(np.int64) << 28
            | np.arange(len(self._lots))
        )
        lane_ids, order = np.divmod(sort_keys, 1 << 28)
        stripe_ids = self._stripes[order]
        key_width = len(self._keys)
        part_offsets = run_offsets(lane_ids, stripe_ids)
        row_offsets = run_offsets(lane_ids[part_offsets[:-1]])
        sizes = np.diff(part_offsets)
        starts = lengths_to_offsets(sizes + key_width)
        codes = np.empty(starts[-1], np.int32)
        codes[concat_ranges(starts[:-1] + key_width, sizes)] = self._followers[order]
        for i, key in enumerate(self._keys):
            codes[starts[:-1] + i] = key[stripe_ids[part_offsets[:-1]]]

        def to_list_array(
            offsets: np.ndarray, values: np.ndarray | pa.Array
        ) -> pa.ListArray:
            return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

        return pa.table(
            {
                "lane": lane_ids[part_offsets[row_offsets[:-1]]],
                "origin": pa.repeat(origin, len(row_offsets) - 1),
                "words": pc.binary_join(
                    to_list_array(starts[row_offsets], self._vocabulary.take(codes)),
                    " ",
                ),
                "sizes": to_list_array(row_offsets, sizes.astype(np.int32)),
                "counts": to_list_array(part_offsets[row_offsets], self._counts[order]),
            }
        )

    def frequent(self, min_count: int) -> pa.Table:
        """Return one row per frequent or salted (partial) stripe, with its frequent followers."""
        other_code = pc.index(self._vocabulary, _OTHER).as_py()
        is_frequent = (self._counts >= min_count) & (self._followers != other_code)
        num_stripes = len(self._parts)
        tags, *words = (self._vocabulary.take(codes) for codes in self._keys)
        totals = np.add.reduceat(self._counts, run_offsets(self._stripes)[:-1])
        columns = {
            "tag": tags,
            "prefix": (
                pc.binary_join_element_wise(*words, " ")
                if words
                else pa.repeat("", num_stripes)
            ),
            "total": totals,
            "words": build_list_array(
                self._vocabulary.take(self._followers[is_frequent]),
                self._stripes[is_frequent],
                num_stripes,
            ),
            "counts": build_list_array(
                self._counts[is_frequent], self._stripes[is_frequent], num_stripes
            ),
        }
        return pa.table(columns).filter((totals >= min_count) | (self._parts > 1))


@dataclass(frozen=True)
class _FrequentPhrases:
    """A Bloom filter of frequent phrases of one ``length``, with the number of ``parts`` per hot key in ``common``."""

    length: int
    occurrences: int
    cells: np.ndarray
    common: np.ndarray
    parts: np.ndarray
    other_parts: int = 1

    @classmethod
    def of_no_words(cls, occurrences: int) -> _FrequentPhrases:
        """Build the filter for the empty phrase. It occurs everywhere, so its stripe is partitioned by next word."""
        empty = np.empty(0, np.uint64)
        return cls(
            0, occurrences, ~np.zeros(1, np.uint64), empty, empty, other_parts=1 << 62
        )

    @classmethod
    def of(
        cls, phrases_df: DataFrame, length: int, filter_bytes: int
    ) -> _FrequentPhrases | None:
        num_phrases, occurrences = phrases_df.agg(count("*"), F.sum("count")).first()
        if not num_phrases:
            return None
        cells = np.zeros(
            math.ceil(min(num_phrases * _FILTER_BYTES_PER_PHRASE, filter_bytes) / 8),
            np.uint64,
        )
        hashed_df = phrases_df.mapInArrow(
            partial(_hash_phrases, length, len(cells)),
            "hash long, cell long, bits long, count long",
        )
        cell_masks = (
            hashed_df.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = (
            cell_masks["bits"].to_numpy().view(np.uint64)
        )
        num_parts = ceil(col("count") / occurrences * PARTS).alias("parts")
        hot_keys = hashed_df.select("hash", num_parts).filter("parts > 1").toArrow()
        return cls(
            length,
            occurrences,
            cells,
            *(column.to_numpy().view(np.uint64) for column in hot_keys.columns),
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cell_indices, bits = _bloom_filter_bits(hashes, len(self.cells))
        return self.cells[cell_indices] & bits == bits

    def parts_of(self, hashes: np.ndarray) -> np.ndarray:
        return np.append(self.parts, np.uint64(self.other_parts))[
            find_first_indices(hashes, self.common)
        ]


def _bloom_filter_bits(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each hash's 64-bit Bloom filter cell and a mask of its three bits in that cell."""
    one = np.uint64(1)
    bits = one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    return ((hashes >> 32) * np.uint64(cells) >> 32).view(np.int64), bits


def _hash_phrases(
    length: int, cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _Phrases(batch["tag"], batch["phrase"]).hashes(length)[::length].copy()
        cell_indices, bits = _bloom_filter_bits(hashes, cells)
        columns = {
            "hash": hashes.view(np.int64),
            "cell": cell_indices,
            "bits": bits.view(np.int64),
            "count": batch["count"],
        }
        yield pa.record_batch(columns)
