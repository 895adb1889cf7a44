"""Remove spans that duplicate an earlier document, using hashes of fixed-size blocks as anchors.

Every document is split into non-overlapping blocks of half the minimum match length, so any duplicate span
contains a whole block of its source. The blocks are indexed, every rolling window of the same width probes the
index, and each hit is extended in both directions by comparing the actual words. The extended hits of one
duplicate overlap, and their union is the maximal duplicate span.

Documents are hash-partitioned into *chunks* and the index into *shards*, both of bounded size. Texts are
compressed and shuffled once, and each later pass reuses that shuffle:

1. Each chunk sends its deduplicated anchors to the shards; see :mod:`epiweave.llm.anchors`.
2. Each shard notifies the chunks containing a block of the other chunks that matched it (the requesters).
3. The source chunks send each requester an excerpt: the matched blocks plus a margin for extension.
4. The requesters extend their hits and remove the duplicate spans.

An anchor shared by many blocks, as in boilerplate, is a hot key (*crowded*). Comparing every hit with every block
would be quadratic, so both sides first expand it to all surrounding windows of the minimum match length, then
join on a 96-bit hash of each window. This costs one row per chunk, however many documents share the window. The
earliest document is found by two-stage aggregation, starting within bounded groups of chunks (*lanes*).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from epiweave.llm.anchors import PACKETS, ShardRouting
from epiweave.llm.arrays import (
    span_mask,
    distinct,
    equi_join_indices,
    key_hashes,
    find_first_indices,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from epiweave.llm.columns import apply_per_group
from epiweave.llm.texts import (
    WORD_REMOVAL_SCHEMA,
    texts_to_bytes,
    remove_words,
    map_text_batches,
    split_words,
    valid_text,
    fill_null_texts,
)
from epiweave.operators.joins import null_safe_join, union_tables
from epiweave.workspace import materialize

CHUNK_BYTES = 6 << 20
# An anchor with more blocks than this is treated as a hot key. This affects performance only, never the result.
CROWDED_ABOVE = 3
LANE_BITS = 12

_ROW_BYTES = 64
_HITS = "chunk int, anchor long, asker int"
_EXCERPTS = "chunk int, source_id long, lead int, blocks int, excerpt string"
_EXTENDED = "chunk int not null, doc_id long, window long not null, check int not null"


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 13, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are compared without normalisation, and against the original input rather than the deduplicated output.
    Each output row contains the shortened ``text``, the original ``n_words``, ``n_removed``, and the ``removed_spans``
    as zero-based word offsets. Words are removed with their trailing whitespace; everything else is unchanged.

    A null text stays null and has no words. A row with a null id is neither deduplicated nor used as a source.
    Rows with equal ids, including duplicate rows, are not deduplicated against each other, and repeats within a
    document are kept. Texts of any length are searched in full, other columns are preserved regardless of name,
    and empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    rows = docs.select(
        xxhash64("doc_id", "text").alias("lot"),
        col("doc_id").cast("long").alias("doc_id"),
        valid_text().alias("text"),
        struct("*").withField("text", lit("")).alias("row"),
    )
    size = F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)
    stats = rows.groupBy("lot").agg(
        size.alias("size"), ((count("*") > 1) & (size > chunk_bytes)).alias("is_heavy")
    )
    total_bytes, has_skew = stats.agg(F.sum("size"), bool_or("is_heavy")).first()
    n_chunks = max(
        math.ceil((total_bytes or 0) / chunk_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    search = _DuplicateSpanSearch(min_words, ShardRouting(n_chunks))
    result = (
        _remove_spans_skew_aware(rows, stats.filter("is_heavy"), search)
        if has_skew
        else _remove_spans(rows, search)
    )
    row = col("row")
    for name in result.drop("row").columns:
        row = row.withField(name, col(name))
    return result.select(row.alias("row")).select("row.*")


def _remove_spans(rows: DataFrame, search: _DuplicateSpanSearch) -> DataFrame:
    """Return each ``row`` with its deduplicated text."""
    chunk = pmod("lot", lit(search.route.shards)).cast("int").alias("chunk")
    compressed = when(
        col("text").isNotNull(), map_text_batches(_compress_texts, "binary")
    ).alias("text")
    chunked = rows.select(chunk, "doc_id", compressed, "row")
    anchors = search.route.deliver(
        apply_per_group(chunked, ["chunk"], search.announce, PACKETS)
    )
    hits = apply_per_group(anchors, ["shard"], search.probe, _HITS)
    excerpts = _cogroup_by_chunk(chunked, hits, search.excerpts, _EXCERPTS)
    windows = _with_earliest_source(
        _cogroup_by_chunk(chunked, hits, search.extend_crowded, _EXTENDED)
    )
    schema = StructType(
        [chunked.schema["row"], *StructType.fromDDL(WORD_REMOVAL_SCHEMA)]
    )
    return _cogroup_by_chunk(
        chunked, union_tables([excerpts, windows]), search.cut, schema
    )


def _with_earliest_source(windows: DataFrame) -> DataFrame:
    """Add each window's earliest document as ``source_id``, taking the minimum per lane and then across lanes."""
    keys = ["window", "check", "lane"]
    salted = windows.withColumn("lane", shiftright("chunk", LANE_BITS)).repartition(
        *keys
    )
    # Both branches use every column so that they reuse one shuffle instead of each searching the texts.
    lane_mins = salted.groupBy(*keys).agg(
        F.min("doc_id").alias("doc_id"), F.min("chunk").alias("chunk")
    )
    earliest = (
        F.min("doc_id").over(Window.partitionBy("window", "check")).alias("earliest")
    )
    sources = lane_mins.select(
        "window", "check", shiftright("chunk", LANE_BITS).alias("lane"), earliest
    )
    return salted.join(sources, keys).select(
        "chunk", "window", "check", least("doc_id", "earliest").alias("source_id")
    )


def _remove_spans_skew_aware(
    rows: DataFrame, skewed_keys: DataFrame, search: _DuplicateSpanSearch
) -> DataFrame:
    """Like ``_remove_spans``, but search a row only once if its duplicates alone would exceed the chunk size."""
    rows = rows.join(
        materialize(skewed_keys.select("lot", "is_heavy"), "heavy-rows"), "lot", "left"
    )
    dedup_key = struct("doc_id", sha2("text", 256).alias("digest"))
    rows = rows.withColumn("identity", when(col("is_heavy"), dedup_key)).drop(
        "is_heavy"
    )
    skewed = rows.filter("identity IS NOT NULL")
    deduplicated = union_tables(
        [rows.filter("identity IS NULL"), skewed.drop("row").distinct()]
    )
    result = _remove_spans(
        deduplicated.withColumn("row", struct("row", "identity")).drop("identity"),
        search,
    )
    result = materialize(
        result.withColumns({"identity": col("row.identity"), "row": col("row.row")}),
        "shortened",
    )
    joined = null_safe_join(
        skewed.select("row", "identity"),
        result.drop("row").dropna(subset="identity"),
        ["identity"],
    )
    return union_tables([result.filter("identity IS NULL"), joined]).drop("identity")


def _cogroup_by_chunk(
    chunked: DataFrame, messages: DataFrame, func: Callable, schema: str | StructType
) -> DataFrame:
    """Cogroup documents and messages by chunk, and apply ``func`` to each group."""
    cogrouped = chunked.groupBy("chunk").cogroup(messages.groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda docs, chunk_messages: func(docs, chunk_messages), schema
    )


def _compress_texts(texts: pa.StringArray) -> pa.BinaryArray:
    return pa.array(
        map(zstandard.ZstdCompressor(1).compress, texts.cast(pa.binary()).to_pylist()),
        pa.binary(),
    )


def _decompress_texts(texts: pa.ChunkedArray) -> pa.StringArray:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [decompress(text) if text else b"" for text in texts.to_pylist()], pa.binary()
    ).view(pa.string())


class _Passages:
    """A chunk's documents followed by any excerpts from other chunks. Positions are word indices across all of them."""

    def __init__(
        self, docs: pa.Table, min_words: int, excerpts: pa.Table | None = None
    ):
        texts = [_decompress_texts(docs["text"])]
        ids = [docs["doc_id"].fill_null(0).to_numpy()]
        if excerpts is not None:
            texts.append(fill_null_texts(excerpts["excerpt"]))
            ids.append(excerpts["source_id"].to_numpy())
        self.texts = pa.concat_arrays(texts)
        self.ids = np.concatenate(ids)
        self.words = split_words(self.texts)
        self.hashes = self.words.hashes()
        self.firsts, counts = (
            self.words.offsets[: len(docs)],
            self.words.counts()[: len(docs)],
        )
        self.usable = np.where(
            docs["doc_id"].is_valid().to_numpy() & (counts >= min_words), counts, 0
        )

    def windows(self, width: int) -> np.ndarray:
        return concat_ranges(self.firsts, np.maximum(self.usable - width + 1, 0))

    def blocks(self, width: int) -> np.ndarray:
        return _strided_ranges(width, self.firsts, self.usable // width)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return self.words.owners(positions)

    def checks(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return a 32-bit checksum of the window at each position, independent of its primary hash."""
        hashes = self.words.vocabulary_hashes(seed=1)
        return key_hashes(
            hashes, [self.words.codes[positions + offset] for offset in range(width)]
        ).astype(np.int32)

    def agreement(
        self, left: np.ndarray, right: np.ndarray, step: int, most: int
    ) -> np.ndarray:
        """Count matching words, up to ``most``: forward from two positions (step 1) or back from before them (-1)."""
        bounds = self.words.offsets[1:] if step > 0 else self.words.offsets
        max_lengths = np.minimum(
            abs(bounds[self.owners(left)] - left),
            abs(bounds[self.owners(right)] - right),
        )
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        for length in range(most):
            offset = length if step > 0 else -length - 1
            active = active[max_lengths[active] > length]
            active = active[
                self.words.codes[left[active] + offset]
                == self.words.codes[right[active] + offset]
            ]
            lengths[active] += 1
        return lengths


def _strided_ranges(step: int, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.repeat(starts, counts) + step * concat_ranges(
        np.zeros_like(starts), counts
    )


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """The per-group functions for each pass. An anchor packs a shard id followed by 32 bits of its words' hash."""

    min_words: int
    route: ShardRouting

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def margin(self) -> int:
        """Maximum extension of a hit, in words. A longer match contains the next block, which produces its own hit."""
        return self.min_words - self.block

    def _anchors(self, passages: _Passages) -> np.ndarray:
        return (
            window_hashes(passages.hashes, self.block)
            % np.uint64(self.route.shards << 32)
        ).view(np.int64)

    def announce(self, docs: pa.Table) -> pa.Table:
        """Route a chunk's block anchors (with enough copies to detect hot keys) and other window anchors to shards."""
        passages = _Passages(docs, self.min_words)
        anchors = self._anchors(passages)
        blocks, counts = np.unique(
            anchors[passages.blocks(self.block)], return_counts=True
        )
        probes = distinct(anchors[passages.windows(self.block)])
        capped_blocks = np.repeat(blocks, np.minimum(counts, CROWDED_ABOVE + 1))
        return self.route.send(
            docs["chunk"][0].as_py(),
            capped_blocks,
            np.delete(probes, np.searchsorted(probes, blocks)),
        )

    def probe(self, shard: pa.Table) -> pa.Table:
        """Return the requesters (``asker``) that matched each chunk's blocks. A null ``asker`` marks a hot anchor."""

        def lookup_hits(keys: np.ndarray, chunks: np.ndarray) -> np.ndarray:
            entries = find_first_indices(keys, index).astype(np.int64)
            return distinct((entries << 32 | chunks)[entries >= 0])

        blocks, probes = self.route.receive(shard)
        index, block_counts = np.unique(blocks[0], return_counts=True)
        sources = lookup_hits(*blocks)
        requests = np.concatenate([sources, lookup_hits(*probes)])
        is_hot = block_counts[requests >> 32] > CROWDED_ABOVE
        hot_hits = requests[is_hot]
        requests = requests[~is_hot]
        request_idx, source_idx = equi_join_indices(requests >> 32, sources >> 32)
        is_remote = requests[request_idx] != sources[source_idx]
        recipients = np.concatenate([sources[source_idx[is_remote]], hot_hits])
        requesters = [
            pa.array(requests[request_idx[is_remote]].astype(np.int32)),
            pa.nulls(len(hot_hits), pa.int32()),
        ]
        anchor = shard["shard"][0].as_py() << 32 | index[recipients >> 32].astype(
            np.int64
        )
        return pa.table(
            {
                "chunk": recipients.astype(np.int32),
                "anchor": anchor,
                "asker": pa.concat_arrays(requesters),
            }
        )

    def excerpts(self, docs: pa.Table, hits: pa.Table) -> pa.Table:
        """Extract each run of ``blocks`` a requester matched, with ``lead`` words before it and a trailing margin."""
        passages = _Passages(docs, self.min_words)
        requests = hits.filter(hits["asker"].is_valid())
        positions = passages.blocks(self.block)
        request_idx, block_idx = equi_join_indices(
            requests["anchor"].to_numpy(), self._anchors(passages)[positions]
        )
        request_keys = np.sort(
            requests["asker"].to_numpy()[request_idx].astype(np.int64) << 32
            | positions[block_idx]
        )
        positions = request_keys & 0xFFFFFFFF
        runs = run_offsets(
            request_keys - self.block * np.arange(len(request_keys)),
            passages.owners(positions),
        )
        run_starts = positions[runs[:-1]]
        block_counts = np.diff(runs)
        words = passages.words
        doc_idx = passages.owners(run_starts)
        starts = np.maximum(run_starts - self.margin, words.offsets[doc_idx])
        ends = np.minimum(
            run_starts + block_counts * self.block + self.margin,
            words.offsets[doc_idx + 1],
        )
        data = texts_to_bytes(passages.texts)[0].tobytes()
        spans = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
        return pa.table(
            {
                "chunk": (request_keys[runs[:-1]] >> 32).astype(np.int32),
                "source_id": passages.ids[doc_idx],
                "lead": (run_starts - starts).astype(np.int32),
                "blocks": block_counts.astype(np.int32),
                "excerpt": pa.array(
                    [data[start:end] for start, end in spans], pa.string()
                ),
            }
        )

    def extend_crowded(self, docs: pa.Table, hits: pa.Table) -> pa.Table:
        """Return the distinct ``min_words`` windows around a chunk's hot anchors, each with its earliest document."""
        passages = _Passages(docs, self.min_words)
        hot_hits = hits.filter(hits["asker"].is_null())
        hot_pos = np.flatnonzero(
            find_first_indices(self._anchors(passages), hot_hits["anchor"].to_numpy())
            >= 0
        )
        starts = passages.windows(self.min_words)
        starts = starts[
            span_mask(
                len(passages.hashes), np.maximum(hot_pos - self.margin, 0), hot_pos + 1
            )[starts]
        ]
        hashes = window_hashes(passages.hashes, self.min_words)[starts].view(np.int64)
        checksums = passages.checks(starts, self.min_words)
        windows = pa.table(
            {
                "doc_id": passages.ids[passages.owners(starts)],
                "window": hashes,
                "check": checksums,
            }
        )
        earliest = windows.group_by(["window", "check"], use_threads=False).aggregate(
            [("doc_id", "min")]
        )
        chunk = pa.repeat(docs["chunk"][0], len(earliest))
        return earliest.rename_columns({"doc_id_min": "doc_id"}).append_column(
            "chunk", chunk
        )

    def cut(self, docs: pa.Table, candidates: pa.Table) -> pa.Table:
        is_excerpt = candidates["excerpt"].is_valid()
        excerpts = candidates.filter(is_excerpt)
        windows = candidates.filter(pc.invert(is_excerpt))
        passages = _Passages(docs, self.min_words, excerpts)
        starts, ends = np.hstack(
            [
                self._extended_hits(passages, excerpts),
                self._crowded_hits(passages, windows),
            ]
        )
        removed = np.flatnonzero(span_mask(len(passages.hashes), starts, ends))
        result = remove_words(passages.texts[: len(docs)], passages.words, removed)
        return pa.table(
            {
                "row": docs["row"],
                **result,
                "text": pc.if_else(docs["text"].is_valid(), result["text"], None),
            }
        )

    def _extended_hits(
        self, passages: _Passages, excerpts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend hits on local and excerpt blocks, and return the spans that match an earlier document."""
        run_starts = (
            passages.words.offsets[len(passages.firsts) : -1]
            + excerpts["lead"].to_numpy()
        )
        excerpt_blocks = _strided_ranges(
            self.block, run_starts, excerpts["blocks"].to_numpy()
        )
        blocks = np.concatenate([passages.blocks(self.block), excerpt_blocks])
        anchors = self._anchors(passages)
        probes = passages.windows(self.block)
        _, anchor_idx, block_counts = np.unique(
            anchors[blocks], return_inverse=True, return_counts=True
        )
        blocks = blocks[block_counts[anchor_idx] <= CROWDED_ABOVE]
        probe_idx, block_idx = equi_join_indices(anchors[probes], anchors[blocks])
        probe_pos = probes[probe_idx]
        source_pos = blocks[block_idx]
        is_later = (
            passages.ids[passages.owners(probe_pos)]
            > passages.ids[passages.owners(source_pos)]
        )
        probe_pos = probe_pos[is_later]
        source_pos = source_pos[is_later]
        backward_len = passages.agreement(probe_pos, source_pos, -1, self.margin)
        forward_len = passages.agreement(
            probe_pos, source_pos, 1, self.block + self.margin
        )
        is_duplicate = backward_len + forward_len >= self.min_words
        return (probe_pos - backward_len)[is_duplicate], (probe_pos + forward_len)[
            is_duplicate
        ]

    def _crowded_hits(
        self, passages: _Passages, windows: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = passages.windows(self.min_words)
        hashes = window_hashes(passages.hashes, self.min_words)[starts].view(np.int64)
        local_idx, source_idx = equi_join_indices(hashes, windows["window"].to_numpy())
        starts = starts[local_idx]
        is_match = (
            passages.checks(starts, self.min_words)
            == windows["check"].to_numpy()[source_idx]
        )
        starts = starts[
            is_match
            & (
                passages.ids[passages.owners(starts)]
                > windows["source_id"].to_numpy()[source_idx]
            )
        ]
        return starts, starts + self.min_words
