"""Vectorized tokenization of text batches, with no per-word Python loop.

A *word* is a run of characters other than ASCII whitespace. A *term* is a lowercased run of letters and digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    trim,
)

from epiweave.llm.arrays import (
    distinct,
    build_list_array,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    run_offsets,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bounds task memory: temporary arrays are tens of times larger than the text processed at once.
SLICE_BYTES = 2 << 20

# Output schema of ``remove_words``.
WORD_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IS_TERM_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


def valid_text(column: str | Column = "text") -> Column:
    """Cast the column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(
        (col(column) if isinstance(column, str) else column).cast("string")
    )


def word_count(column: str | Column = "text") -> Column:
    """Count the words in each text, returning 0 for null."""
    return coalesce(regexp_count(column, lit(WORD_PATTERN)), lit(0)).cast("long")


def normalize_whitespace(column: str = "text") -> Column:
    """Collapse whitespace runs to a single space and trim the result. Nulls become empty strings."""
    return trim(
        regexp_replace(
            coalesce(column, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )


def fill_null_texts(texts: pa.Array | pa.ChunkedArray) -> pa.StringArray:
    texts = texts.cast(pa.string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.StringArray]:
    """Yield size-bounded batches in input order, without splitting any text. Nulls become empty strings."""
    for chunk in batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
    ):
        yield fill_null_texts(texts[chunk])
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def map_text_batches(
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    column: str | Column = "text",
) -> Column:
    """Apply ``func`` to the ``slices`` of a column as an Arrow UDF. It must return one value per text."""

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in slices(texts)])

    return apply(valid_text(column))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the texts' byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
    """Build a string array from concatenated UTF-8 bytes and the byte length of each text."""
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def hash_words(words: pa.StringArray, seed: int = 0) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes, repeat(seed)),
        np.uint64,
        len(word_bytes),
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded.

    Attributes:
        vocabulary: The distinct words.
        codes: Each word's index in the vocabulary, so equal codes mean equal words.
        starts, ends: Each word's byte offsets in the concatenated texts.
        offsets: The index of each text's first word, followed by the total word count.
    """

    vocabulary: pa.StringArray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def vocabulary_hashes(self, seed: int = 0) -> np.ndarray:
        return hash_words(self.vocabulary, seed)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a hash of each word that is deterministic across tasks."""
        return self.vocabulary_hashes(seed)[self.codes]

    def sets(self, code_map: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, code) pairs, after remapping codes with ``code_map`` if given."""
        pairs = distinct(
            parent_indices(self.counts()) << 32
            | (self.codes if code_map is None else code_map[self.codes])
        )
        return pairs >> 32, pairs & 0xFFFFFFFF


def split_words(texts: pa.StringArray) -> Words:
    return split_by_byte_mask(texts, _IS_WORD_BYTE)


def split_terms(texts: pa.StringArray) -> Words:
    return split_by_byte_mask(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "),
        _IS_TERM_BYTE,
    )


def split_by_byte_mask(texts: pa.StringArray, byte_mask: np.ndarray) -> Words:
    """Split texts into runs of word bytes, as defined by the 256-entry lookup table ``byte_mask``."""
    data, offsets = texts_to_bytes(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(byte_mask.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1]).astype(np.int32)
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]).astype(np.int32) + 1
    encoded = bytes_to_texts(data[is_word_byte], ends - starts).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def remove_words(
    texts: pa.StringArray, words: Words, positions: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Remove the words at ``positions`` from the texts, along with their trailing whitespace."""
    text_indices = words.owners(positions)
    run_bounds = run_offsets(positions - np.arange(len(positions)), text_indices)
    starts = positions[run_bounds[:-1]]
    lengths = np.diff(run_bounds)
    span_text_indices = text_indices[run_bounds[:-1]]
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[span_text_indices], lengths], ["start", "length"]
    )

    data, offsets = texts_to_bytes(texts)
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[starts + lengths],
        offsets[span_text_indices + 1],
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    retained_data = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_byte_counts = np.bincount(
        span_text_indices, byte_ends - byte_starts, len(texts)
    ).astype(np.int64)
    return {
        "text": bytes_to_texts(retained_data, np.diff(offsets) - removed_byte_counts),
        "n_words": words.counts()[: len(texts)],
        "n_removed": np.bincount(text_indices, minlength=len(texts)),
        "removed_spans": build_list_array(spans, span_text_indices, len(texts)),
    }
