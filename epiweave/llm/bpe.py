"""Byte-level BPE without replaying merges: a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*, meaning
that encoding their concatenated bytes returns the same pair (Berglund and van der Merwe, 2023). The encoder
takes the longest token at each position, found in a single Aho-Corasick scan, and falls back to shorter ones
when adjacent tokens are incompatible. Dead-end positions are never revisited, so the running time is
linear in the text length.

Tokens are stored in the format training loaders read: little-endian unsigned 32-bit IDs, packed into bytes.
"""

from __future__ import annotations

import json
import math
import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from epiweave.llm.arrays import lengths_to_offsets, concat_ranges
from epiweave.llm.columns import with_fields
from epiweave.llm.texts import slices, valid_text

# Byte-level pre-tokenization pattern. Tokens never cross piece boundaries.
_PIECE = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The tokenizers library pre-tokenizes them as symbols.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
"""
_NEWER_UNICODE_CHAR = regex.compile(
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
    )
    + "]"
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_NO_TOKEN = _BEFORE_ALL_MERGES = -1
_REMEMBERED_KEYS = 400_000
_REMEMBERED_CHARACTERS = 5_000_000


class _BoundedCache(dict):
    """A cache that computes missing values on demand and evicts all entries when full."""

    def __init__(self, compute: Callable):
        self._compute, self._characters = compute, 0

    def __missing__(self, key):
        if len(self) >= _REMEMBERED_KEYS or self._characters >= _REMEMBERED_CHARACTERS:
            self.clear()
            self._characters = 0
        self._characters += len(key)
        value = self[key] = self._compute(key)
        return value


class Decoder:
    """Decodes token IDs using a contiguous buffer of token bytes and an offset table."""

    def __init__(self, vocab: list[bytes]):
        self._bytes = np.frombuffer(b"".join(vocab), np.uint8)
        self._offsets = lengths_to_offsets([*map(len, vocab), 0])

    def decode(self, tokens: bytes) -> str:
        ids = np.minimum(np.frombuffer(tokens, _TOKEN_ID_DTYPE), len(self._offsets) - 2)
        starts = self._offsets[ids]
        return (
            self._bytes[concat_ranges(starts, self._offsets[ids + 1] - starts)]
            .tobytes()
            .decode(errors="replace")
        )


class Tokenizer:
    """A BPE encoder and its ``decoder``, built from a vocabulary and ``merges`` (token ID pairs in rank order)."""

    def __init__(
        self,
        vocab: list[bytes],
        merges: list[tuple[int, int]],
        special_tokens: dict[str, int],
    ):
        self.decoder = Decoder(vocab)
        self._special = {
            text: struct.pack("<I", token) for text, token in special_tokens.items()
        }
        self._special_text = regex.compile(
            r"(\L<texts>)" if special_tokens else "(?!)",
            texts=special_tokens,
            ignore_unused=True,
        )
        self._lengths = [len(token_bytes) for token_bytes in vocab]
        self._ranks: dict[tuple[int, int], int] = {}
        self._made_at = {
            token: _BEFORE_ALL_MERGES
            for token, length in enumerate(self._lengths)
            if length == 1
        }
        self._parts: dict[int, tuple[int, int]] = {}
        self._learn_merges(vocab, merges)

        reachable = {vocab[token]: token for token in self._made_at}
        self._next_shorter = [_NO_TOKEN] * len(vocab)
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_bytes, token in reachable.items():
            self._matcher.add_word(token_bytes.decode("latin-1"), token)
            prefixes = (
                token_bytes[:length] for length in range(len(token_bytes) - 1, 0, -1)
            )
            self._next_shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable),
                _NO_TOKEN,
            )
        self._matcher.make_automaton()

    def _learn_merges(self, vocab: list[bytes], merges: list[tuple[int, int]]) -> None:
        """Record the merge that produces each token.

        A token is unreachable if an earlier merge always crosses the boundary between its parts.
        """
        token_ids = {token_bytes: token for token, token_bytes in enumerate(vocab)}
        for rank, (left, right) in enumerate(merges):
            if (
                left in self._made_at
                and right in self._made_at
                and self._stay_apart((left, right))
            ):
                token = token_ids[vocab[left] + vocab[right]]
                self._made_at[token], self._parts[token] = rank, (left, right)
            self._ranks.setdefault((left, right), rank)
        if any(
            self._made_at.get(part, rank) > rank
            for pair, rank in self._ranks.items()
            for part in pair
        ):
            raise ValueError(
                "A merge is listed before the merge that makes one of its parts"
            )

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes their merges in reverse rank order, checking that no merge across the boundary would apply first.
        """
        (left, right), rank_limit = pair, math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            if left_rank > right_rank:
                left, rank_limit = self._parts[left][1], left_rank
            elif right_rank == _BEFORE_ALL_MERGES:
                return True
            else:
                # Equal-rank merges apply left to right, so the boundary merge precedes the right token's merge.
                right = self._parts[right][0]
                rank_limit = right_rank + 1
        return False

    def _encode_piece(self, compatible: _BoundedCache, piece: str) -> bytes:
        byte_chars = piece.encode().decode("latin-1")
        lengths = self._lengths
        next_shorter = self._next_shorter
        longest_match = [_NO_TOKEN] * (len(byte_chars) + 1)
        for last_index, token in self._matcher.iter(byte_chars):
            longest_match[last_index + 1 - lengths[token]] = token
        tokens = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while token != _NO_TOKEN:
            end = position + lengths[token]
            if end not in dead_ends and (not tokens or compatible[tokens[-1], token]):
                tokens.append(token)
                position, token = end, longest_match[end]
                continue
            while next_shorter[token] == _NO_TOKEN:
                dead_ends.add(position)
                token = tokens.pop()
                position -= lengths[token]
            token = next_shorter[token]
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def encoder(self) -> Callable[[pa.StringArray], list[bytes]]:
        """Return a function that encodes texts. Its piece and pair compatibility caches are freed along with it."""
        return partial(
            self._encode,
            _BoundedCache(partial(self._encode_piece, _BoundedCache(self._stay_apart))),
        )

    def _encode(self, piece_cache: _BoundedCache, texts: pa.StringArray) -> list[bytes]:
        encoded = []
        for text, has_newer_unicode in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, _NEWER_UNICODE_CHAR.pattern).to_pylist(),
        ):
            pretokenize, parts = (
                _pretokenize_newer_unicode if has_newer_unicode else _PIECE.findall
            ), self._special_text.split(text)
            parts[::2] = [
                b"".join(map(piece_cache.__getitem__, pretokenize(part)))
                for part in parts[::2]
            ]
            parts[1::2] = [self._special[part] for part in parts[1::2]]
            encoded.append(b"".join(parts))
        return encoded


def _pretokenize_newer_unicode(text: str) -> list[str]:
    return [
        text[slice(*piece.span())]
        for piece in _PIECE.finditer(
            _NEWER_UNICODE_CHAR.sub("\N{REPLACEMENT CHARACTER}", text)
        )
    ]


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a Hugging Face tokenizers JSON file on the driver. Tasks receive the lookup tables, not the file.

    Raises:
        ValueError: If the tokenizer is not plain byte-level BPE.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores printable bytes as Latin-1 characters and maps the rest, including space, to U+0100 onwards.
    unprintable_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(unprintable_bytes, start=0x100))
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    vocab = {
        token: text.translate(unicode_to_byte).encode("latin-1")
        for text, token in model["vocab"].items()
    }
    vocab |= {token: text.encode() for text, token in special_tokens.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(model["vocab"][left], model["vocab"][right]) for left, right in pairs]
    return Tokenizer(
        [vocab.get(token, b"") for token in range(max(vocab) + 1)],
        merges,
        special_tokens,
    )


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text in full, adding ``tokens``, ``n_tokens`` and, if ``round_trip`` is set, ``decoded``.

    Null and empty texts produce no tokens. Special tokens are never inserted, but any that appear literally in a
    text map to their IDs. Each text is encoded independently of other rows regardless of length, and nearby duplicates
    are encoded only once. Other columns are preserved regardless of name, and empty input produces empty output.
    """
    field_types = {"tokens": "binary", "n_tokens": "long"} | (
        {"decoded": "string"} if round_trip else {}
    )

    # The output is several times larger than the input, so yield each slice's result before encoding the next.
    @arrow_udf(", ".join(map(" ".join, field_types.items())))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tokenizer.encoder()
        for texts in map(
            pa.Array.dictionary_encode, chain.from_iterable(map(slices, batches))
        ):
            encoded = encoder(texts.dictionary)
            columns = [
                pa.array(encoded, pa.binary()),
                pa.array(
                    [len(packed) // _TOKEN_ID_DTYPE.itemsize for packed in encoded]
                ),
            ]
            if round_trip:
                columns.append(
                    pa.array(map(tokenizer.decoder.decode, encoded), pa.string())
                )
            yield pa.StructArray.from_arrays(columns, list(field_types)).take(
                texts.indices
            )

    return with_fields(docs, encode(valid_text()), *field_types)


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``tokens`` into a ``decoded`` text column.

    Null decodes to an empty string, unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD. Each row is
    decoded in full and independently. Other columns are preserved, and empty input produces empty output.
    """
    decoder = tokenizer.decoder

    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return pa.array(
            [decoder.decode(tokens.as_py() or b"") for tokens in batch], pa.string()
        )

    return df.withColumn("decoded", decode("tokens"))
