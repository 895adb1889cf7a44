"""Interpolated Kneser-Ney character 4-gram models (Chen and Goodman, 1999), stored in sorted hash arrays.

Text is lowercased and the separators between words are collapsed to a single space. Each character is encoded as a
16-bit symbol and each n-gram is packed into a 64-bit integer with its last symbol in the lowest bits, so its context
can be extracted with a shift and its suffix with a mask.
"""

from __future__ import annotations

import logging
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, shiftrightunsigned

from epiweave.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from epiweave.operators.joins import null_safe_join, union_tables
from epiweave.workspace import materialize

log = logging.getLogger(__name__)

ORDER = 4
DISCOUNT = 0.75

_SYMBOL_BITS = 16
_START, _SPACE = 0, ord(" ")
# Letters beyond 16 bits share symbols in the surrogate and private use ranges, which contain no letters.
_SPARE_SYMBOLS = range(0xD800, 0xF900)
_NGRAM_BATCH_SIZE = 1 << 21
_STEPS_PER_DOUBLING = 16


def _char_to_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point >> _SYMBOL_BITS == 0
        else _SPARE_SYMBOLS[code_point % len(_SPARE_SYMBOLS)]
    )


class EncodedTexts:
    """Texts encoded as symbols, each padded with leading start symbols and a trailing space."""

    def __init__(self, texts: pa.StringArray):
        joined = "".join(f"{' ' * (ORDER - 1)}{text} " for text in texts.to_pylist())
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + ORDER)[:-1]
        alphabet = pc.unique(code_points).to_pylist()
        symbol_lookup = np.zeros(max(alphabet) + 1, np.uint16)
        is_letter = np.zeros(max(alphabet) + 1, bool)
        symbol_lookup[alphabet] = [
            _char_to_symbol(chr(code_point)) for code_point in alphabet
        ]
        is_letter[alphabet] = [chr(code_point).isalpha() for code_point in alphabet]
        self.has_letter = np.logical_or.reduceat(is_letter.take(code_points), starts)

        symbols = symbol_lookup.take(code_points)
        symbols[concat_ranges(starts, np.full(len(starts), ORDER - 1))] = _START
        keep_mask = (symbols != _SPACE) | (np.roll(symbols, 1) > _SPACE)
        self._symbols = symbols[keep_mask]
        self.lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64) - (ORDER - 1)

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the n-gram ending at each character, in bounded batches; ``lengths`` gives the count per text."""
        for start in range(ORDER - 1, len(self._symbols), _NGRAM_BATCH_SIZE):
            last_symbols = self._symbols[start : start + _NGRAM_BATCH_SIZE]
            packed = np.empty((len(last_symbols), ORDER), "<u2")
            for lag in range(ORDER):
                packed[:, lag] = self._symbols[
                    start - lag : start - lag + len(last_symbols)
                ]
            yield packed.view("<u8")[last_symbols != _START, 0]


class _HashArray:
    """A lookup table from n-grams to floats, stored as parallel hash and value arrays sorted by hash."""

    def __init__(self, ngrams: np.ndarray, values: np.ndarray):
        hashes = mix64(ngrams)
        sort_indices = np.argsort(hashes)
        self.hashes = hashes[sort_indices]
        self.values = values[sort_indices].astype(np.float32)

    def __len__(self) -> int:
        return len(self.hashes)

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not self:
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, starting with unigrams."""

    shares: tuple[_HashArray, ...]
    backoffs: tuple[_HashArray, ...]


def _ngram_suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _SYMBOL_BITS * order) - 1)


def estimate(counts: DataFrame, max_ngrams: int) -> dict[str, CharacterModel]:
    """Estimate one model per ``lang`` from the ``count`` of each highest-order ``ngram``.

    Lower orders use continuation counts (the number of distinct preceding characters). These counts and the context
    totals are aggregated over all n-grams. The rarest are then pruned only if the models exceed ``max_ngrams``.
    """
    count = col("count")
    counts_by_order = [
        counts.select("lang", "ngram", "count", lit(ORDER).alias("order"))
    ]
    for order in range(ORDER - 1, 0, -1):
        suffix = col("ngram").bitwiseAND((1 << _SYMBOL_BITS * order) - 1).alias("ngram")
        counts_by_order.append(
            counts_by_order[-1]
            .groupBy("lang", suffix)
            .count()
            .withColumn("order", lit(order))
        )
    context_window = Window.partitionBy(
        "lang", "order", shiftrightunsigned("ngram", _SYMBOL_BITS)
    )
    ngram_probs = union_tables(counts_by_order).withColumn(
        "share", (count - DISCOUNT) / F.sum(count).over(context_window)
    )
    table = (
        _prune_ngrams(materialize(ngram_probs, "shares"), max_ngrams)
        .select("lang", "order", "ngram", "share")
        .toArrow()
    )
    return {
        lang: _build_model(table.filter(pc.field("lang") == lang))
        for lang in sorted(table["lang"].unique().to_pylist())
    }


def _prune_ngrams(ngram_probs: DataFrame, max_ngrams: int) -> DataFrame:
    """Keep at most ``max_ngrams`` n-grams, preferring the highest relative frequency within each language and order."""
    if (n_total := ngram_probs.count()) <= max_ngrams:
        return ngram_probs
    totals = ngram_probs.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    rarity = floor(log2(col("total") / col("count")) * _STEPS_PER_DOUBLING)
    bucketed = null_safe_join(ngram_probs, totals, ["lang", "order"]).withColumn(
        "rarity", rarity
    )
    n_kept = 0
    for rarity_cutoff, bucket_size in sorted(
        bucketed.groupBy("rarity").agg(F.count("*")).collect()
    ):
        if n_kept + bucket_size > max_ngrams:
            break
        n_kept += bucket_size
    log.warning(
        "The language models keep %d of %d n-grams; raise max_ngrams to keep more",
        n_kept,
        n_total,
    )
    return bucketed.filter(col("rarity") < rarity_cutoff)


def _build_model(table: pa.Table) -> CharacterModel:
    """Build a model whose backoff weights are each context's leftover probability mass, so probabilities sum to one."""
    discounted_probs, backoffs = [], []
    for order in range(1, ORDER + 1):
        order_table = table.filter(pc.field("order") == order).sort_by("ngram")
        ngrams = order_table["ngram"].to_numpy().view(np.uint64)
        probs = order_table["share"].to_numpy()
        contexts, context_indices = np.unique(
            ngrams >> _SYMBOL_BITS, return_inverse=True
        )
        discounted_probs.append(_HashArray(ngrams, probs))
        backoffs.append(_HashArray(contexts, 1 - np.bincount(context_indices, probs)))
    return CharacterModel(tuple(discounted_probs), tuple(backoffs))


def probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray, order: int = ORDER
) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, under each model."""
    if order == 0:
        return np.full((len(models), len(ngrams)), 2.0**-_SYMBOL_BITS)
    suffixes, suffix_indices = np.unique(
        _ngram_suffixes(ngrams, order - 1), return_inverse=True
    )
    result = probabilities(models, suffixes, order - 1).take(suffix_indices, axis=1)
    ngram_hashes = mix64(ngrams)
    context_hashes = mix64(ngrams >> _SYMBOL_BITS)
    for model, probs in zip(models, result):
        probs *= model.backoffs[order - 1].get(context_hashes, 1)
        probs += model.shares[order - 1].get(ngram_hashes, 0)
    return result


def code_lengths(
    models: Sequence[CharacterModel], encoded_texts: EncodedTexts
) -> np.ndarray:
    """Return the code length in bits (negative log2 likelihood) of each text under each model."""
    bits = np.zeros((len(encoded_texts.lengths), len(models)))
    offsets = lengths_to_offsets(encoded_texts.lengths)
    for ngrams in encoded_texts.ngrams():
        batch_offsets = np.clip(offsets, 0, len(ngrams))
        text_indices = np.flatnonzero(np.diff(batch_offsets))
        dict_encoded = pa.array(ngrams).dictionary_encode()
        ngram_indices = dict_encoded.indices.to_numpy().astype(np.intp)
        for model_index, ngram_bits in enumerate(
            -np.log2(probabilities(models, dict_encoded.dictionary.to_numpy()))
        ):
            bits[text_indices, model_index] += np.add.reduceat(
                ngram_bits.take(ngram_indices), batch_offsets[text_indices]
            )
        offsets = offsets - len(ngrams)
    return bits
