"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz et al., 2004).

The lexicon contains the terms that are neither common nor rare in the corpus. A text's signature is a hash of
its sorted, distinct lexicon terms, so it ignores word order, repetition, stop words and typos. Changing a single
lexicon term changes the signature, so a fingerprint also includes signatures for several random subsets of
the lexicon. The subsets decrease in size: large ones match only near-duplicates, while small ones are unlikely
to be affected by an edit and distinguish related texts from unrelated ones.

Terms outside the IDF range form a *secondary* lexicon (Kołcz and Chowdhury, 2008), whose signature comes last in
every fingerprint. It distinguishes texts that have no terms in the primary lexicon.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    lit,
    nullif,
    size,
    split,
    substring_index,
    try_divide,
    when,
    zip_with,
)

from epiweave.llm.arrays import GOLDEN_GAMMA, mix64
from epiweave.llm.texts import map_text_batches, slices, split_terms, valid_text

MAX_TERMS = 5_000_000
# The lexicon is randomly partitioned DEALS times, each time into subsets with 1/2, 1/4, 1/8, ... of its terms.
DEALS, SUBSETS_PER_DEAL = 6, 12

_SEPARATOR = ":"


@dataclass(frozen=True)
class Lexicon:
    """An I-Match lexicon, stored as a sorted array of term hashes."""

    hashes: np.ndarray

    def fingerprint(self, text: str | Column = "text") -> Column:
        """Return a text's colon-separated hex signatures. A subset with no matching terms has an empty signature."""
        return map_text_batches(self._sign, "string", text)

    def _sign(self, texts: pa.StringArray) -> pa.StringArray:
        words = split_terms(texts)
        hashes, ranks = np.unique(words.vocabulary_hashes(), return_inverse=True)
        doc_ids, term_ids = words.sets(ranks)
        in_lexicon = (
            np.searchsorted(self.hashes, hashes)
            < np.searchsorted(self.hashes, hashes, "right")
        )[term_ids]
        secondary = _digests(
            hashes[term_ids[~in_lexicon]], doc_ids[~in_lexicon], len(texts)
        )
        doc_ids = doc_ids[in_lexicon]
        term_ids = term_ids[in_lexicon]

        random_bits = hashes
        signatures = [_digests(hashes[term_ids], doc_ids, len(texts))]
        for _ in range(DEALS):
            random_bits = mix64(random_bits + GOLDEN_GAMMA)
            subsets = np.minimum(
                np.bitwise_count(~random_bits & (random_bits - 1)), SUBSETS_PER_DEAL - 1
            )[term_ids]
            for subset in range(SUBSETS_PER_DEAL):
                indices = np.flatnonzero(subsets == subset)
                signatures.append(
                    _digests(hashes[term_ids[indices]], doc_ids[indices], len(texts))
                )
        return pa.array(map(_SEPARATOR.join, zip(*signatures, secondary)), pa.string())


def _digests(term_hashes: np.ndarray, doc_ids: np.ndarray, num_docs: int) -> list[str]:
    data = term_hashes.astype("<u8").tobytes()
    spans = pairwise(
        (
            term_hashes.itemsize * np.searchsorted(doc_ids, np.arange(num_docs + 1))
        ).tolist()
    )
    return [
        xxhash.xxh3_64_hexdigest(data[start:end]) if end > start else ""
        for start, end in spans
    ]


def build_lexicon(
    docs: DataFrame,
    min_idf: float = 1.5,
    max_idf: float = 9.0,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Build a lexicon of the terms that occur in at least two rows and have an IDF from ``min_idf`` to ``max_idf``.

    IDF is ln(total rows / rows containing the term). Null texts and duplicate rows count as rows. For any corpus,
    the lexicon size is at most exp(``max_idf``) times the mean number of distinct terms per text.

    Raises:
        ValueError: If more than ``max_terms`` terms fall within the IDF range.
    """
    num_docs = docs.count()
    partial_counts = docs.select(valid_text().alias("text")).mapInArrow(
        _count_terms, "term long, texts long"
    )
    doc_freqs = partial_counts.groupBy("term").agg(F.sum("texts").alias("texts"))
    in_idf_range = col("texts").between(
        max(num_docs * math.exp(-max_idf), 2), num_docs * math.exp(-min_idf)
    )
    terms = doc_freqs.filter(in_idf_range).select("term").limit(max_terms + 1).toArrow()
    if len(terms) > max_terms:
        raise ValueError(
            f"More than {max_terms} terms lie in the band; lower max_idf or raise max_terms"
        )
    return Lexicon(np.sort(terms["term"].to_numpy().view(np.uint64)))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in map(split_terms, slices(batch["text"])):
            doc_freqs = np.bincount(words.sets()[1], minlength=len(words.vocabulary))
            yield pa.record_batch(
                {"term": words.vocabulary_hashes().view(np.int64), "texts": doc_freqs}
            )


def with_fingerprints(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full text. By default, the lexicon is built from ``docs``.

    The same algorithm applies at every text length, so identical texts and duplicate rows get identical fingerprints.
    Null texts and texts with no terms get a fingerprint of empty signatures. Other columns are preserved regardless
    of name, and empty input returns an empty DataFrame. Fingerprints are only comparable under the same lexicon.
    """
    return docs.withColumn(
        "fingerprint", (lexicon or build_lexicon(docs)).fingerprint()
    )


def match_key(fingerprint: str | Column) -> Column:
    """Return the near-duplicate grouping key: the full-lexicon signature, or the secondary one if that is empty."""
    return coalesce(
        nullif(substring_index(fingerprint, _SEPARATOR, 1), lit("")),
        _secondary_signature(fingerprint),
    )


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the fraction (0 to 1) of primary signatures that match, ignoring those empty in both fingerprints.

    If all are empty, return 1 if the secondary signatures match and 0 otherwise.
    """
    signatures = (
        F.slice(split(fingerprint, _SEPARATOR), 1, 1 + DEALS * SUBSETS_PER_DEAL)
        for fingerprint in (left, right)
    )
    matches = array_compact(
        zip_with(*signatures, lambda a, b: when((a != "") | (b != ""), a == b))
    )
    match_ratio = try_divide(size(array_remove(matches, False)), size(matches))
    return coalesce(
        match_ratio,
        (_secondary_signature(left) == _secondary_signature(right)).cast("double"),
    )


def _secondary_signature(fingerprint: str | Column) -> Column:
    return substring_index(fingerprint, _SEPARATOR, -1)
