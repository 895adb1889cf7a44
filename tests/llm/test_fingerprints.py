from __future__ import annotations

import math
import random
import struct
from collections import Counter

import numpy as np
import pytest
import regex
import xxhash

from epiweave.llm.arrays import GOLDEN_GAMMA, mix64
from epiweave.llm.fingerprints import (
    DEALS,
    SUBSETS_PER_DEAL,
    build_lexicon,
    fingerprint_similarity,
    match_key,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows


def extract_terms(text: str | None) -> set[str]:
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(16)
    return [f"The {generate_text(rng, 150)} of" for _ in range(300)]


@pytest.fixture(scope="module")
def lexicon(spark, texts):
    return build_lexicon(documents(spark, enumerate(texts)))


def compute_signature(terms: set[str]) -> str:
    hashes = sorted(xxhash.xxh3_64_intdigest(term.encode()) for term in terms)
    return (
        xxhash.xxh3_64_hexdigest(struct.pack(f"<{len(hashes)}Q", *hashes))
        if terms
        else ""
    )


def generate_band_subsets(band: set[str]) -> list[set[str]]:
    """Assign each term to one subset per round, indexed by the trailing zero count of its next random number."""
    subsets = [set() for _ in range(DEALS * SUBSETS_PER_DEAL)]
    for term in band:
        state = np.array([xxhash.xxh3_64_intdigest(term.encode())], np.uint64)
        for round_index in range(DEALS):
            state = mix64(state + GOLDEN_GAMMA)
            trailing_zeros = f"{state[0]:064b}"[::-1].index("1")
            subsets[
                round_index * SUBSETS_PER_DEAL
                + min(trailing_zeros, SUBSETS_PER_DEAL - 1)
            ].add(term)
    return subsets


def test_each_signature_hashes_distinct_terms_in_its_lexicon(spark, texts):
    texts = [
        *texts,
        *(" ".join(texts[length].split()[:length]) for length in range(40)),
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "w1 " * 900_000 + texts[0]]),
        (None, texts[1]),
        (0, texts[0]),
    ]
    doc_freqs = Counter(term for _, text in rows for term in extract_terms(text))
    band = {
        term
        for term, count in doc_freqs.items()
        if count > 1 and 3.3 <= math.log(len(rows) / count) <= 4
    }
    docs = with_clashing_columns(documents(spark, rows))
    result = with_fingerprints(docs, build_lexicon(docs, 3.3, 4))
    lexicons = [band, *generate_band_subsets(band), doc_freqs.keys() - band]
    for row in result.collect():
        terms = extract_terms(row.text)
        assert row.fingerprint.split(":") == [
            compute_signature(terms & lexicon) for lexicon in lexicons
        ]
    assert_clashing_columns_preserved(result)


def test_similarity_decreases_with_edit_size(spark, texts, lexicon):
    rng = random.Random(17)

    def mean_similarity(edit) -> float:
        pairs = create_df(
            spark,
            "one string, other string",
            [(a, edit(a, b)) for a, b in zip(texts, texts[1:])],
        )
        return np.mean(
            collect_sorted_rows(
                pairs.select(
                    fingerprint_similarity(
                        lexicon.fingerprint("one"), lexicon.fingerprint("other")
                    )
                )
            )
        )

    assert (
        mean_similarity(
            lambda text, _: ", ".join(sorted(text.upper().split() * 2)) + " the tpyo"
        )
        == 1
    )
    small_edit = mean_similarity(lambda text, _: replace_random_words(rng, text, 2))
    half_replaced = mean_similarity(
        lambda text, other: text[: len(text) // 2] + other[: len(text) // 2]
    )
    unrelated = mean_similarity(lambda _, other: other)
    assert 1 > small_edit > 0.5 > half_replaced > 0.05 > 0.01 > unrelated


def test_typo_in_short_text_does_not_affect_similarity_or_match_key(
    spark, texts, lexicon
):
    prefixes = [" ".join(texts[0].split()[:length]) for length in range(3, 12)]
    pairs = create_df(
        spark, "a string, b string", [(text, f"{text} tpyo") for text in prefixes]
    )
    left = lexicon.fingerprint("a")
    right = lexicon.fingerprint("b")
    assert set(
        collect_sorted_rows(
            pairs.select(
                fingerprint_similarity(left, right), match_key(left) == match_key(right)
            )
        )
    ) == {(1, True)}


def test_blank_texts_match_and_distinct_short_texts_differ(spark, lexicon):
    pairs = create_df(
        spark,
        "n bigint, a string, b string",
        [(1, None, "?!"), (2, "the of", "the"), (3, "", "of"), (4, "x", "y")],
    )
    scores = dict(
        collect_sorted_rows(
            pairs.select(
                "n",
                fingerprint_similarity(
                    lexicon.fingerprint("a"), lexicon.fingerprint("b")
                ),
            )
        )
    )
    assert (scores[1], scores[2] < 1, scores[3], scores[4]) == (1, True, 0, 0)


def test_accepts_empty_input_and_rejects_oversized_lexicon(spark, texts):
    assert with_fingerprints(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_terms"):
        build_lexicon(documents(spark, enumerate(texts)), max_terms=10)
