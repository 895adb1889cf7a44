from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from epiweave.llm.kneser_ney import DISCOUNT, EncodedTexts, code_lengths, probabilities
from epiweave.llm.languages import fit_language_identifier, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "ka": "ka ti no su me ra",
    "ak": "ak it on us em ar",
    "zh": "жи ло ма ну ше",
    "unseen": "kk tn sm aei rt",
}


def generate_text(rng: random.Random, language: str, num_words: int) -> str:
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def fit_model(spark, texts: list[str], **options):
    """Fit an identifier on `texts` plus a second language, and return the model for `texts`."""
    rows = [*((None, text, "own") for text in texts), (None, "itak", "other")]
    return fit_language_identifier(
        documents(spark, rows).repartition(3), **options
    ).models[1]


def reference_code_length(train_texts: list[str], text: str) -> float:
    def extract_ngrams(text):
        padded = "^^^" + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
        )
        return [padded[start : start + 4] for start in range(len(padded) - 3)]

    counts = {
        4: Counter(
            ngram for train_text in train_texts for ngram in extract_ngrams(train_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        observed = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        discounted = max(counts[len(ngram)][ngram] - DISCOUNT, 0)
        lower_order = probability(ngram[1:])
        return (
            (discounted + DISCOUNT * len(observed) * lower_order) / sum(observed)
            if observed
            else lower_order
        )

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text))


def test_code_lengths_match_reference_kneser_ney(spark):
    rng = random.Random(10)
    train_texts = [generate_text(rng, "ka", 20) for _ in range(30)] + [
        "kati " * 20_000,
        "xyz",
    ]
    texts = [
        generate_text(rng, "ka", 8),
        "",
        " 12, KA-ti!  ",
        "?",
        generate_text(rng, "ak", 5),
        "Жи",
        "xyz",
    ]
    bits = code_lengths(
        [fit_model(spark, train_texts, max_ngrams=600)], EncodedTexts(pa.array(texts))
    )[:, 0]
    assert bits == pytest.approx(
        [reference_code_length(train_texts, text) for text in texts], rel=1e-5
    )


@pytest.mark.parametrize("max_ngrams", [1000, 120])
def test_conditional_probabilities_sum_to_one(spark, caplog, max_ngrams):
    model = fit_model(
        spark, [generate_text(random.Random(11), "ka", 300)], max_ngrams=max_ngrams
    )
    assert 60 < sum(map(len, model.shares)) <= max_ngrams
    assert ("raise max_ngrams" in caplog.text) == (max_ngrams == 120)
    for ngram in next(EncodedTexts(pa.array(["kati xyz"])).ngrams()):
        continuations = (ngram >> 16 << 16) + np.arange(2**16, dtype=np.uint64)
        assert probabilities([model], continuations).sum() == pytest.approx(1, abs=1e-5)


def test_long_text_is_scored_without_truncation(spark):
    model = fit_model(spark, ["kati nosu", "mera"])
    bits_1, bits_2, bits_long = code_lengths(
        [model], EncodedTexts(pa.array(["kati no " * n for n in (1, 2, 600_001)]))
    )[:, 0]
    assert bits_long == pytest.approx(bits_1 + 600_000 * (bits_2 - bits_1))


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(12)
    rows = [
        (None, generate_text(rng, lang, rng.randint(5, 60)), lang)
        for lang in ("ka", "ak", "zh") * 900
    ]
    rows += [(1, text, "ka") for text in (None, "", "123")] + [
        (2, "kk tn", None),
        *rows[:9],
    ]
    return fit_language_identifier(
        with_clashing_columns(documents(spark, rows)), false_rejections=0.05
    )


def test_identifies_held_out_texts_and_rejects_unseen_language(spark, identifier):
    rng = random.Random(13)
    rows = [
        (0, generate_text(rng, lang, rng.randint(5, 60)), None, lang)
        for lang in [*SYLLABLES] * 200
    ]
    result = identify_languages(documents(spark, rows), identifier).toPandas()
    known = result[result.source != "unseen"]
    unseen = result[result.source == "unseen"]
    assert (known.lang_pred == known.source).all()
    assert known.score.between(0.9, 1).all()
    assert known.rejected.mean() <= 0.1
    assert unseen.rejected.all()
    assert set(unseen.lang_pred) <= {"ka", "ak", "zh"}


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    result = identify_languages(
        with_clashing_columns(
            documents(spark, enumerate([*EDGE_CASE_TEXTS, "\u0301", "𠀀"]))
        ),
        identifier,
    )
    for row in result.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred != "und",
            row.score > 0,
            row.cross_entropy is not None,
        ) == (has_letter,) * 3
    assert_clashing_columns_preserved(result)


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    docs = documents(spark, [(1, "kati", "b"), (2, "kati", "a")])
    tied = identify_languages(docs, fit_language_identifier(docs))
    assert (
        collect_sorted_rows(tied, "lang_pred", "score", "rejected")
        == [("a", 0.5, False)] * 2
    )
    empty_model = fit_language_identifier(documents(spark, []))
    assert (
        collect_sorted_rows(
            identify_languages(docs, empty_model), "lang_pred", "score", "rejected"
        )
        == [("und", 0.0, True)] * 2
    )
    assert identify_languages(documents(spark, []), empty_model).collect() == []
