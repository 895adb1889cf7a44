"""Test collocation mining against a brute-force count of all n-grams."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from epiweave.llm import collocations, stripes
from epiweave.llm.collocations import mine_collocations, top_collocations
from epiweave.llm.stripes import MAX_FILTER_BYTES, count_stripes
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import create_df, collect_sorted_rows


def brute_force_collocations(
    rows, max_words: int, min_count: int, subsumed_from: int
) -> list[tuple]:
    counts, word_totals = Counter(), Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words, lang = re.findall(r"[^\x20\x09]+", segment), (
                "und" if lang is None else lang
            )
            word_totals[lang] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(words[i : i + length]))
                    for i in range(len(words) - length + 1)
                )
    frequent = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, subphrase)
        for (lang, words), count in frequent.items()
        for subphrase in (
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        )
        if subphrase != words and 100 * count >= subsumed_from * counts[lang, subphrase]
    }
    results = []
    for lang, words in frequent.keys() - subsumed:
        a, n = counts[lang, words], word_totals[lang]
        split_counts = [
            (counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        score, _, left, right = min(
            (1000 * a * n // (x * y), i, x, y) for i, (x, y) in enumerate(split_counts)
        )
        results.append((lang, " ".join(words), a, left, right, n, score))
    return sorted(results)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocab = [
        "a",
        "B",
        "c",
        "É",
        "é",
        "\U0001f600",
        "\uff5e",
        "x\u00a0y",
        "New York",
        "to be or not to be",
    ]
    vocab += ["e.g.", "z,", "\n", "\t", "?", "\x0b", *(f"w{i}" for i in range(12))]
    texts = [" ".join(rng.choices(vocab, k=rng.randrange(120))) for _ in range(250)]
    texts += [*EDGE_CASE_TEXTS, "la " * 50_000]
    records = [
        (doc_id, text, rng.choice(["en", "en", "und", None, ""]))
        for doc_id, text in enumerate(texts)
    ]
    return [*records, *records[:5], (None, "alone", "xx")]


@pytest.mark.parametrize(
    ("max_words", "min_count", "subsumed_from", "filter_bytes"),
    [
        (5, 6, 100, MAX_FILTER_BYTES),
        (5, 6, 100, 8),
        (3, 1, 60, MAX_FILTER_BYTES),
        (2, 20, 100, 64),
    ],
)
def test_collocations_match_brute_force(
    spark, rows, max_words, min_count, subsumed_from, filter_bytes
):
    docs = with_clashing_columns(documents(spark, rows))
    result = mine_collocations(
        docs, max_words, min_count, subsumed_from, filter_bytes=filter_bytes
    )
    assert collect_sorted_rows(result) == brute_force_collocations(
        rows, max_words, min_count, subsumed_from
    )


def test_multi_stage_stripe_shuffle_matches_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(stripes, "WORDS_PER_LANE", 2000)
    monkeypatch.setattr(stripes, "FAN_OUT", (2, 5))
    assert collect_sorted_rows(
        mine_collocations(documents(spark, rows).repartition(12), 3, 6)
    ) == brute_force_collocations(rows, 3, 6, 100)


def test_ranking_breaks_ties_by_count_then_byte_order(spark, rows):
    scored = brute_force_collocations(rows, 2, 1, 100)
    ties = [
        ("en", f"{char} tie", 7, 1, 1, 1, 10**9)
        for char in ("\U0001f600", "\uff5e", "z")
    ]
    schema = "lang string, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint"
    expected = []
    for lang in sorted({row[0] for row in scored}):
        ranked = sorted(
            (row for row in scored + ties if row[0] == lang),
            key=lambda r: (-r[6], -r[2], r[1].encode()),
        )
        expected += [
            (lang, rank, *row[1:]) for rank, row in enumerate(ranked[:25], start=1)
        ]
    assert (
        collect_sorted_rows(
            top_collocations(create_df(spark, schema, scored + ties), 25)
        )
        == expected
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    a = 10**13 + 1
    left = 10**13 + 3
    right = 3 * 10**13 + 7
    n = 10**15 - 1
    counts = [("en", "", n, {"p": left, "q": right}), ("en", "p", left, {"q": a})]
    stripes_df = spark.createDataFrame(
        counts, "lang string, prefix string, total long, followers map<string, long>"
    )
    monkeypatch.setattr(collocations, "count_stripes", lambda *_: stripes_df)
    score = 1000 * a * n // (left * right)
    assert collect_sorted_rows(mine_collocations(documents(spark, []))) == [
        ("en", "p q", a, left, right, n, score)
    ]


def test_frequent_prefix_stripe_is_sharded(spark):
    texts = [("en", " ".join(f"the w{i}x{j}" for j in range(100))) for i in range(100)]
    shards = count_stripes(
        create_df(spark, "lang string, text string", texts), 2, 1
    ).filter("prefix = 'the'")
    total, max_shard_size = shards.agg(F.sum("total"), F.max(size("followers"))).first()
    assert total == 10_000
    assert max_shard_size < 100


def test_input_without_frequent_phrases_returns_no_collocations(spark):
    for texts in ([], [(1, None), (2, "")], [(1, "too rare")]):
        assert (
            top_collocations(mine_collocations(documents(spark, texts)), 10).collect()
            == []
        )
