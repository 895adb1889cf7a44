"""Test periodic run detection against a brute-force search over all periods."""

from __future__ import annotations

import os
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from epiweave.llm import jobs
from epiweave.llm.periodic import collapse_runs
from epiweave.llm.suffixes import SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows


def brute_force_runs(
    words: list[str], min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_repeats * period, min_words):
                periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((start, length, period) for (start, length), period in periods.items()),
        key=lambda run: run[::2],
    )


def remove_repeated_words(
    words: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in removed_positions]


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    """Generate a synthetic word sequence with nested repeats."""
    if not depth:
        return rng.choices("abé", k=rng.randrange(1, 3))
    parts = [
        generate_nested_repeats(rng, depth - 1) * rng.choice([1, 1, 2, 4, 5])
        for _ in range(rng.randint(1, 2))
    ]
    return [word for part in parts for word in part][rng.randrange(2) :]


def fibonacci_word(length: int) -> str:
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return " ".join(word[:length])


@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4))
def test_suffix_array_indexes_each_text_independently(texts):
    index = SuffixArray(
        np.array(sum(texts, []), np.int32), np.array([*map(len, texts)])
    )
    assert list(index.ranks[index.order]) == list(range(len(index.order)))
    for text, start in zip(texts, index.starts):
        ranks = sorted(index.ranks[start : start + len(text)])
        suffixes = [[*text[index.order[rank] - start :], 9] for rank in ranks]
        assert suffixes == sorted(suffixes)
        assert list(index.lcp[ranks]) == [
            len(os.path.commonprefix(pair)) for pair in pairwise([[], *suffixes])
        ]


@pytest.mark.parametrize(("min_repeats", "min_words"), [(4, 6), (2, 1), (3, 12)])
def test_runs_match_brute_force(spark, min_repeats, min_words):
    rng = random.Random(min_repeats)
    texts = [
        rng.choice([" ", "\n", " \t"]).join(generate_nested_repeats(rng))
        for _ in range(300)
    ]
    texts += [" ".join(rng.choices("ab", k=80)) for _ in range(100)] + [
        fibonacci_word(600),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = documents(spark, rows)
    result = collapse_runs(
        docs.withColumn("original", docs.text), min_repeats, min_words
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        words = split_words(row.original)
        runs = brute_force_runs(words, min_repeats, min_words)
        assert [*map(tuple, row.runs)] == runs
        assert split_words(row.text) == remove_repeated_words(words, runs)
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(split_words(row.text)),
        )
        assert runs or row.text == row.original


def test_very_long_texts_and_periods(spark):
    passage = " ".join(f"w{i}" for i in range(50_000))
    docs = documents(
        spark,
        [(1, "la " * 300_000 + "la di la da"), (2, f"so {' '.join([passage] * 4)} w0")],
    )
    result = collapse_runs(docs)
    assert collect_sorted_rows(result, "runs") == [
        ([(0, 300_001, 1)],),
        ([(1, 200_001, 50_000)],),
    ]
    assert collect_sorted_rows(result, "text") == [
        ("la di la da",),
        (f"so {passage} ",),
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_selects_most_repetitive_run_and_breaks_ties_by_position(spark):
    texts = [
        "a b " * 6 + "x " + "c " * 6,
        "a b c " * 4 + "a x " + "d e " * 4 + "d",
        "no loop",
        None,
    ]
    summary = jobs.describe_runs(collapse_runs(documents(spark, enumerate(texts))))
    assert [row[:6] for row in collect_sorted_rows(summary)] == [
        (0, 2, 0, 12, 2, 6000),
        (1, 2, 14, 9, 2, 4500),
        (2, 0, None, None, None, None),
        (3, 0, None, None, None, None),
    ]
    assert all(
        None not in row
        for row in collect_sorted_rows(summary, "runs_sha256", "collapsed_sha256")
    )


def test_handles_empty_input_and_clashing_columns(spark):
    assert collapse_runs(documents(spark, [])).collect() == []
    assert_clashing_columns_preserved(
        collapse_runs(
            with_clashing_columns(documents(spark, [(1, "a " * 9), (2, None)]))
        )
    )
