from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from epiweave.llm.mixing import assign_cyclic_weights, sample_mix, mix_sources
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
    split_words,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = [None, "b", "B", "\U0001f600", "\uff5e", "", "b"]
    weights = assign_cyclic_weights(
        documents(spark, [(1, "", None, source) for source in sources]), (5, 2, 1)
    )
    assert collect_sorted_rows(weights) == [
        ("", 5),
        ("B", 2),
        ("b", 1),
        ("\uff5e", 5),
        ("\U0001f600", 2),
        (None, 1),
    ]


def test_excess_budget_is_redistributed_until_no_source_exceeds_capacity(spark):
    # The budget is 1,500 words. Capping a at 20 pushes b over its cap of 600, so c and null split the remaining 880.
    sizes = {"a": 10, "b": 300, "c": 345, None: 345}
    sources = [source for source, size in sizes.items() for _ in range(size // 5)]
    rows = [
        (doc_id, "one two\tthree\nfour five ", None, source)
        for doc_id, source in enumerate(sources)
    ]
    weights = create_df(
        spark,
        "source string, weight double",
        [("a", 5), ("b", 2), ("c", 1), (None, 1), ("absent", 9)],
    )
    mixed = mix_sources(documents(spark, rows), weights, [1.5])
    sampled_sizes = (
        sample_mix(mixed).groupBy("source", "source_size", "targets").agg(F.sum("size"))
    )
    assert collect_sorted_rows(sampled_sizes) == [
        ("a", 10, [20], 20),
        ("b", 300, [600], 600),
        ("c", 345, [440], 440),
        (None, 345, [440], 440),
    ]
    assert not any(
        keyword in get_physical_plan(mixed) for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("bucket_bits", [5, 12])
def test_threshold_sampling_matches_hash_sort_and_mixes_are_nested(spark, bucket_bits):
    rng = random.Random(8)
    budgets = [0, 0.2, 0.9, 1.5, 3]
    texts = ["w " * rng.randrange(200) for _ in range(900)] + [
        *EDGE_CASE_TEXTS,
        "long " * 3000,
    ]
    rows = [
        (n, text, None, rng.choice(["hot", "hot", "hot", "x", "y", None]))
        for n, text in enumerate(texts)
    ]
    docs = documents(spark, [*rows, (None, "no id", None, "x")]).repartition(
        bucket_bits
    )
    mixed = mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budgets, bucket_bits=bucket_bits
    )

    by_source = defaultdict(list)
    for row in mixed.orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 4)
    ).collect():
        assert row.size == len(split_words(row.text))
        assert row.copies == sorted(row.copies)
        assert (row.copies[0], row.copies[-1]) == (0, 2 if row.size else 0)
        by_source[row.source] += [row] * (row.size > 0)
    for group in by_source.values():
        cumulative_sizes = [0, *accumulate(row.size for row in group * 2)]
        for i, target in enumerate(group[0].targets):
            count = min(
                range(len(cumulative_sizes)),
                key=lambda n: abs(cumulative_sizes[n] - int(target + 0.5)),
            )
            assert [row.copies[i] for row in group] == [
                len(range(n, count, len(group))) for n in range(len(group))
            ]


def test_samples_duplicates_together_and_excludes_unweighted_or_empty_rows(spark):
    rows = [(1, "a b", None, "s")] * 2 + [
        (2, "c d e f", None, "s"),
        (3, None, None, "blank"),
        (4, "g h", None, "other"),
    ]
    weights = create_df(
        spark,
        "source string, weight double",
        [("s", 1), ("s", 1), ("blank", 1), ("other", None)],
    )
    docs = with_clashing_columns(documents(spark, rows)).withColumns(
        {"Size": lit("own"), "ticket": lit(1)}
    )
    mixed = mix_sources(docs, weights, [0.4])
    copies = [copies for _, (copies,) in collect_sorted_rows(mixed, "doc_id", "copies")]
    assert copies in ([1, 1, 0, 0, 0], [0, 0, 1, 0, 0])
    assert_clashing_columns_preserved(sample_mix(mixed))


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, [1])).collect() == []
