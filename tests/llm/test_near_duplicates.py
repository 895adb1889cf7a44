from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from epiweave.llm import crowds, near_duplicates
from epiweave.llm.minhash import SimilarityConfig
from epiweave.llm.near_duplicates import drop_near_duplicates, similarity_classes
from epiweave.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows


def shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_near_duplicates(rows: list[tuple], threshold_pct: int = 80) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]
    link_counts = Counter()
    classes = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts.update([left, right])
            merged = classes[left] | classes[right]
            for member in merged:
                classes[member] = merged
    class_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in classes
    ]
    return Counter((*row, class_ids[i], link_counts[i]) for i, row in enumerate(rows))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate near duplicates, a transitive chain, shared boilerplate, pairs around the threshold, and edge cases."""
    rng = random.Random(2)
    original = generate_text(rng, 120)
    chain = generate_text(rng, 400).split()
    boilerplate = generate_text(rng, 40)
    texts = (
        [replace_random_words(rng, original, 1 + n % 3) for n in range(90)]
        + [original] * 30
        + [original.upper()]
    )
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 290, 10)]
    texts += [f"{boilerplate} {generate_text(rng, n % 12)}" for n in range(60)]
    for _ in range(10):
        threshold_words = generate_text(rng, 54).split()
        texts += [
            " ".join(threshold_words),
            " ".join(threshold_words[:44]),
            " ".join(threshold_words[11:]),
        ]
    long_text = generate_text(rng, 50_000)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        "Two  words",
        "two words",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        *rows[:10],
        (None, original),
        (None, "only without an id"),
        (None, "only without an id"),
    ]


def test_classes_and_links_match_brute_force_across_tiles(spark, rows):
    result = similarity_classes(
        with_clashing_columns(documents(spark, rows)), texts_per_block=16
    )
    assert Counter(
        collect_sorted_rows(result, "doc_id", "text", "class_id", "n_links")
    ) == brute_force_near_duplicates(rows)
    assert_clashing_columns_preserved(result)


def test_skipping_intra_class_tiles_does_not_miss_duplicates(spark, rows):
    representatives = {
        (doc_id, text)
        for doc_id, text, class_id, _ in brute_force_near_duplicates(rows)
        if doc_id == class_id
    }
    deduped = drop_near_duplicates(documents(spark, rows), texts_per_block=2)
    assert Counter(collect_sorted_rows(deduped, "doc_id", "text")) == Counter(
        representatives
    )


@pytest.fixture
def sent(monkeypatch) -> list:
    """Capture the DataFrames of rows assigned to tiles, alternating between screening and verification."""
    in_tile_order = near_duplicates._in_tile_order
    captured_dfs = []
    monkeypatch.setattr(
        near_duplicates,
        "_in_tile_order",
        lambda df: captured_dfs.append(df) or in_tile_order(df),
    )
    return captured_dfs


def test_links_within_and_around_dense_clusters_match_brute_force(spark):
    """Cover near duplicates on both sides of the threshold and templated pages with various shared passages."""
    rng = random.Random(21)
    original = generate_text(rng, 150)
    template = generate_text(rng, 100)
    texts = [
        replace_random_words(rng, original, rng.randrange(1, 6)) for _ in range(250)
    ]
    passages = [generate_text(rng, rng.randrange(5, 30)) for _ in range(120)]
    for _ in range(450):
        parts = [
            *rng.choices(passages, [1 / (n + 1) for n in range(120)], k=2),
            generate_text(rng, 6, 3),
        ]
        texts.append(
            " ".join(
                [
                    replace_random_words(rng, template, rng.randrange(2)),
                    *parts[rng.randrange(3) :],
                ]
            )
        )
    texts += [
        f"{original} {template}",
        *(replace_random_words(rng, text, 1) for text in texts[::9]),
        *texts[::50],
    ]
    rows = list(enumerate(texts))
    for config, block_size in (
        (SimilarityConfig(), 512),
        (SimilarityConfig(0.7, rows=4), 16),
    ):
        expected = brute_force_near_duplicates(rows, round(100 * config.threshold))
        result = similarity_classes(
            documents(spark, rows), config, texts_per_block=block_size
        )
        assert (
            Counter(
                collect_sorted_rows(result, "doc_id", "text", "class_id", "n_links")
            )
            == expected
        )
    deduped = drop_near_duplicates(
        documents(spark, rows), config, texts_per_block=block_size
    )
    assert collect_sorted_rows(deduped, "doc_id") == sorted(
        {(class_id,) for _, _, class_id, _ in expected}
    )


def test_tile_rows_scale_linearly_with_near_duplicates_and_templated_pages(spark, sent):
    rng, tile_row_counts = random.Random(22), []
    original = generate_text(rng, 300)
    template = generate_text(rng, 200)
    for size in (500, 2000):
        pages = [f"{template} {generate_text(rng, 50)}" for _ in range(size)]
        texts = [
            *(replace_random_words(rng, original, 1 + n % 3) for n in range(size)),
            *pages,
        ]
        texts += [replace_random_words(rng, page, 1) for page in pages[::10]]
        result = similarity_classes(
            documents(spark, enumerate(texts)), texts_per_block=64
        )
        assert dict(collect_sorted_rows(result.groupBy("n_links").count())) == {
            size - 1: size,
            1: size // 5,
            0: size * 9 // 10,
        }
        tile_row_counts.append(sum(df.count() for df in sent[-2:]))
    assert 0 < tile_row_counts[1] <= 5 * tile_row_counts[0]
    assert tile_row_counts[1] < len(texts)


def test_links_within_and_between_subclusters_match_brute_force(spark, sent):
    """Cover groups sharing a template whose similarity is well below, near or well above threshold, plus hybrids."""
    rng = random.Random(23)
    template = generate_text(rng, 120)
    suffixes = [generate_text(rng, length) for length in (6, 12, 14, 30, 30, 45)]
    suffixes.append(f"{suffixes[3]} {generate_text(rng, 25)}")
    edit_counts = [1] * 40 + [2] * 24 + [3] * 6
    texts = [
        replace_random_words(rng, f"{template} {suffix}", count)
        for suffix in suffixes
        for count in edit_counts
    ]
    for first, second in combinations(map(str.split, suffixes), 2):
        split_index = rng.randrange(len(first))
        texts.append(
            " ".join(
                [
                    template,
                    *first[:split_index],
                    *second[rng.randrange(len(second) // 2) :],
                ]
            )
        )
    texts += [template, *(f"{template} {suffix}" for suffix in suffixes), *texts[::40]]
    rows = list(enumerate(texts))
    expected = brute_force_near_duplicates(rows)
    result = similarity_classes(documents(spark, rows), texts_per_block=32)
    assert (
        Counter(collect_sorted_rows(result, "doc_id", "text", "class_id", "n_links"))
        == expected
    )
    assert sent[0].select("family").dropna().distinct().count() >= 3
    deduped = drop_near_duplicates(documents(spark, rows), texts_per_block=8)
    assert collect_sorted_rows(deduped, "doc_id") == sorted(
        {(class_id,) for _, _, class_id, _ in expected}
    )


def test_tile_rows_scale_linearly_with_large_groups_sharing_a_template(spark, sent):
    rng, tile_row_counts = random.Random(24), []
    template = generate_text(rng, 200)
    originals = [f"{template} {generate_text(rng, 50)}" for _ in range(3)]
    for size in (250, 1000):
        group_sizes = dict(zip(originals, (size, 2 * size, 5 * size)))
        texts = [
            replace_random_words(rng, original, 1)
            for original, copies in group_sizes.items()
            for _ in range(copies)
        ]
        texts += [
            f"{' '.join(original.split()[:220])} {generate_text(rng, 40)}"
            for original in originals
        ]
        result = similarity_classes(
            documents(spark, enumerate(texts)), texts_per_block=128
        )
        assert dict(collect_sorted_rows(result.groupBy("n_links").count())) == {
            0: 3
        } | {n - 1: n for n in group_sizes.values()}
        tile_row_counts.append(sum(df.count() for df in sent[-2:]))
    assert tile_row_counts[1] <= 5 * tile_row_counts[0]
    assert tile_row_counts[1] < 3 * len(texts)


def test_deduplicating_large_group_takes_linear_work(spark, sent):
    rng = random.Random(20)
    original = generate_text(rng, 300)
    docs = documents(
        spark,
        [(doc_id, replace_random_words(rng, original, 1)) for doc_id in range(600)],
    )
    assert collect_sorted_rows(
        drop_near_duplicates(
            docs, SimilarityConfig(bands=6, rows=2), texts_per_block=4
        ),
        "doc_id",
    ) == [(0,)]
    # Comparing all block pairs would replicate each text to about 140 tiles in each of the six bands.
    assert sum(screened.count() for screened in sent[::2]) < 600 * 6 * 12


def test_keeps_exactly_one_row_per_class(spark):
    rng = random.Random(3)
    first = generate_text(rng, 200)
    second = generate_text(rng, 200)
    edited = replace_random_words(rng, first, 1)
    rows = [
        (5, first),
        (3, edited),
        (3, edited),
        (None, first),
        (7, second),
        (8, None),
        (9, None),
        (None, "a"),
        (None, "A"),
    ]
    result = drop_near_duplicates(with_clashing_columns(documents(spark, rows)))
    actual = [
        (doc_id, text and text.lower())
        for doc_id, text in collect_sorted_rows(result, "doc_id", "text")
    ]
    assert actual == [(3, edited), (7, second), (8, None), (9, None), (None, "a")]
    assert_clashing_columns_preserved(result)


def test_empty_input_returns_no_classes(spark):
    assert similarity_classes(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("shared", "own", "expected"), [(84, 10, 300), (44, 30, 0)])
def test_pruning_keeps_threshold_pairs_once_and_drops_dissimilar_pairs(
    shared, own, expected
):
    rng, config = random.Random(4), SimilarityConfig()
    prefixes = [generate_text(rng, shared) for _ in range(300)]
    texts = pa.array(
        [f"{prefix} {generate_text(rng, own)}" for prefix in prefixes for _ in range(2)]
    )
    band_values = config.band_values(config.sketch(texts).field("signature"))
    pairs = np.arange(600).reshape(300, 2).T
    min_matches = config.needed_matches()
    assert (band_values[:, ::2] == band_values[:, 1::2]).any()
    candidates = [
        config.prune(band_values, pairs, np.full(600, band), min_matches)
        for band in range(config.bands)
    ]
    assert np.hstack(candidates).shape[1] == expected


def test_default_false_negative_rate_is_low_and_invalid_threshold_raises():
    assert SimilarityConfig().miss_chance() < 1e-6
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=1.5)


def test_tables_with_many_rows_per_text_are_not_broadcast(spark, monkeypatch):
    rng, plans = random.Random(5), []
    for module in (near_duplicates, crowds):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda *args: plans.append(get_physical_plan(args[0]))
            or materialize(*args),
        )
    original = generate_text(rng, 200)
    docs = documents(
        spark,
        list(enumerate(replace_random_words(rng, original, 1) for _ in range(20))),
    )
    assert collect_sorted_rows(
        drop_near_duplicates(docs, texts_per_block=16), "doc_id"
    ) == [(0,)]
    joins = re.findall(
        r"(\w+Join) \[(?:coalesce\()?(bucket|difference)#", "".join(plans)
    )
    assert set(joins) == {("SortMergeJoin", "bucket"), ("SortMergeJoin", "difference")}
