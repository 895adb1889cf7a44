from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from epiweave.llm import anchors, repeats
from epiweave.llm.anchors import ShardRouting
from epiweave.llm.repeats import remove_duplicate_spans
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


def brute_force_remove_repeats(rows: list[tuple], width: int) -> Counter:
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_ids, result = {}, Counter()
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(text), doc_id))
    for doc_id, text in rows:
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        result[
            doc_id,
            len(split_words(text)),
            len(removed_positions),
            " ".join(remaining_words),
        ] += 1
    return result


def run_operator(spark, rows: list[tuple], width: int, **options) -> Counter:
    result = remove_duplicate_spans(documents(spark, rows), width, **options).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result
    )


def test_removes_full_duplicate_span_and_preserves_surrounding_whitespace(spark):
    passage = " ".join(f"p{n}" for n in range(30))
    short_prefix = " ".join(passage.split()[:12])
    rows = [
        (1, f"a b c {passage} d"),
        (2, f" é\n\n{passage.replace(' ', '  ')}\tz\n"),
        (3, f"{short_prefix} y"),
        (4, passage),
    ]
    result = remove_duplicate_spans(documents(spark, rows))
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_words", "n_removed", "removed_spans"
    ) == [
        (1, rows[0][1], 34, 0, []),
        (2, " é\n\nz\n", 32, 30, [(1, 30)]),
        (3, rows[2][1], 13, 0, []),
        (4, "", 30, 30, [(0, 30)]),
    ]


def test_finds_duplicates_at_every_offset_and_in_high_frequency_spans(spark):
    rng, texts = random.Random(1), list(EDGE_CASE_TEXTS) * 2
    for offset in range(8):
        for length in (12, 13, 14, 60):
            passage = generate_text(rng, length)
            texts += [
                f"{generate_text(rng, prefix_len)} {passage} {generate_text(rng, prefix_len % 3)}"
                for prefix_len in (offset, 9)
            ]
    boilerplate = generate_text(rng, 20)
    original = generate_text(rng, 200)
    texts += [
        f"{generate_text(rng, n % 11, 3)} {boilerplate} {generate_text(rng, 9, 3)}"
        for n in range(150)
    ]
    texts += (
        [original] * 20
        + [replace_random_words(rng, original, 6) for _ in range(20)]
        + ["la " * 500, "la " * 13]
    )
    texts.append(generate_text(rng, 60_000) + " " + original)
    rng.shuffle(texts)
    rows = [(i * 10**16 - 10**18, text) for i, text in enumerate(texts)]
    rows += [
        *rows[:15],
        (None, original),
        (None, original),
        (rows[40][0], original),
        (-(2**63), boilerplate),
    ]
    assert run_operator(
        spark, rows, 13, chunk_bytes=30_000
    ) == brute_force_remove_repeats(rows, 13)


@pytest.mark.parametrize(("width", "vocabulary"), [(13, 2), (8, 3), (5, 12), (1, 3000)])
def test_small_vocabulary_texts_match_brute_force(spark, width, vocabulary):
    rng = random.Random(width)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(80), vocabulary))
        for doc_id in range(150)
    ]
    assert run_operator(spark, rows, width) == brute_force_remove_repeats(rows, width)


def test_relayed_anchors_and_multiple_lanes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(anchors, "DIRECT_SHARDS", 1)
    monkeypatch.setattr(repeats, "LANE_BITS", 2)
    rng = random.Random(24)
    passages = [generate_text(rng, 20) for _ in range(80)]
    rows = [
        (n, " ".join([rng.choice(passages), generate_text(rng, n % 9), passages[0]]))
        for n in range(200)
    ]
    assert run_operator(
        spark, rows, 13, chunk_bytes=2000
    ) == brute_force_remove_repeats(rows, 13)


@pytest.mark.parametrize("shards", [100, 10_000, 100_000, 10_000_000])
def test_shuffle_bytes_per_anchor_are_bounded_regardless_of_shard_count(shards):
    rng = np.random.default_rng(shards)
    routing = ShardRouting(shards)
    num_anchors = 800_000
    row_bytes = 48

    def bytes_per_anchor(packets: pa.Table) -> float:
        return (packets["anchors"].nbytes + row_bytes * len(packets)) / num_anchors

    def generate_packets(chunk_id: int, count: int, num_shards: int) -> pa.Table:
        anchor_keys = np.sort(rng.integers(num_shards << 32, size=count))
        return routing.send(
            chunk_id, anchor_keys[::7], np.delete(anchor_keys, np.s_[::7])
        )

    assert bytes_per_anchor(generate_packets(0, num_anchors, shards)) < 7
    if routing.width > 1:
        relay_packets = pa.concat_tables(
            generate_packets(n, num_anchors // routing.width, routing.width)
            for n in range(routing.width)
        )
        assert bytes_per_anchor(routing.relay(relay_packets)) < 7


def test_duplicate_rows_exceeding_chunk_size_are_searched_once(spark):
    rng = random.Random(25)
    shared_text = generate_text(rng, 30)
    other_text = generate_text(rng, 30)
    rows = [
        (1, shared_text),
        *[(2, f"{other_text} {shared_text}")] * 300,
        *[(None, None)] * 300,
        (3, other_text),
        (3, other_text),
        (None, other_text),
    ]
    assert run_operator(
        spark, rows, 13, chunk_bytes=10_000
    ) == brute_force_remove_repeats(rows, 13)


def test_preserves_nulls_and_extra_columns(spark):
    result = remove_duplicate_spans(
        with_clashing_columns(documents(spark, [(1, None), (None, "a b"), (2, "")]))
    )
    assert_clashing_columns_preserved(result)
    assert collect_sorted_rows(result, "doc_id", "text", "n_words") == [
        (1, None, 0),
        (2, "", 0),
        (None, "a b", 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []


def test_texts_are_read_and_shuffled_only_once(spark, data_root):
    result = remove_duplicate_spans(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    )
    result.collect()
    assert get_physical_plan(result).count("FileScan") == 1
    assert get_physical_plan(result).count("FlatMapCoGroupsInArrow") == 3
