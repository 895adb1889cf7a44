from __future__ import annotations

import json
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from epiweave.llm.bpe import decode_tokens, encode_texts, load_tokenizer
from epiweave.llm.jobs import TOKENIZER_FILE, standard_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer():
    return standard_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_same_encoding(tokenizer, reference_tokenizer, texts: list[str]) -> None:
    for text, tokens in zip(texts, tokenizer.encoder()(pa.array(texts)), strict=True):
        assert tokens == packed(
            reference_tokenizer.encode(text, add_special_tokens=False).ids
        ), text[:80]
        assert tokenizer.decoder.decode(tokens) == text


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [" ", "  ", "\n", "'s", "'LL", "<|endoftext|>", "the", "\x1c", "\x85"]
        )
    )
)
def test_encoding_matches_reference_for_arbitrary_text(tokenizer, library, parts):
    assert_same_encoding(tokenizer, library, ["".join(parts)])


def test_encoding_matches_reference_for_long_runs_and_unicode(tokenizer, library):
    rng = random.Random(14)
    runs = [
        symbol * length for symbol in "a0-= \n" for length in (*range(1, 70), 30_000)
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("ab", "aeinrst", "0123456789", ".-=*")
    ]
    code_points = [*range(0, 0xD800, 3), *range(0xE000, 0x34000, 7)]
    assert_same_encoding(
        tokenizer,
        library,
        [
            *runs,
            *random_texts,
            *(f"{chr(point)}'s 1{chr(point)}'t" for point in code_points),
        ],
    )


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_reference_for_random_merges_with_unreachable_tokens(
    tmp_path, seed
):
    rng = random.Random(seed)
    tokens, merges = list("abc"), []
    while len(merges) < 25:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            tokens.append("".join(pair))
            merges.append(tuple(pair))
    vocab = [*sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet()), *tokens[3:]]
    reference_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({text: n for n, text in enumerate(vocab)}, merges)
    )
    reference_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    reference_tokenizer.save(str(tmp_path / "small.json"))
    texts = ["".join(rng.choices("aabbc", k=length)) for length in range(120)]
    assert_same_encoding(
        load_tokenizer(tmp_path / "small.json"), reference_tokenizer, texts
    )


def test_rejects_unsupported_tokenizer_type(tmp_path):
    Path(tmp_path, "other.json").write_text(
        json.dumps({"model": {"type": "WordPiece"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(tmp_path / "other.json")


def test_dataframe_encode_decode_round_trip(spark, data_root, tokenizer, library):
    sample = (
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    docs_df = with_clashing_columns(
        documents(spark, [*sample, *((None, text) for text in EDGE_CASE_TEXTS * 2)])
    )
    result_df = decode_tokens(encode_texts(docs_df, tokenizer), tokenizer)
    for row in result_df.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.tokens, row.n_tokens, row.decoded) == (
            packed(ids),
            len(ids),
            row.text or "",
        )
    assert_clashing_columns_preserved(result_df.drop("tokens", "n_tokens", "decoded"))
    assert (
        get_physical_plan(encode_texts(docs_df, tokenizer, round_trip=True)).count(
            "ArrowEvalPython"
        )
        == 1
    )
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_decoding_matches_reference_for_arbitrary_ids(spark, tokenizer, library):
    rng = random.Random(15)
    id_lists = [
        rng.choices([*range(300), 50256, 50257, 2**32 - 1], k=length)
        for length in range(100)
    ]
    tokens_df = spark.createDataFrame(
        pa.table({"number": range(101), "tokens": [*map(packed, id_lists), None]})
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in [*id_lists, []]
    ]
    assert collect_sorted_rows(
        decode_tokens(tokens_df, tokenizer), "number", "decoded"
    ) == list(enumerate(expected))
