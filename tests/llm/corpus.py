"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from epiweave.llm.texts import WORD_PATTERN

DOCUMENTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b c \x00 \U0001f600 é",
    "x" * 70_000,
    "1234 !!! 5,6",
]

# Column names that collide with the operators' internal columns or that need quoting.
CLASHING_COLUMNS = [
    "key",
    "_key",
    "Match",
    "row",
    "chunk",
    "rank",
    "row_key",
    "leads",
    "hash",
    "count",
    "a.b",
    "c`d e",
]
CLASHING_COLUMNS += [
    "_right_key",
    "_right___key",
    "rules",
    "findings",
    "phrase",
    "start",
    "node",
    "crowd",
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from tuples; omitted trailing columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(create_map(lit("name"), lit(name)).alias(name) for name in CLASHING_COLUMNS),
    )


def assert_clashing_columns_preserved(result_df: DataFrame) -> None:
    rows = result_df.collect()
    assert rows
    assert all(row[name] == {"name": name} for row in rows for name in CLASHING_COLUMNS)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(rng: random.Random, length: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.randrange(10**9)}"
    return " ".join(words)
