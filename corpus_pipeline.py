"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input data directory. All stages except
the last preserve the input columns, whatever their names. Every stage processes texts without truncation
and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from epiweave.llm.bpe import encode_texts
from epiweave.llm.jobs import severity_model, standard_mix, standard_tokenizer
from epiweave.llm.mixing import sample_mix
from epiweave.llm.near_duplicates import drop_near_duplicates
from epiweave.llm.repeats import remove_duplicate_spans
from epiweave.llm.toxicity import drop_toxic
from epiweave.workspace import materialize_stages


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Each row is scored independently, regardless of length or duplicates.
    A probability of exactly 0.5 counts as toxic.
    """
    return drop_toxic(docs, severity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, near-duplicate texts and duplicate rows, keeping the smallest id per group.

    Null ids sort last, and ties are broken by content. Null and blank texts are only deduplicated against
    identical rows.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words that occur in an earlier document, and drop documents with no words left.

    ``n_chars`` is recomputed for shortened documents. All others, including null and empty texts, are unchanged.
    Rows that share an id, or both have a null id, are not deduplicated against each other.
    """
    deduped = remove_duplicate_spans(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("document")
        )
    )
    document = col("document").withField("text", col("text"))
    is_shortened = col("n_removed") > 0
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", when(is_shortened, length("text")).otherwise(document["n_chars"])
        )
    filtered = deduped.filter(~is_shortened | (col("n_removed") < col("n_words")))
    return filtered.select(document.alias("document")).select("document.*")


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard source mix.

    Texts that are null or have no words are dropped. A null source is treated as a separate source,
    and duplicate rows are sampled together.
    """
    mixed = standard_mix(
        docs.select("doc_id", "text", "source", struct("*").alias("document"))
    )
    return sample_mix(mixed).select("document.*")


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed ``tokens`` and flag whether they decode back to the original text.

    Null texts are treated as empty, and duplicate rows are preserved. Of the input columns, only the id,
    language and source are kept.
    """
    encoded = encode_texts(docs, standard_tokenizer(), round_trip=True)
    round_trips = col("decoded") == coalesce("text", lit(""))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "tokens",
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("ngram_jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("mix_sources", mixed_by_source),
    ("bpe_encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is kept in the shared directory until the next stage's output is written.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return materialize_stages(
        docs, [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    )
