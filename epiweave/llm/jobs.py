"""Jobs that run each corpus operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    get,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

from epiweave.concurrency import spread
from epiweave.llm.bpe import Tokenizer, encode_texts, load_tokenizer
from epiweave.llm.collocations import mine_collocations, top_collocations
from epiweave.llm.fingerprints import match_key, with_fingerprints
from epiweave.llm.html_text import extract_text
from epiweave.llm.languages import fit_language_identifier, identify_languages
from epiweave.llm.mixing import assign_cyclic_weights, mix_sources
from epiweave.llm.near_duplicates import similarity_classes
from epiweave.llm.neighbours import nearest_neighbours
from epiweave.llm.periodic import collapse_runs
from epiweave.llm.repeats import remove_duplicate_spans
from epiweave.llm.secret_scan import BASE_RULES, BlobScanCache
from epiweave.llm.texts import normalize_whitespace
from epiweave.llm.toxicity import SeverityModel, fit_severity_model, score_toxicity
from epiweave.llm.urls import ALLOW, BLOCK, apply_url_rules
from epiweave.workspace import make_unique_path

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
TOKENIZER_FILE = "byte_bpe_50k.json"


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns)


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a four-grade severity model from binary toxicity labels."""
    grades = _read(spark, data_dir, "labels", "doc_id", "toxic").withColumnRenamed(
        "toxic", "grade"
    )
    return fit_severity_model(
        _read(spark, data_dir, "documents", "doc_id", "text"), grades, split_into=3
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources to 1.5x the corpus size, with cyclic weights of 5, 2 and 1 and at most two passes per source."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET], max_passes=2
    )


def standard_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 50,257-token byte-level tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents and return word counts and a hash of each remaining text."""
    deduplicated = remove_duplicate_spans(
        _read(spark, data_dir, "documents", "doc_id", "text"), min_words=13
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace(), 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth vector, excluding self-matches."""
    vectors = _read(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard similarity >= 0.8, five-word shingles)."""
    docs = spread(_read(spark, data_dir, "documents", "doc_id", "text"))
    return similarity_classes(docs).select("doc_id", "class_id", "n_links")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic, along with its expected severity from 0 to 3."""
    docs = spread(_read(spark, data_dir, "documents", "doc_id", "text"))
    scored = score_toxicity(docs, severity_model(spark, data_dir))
    return scored.select("doc_id", "is_toxic", "p_toxic", "severity", "grade")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    mixed = standard_mix(
        _read(spark, data_dir, "documents", "doc_id", "text", "source")
    )
    target = col("targets")[0]
    sampled_words = col("copies")[0] * col("size")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        target.alias("target"),
        sampled_words.alias("taken"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return each page's allow/block verdict and the (host, path, verdict) rule that matched."""
    rules_df = spark.range(1, numPartitions=1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in rules)))
    )
    verdicts = apply_url_rules(
        _read(spark, data_dir, "pages", "page_id", "url"),
        rules_df.toDF("host", "path", "verdict"),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = spread(_read(spark, data_dir, "documents", "doc_id", "text", "lang"))
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token IDs and decoded text."""
    docs = spread(_read(spark, data_dir, "documents", "doc_id", "text"))
    return encode_texts(
        docs, standard_tokenizer(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("tokens", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint and near-duplicate match key using a corpus-wide lexicon."""
    docs = spread(_read(spark, data_dir, "documents", "doc_id", "text"))
    return with_fingerprints(docs).select(
        "doc_id", "fingerprint", match_key("fingerprint").alias("match_key")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page."""
    return extract_text(
        spread(_read(spark, data_dir, "pages", "page_id", "html"))
    ).select("page_id", "text")


def document_secrets(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a hash of the base rule matches.

    Reuse the same ``ledger`` cache directory to scan incrementally, skipping texts that were already scanned.
    """
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    scanned = BlobScanCache(
        spark, ledger or make_unique_path(spark, "secret-ledger")
    ).scan(docs)

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """Summarize ``collapse_runs`` output: run count, most repetitive run (first on ties), and run and text hashes."""
    fields = ("start", "length", "period")

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    lines = transform(
        "runs",
        lambda run: concat(concat_ws(",", *(run[name] for name in fields)), lit("\n")),
    )
    return collapsed.withColumn(
        "best", aggregate("runs", get("runs", 0), pick_more_repetitive)
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        *(f"best.{name}" for name in fields),
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2(normalize_whitespace(), 256).alias("collapsed_sha256"),
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more consecutive repeats in each document and hash the collapsed text."""
    return describe_runs(
        collapse_runs(spread(_read(spark, data_dir, "documents", "doc_id", "text")))
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among two- to five-word phrases occurring at least 100 times."""
    docs = spread(_read(spark, data_dir, "documents", "lang", "text"))
    return top_collocations(
        mine_collocations(docs, max_words=5, min_count=100), limit=2000
    )
