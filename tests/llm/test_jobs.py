"""End-to-end tests for the corpus jobs and pipeline, run on directories of Parquet tables."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from epiweave.llm import jobs, jobs_sql
from epiweave.llm.__main__ import main
from epiweave.workspace import materialize
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES),
        (jobs.near_duplicate_classes, jobs_sql.NEAR_DUPLICATE_CLASSES),
        (jobs.url_verdicts, jobs_sql.URL_VERDICTS),
        (jobs.phrase_collocations, jobs_sql.PHRASE_COLLOCATIONS),
    ],
    ids=[
        "repeated_passages",
        "near_duplicate_classes",
        "url_verdicts",
        "phrase_collocations",
    ],
)
def test_job_matches_reference_sql(spark, data_root, job, sql):
    assert_same_table(
        job(spark, str(data_root / "sf0.01")).toArrow(),
        run_sql(sql, data_root / "sf0.01"),
    )


def test_language_accuracy_on_held_out_documents(spark, data_root):
    predictions = jobs.document_languages(spark, str(data_root / "sf0.01"))
    rows = predictions.join(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id"
    ).toPandas()
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in rows.doc_id
    ]
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.98


def test_tokenization_round_trips_all_sample_documents(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    digests = collect_sorted_rows(
        jobs.token_round_trip(spark, str(data_root / "sf0.001")),
        "doc_id",
        "decoded_sha256",
    )
    assert digests == sorted(
        (doc["doc_id"], hashlib.sha256(doc["text"].encode()).hexdigest())
        for doc in docs
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("page_texts", "pages"),
        ("document_fingerprints", "documents"),
        ("toxicity_grades", "documents"),
    ],
)
def test_cli_saves_one_result_per_input_row(data_root, tmp_path, job, table):
    main([job, str(data_root / "sf0.001"), "--save", str(tmp_path / "result")])
    assert len(pq.read_table(tmp_path / "result").drop_null()) == len(
        pq.read_table(data_root / f"sf0.001/{table}.parquet")
    )


def write_corpus(data_dir: Path, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        {
            "doc_id": n,
            "text": text,
            "source": f"s{(n or 0) % 3}",
            "n_chars": len(text or ""),
        }
        for n, text in texts
    ]
    schema = DOCUMENTS.append(pa.field("n_chars", pa.int64()))
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / "documents.parquet")
    schema = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in labels], schema),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_pipeline_stage_handles_its_injected_cases(spark, tmp_path):
    rng = random.Random(19)
    texts = {doc_id: generate_text(rng, 150) for doc_id in range(200)}
    # "grum" is a synthetic toxic term.
    texts |= {doc_id: f"{texts[doc_id]} grum" for doc_id in [*range(20), 150]}
    original = texts[162]
    texts |= {
        160: texts[30],
        161: replace_random_words(rng, texts[31], 1),
        162: f"{' '.join(texts[32].split()[:60])}\n{original}",
    }
    rows = [
        *texts.items(),
        (40, texts[40]),
        (None, "without an id"),
        *enumerate(EDGE_CASE_TEXTS, start=200),
    ]
    rows.append((300, generate_text(rng, 200_000)))
    data_dir = write_corpus(
        tmp_path, rows, [(doc_id, int(doc_id < 20)) for doc_id in range(120)]
    )

    docs, stage_outputs = (
        with_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet")),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir), name)
        assert result.dtypes == docs.dtypes
        docs = result
        stage_outputs.append(Counter(collect_sorted_rows(docs, "doc_id", "text")))
    non_toxic, deduped, trimmed, mixed = stage_outputs
    assert {doc_id for doc_id, _ in Counter(rows) - non_toxic} == {*range(20), 150}
    assert {doc_id for doc_id, _ in non_toxic - deduped} == {40, 160, 161}
    assert (list(deduped - trimmed), list(trimmed - deduped)) == (
        [(162, texts[162])],
        [(162, original)],
    )
    assert mixed.keys() < trimmed.keys()
    assert set(mixed.values()) == {1, 2}
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_sorted_rows(docs, "text", "n_chars")
    )
    tokens = corpus_pipeline.tokenized(spark, docs, data_dir)
    assert collect_sorted_rows(tokens, "doc_id", "round_trips") == [
        (doc_id, True) for (doc_id,) in collect_sorted_rows(docs, "doc_id")
    ]


def test_pipeline_handles_empty_corpus_and_retains_only_final_table(
    spark, tmp_path, new_shared_tables
):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
    assert new_shared_tables() == ["bpe_encoding"]
