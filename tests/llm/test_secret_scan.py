"""Test the secret scanner against a reference regex search. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import replace

import pytest

from epiweave.llm import jobs, jobs_sql, secret_scan
from epiweave.llm.secret_scan import (
    BASE_RULES,
    RULES,
    BlobScanCache,
    Rule,
    summarise_exposures,
)
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    fail_at_commit,
    count_stored_rows,
)

KEY_ID = "AKIA" + "EXAMPLE0" * 2
DIGITS = "0123456789abcdef" * 2
TEXT_FRAGMENTS = [
    "password",
    "PassWD",
    "token",
    "api_key",
    "apikey",
    "ſecret",
    "=",
    ":",
    " ",
    "'",
    '"',
    "\n",
    "é",
]
TEXT_FRAGMENTS += [
    "abcde",
    "f",
    "AKIA",
    "Z9",
    KEY_ID,
    KEY_ID[:-1],
    DIGITS[:23],
    "://me:",
    "@",
    "eyJa.eyJb.c",
    "\U0001f600",
]


def reference_scan(text: str | None, rules=RULES) -> list[tuple]:
    findings = [
        (
            match.start(),
            rule_index,
            rule.kind,
            match.end(),
            match.start(rule.secret_group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.secret_group]) >= rule.min_length
    ]
    return [
        (kind, start, end, secret_start)
        for start, _, kind, end, secret_start in sorted(findings)
    ]


def collect_scan_results(cache: BlobScanCache, versions) -> list[tuple]:
    return [
        (row.text, [*map(tuple, row.secrets)]) for row in cache.scan(versions).collect()
    ]


def random_texts(count: int) -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(count)
    ]


def test_detects_each_secret_kind_at_correct_offsets(spark, tmp_path):
    expected = {
        f'\U0001f600 Token = "{DIGITS}"': [("assign", 2, 43, 11), ("hex", 11, 43, 11)],
        f"é{KEY_ID}.": [("access", 1, 21, 1)],
        "token:token:abcdefg": [],
        f"-----BEGIN PRIVATE KEY-----\n{'X' * 40}-----END": [
            ("private_key", 0, 68, 28)
        ],
        "see eyJh.eyJz.c2ln or keyJh.eyJz.c2ln": [("web_token", 4, 18, 4)],
        "db://me:letmein@host and http://host:8080/a@b": [("url_password", 2, 15, 8)],
    }
    assert (
        dict(
            collect_scan_results(
                BlobScanCache(spark, str(tmp_path)),
                documents(spark, enumerate(expected)),
            )
        )
        == expected
    )


def test_edge_case_and_random_rows_match_reference_scan(spark, tmp_path):
    texts = [*random_texts(400), *EDGE_CASE_TEXTS, f"é passwd={DIGITS} " * 20_000]
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1]), (1, texts[2])]
    result = collect_scan_results(
        BlobScanCache(spark, str(tmp_path)), documents(spark, rows)
    )
    assert sorted(result, key=repr) == sorted(
        ((text, reference_scan(text)) for _, text in rows), key=repr
    )


def test_job_matches_reference_sql(spark, data_root, tmp_path):
    documents(spark, enumerate([*random_texts(300), *EDGE_CASE_TEXTS])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for data_dir in (tmp_path, data_root / "sf0.01"):
        result = jobs.document_secrets(spark, str(data_dir))
        assert_same_table(
            result.drop("spans").toArrow(), run_sql(jobs_sql.DOCUMENT_SECRETS, data_dir)
        )
    assert all(
        hashlib.sha256(row.spans.encode()).hexdigest() == row.base_sha256
        for row in result.collect()
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


@pytest.mark.parametrize("broadcast_bytes", [0, secret_scan.BROADCAST_BYTES])
def test_scans_only_new_blobs_and_reports_findings_for_every_path(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(secret_scan, "BROADCAST_BYTES", broadcast_bytes)
    history = [
        ("a.cfg", 1, "token=hunter22"),
        ("a.cfg", 2, "token=?"),
        ("copy.cfg", 2, "token=hunter22"),
    ]
    updated_history = [
        *history,
        ("moved.cfg", 3, "token=hunter22"),
        ("b.py", 3, KEY_ID),
    ]
    cache = BlobScanCache(spark, str(tmp_path))
    for rows, expected_blobs in (
        (history, 2),
        (history, 2),
        (updated_history, 3),
        ([], 3),
        (updated_history, 3),
    ):
        result = cache.scan(
            create_df(spark, "path string, commit bigint, text string", rows)
        )
        assert count_stored_rows(tmp_path) == expected_blobs
    expected_exposures = [("a.cfg", 1), ("b.py", 3), ("copy.cfg", 2), ("moved.cfg", 3)]
    assert (
        collect_sorted_rows(result.where("size(secrets) > 0"), "path", "commit")
        == expected_exposures
    )
    assert all(
        row.blob == hashlib.sha256(row.text.encode()).hexdigest()
        for row in result.collect()
    )
    assert "hunter22" not in repr(cache.table.read().collect())


def test_reruns_only_changed_rule_and_ignores_its_stale_findings(spark, tmp_path):
    text = f"token=hunter22 {KEY_ID} secret=a-much-longer-one"
    docs = documents(spark, [(1, text)])
    stricter_rules = (replace(BASE_RULES[0], min_length=12), *BASE_RULES[1:])
    for rules in (BASE_RULES, stricter_rules, BASE_RULES):
        cache = BlobScanCache(spark, str(tmp_path), rules)
        assert collect_scan_results(cache, docs) == [
            (text, reference_scan(text, rules))
        ]
    runs = sorted(
        (len(row.rules), len(row.findings)) for row in cache.table.read().collect()
    )
    assert runs == [(1, 1), (3, 3)]


def test_exposures_distinguish_removed_and_current_secrets(spark, tmp_path):
    history = [
        ("a.cfg", 1, "clean"),
        ("a.cfg", 2, f"token=hunter22 {KEY_ID}"),
        ("a.cfg", 4, f"{KEY_ID} {KEY_ID}"),
    ]
    history += [("a.cfg", 3, "token=hunter23")] * 2 + [
        ("b.py", None, KEY_ID),
        ("b.py", 1, None),
        (None, None, DIGITS),
    ]
    versions = with_clashing_columns(
        create_df(spark, "file string, commit bigint, text string", history)
    )
    scan = BlobScanCache(spark, str(tmp_path)).scan(versions)
    assert collect_sorted_rows(summarise_exposures(scan, "file", "commit")) == [
        ("a.cfg", "access", 2, 4, 2, True),
        ("a.cfg", "assign", 2, 3, 2, False),
        ("b.py", "access", None, None, 1, False),
        (None, "hex", None, None, 1, True),
    ]
    assert summarise_exposures(scan.limit(0), "file", "commit").collect() == []


def test_interrupted_scan_commits_nothing(spark, tmp_path):
    cache = BlobScanCache(spark, f"{tmp_path}/ledger")
    docs = documents(spark, [(1, KEY_ID)])
    with fail_at_commit("ledger", 1), pytest.raises(InterruptedError):
        cache.scan(docs)
    assert collect_scan_results(cache, docs) == [(KEY_ID, [("access", 0, 20, 0)])]


def test_handles_empty_input_and_clashing_columns(spark, tmp_path):
    cache = BlobScanCache(spark, str(tmp_path))
    assert collect_scan_results(cache, documents(spark, [])) == []
    assert_clashing_columns_preserved(
        cache.scan(with_clashing_columns(documents(spark, [(1, KEY_ID), (2, None)])))
    )


def test_rejects_duplicate_rule_kinds(spark, tmp_path):
    with pytest.raises(ValueError, match="kind of its own"):
        BlobScanCache(spark, str(tmp_path), [Rule("hex", "a"), Rule("hex", "b")])
