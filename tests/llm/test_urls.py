from __future__ import annotations

import random

import pyarrow as pa
import pytest

from epiweave.llm.bloom import build_cascade
from epiweave.llm.jobs import URL_RULES
from epiweave.llm.urls import apply_url_rules
from tests.llm.corpus import assert_clashing_columns_preserved, with_clashing_columns
from tests.support import create_df, get_physical_plan, collect_sorted_rows

RULES_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    return create_df(spark, "page_id bigint, url string", enumerate(urls))


def test_bloom_filter_cascade_eliminates_false_positives(spark):
    keys = [f"key-{i}" for i in range(60_000)]
    members = create_df(
        spark,
        "key string",
        [(key,) for key in [*keys[::12], keys[0], None, "elsewhere"]],
    )
    universe = create_df(
        spark, "key string", [(key,) for key in [*keys, *keys[:99], None]]
    )
    cascade = build_cascade(members, universe)
    assert cascade.holds(pa.array(keys)).tolist() == [
        i % 12 == 0 for i in range(len(keys))
    ]
    assert cascade.levels[0].may_hold(pa.array(keys)).sum() > 5_000
    assert sum(level.bits.nbytes for level in cascade.levels) < 2 * 5_000
    with pytest.raises(ValueError, match="max_bytes"):
        build_cascade(members, universe, max_bytes=1000)


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/es/" + "a/" * 50_000
    cases = [
        (
            "https://Blog.EXAMPLE.com/en/1?x=/y#z",
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        ("http://É.net/fr/\nx", "É.net", "/fr/\nx", "net/fr/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        (f"x://net{long_path}", "net", long_path, "net/es/", "block"),
        ("file:///es/", "", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    result = apply_url_rules(
        with_clashing_columns(pages(spark, [case[0] for case in cases])),
        create_df(spark, RULES_SCHEMA, URL_RULES),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == cases
    assert_clashing_columns_preserved(result)
    assert "Join" not in get_physical_plan(result)


def test_large_rule_set_with_conflicts_and_ties_matches_brute_force(spark):
    rng = random.Random(9)

    def generate_host_path() -> tuple[str, str]:
        labels, segments = (
            rng.choices("abcde", k=rng.randint(min_count, 4)) for min_count in (2, 0)
        )
        return ".".join(labels), "".join(f"/{segment}" for segment in segments)

    rules = [
        (*generate_host_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    host_paths = [generate_host_path() for _ in range(3000)]
    expected = []
    for page_id, (host, path) in enumerate(host_paths):
        matching_rules = [
            (len(h + p), len(h), h + p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append((page_id, *max(matching_rules, default=(None, "block"))[-2:]))
    invalid_rules = [
        (None, "/", "allow"),
        ("a.a", "/", None),
        ("a", ".b", "allow"),
        ("a.b/c", "", "allow"),
    ]
    urls = pages(spark, [f"http://{host}{path}" for host, path in host_paths])
    result = apply_url_rules(
        urls, create_df(spark, RULES_SCHEMA, rules + invalid_rules), default="block"
    )
    assert collect_sorted_rows(result, "page_id", "rule", "verdict") == expected


def test_empty_rules_allow_all_and_empty_input_returns_no_rows(spark):
    result = apply_url_rules(
        pages(spark, ["http://a.com/"]), create_df(spark, RULES_SCHEMA, [])
    )
    assert collect_sorted_rows(result, "rule", "verdict") == [(None, "allow")]
    assert (
        apply_url_rules(
            pages(spark, []), create_df(spark, RULES_SCHEMA, URL_RULES)
        ).collect()
        == []
    )
