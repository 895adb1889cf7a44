"""Allow or block pages using rules on the URL host and path, without joining pages to rules.

A rule's key is its host concatenated with its path. A URL's candidate keys are all the keys a matching rule
could have: each parent domain combined with each path prefix. A Bloom filter cascade built over all candidate
keys gives every task an exact membership test for rule keys, and a second cascade does the same for block rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    flatten,
    left,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from epiweave.functions.columns import unique_column_name
from epiweave.llm.bloom import MAX_BYTES, build_cascade
from epiweave.llm.texts import valid_text

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the best matching ``rule``, and the ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest rule takes
    precedence, with ties broken by the longer host. If none matches, the rule is null and the verdict is ``default``.
    A URL that is null or has no ``://`` gets an empty host and path. Rows are evaluated independently, including
    duplicates and long URLs. Other columns are preserved regardless of name, and empty input returns an empty DataFrame.

    Args:
        rules: ``host``, ``path`` and ``verdict``. A null path matches every path, and conflicting verdicts
            resolve to block. Rules that lack a host or verdict, or that no URL could match, are ignored.
        max_bytes: Per-task size limit for each of the two cascades.
    """
    rules = rules.select(
        _ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter(
        col("host").rlike(r"\A[^/]+\z")
        & col("path").rlike(r"\A(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    keyed_rules = rules.select(concat("host", "path").alias("key"), "verdict")
    url = coalesce(valid_text("url"), lit(""))
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    keys_col, matched_col, blocked_col = (
        unique_column_name(name, pages.columns)
        for name in ("keys", "fitting", "blocking")
    )
    parsed = parsed.withColumn(keys_col, _candidate_keys(rules))
    universe = parsed.select(explode_outer(keys_col).alias("key"))
    cascades = {
        matched_col: build_cascade(keyed_rules, universe, max_bytes),
        blocked_col: build_cascade(
            keyed_rules.filter(col("verdict") == BLOCK), universe, max_bytes
        ),
    }
    verdict = when(col("rule").isNull(), default).when(
        array_contains(blocked_col, col("rule")), BLOCK
    )
    return (
        parsed.withColumns(
            {
                name: cascade.listed_among(col(keys_col))
                for name, cascade in cascades.items()
            }
        )
        .withColumn("rule", array_max(transform(matched_col, _precedence))["key"])
        .withColumn("verdict", verdict.otherwise(ALLOW))
        .drop(keys_col, matched_col, blocked_col)
    )


def _precedence(key: Column) -> Column:
    return struct(
        F.length(key), F.length(substring_index(key, "/", 1)), key.alias("key")
    )


def _ascii_lower(host: str | Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _candidate_keys(rules: DataFrame) -> Column:
    """Build a URL's candidate keys, limited to the host label counts and path lengths that occur in ``rules``."""
    label_count = regexp_count("host", lit(r"\.")) + 1
    depths, lengths = rules.agg(
        collect_set(label_count), collect_set(F.length("path"))
    ).first()
    depths = F.filter(
        lit(depths).cast("array<int>"), lambda depth: depth <= label_count
    )
    lengths = F.filter(
        lit(lengths).cast("array<int>"), lambda length: length <= F.length("path")
    )

    def build_keys_at_depth(depth: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -depth)
        return transform(lengths, lambda length: concat(domain, left("path", length)))

    return flatten(transform(depths, build_keys_at_depth))
