"""Scan every version of every file for credentials, scanning each distinct content only once per rule.

A *blob* is a text identified by its SHA-256 hash, and a rule's *version* is a hash of its definition. A cache
table records which rule versions have run on which blobs, along with their findings. A scan processes only the
uncached (blob, rule version) pairs, then joins the findings back to all rows with that blob. Duplicates and
unchanged versions are therefore never rescanned, and adding or editing a rule reruns only that rule.

The cache stores offsets, never the secrets themselves. No Python runs on the executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    flatten,
    inline,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from epiweave.functions.columns import quoted
from epiweave.llm.columns import with_lookup
from epiweave.llm.texts import valid_text
from epiweave.operators.joins import null_safe_join
from epiweave.sinks.table import StoredTable
from epiweave.workspace import estimate_size_bytes, materialize

# Broadcast the materialized list of unscanned blobs up to this size, to avoid shuffling already scanned texts.
BROADCAST_BYTES = 16 << 20

_SECRETS = "array<struct<kind: string, start: long, end: long, secret_start: long>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Its matches are leftmost and non-overlapping, but may overlap the matches of other rules.

    Attributes:
        pattern: A Java regular expression. Must not match the empty string.
        secret_group: The capture group containing the secret, which must end the match; 0 is the whole match.
        min_length: Minimum secret length in characters. Shorter secrets are dropped, and their matched text
            is not searched again.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"

    def matches(self, text: Column) -> Column:
        """Return each match's ``length``, secret length, and end offset relative to the previous match's end."""
        pattern = lit(self.pattern)
        segments = arrays_zip(
            split(text, pattern).alias("gap"),
            regexp_extract_all(text, pattern, 0).alias("match"),
            regexp_extract_all(text, pattern, self.secret_group).alias("secret"),
        )

        def measure_segment(segment: Column) -> Column:
            length = F.length(segment["match"]).cast("long")
            secret_length = F.length(segment["secret"])
            return struct(
                lit(self.version).alias("rule"),
                (F.length(segment["gap"]) + length).alias("advance"),
                length.alias("length"),
                when(secret_length >= self.min_length, secret_length).alias(
                    "secret_length"
                ),
            )

        return transform(segments, measure_segment)


# Values assigned to credential-like names, AWS access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus PEM private keys (RFC 7468), JSON Web Tokens (RFC 7519) and passwords in URLs (RFC 3986).
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\r\n]++)",
        1,
        32,
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]++\.eyJ[\w-]++\.[\w-]++"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 6),
)


class BlobScanCache:
    """A cache of scan results, stored in a ``table`` at ``path``.

    Each row has a ``blob``, the versions of the ``rules`` run on it, and their ``findings``.

    Results are committed atomically, so an interrupted scan is safe to rerun. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError(
                "A scan needs at least one rule, and each rule a kind of its own"
            )
        self.table = StoredTable(spark, path)
        self._rules = tuple(rules)
        self._versions = array(*(lit(rule.version) for rule in rules))

    def scan(self, versions_df: DataFrame) -> DataFrame:
        """Add ``blob`` and ``secrets`` columns for each row's full ``text``, scanning only on cache misses.

        Other columns, such as a path or commit, are preserved regardless of name. Each secret has a ``kind``,
        the ``start`` and exclusive ``end`` of its match in code points, and the ``secret_start`` offset at which
        the credential itself begins. Secrets are sorted by start, with ties broken by rule order.

        A null text is treated as empty and has no secrets. Rows with identical content share the result of a
        single scan. Empty input returns an empty DataFrame.
        """
        self._record(
            versions_df.select(_content_hash().alias("blob"), _content().alias("text"))
        )
        empty_secrets = array().cast(_SECRETS)
        hashed_df = versions_df.withColumn("blob", _content_hash())
        return with_lookup(
            hashed_df,
            col("blob"),
            self.findings(),
            lambda entry: {"secrets": coalesce(entry["secrets"], empty_secrets)},
        )

    def findings(self) -> DataFrame:
        """Return each ``blob`` with ``secrets`` under the current rules. Obsolete rule versions are ignored."""
        rule_position = (
            array_position(self._versions, col("rule")).cast("int").alias("place")
        )
        findings_df = (
            self.table.read()
            .select("blob", inline("findings"))
            .withColumn("place", rule_position)
            .filter("place > 0")
        )
        kinds = array(*(lit(rule.kind) for rule in self._rules))
        secrets = transform(
            sort_array(collect_list(struct("start", "place", "end", "secret_start"))),
            lambda x: struct(
                element_at(kinds, x["place"]), x["start"], x["end"], x["secret_start"]
            ),
        )
        return materialize(
            findings_df.groupBy("blob").agg(secrets.cast(_SECRETS).alias("secrets")),
            "secrets",
        )

    def _record(self, texts: DataFrame) -> None:
        if not self.table.exists():
            self.table.append(
                self._search(
                    texts.dropDuplicates(["blob"]).withColumn("rules", self._versions)
                )
            )
            return
        pending_df = materialize(
            self._unseen(texts.select("blob").distinct()), "unscanned"
        )
        if pending_df.isEmpty():
            return
        if estimate_size_bytes(pending_df) <= BROADCAST_BYTES:
            texts = texts.join(
                broadcast(pending_df.select("blob")), "blob", "left_semi"
            )
        self.table.append(
            self._search(texts.dropDuplicates(["blob"]).join(pending_df, "blob"))
        )

    def _unseen(self, blobs_df: DataFrame) -> DataFrame:
        """Return the blobs not yet scanned by every current rule, with their pending ``rules``."""
        cached_df = (
            self.table.read()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        pending_rules = coalesce(
            array_except(self._versions, "seen"), self._versions
        ).alias("rules")
        return (
            blobs_df.join(cached_df, "blob", "left")
            .select("blob", pending_rules)
            .filter(size("rules") > 0)
        )

    def _search(self, blobs_df: DataFrame) -> DataFrame:
        """Apply each blob's ``rules``. Offsets are running sums, so time stays linear for any number of matches."""
        text, match = col("text"), col("match")

        def match_if_pending(rule: Rule) -> Column:
            is_pending = array_contains("rules", rule.version)
            return when(
                is_pending & text.rlike(rule.pattern), rule.matches(text)
            ).otherwise(array())

        matches = posexplode_outer(concat(*map(match_if_pending, self._rules))).alias(
            "order", "match"
        )
        end = F.sum(match["advance"]).over(
            Window.partitionBy("blob", match["rule"]).orderBy("order")
        )
        matches_df = blobs_df.select("blob", "rules", matches).withColumn("end", end)
        finding = struct(
            match["rule"].alias("rule"),
            (col("end") - match["length"]).alias("start"),
            "end",
            (col("end") - match["secret_length"]).alias("secret_start"),
        )
        findings = collect_list(when(match["secret_length"].isNotNull(), finding))
        return matches_df.groupBy("blob", "rules").agg(findings.alias("findings"))


def summarise_exposures(
    scanned_df: DataFrame, path: str = "path", version: str = "version"
) -> DataFrame:
    """Aggregate a scanned history into one row per ``path`` and ``kind`` of secret it has ever contained.

    Each row has the ``first_version`` and ``last_version`` containing that kind, the number of affected
    ``versions``, and ``is_current``, which is true if the path's latest version is affected. A removed secret
    remains in the history and must still be revoked.

    The ``version`` column must sort chronologically, like a commit timestamp. Null versions sort first, and null
    paths form their own group. Rows with the same path and version count once, and other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    key_cols = col(quoted(path)).alias("path"), struct(
        col(quoted(version)).alias("name")
    ).alias("version")
    history_df = materialize(
        scanned_df.select(*key_cols, array_distinct("secrets.kind").alias("kinds")),
        "history",
    )
    exposures_df = history_df.select(
        "path", "version", explode("kinds").alias("kind")
    ).distinct()
    summary_df = exposures_df.groupBy("path", "kind").agg(
        F.min("version").alias("first"),
        F.max("version").alias("last"),
        count("*").alias("versions"),
    )
    return null_safe_join(
        summary_df,
        history_df.groupBy("path").agg(F.max("version").alias("newest")),
        ["path"],
    ).select(
        "path",
        "kind",
        col("first.name").alias("first_version"),
        col("last.name").alias("last_version"),
        "versions",
        (col("last") == col("newest")).alias("is_current"),
    )


def _content() -> Column:
    return coalesce(valid_text(), lit(""))


def _content_hash() -> Column:
    return sha2(_content(), 256)
