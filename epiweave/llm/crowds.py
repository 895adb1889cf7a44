"""Resolve similarity links in a cluster (``crowd``) of texts that share hot buckets, without comparing all pairs.

Each text is represented by its *differences* from the cluster's consensus shingles (``core``). For a similarity
threshold of p/q, a text's *slack* is (q - p) * shingles - (q + p) * differences. Texts A and B are linked iff

    slack(A) + slack(B) + 2 * (q + p) * shared differences >= 0.

A pair whose slacks sum to at least 0 is therefore guaranteed to be linked. These links, typical of near-duplicates,
are counted from a histogram of slack values. Any other linked pair must share differences, including one of the
rarest in each text (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Each such difference gets its own bucket,
which excludes pages that share only a template. The choice of consensus affects performance but never the result.

A cluster can contain several subclusters (``family``), such as groups of near-duplicates that share a template. Each
family is far from the cluster's consensus and close to its own, so its internal links are resolved as a separate
cluster. When comparing across families, a difference unique to one family is treated like one unique to one text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    row_number,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from epiweave.functions.columns import is_not_true
from epiweave.llm.columns import apply_per_group
from epiweave.llm.minhash import NO_BAND, SimilarityConfig
from epiweave.llm.texts import map_text_batches, fill_null_texts
from epiweave.operators.graph import connected_components
from epiweave.operators.joins import null_safe_join, union_tables, without_broadcast
from epiweave.workspace import cached, materialize

_VOTERS = 15
# Differences found in more than 1 in N of a cluster's texts share a bucket, as separate buckets would mostly overlap.
_COMMON_ONE_IN = 64
# Differences *owned* by a family also share a bucket: at most 1 in N of the texts that have them is outside the family.
_OUTSIDE_ONE_IN = 16


def cluster_hot_buckets(hot_members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``texts`` whose ``node`` is in a hot ``bucket``, with ``crowd``, likely ``family`` and ``support``.

    Families are assigned by label propagation: each node votes for the most common ``leader`` of its buckets, each
    bucket takes its nodes' most common vote, and each node takes its buckets' most common label. A node casts the same
    vote in all its buckets, so the vote counts also identify overlapping buckets, and no bucket spans two clusters.
    """
    top_family = F.min(struct(-col("count"), "family"))["family"].alias("family")
    with cached(_count_label_votes(hot_members)) as votes:
        clusters = connected_components(
            votes.select(array("leader", "family").alias("members"))
        )
        labels = (
            null_safe_join(votes, clusters.toDF("leader", "crowd"), ["leader"])
            .groupBy("bucket", "crowd")
            .agg(top_family)
        )
        members = without_broadcast(hot_members.select("node", "bucket"))
        labeled_members = null_safe_join(members, labels, ["bucket"]).repartition(
            "node"
        )
        label_counts = labeled_members.groupBy("node", "crowd", "family").count()
        assignments = label_counts.groupBy("node", "crowd").agg(
            top_family, F.max("count").alias("support")
        )
        return materialize(assignments.join(texts, "node"), "crowds")


def _count_label_votes(hot_members: DataFrame) -> DataFrame:
    """Count the nodes in each bucket that vote for each ``family``. A node has at most one row per band."""
    counted = hot_members.repartition("node").withColumn(
        "led", count("*").over(Window.partitionBy("node", "leader"))
    )
    vote = first("leader").over(
        Window.partitionBy("node").orderBy(desc("led"), "leader")
    )
    return (
        counted.withColumn("family", vote).groupBy("bucket", "leader", "family").count()
    )


def with_differences(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace each cluster member's ``text`` with its ``size``, ``differences`` and ``slack``.

    ``family`` is set to null unless using ``family_differences`` gains more than a quarter of the maximum slack.
    """
    shingles, (p, q) = (
        map_text_batches(similarity.shingle_lists, "array<long>"),
        similarity.ratio,
    )
    family_cores = _consensus_shingles(
        texts,
        ["crowd", "family"],
        [desc("support"), xxhash64("node")],
        lambda sample: similarity.shingle_lists(fill_null_texts(sample["text"])),
    )
    cores = _consensus_shingles(
        family_cores, ["crowd"], [xxhash64("family")], lambda sample: sample["core"]
    )
    other_cores = family_cores.join(cores, ["crowd", "core"], "left_anti").selectExpr(
        "family", "core AS family_core"
    )

    def symmetric_difference(core: Column) -> Column:
        return concat(array_except("own", core), array_except(core, "own"))

    joined = (
        texts.join(cores, "crowd", "left")
        .join(other_cores, "family", "left")
        .withColumn("own", shingles)
    )
    diffs = joined.withColumns(
        {
            "size": size("own").cast("long"),
            "differences": symmetric_difference(coalesce("core", array())),
            "family_differences": symmetric_difference(col("family_core")),
        }
    )
    slack_gain = _slack("family_differences", similarity) - _slack(
        "differences", similarity
    )
    family = when(4 * slack_gain > (q - p) * col("size"), col("family"))
    diffs = diffs.withColumns(
        {"slack": _slack("differences", similarity), "family": family}
    )
    return materialize(
        diffs.drop("text", "own", "core", "family_core", "support"), "differences"
    )


def _consensus_shingles(
    members: DataFrame,
    by: list[str],
    order: list[Column],
    get_shingles: Callable[[pa.Table], pa.Array],
) -> DataFrame:
    """Compute each group's ``core``: the shingles found in more than half of its first ``_VOTERS`` members."""

    def compute_consensus(group: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            pc.list_flatten(get_shingles(group)).to_numpy(), return_counts=True
        )
        core = pa.array([shingles[2 * counts > len(group)]], pa.list_(pa.int64()))
        return group.select(by).slice(0, 1).append_column("core", core)

    row_num = row_number().over(Window.partitionBy(*by).orderBy(*order))
    sample = members.withColumn("turn", row_num).filter(col("turn") <= _VOTERS)
    schema = ", ".join([*(f"{name} long" for name in by), "core array<long>"])
    return materialize(apply_per_group(sample, by, compute_consensus, schema), "cores")


def _slack(differences: str, similarity: SimilarityConfig) -> Column:
    p, q = similarity.ratio
    return (q - p) * col("size") - (q + p) * array_size(differences).cast("long")


def resolve_cluster_links(
    members: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the guaranteed link counts for clusters and their families, and candidate buckets for all other links.

    Pairs within a family are evaluated only at family level, so their cluster-level counts are subtracted.
    """
    links = [certain_links(members)]
    buckets = [build_candidate_buckets(members, similarity)]
    # Cluster and family IDs are both node IDs, so map families to negative IDs to avoid bucket collisions.
    family_as_cluster = {"crowd": -1 - col("family"), "family": lit(None).cast("long")}
    family_members = members.filter("family IS NOT NULL").withColumns(family_as_cluster)
    if not family_members.isEmpty():
        family_diffs = family_members.withColumn(
            "differences", col("family_differences")
        )
        family_diffs = family_diffs.withColumn(
            "slack", _slack("differences", similarity)
        )
        links += [
            certain_links(family_members).withColumn("links", -col("links")),
            certain_links(family_diffs),
        ]
        buckets.append(build_candidate_buckets(family_diffs, similarity))
    return union_tables(links), union_tables(buckets)


def certain_links(members: DataFrame) -> DataFrame:
    """Count each node's guaranteed ``links`` to other rows. Its ``peer`` is the cluster's highest-slack text."""
    slack = col("slack")
    histogram = members.groupBy("crowd", "slack").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("example")
    )
    thresholds = histogram.select("crowd", (-slack).alias("slack"))
    window = Window.partitionBy("crowd").orderBy(desc("slack"))
    cumulative = union_tables([histogram, thresholds]).withColumns(
        {
            "reached": F.sum("rows").over(window),
            "peer": first("example", ignorenulls=True).over(window),
        }
    )
    totals = cumulative.filter("rows IS NULL").select(
        "crowd", (-slack).alias("slack"), "reached", "peer"
    )
    links = (col("reached") - when(slack >= 0, col("copies")).otherwise(0)).alias(
        "links"
    )
    return (
        null_safe_join(members, totals, ["crowd", "slack"])
        .select("node", "peer", links)
        .filter("links > 0")
    )


def build_candidate_buckets(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build candidate buckets for the links in a cluster that are neither guaranteed nor within a family.

    A pair is assigned to its rarest shared bucket, so each member lists its ``earlier`` buckets. In that bucket, at
    least one text of every linked pair has ``is_open`` set. Three subsets each guarantee this: texts with negative
    slack, texts flagged ``as_nearer`` and texts outside the owning family. The one with the lowest load is marked
    open. Its load is ``open_load``, and the load of the whole bucket is ``bucket_load``.
    """
    entries = materialize(_rarest_differences(members, similarity), "prefixes")
    subsets = {
        "far_load": col("slack") < 0,
        "near_load": col("as_nearer"),
        "outside_load": col("is_outside"),
    }
    buckets = entries.groupBy("bucket").agg(
        F.min("rarity").alias("rarity"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("company"),
        count("*").alias("texts"),
        F.sum("load").alias("bucket_load"),
        *(F.sum(when(cond, col("load"))).alias(name) for name, cond in subsets.items()),
    )
    # Deduplicate buckets with identical members, since pairs can only be assigned to the rarest one.
    rarest = F.min(struct("rarity", "bucket", "bucket_load", *subsets)).alias("rarest")
    buckets = (
        buckets.filter("texts > 1")
        .groupBy("first", "company", "texts")
        .agg(rarest)
        .select("rarest.*")
        .dropna()
    )
    preceding = (
        Window.partitionBy("node")
        .orderBy("rarity", "bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_open = coalesce(
        *(when(col(name) == least(*subsets), cond) for name, cond in subsets.items())
    )
    candidates = null_safe_join(
        without_broadcast(entries.drop("rarity")), buckets, ["bucket"]
    )
    candidates = candidates.withColumns(
        {"earlier": collect_list("bucket").over(preceding), "is_open": is_open}
    )
    load_cols = "load", least(*subsets).alias("open_load"), "bucket_load"
    return candidates.select(
        "bucket", "node", "crowd", "family", "slack", "earlier", "is_open", *load_cols
    )


def _rarest_differences(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Apply prefix filtering: bucket each text by the differences that could be the rarest shared with a linked text.

    ``as_nearer`` marks the shorter prefix that applies when the other text has equal or lower slack. Family-owned
    differences rank as the rarest. Differences in the same bucket are adjacent in this ordering, so buckets sort in
    the same order as their differences.
    """
    (p, q), slack = similarity.ratio, col("slack")
    cluster_stats = members.groupBy("crowd").agg(
        F.min(slack), F.max(slack), F.max(when(slack < 0, slack)), count("*")
    )
    cluster_stats = cluster_stats.toDF("crowd", "low", "high", "high_far", "texts")
    unresolved = null_safe_join(
        without_broadcast(members), cluster_stats, ["crowd"]
    ).filter("slack + low < 0")
    # Lower bound on the shared differences an unresolved link needs, from the other text's maximum slack and from size.
    max_slack = when(slack < 0, col("high")).otherwise(col("high_far"))
    min_overlap = greatest(
        ceil(-(slack + max_slack) / (2 * (q + p))),
        size("differences") - floor((q - p) * col("size") / p),
    )

    node_diffs = unresolved.withColumn("shingle", explode("differences"))
    node_diffs = node_diffs.select(
        "node", "family", _bucket_id("crowd", "shingle").alias("difference")
    )
    shared = null_safe_join(
        without_broadcast(node_diffs), _shared_differences(node_diffs), ["difference"]
    )
    row_num = row_number().over(
        Window.partitionBy("node").orderBy(
            *map(desc, ("rarity", "bucket", "difference"))
        )
    )
    node_stats = unresolved.select(
        "node", "crowd", "load", "slack", "texts", min_overlap.alias("needed")
    )
    prefixes = (
        shared.withColumn("place", row_num)
        .join(node_stats, "node")
        .filter("place >= needed")
    )
    bucket = when(
        col("rarity") * _COMMON_ONE_IN > col("texts"), _bucket_id("crowd")
    ).otherwise(col("bucket"))
    return prefixes.groupBy(
        "node", "crowd", "family", "load", "slack", bucket.alias("bucket")
    ).agg(
        F.min("rarity").alias("rarity"),
        bool_or(slack + col("place").cast("long") * (q + p) >= 0).alias("as_nearer"),
        bool_or(is_not_true(col("family") == col("owner"))).alias("is_outside"),
    )


def _shared_differences(node_diffs: DataFrame) -> DataFrame:
    """Return each ``difference`` shared across texts or families, with its ``rarity``, ``bucket`` and any ``owner``."""
    only_family = when(F.min("family") == F.max("family"), F.min("family"))
    inside_count = when(only_family.isNotNull(), count("family")).otherwise(1)
    diff_stats = node_diffs.groupBy("difference").agg(
        count("*").alias("texts"),
        (count("*") - inside_count).alias("outside"),
        only_family.alias("family"),
    )
    is_owned = (col("outside") * _OUTSIDE_ONE_IN <= col("texts")) & col(
        "family"
    ).isNotNull()
    return diff_stats.filter("outside > 0").select(
        "difference",
        when(is_owned, 0).otherwise(col("texts")).alias("rarity"),
        when(is_owned, _bucket_id("family", lit("owned")))
        .otherwise(col("difference"))
        .alias("bucket"),
        when(is_owned, col("family")).alias("owner"),
    )


def _bucket_id(*columns: str | Column) -> Column:
    return shiftleft(xxhash64(*columns), 8).bitwiseOR(NO_BAND)
