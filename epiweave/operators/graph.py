"""Graph connectivity for nodes that are linked by being ``members`` of the same group.

A group of n nodes is stored as n memberships, never as n * n pairs. Groups are partitioned into blocks
of bounded size that co-locate similar members, so that most edges can be traversed within a task. Every
iteration is materialized to the shared working directory, so a lost executor costs only part of one iteration.
"""

from __future__ import annotations

import heapq
import itertools
import math
import sys
from collections import defaultdict

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from epiweave.operators.joins import null_safe_join, union_tables
from epiweave.workspace import materialize

# Pickle the block search by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBERSHIPS_PER_BLOCK = 250_000

_PASSES_PER_FUSION = 4


def connected_components(
    groups: DataFrame, memberships_per_block: int = MEMBERSHIPS_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected ``component``.

    Each block first contracts its own part of a component to a star. The stars are then merged by the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), whose iteration count grows with the logarithm of path length. An edge always points from a
    ``node`` to a smaller ``parent``.
    """
    memberships = _partition_into_blocks(
        groups, _block_count(groups, memberships_per_block), sort_array("members")
    )
    local_stars = _search_blocks(
        memberships.withColumns({"hops": lit(0), "source": col("node")}), hop_cost=0
    )
    edges = materialize(
        local_stars.select("node", col("source").alias("parent")), "components"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    self_loops = memberships.select("node", col("node").alias("parent"))
    return (
        union_tables([self_loops, edges])
        .groupBy("node")
        .agg(F.min("parent").alias("component"))
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every edge at its parent's smallest parent."""
    joined_df = null_safe_join(
        edges,
        _min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined_df.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every node, and its other parents, at its smallest parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined_df = null_safe_join(edges, _min_parents(edges), ["node"])
    return joined_df.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has a single parent and every parent is a root."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("points", "node")
    )
    node_checks = endpoints.groupBy("node").agg(
        ((F.max("points") == 1) & (count("*") > 1)).alias("is_tangled")
    )
    return node_checks.where("is_tangled").isEmpty()


def nearest_sources(
    groups: DataFrame,
    sources: DataFrame,
    memberships_per_block: int = MEMBERSHIPS_PER_BLOCK,
) -> DataFrame:
    """Return each reachable ``node`` with its ``hops`` to the nearest ``source``. Ties go to the smallest source.

    Each iteration fully searches the affected blocks and materializes only the improved labels. The iteration
    count depends on how often a shortest path crosses blocks, so connected groups are co-located first.
    """
    hyperedges = groups.where(size("members") > 1)
    num_blocks = _block_count(hyperedges, memberships_per_block)
    if num_blocks > 1:
        memberships = _partition_into_blocks(
            _with_ancestry(hyperedges), num_blocks, "ancestry"
        )
    else:
        memberships = _partition_into_blocks(hyperedges, num_blocks, "members")
    frontier = sources.select(
        "node", lit(0).alias("hops"), col("node").alias("source")
    ).distinct()
    label_dfs = [frontier]
    for iteration in itertools.count(1):
        active_blocks = memberships.join(frontier, "node").select("block").distinct()
        active_memberships = memberships.join(active_blocks, "block", "left_semi")
        current_labels = _best_labels(
            union_tables(label_dfs).join(active_memberships, "node", "left_semi")
        )
        frontier = materialize(
            _best_labels(
                _search_blocks(
                    active_memberships.join(current_labels, "node", "left"), hop_cost=1
                )
            ),
            "reach",
        )
        label_dfs.append(frontier)
        if num_blocks == 1 or frontier.isEmpty():
            return _best_labels(union_tables(label_dfs))
        # Tiered compaction keeps the number of label tables small while rarely rewriting each label.
        while iteration % _PASSES_PER_FUSION == 0:
            label_dfs[-_PASSES_PER_FUSION:] = [
                materialize(
                    _best_labels(union_tables(label_dfs[-_PASSES_PER_FUSION:])), "reach"
                )
            ]
            iteration //= _PASSES_PER_FUSION


def _best_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("node")
        .agg(F.min(struct("hops", "source")).alias("best"))
        .select("node", "best.*")
    )


def _with_ancestry(groups: DataFrame) -> DataFrame:
    """Add an ``ancestry`` sort key that co-locates connected groups, regardless of their node IDs.

    Each round rehashes the clusters and merges each into its lowest-hash neighbour, roughly halving their
    number, until no two share a node. The ancestry lists the clusters containing a group, largest first.
    """
    groups = groups.select("members", xxhash64("members").alias("cluster"))
    cluster_nodes = groups.select(
        "cluster", explode("members").alias("node")
    ).distinct()
    parent_mappings = []
    while True:
        min_hashes = cluster_nodes.groupBy("node").agg(
            F.min(xxhash64("cluster")).alias("draw"), count("*").alias("clusters")
        )
        merge_candidates = materialize(
            null_safe_join(cluster_nodes, min_hashes.where("clusters > 1"), ["node"]),
            "borders",
        )
        if merge_candidates.isEmpty():
            break
        parent_mappings.append(
            merge_candidates.groupBy("cluster").agg(F.min("draw").alias("parent"))
        )
        joined_df = null_safe_join(merge_candidates, parent_mappings[-1], ["cluster"])
        cluster_nodes = joined_df.select(
            col("parent").alias("cluster"), "node"
        ).distinct()

    paths = merge_candidates.select("cluster", array("cluster").alias("ancestry"))
    for mapping in reversed(parent_mappings):
        parent_paths = mapping.join(
            paths.withColumnRenamed("cluster", "parent"), "parent", "left"
        )
        ancestry = array_append(coalesce("ancestry", array("parent")), col("cluster"))
        paths = parent_paths.select("cluster", ancestry.alias("ancestry"))
    result_df = groups.join(paths, "cluster", "left").withColumn(
        "ancestry", coalesce("ancestry", array("cluster"))
    )
    return materialize(result_df, "ancestry")


def _block_count(groups: DataFrame, memberships_per_block: int) -> int:
    return math.ceil(
        (groups.agg(F.sum(size("members"))).first()[0] or 1) / memberships_per_block
    )


def _partition_into_blocks(
    groups: DataFrame, blocks: int, sort_key: Column | str
) -> DataFrame:
    partitioned_df = groups.repartitionByRange(blocks, sort_key).select(
        spark_partition_id().alias("block"),
        monotonically_increasing_id().alias("group"),
        "members",
    )
    return materialize(
        partitioned_df.select("block", "group", explode("members").alias("node")),
        "memberships",
    )


def _search_blocks(labelled_df: DataFrame, hop_cost: int) -> DataFrame:
    def search(block: pd.DataFrame) -> pd.DataFrame:
        return _search_block(block, hop_cost)

    return labelled_df.groupBy("block").applyInPandas(
        search, labelled_df.select("node", "hops", "source").schema
    )


def _search_block(block: pd.DataFrame, hop_cost: int) -> pd.DataFrame:
    """Run multi-source Dijkstra within a block, expanding each group once, and return the improved labels."""
    groups_by_node = defaultdict(list)
    members_by_group = defaultdict(list)
    for group, node in zip(block["group"], block["node"]):
        groups_by_node[node].append(group)
        members_by_group[group].append(node)
    seeds = block.dropna(subset="hops").drop_duplicates("node")
    queue = sorted(zip(seeds["hops"].astype(int), seeds["source"], seeds["node"]))
    initial_labels, improved_labels = set(queue), []
    while queue:
        hops, source, node = heapq.heappop(queue)
        if node in groups_by_node and (hops, source, node) not in initial_labels:
            improved_labels.append((node, hops, source))
        for group in groups_by_node.pop(node, ()):
            for member in members_by_group.pop(group, ()):
                heapq.heappush(queue, (hops + hop_cost, source, member))
    return pd.DataFrame(improved_labels, columns=["node", "hops", "source"])
