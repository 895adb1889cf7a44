"""Self-join a corpus on the Jaccard similarity of word shingles, and keep one document per similarity class.

Exact duplicates are removed first. Texts that share a band of their MinHash signatures form an LSH bucket.
Texts in hot buckets form clusters (the ``crowd`` column), whose links are mostly counted without enumerating pairs.
The remaining links are found by rebucketing each cluster on rare shingles; see :mod:`epiweave.llm.crowds`.

A bucket is split into blocks, and each pair of blocks is one *tile* of bounded work. Tiles are processed in two
passes. The first uses only signatures and prunes pairs by their posterior probability of reaching the threshold.
The second fetches only the texts in the remaining candidate pairs and computes their exact similarity.

A tile emits one row per text, with its link count and one text that it is connected to. Counting links requires
every tile with an open block. Finding only the classes does not: a large bucket is first compared with its leading
blocks, and then only the texts still outside its largest component are compared with all the others.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from epiweave.functions.columns import unique_column_name
from epiweave.functions.measures import clamp, has_multiple_values
from epiweave.llm.columns import with_lookup
from epiweave.llm.crowds import (
    cluster_hot_buckets,
    resolve_cluster_links,
    with_differences,
)
from epiweave.llm.minhash import SimilarityConfig
from epiweave.llm.texts import WORD_PATTERN, map_text_batches, valid_text
from epiweave.llm.tiles import TILE, screen, verify
from epiweave.operators.graph import connected_components
from epiweave.operators.joins import null_safe_join, union_tables, without_broadcast
from epiweave.workspace import materialize

TEXTS_PER_BLOCK = 1 << 10
# A power of two, so that fractional block loads sum exactly in floating point, in any order.
SHINGLES_PER_BLOCK = 1 << 19
LEADING_BLOCKS = 4
# A bucket is hot if its load exceeds this fraction of a block.
HOT_LOAD = 0.25

_CROWD = {"crowd": "long", "family": "long", "slack": "long", "earlier": "array<long>"}
_LINKS = "node long, peer long, links long"


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Add each row's ``n_links`` to other rows and its ``class_id``, the smallest id in its connected component.

    Exact duplicates and repeated rows are linked like any others, and the threshold is inclusive.
    Null and blank texts have no links. A row with a null id can be linked, but does not supply a class id.
    Texts are not truncated, other columns are preserved, and empty input produces empty output.
    """
    join = _SimilarityJoin(docs, similarity, texts_per_block)
    links = join.links(join.members, *join.certain_links)
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    classes = join.classes(
        _find_components(links).join(degrees, "node", "left")
    ).select("digest", "class_id", n_links)
    return with_lookup(
        docs,
        _text_digest(),
        classes.filter("n_links > 0"),
        lambda matched: {
            "class_id": coalesce(matched["class_id"], col("doc_id")),
            "n_links": coalesce(matched["n_links"], lit(0)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Deduplicate documents, keeping only the row with the smallest id in each of the ``similarity_classes``.

    Null ids sort last, and ties are broken by content. Rows with the same id and text are deduplicated;
    otherwise, all null and blank texts are kept. Texts are not truncated, other columns are preserved,
    and empty input produces empty output.
    """
    join = _SimilarityJoin(docs, similarity, texts_per_block)
    members = (
        materialize(join.members, "members") if join.certain_links else join.members
    )
    capped_members = members.withColumn(
        "open_blocks", least("open_blocks", lit(LEADING_BLOCKS))
    )
    links = join.links(capped_members, *join.certain_links)
    pending = members.filter(col("open_blocks") > LEADING_BLOCKS)
    if not pending.isEmpty():
        links = links.unionByName(
            join.links(
                _reblock_outside_largest_component(pending, _find_components(links))
            )
        )

    key = unique_column_name("row_key", docs.columns)
    keep_col = unique_column_name("leads", docs.columns)
    representatives = (
        join.classes(_find_components(links))
        .filter("leads")
        .select("row_key", "leads")
        .toDF(key, keep_col)
    )
    flagged = _distinct_rows(docs, key).join(representatives, key, "left")
    return flagged.filter(
        col(keep_col) | ~coalesce(valid_text().rlike(WORD_PATTERN), lit(False))
    ).drop(key, keep_col)


def _text_digest() -> Column:
    return unhex(substring(sha2(coalesce(valid_text(), lit("")), 256), 1, 32))


def _row_key(digest: Column, doc_id: Column) -> Column:
    """Build a join key from the digest and id. Including the id avoids skew when a text has many duplicates."""
    return concat(digest, coalesce(doc_id.cast("string"), lit("")).cast("binary"))


def _distinct_rows(docs: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by id and text, adding the row key as the column ``key``."""
    rank_col = unique_column_name("rank", docs.columns)
    tiebreaker = xxhash64(struct("*").dropFields("text").cast("string"))
    keyed = docs.withColumns(
        {key: _row_key(_text_digest(), col("doc_id")), rank_col: tiebreaker}
    )
    ranked = keyed.withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(rank_col))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


class _SimilarityJoin:
    """An LSH self-join over a corpus's distinct ``texts``, keyed by ``node`` id, and their bucket ``members``."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, texts_per_block: int
    ):
        self._docs = docs.select("doc_id", valid_text().alias("text"))
        self._similarity = similarity
        self.texts = _distinct_texts(docs, similarity)
        self.certain_links: list[DataFrame] = []
        min_load = math.ceil(SHINGLES_PER_BLOCK / texts_per_block) / SHINGLES_PER_BLOCK
        load = clamp(col("shingles") / SHINGLES_PER_BLOCK, min_load, 1).alias("load")
        members = _band_members(self.texts, similarity, load)
        hot = members.filter("is_hot")
        cold = members.filter("NOT is_hot").drop("is_hot", "leader")
        single_tile = {"block": lit(0), "blocks": lit(1), "open_blocks": lit(1)}
        self.members = cold.withColumns(
            {
                **single_tile,
                **{name: lit(None).cast(dtype) for name, dtype in _CROWD.items()},
            }
        )
        if not hot.isEmpty():
            self._settle_crowds(
                cluster_hot_buckets(
                    hot, self.texts.select("node", "row_key", "copies", load)
                )
            )

    def _settle_crowds(self, clustered: DataFrame) -> None:
        """Replace hot buckets, and others contained in one cluster, with confirmed links and per-cluster buckets."""
        keyed = self._docs.select(
            _row_key(_text_digest(), col("doc_id")).alias("row_key"), "text"
        )
        texts = (
            keyed.join(clustered, "row_key").dropDuplicates(["row_key"]).drop("row_key")
        )
        text_diffs = with_differences(
            materialize(texts, "crowd-texts"), self._similarity
        )
        confirmed_links, candidate_members = resolve_cluster_links(
            text_diffs, self._similarity
        )
        self.certain_links.append(confirmed_links)

        cold = self.members.drop("crowd").join(
            text_diffs.select("node", "crowd"), "node", "left"
        )
        buckets = cold.groupBy("bucket").agg(
            (has_multiple_values("crowd") | F.min("crowd").isNull()).alias("is_mixed")
        )
        cold = null_safe_join(
            cold, without_broadcast(buckets.filter("is_mixed")), ["bucket"], "left_semi"
        )
        self.members = union_tables([cold, _assign_blocks(candidate_members)])

    def links(self, members: DataFrame, *known_links: DataFrame) -> DataFrame:
        """Compare each bucket's first ``open_blocks`` with all its blocks.

        The resulting ``links`` are combined with ``known_links`` and summed by ``node`` and ``peer``.
        """
        n_tiles = when(col("block") < col("open_blocks"), col("blocks")).otherwise(
            col("open_blocks")
        )
        replicated = members.withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        low = least("block", "other").alias("low")
        high = greatest("block", "other").alias("high")
        tiles = without_broadcast(
            replicated.select("node", "bucket", "block", low, high, *_CROWD)
        )
        with_signatures = tiles.join(
            self.texts.select("node", "signature", "copies", "row_key"), "node"
        )
        candidates = _in_tile_order(with_signatures).mapInArrow(
            partial(screen, self._similarity), with_signatures.schema
        )
        with_texts = candidates.join(
            _distinct_rows(self._docs, "row_key"), "row_key"
        ).drop("row_key", "doc_id")
        verified = _in_tile_order(with_texts).mapInArrow(
            partial(verify, self._similarity), _LINKS
        )
        return materialize(
            union_tables([verified, *known_links])
            .groupBy("node", "peer")
            .agg(F.sum("links").alias("links")),
            "links",
        )

    def classes(self, components: DataFrame) -> DataFrame:
        """Return the texts with their ``class_id`` and a ``leads`` flag marking each class's representative."""
        texts = self.texts.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        representative = F.min(struct(col("first_id").isNull(), "first_id", "digest"))
        joined = null_safe_join(
            texts,
            texts.groupBy("component").agg(representative.alias("leader")),
            ["component"],
        )
        is_representative = col("leader.digest") == col("digest")
        return joined.withColumns(
            {"class_id": col("leader.first_id"), "leads": is_representative}
        )


def _distinct_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = map_text_batches(similarity.sketch, "signature binary, shingles long")
    sketched = docs.select(
        "doc_id", _text_digest().alias("digest"), sketch.alias("sketch")
    ).select("*", "sketch.*")
    texts = sketched.groupBy("digest", "signature", "shingles").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    # Node ids are nondeterministic, and are only stable because they are materialized.
    numbered = texts.withColumns(
        {
            "node": monotonically_increasing_id(),
            "row_key": _row_key(col("digest"), col("first_id")),
        }
    )
    return materialize(numbered, "signatures").filter("shingles > 0")


def _band_members(
    texts: DataFrame, similarity: SimilarityConfig, load: Column
) -> DataFrame:
    """Return one row per ``node`` and non-singleton ``bucket``, with the node's ``load``.

    Each row also has the bucket's ``is_hot`` flag and its smallest node id as ``leader``.
    """
    band_bytes = col("signature").substr(
        col("band") * similarity.rows + 1, lit(similarity.rows)
    )
    banded = texts.select(
        "*", explode(sequence(lit(0), lit(similarity.bands - 1))).alias("band")
    )
    members = banded.select(
        "node",
        load,
        shiftleft(xxhash64(band_bytes), 8).bitwiseOR(col("band")).alias("bucket"),
    )
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = materialize(
        null_safe_join(without_broadcast(members), shared_buckets, ["bucket"]),
        "buckets",
    )

    buckets = members.groupBy("bucket").agg(
        (F.sum("load") > HOT_LOAD).alias("is_hot"),
        F.min("node").alias("leader"),
        bit_xor(xxhash64("node")).alias("company"),
    )
    # Deduplicate buckets with identical members: a pair only counts in its earliest matching band.
    earliest = min_by("bucket", col("bucket").bitwiseAND(255))
    buckets = (
        buckets.groupBy("leader", "company", "is_hot")
        .agg(earliest.alias("bucket"))
        .drop("company")
    )
    return materialize(without_broadcast(members).join(buckets, "bucket"), "members")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member a ``block`` in its bucket, placing ``is_open`` members in the first ``open_blocks``."""
    loads = {
        "open_blocks": col("open_load"),
        "closed_blocks": col("bucket_load") - col("open_load"),
    }
    with_counts = members.withColumns(
        {name: ceil(load).cast("int") for name, load in loads.items()}
    )
    block = when(col("is_open"), _block_id("open_blocks")).otherwise(
        col("open_blocks") + _block_id("closed_blocks")
    )
    return with_counts.withColumns(
        {"block": block, "blocks": col("open_blocks") + col("closed_blocks")}
    )


def _block_id(blocks: str) -> Column:
    """Map a node to a block by hash range, so that the same nodes fall in the leading blocks of every bucket."""
    return (shiftrightunsigned(xxhash64("node"), 12) / 2**52 * col(blocks)).cast("int")


def _reblock_outside_largest_component(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Reassign blocks, opening only the members outside a bucket's largest component if their load is smaller."""
    members = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    loads = members.groupBy("bucket", "component").agg(F.sum("load").alias("load"))
    largest_components = loads.groupBy("bucket").agg(
        max_by("component", "load").alias("main"),
        (F.sum("load") - F.max("load")).alias("stray_load"),
    )
    reduces_load = col("stray_load") < col("open_blocks")
    updated_members = null_safe_join(
        without_broadcast(members), largest_components, ["bucket"]
    ).withColumns(
        {
            "is_open": when(reduces_load, col("component") != col("main")).otherwise(
                col("is_open")
            ),
            "open_load": when(reduces_load, col("stray_load")).otherwise(
                col("open_load")
            ),
        }
    )
    return _assign_blocks(materialize(updated_members, "strays")).filter(
        "open_blocks > 0"
    )


def _in_tile_order(members: DataFrame) -> DataFrame:
    return members.repartition(*TILE).sortWithinPartitions(*TILE, "block")


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.filter("node != peer").select(array("peer", "node").alias("members"))
    )
