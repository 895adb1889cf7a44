"""Mix sources to target weights by hash-based sampling, using only DataFrame operations.

A source's target is a number of full passes over it plus a remainder. The remainder is made up of the documents
whose hash is below a threshold. A histogram of size by hash bucket locates the bucket containing the threshold,
and only that bucket is then refined, until it holds one document. Documents are never sorted, and the only
per-source data gathered into a single task is a histogram of bounded size.

A larger budget only raises thresholds, so its mix is a superset of the mix for any smaller budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from epiweave.functions.columns import unique_column_name
from epiweave.llm.columns import with_lookup
from epiweave.llm.texts import word_count
from epiweave.operators.joins import null_safe_join
from epiweave.operators.ordering import number_rows
from epiweave.workspace import materialize

_HASH_BITS = 60


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    numbered = number_rows(docs.select("source").distinct(), [asc_nulls_last("source")])
    pattern_idx = ((col("position") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source",
        lit([float(weight) for weight in pattern])[pattern_idx].alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    *,
    max_passes: int = 2,
    size: Column | None = None,
    seed: int = 0,
    bucket_bits: int = 12,
) -> DataFrame:
    """Add each row's ``size`` and ``source_size`` and, per budget, its source's ``targets`` and its own ``copies``.

    Each budget is allocated to sources by weight. A source is capped at ``max_passes`` times its size, and any
    excess is redistributed to the others. Documents are never split, so a source misses its target by at
    most half a document. Sampling is deterministic given the rows and the seed.

    Null is treated as a regular source. Rows of size 0, such as null texts, and sources without a weight are
    never sampled. Rows with the same id and text are sampled together, like one larger document. Long texts are
    not truncated. Other columns are preserved regardless of their names, and empty input produces empty output.

    Args:
        weights: A ``weight`` for each ``source``.
        budgets: The sizes of the mixes, as multiples of the total corpus size.
        size: An integer size per row; defaults to the word count.
        bucket_bits: The number of hash bits that each histogram resolves. Must divide 60.
    """
    if not budgets or min(budgets) < 0 or max_passes < 1 or _HASH_BITS % bucket_bits:
        raise ValueError(
            "Give budgets of 0 or more, at least one pass, and bucket_bits that divide 60"
        )
    size = word_count() if size is None else greatest(size.cast("long"), lit(0))
    doc_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS
    )
    hashed_docs = materialize(
        docs.select("source", size.alias("size"), doc_hash.alias("lot")), "tickets"
    ).filter("size > 0")

    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sizes = hashed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        null_safe_join(sizes, weights, ["source"], "left").fillna({"weight": 0}),
        "sources",
    )
    quotas = _with_thresholds(
        _compute_source_targets(sources, budgets, max_passes), hashed_docs, bucket_bits
    )
    plans = quotas.groupBy("source", "source_size").agg(
        sort_array(
            collect_list(struct("budget", "target", "passes", "threshold"))
        ).alias("quotas")
    )

    doc_info_col = unique_column_name("ticket", docs.columns)
    doc_info = col(doc_info_col)

    def count_copies(quota: Column) -> Column:
        extra_copy = (doc_info["lot"] < quota["threshold"]).cast("int")
        return when(doc_info["size"] > 0, quota["passes"] + extra_copy).otherwise(0)

    return with_lookup(
        docs.withColumn(
            doc_info_col, struct(size.alias("size"), doc_hash.alias("lot"))
        ),
        col("source"),
        plans,
        lambda plan: {
            "size": doc_info["size"],
            "source_size": coalesce(plan["source_size"], lit(0)),
            "targets": coalesce(plan["quotas"]["target"], lit([0.0] * len(budgets))),
            "copies": coalesce(
                transform(plan["quotas"], count_copies), lit([0] * len(budgets))
            ),
        },
    ).drop(doc_info_col)


def sample_mix(mixed: DataFrame, budget: int = 0) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output by its number of ``copies`` at index ``budget``."""
    copy_col = unique_column_name("copy", mixed.columns)
    return mixed.withColumn(
        copy_col, explode(array_repeat(lit(0), col("copies")[budget]))
    ).drop(copy_col)


def _compute_source_targets(
    sources: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    capacity = col("source_size") * max_passes
    targets = [
        least(col("weight") * _words_per_weight(sources, budget, capacity), capacity)
        for budget in budgets
    ]
    return sources.select(
        "source", "source_size", posexplode(array(*targets)).alias("budget", "target")
    )


def _words_per_weight(sources: DataFrame, budget: float, capacity: Column) -> float:
    """Find the allocation per unit weight by water-filling until the budget is spent or all sources are capped."""
    level = 0.0
    while True:
        is_capped = col("weight") * level >= capacity
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget * total_size - capped_size) / uncapped_weight)
            <= level
        ):
            return level
        level = next_level


def _with_thresholds(
    targets: DataFrame, hashed_docs: DataFrame, bucket_bits: int
) -> DataFrame:
    """Convert each target to full ``passes`` and a hash ``threshold`` below which documents get an extra copy."""
    target_size = F.round("target").cast("long")
    quotas = targets.withColumns(
        {
            "passes": call_function("div", target_size, col("source_size")).cast("int"),
            "missing": target_size % col("source_size"),
            "boundary": lit(0).cast("long"),
        }
    )
    columns = quotas.columns
    preceding_size = F.sum("mass").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    ) - col("mass")
    for shift in range(_HASH_BITS - bucket_bits, -1, -bucket_bits):
        bucketed = hashed_docs.withColumns(
            {
                "boundary": shiftright("lot", shift + bucket_bits),
                "bucket": shiftright("lot", shift),
            }
        )
        if shift + bucket_bits < _HASH_BITS:
            bucketed = null_safe_join(
                bucketed,
                quotas.select("source", "boundary"),
                ["source", "boundary"],
                "left_semi",
            )
        histogram = bucketed.groupBy("source", "boundary", "bucket").agg(
            F.sum("size").alias("mass"),
            (F.min("lot") < F.max("lot")).alias("is_divisible"),
        )
        bucket_quotas = null_safe_join(
            histogram, quotas.select(columns), ["source", "boundary"]
        ).withColumns(
            {"missing": col("missing") - preceding_size, "boundary": col("bucket")}
        )
        quotas = materialize(
            bucket_quotas.filter("missing >= 0 AND missing < mass"), "quotas"
        )
        if quotas.filter("is_divisible").isEmpty():
            break
    should_round_up = col("missing") * 2 > col("mass")
    return quotas.withColumn(
        "threshold", shiftleft(col("boundary") + should_round_up.cast("long"), shift)
    )
