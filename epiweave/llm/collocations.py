"""Rank collocations: phrases whose words co-occur far more often than expected by chance.

All counts come from the merged stripes. A phrase's count is an entry in its prefix's stripe, a prefix's count is
the total of its own stripe, and the count of its most frequent right extension is that stripe's maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    instr,
    length,
    lit,
    map_values,
    sequence,
    size,
    split,
    struct,
    substring,
)

from epiweave.llm.languages import UNDETERMINED
from epiweave.llm.stripes import MAX_FILTER_BYTES, count_stripes, explode_stripes
from epiweave.llm.texts import valid_text
from epiweave.operators.joins import null_safe_join, union_tables
from epiweave.operators.ordering import number_rows
from epiweave.workspace import materialize

SCALE = 1000


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    subsumption_pct: int = 100,
    *,
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Score the phrases of two to ``max_words`` words that occur at least ``min_count`` times, per ``lang``.

    ASCII letters are lowercased, and phrases never span a line break or any of ``.,;:!?``. A ``phrase`` that occurs
    ``a`` times in a language's ``n`` words is split into a prefix with count ``l`` and a suffix with count ``r``. Its
    ``score`` is the minimum of floor(1000 * a * n / (l * r)) over all split points, computed in exact arithmetic.
    Ties go to the earliest split point.

    Texts are counted in full, including overlapping occurrences and duplicate rows. A null text is treated as empty
    and a null language as ``und``. No other columns are read. Empty input returns an empty DataFrame.

    Args:
        subsumption_pct: Drop a phrase if a longer frequent phrase containing it reaches this percentage of its count.
        filter_bytes: Maximum size of the filter that tasks use to skip rare phrases. Affects performance only.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("A phrase has at least two words, and occurs at least once")
    lang = coalesce(valid_text("lang"), lit(UNDETERMINED)).alias("lang")
    texts = docs.select(lang, coalesce(valid_text(), lit("")).alias("text"))
    stripes = count_stripes(texts, max_words, min_count, filter_bytes)
    counts = explode_stripes(stripes)
    totals = stripes.groupBy("lang", "prefix").agg(F.sum("total").alias("total"))

    phrases = counts.filter(col("phrase").contains(" ")).withColumnRenamed("count", "a")
    candidates = phrases.join(
        _max_extension_counts(stripes, phrases), ["lang", "phrase"], "left"
    )
    candidates = candidates.filter(
        col("longer").isNull() | (100 * col("longer") < subsumption_pct * col("a"))
    )
    num_words = size(split("phrase", " "))
    split_pos = col("cut")
    splits = candidates.select(
        "lang", "phrase", "a", explode(sequence(lit(1), num_words - 1)).alias("cut")
    )
    splits = splits.withColumns(
        {
            "first": _slice_phrase(split_pos),
            "rest": _slice_phrase(split_pos - num_words),
        }
    )
    splits = null_safe_join(
        splits, totals.toDF("lang", "first", "l"), ["lang", "first"]
    )
    splits = null_safe_join(splits, counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    splits = null_safe_join(
        splits,
        totals.filter("prefix = ''").select("lang", col("total").alias("n")),
        ["lang"],
    )

    min_score_split = F.min(
        struct(_collocation_score().alias("score"), "cut", "l", "r")
    ).alias("weakest")
    scored = splits.groupBy("lang", "phrase", "a", "n").agg(min_score_split)
    return scored.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows per language with their ``rank``, ordered by score desc, count desc, phrase asc."""
    order = [asc("lang"), desc("score"), desc("a"), asc("phrase")]
    numbered = number_rows(materialize(collocations, "collocations"), order)
    offsets = numbered.groupBy("lang").agg(F.min("position").alias("first"))
    ranked = null_safe_join(numbered, offsets, ["lang"]).withColumn(
        "rank", col("position") - col("first") + 1
    )
    return ranked.filter(col("rank") <= limit).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _max_extension_counts(stripes: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the highest count among each phrase's frequent extensions, as ``longer``.

    A one-word extension to the left or right always attains the maximum, so only those are checked.
    """
    max_count = array_max(map_values("followers"))
    right_counts = stripes.select(
        "lang", col("prefix").alias("phrase"), max_count.alias("a")
    ).dropna()
    suffix = substring("phrase", instr("phrase", " ") + 1, length("phrase"))
    left_counts = phrases.withColumn("phrase", suffix)
    return (
        union_tables([right_counts, left_counts])
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )


def _slice_phrase(count: Column) -> Column:
    """Return the first ``count`` words of the phrase, or the last ``-count`` words if ``count`` is negative."""
    return call_function("substring_index", col("phrase"), lit(" "), count)


def _collocation_score() -> Column:
    a, n, left, right = (col(name).cast("decimal(19, 0)") for name in "anlr")
    return call_function("div", a * n * SCALE, left * right)
