"""Represent duplicate rows as a single row with a count.

Downloads contain duplicate records, and the extracts preserve them. A record duplicated a billion
times would put a billion rows into one task at every join and window. To avoid this skew, plans first
collapse duplicates into *counted rows*, operate on those, and expand them again as their last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from epiweave.workspace import estimate_source_bytes

COPIES = "copies"
COPY_NUMBER = "copy_number"
PIECE = "copies_before"
COPIES_PER_PIECE = 10_000

# A location with more rows than this (decades of daily reports) is treated as a hot key.
CROWDED_ROWS = 10_000

# Up to this table size, counting all duplicates is as fast as detecting hot keys.
SMALL_TABLE_BYTES = 4 << 20


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, treating nulls as equal, and record each row's count in ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias(COPIES))


def count_crowded_copies(rows: DataFrame, place: str) -> DataFrame:
    """Return counted rows with duplicates collapsed for hot ``place`` keys. Other duplicates may remain.

    Counting shuffles the whole table even though nearly all rows are distinct, so for large tables only hot
    keys are counted. These keys are broadcast, as there is at most one for every ``CROWDED_ROWS`` rows.
    """
    if estimate_source_bytes(rows) <= SMALL_TABLE_BYTES:
        return count_copies(rows)
    key_counts = rows.groupBy(col(place).alias("_place")).count()
    hot_keys = broadcast(
        key_counts.filter(col("count") > CROWDED_ROWS).select("_place")
    )
    skewed_df, unskewed_df = (
        rows.join(hot_keys, col(place).eqNullSafe(col("_place")), how)
        for how in ("semi", "anti")
    )
    # Grouping normalizes -0.0 to 0.0. Add zero to do the same for the ungrouped rows.
    unskewed_df = unskewed_df.withColumns(
        {name: col(name) + 0.0 for name, dtype in rows.dtypes if dtype == "double"}
    )
    return count_copies(skewed_df).unionByName(as_single_copies(unskewed_df))


def measure_columns(rows: DataFrame) -> list[str]:
    """Return the names of the bigint and double columns, excluding ``copies``."""
    return [
        name
        for name, dtype in rows.dtypes
        if dtype in ("bigint", "double") and name != COPIES
    ]


def as_single_copies(rows: DataFrame) -> DataFrame:
    """Convert to counted rows by setting ``copies`` to 1, without deduplicating."""
    return rows.withColumn(COPIES, lit(1).cast("bigint"))


def separate_copies(counted_df: DataFrame, reach: int) -> DataFrame:
    """Prepare counted rows for a window that looks back ``reach`` rows.

    The first ``reach`` copies can have different window frames, so each gets its own row and a
    ``copy_number`` to order by. Later copies have only duplicates in their frames and share one final row.
    """
    copy_number = col(COPY_NUMBER)
    copies = col(COPIES)
    exploded_df = counted_df.withColumn(
        COPY_NUMBER, explode(sequence(lit(1), least(copies, lit(reach + 1))))
    )
    return exploded_df.withColumn(
        COPIES, when(copy_number <= reach, 1).otherwise(copies - reach)
    )


def split_into_pieces(
    counted_df: DataFrame, copies_per_piece: int = COPIES_PER_PIECE
) -> DataFrame:
    """Split large counts into chunks, each with an offset that can salt a shuffle to spread them across tasks."""
    copies = col(COPIES)
    chunk_size = lit(copies_per_piece)
    chunks_df = counted_df.withColumn(
        PIECE, explode(sequence(lit(0), copies - 1, chunk_size))
    )
    return chunks_df.withColumn(COPIES, least(copies - col(PIECE), chunk_size))


def expand_pieces(chunks_df: DataFrame) -> DataFrame:
    """Explode each chunk into one row per copy, with a 1-based ``copy_number``, without shuffling."""
    copy_numbers = sequence(col(PIECE) + 1, col(PIECE) + col(COPIES))
    return chunks_df.withColumn(COPY_NUMBER, explode(copy_numbers)).drop(COPIES, PIECE)


def number_copies(
    counted_df: DataFrame, copies_per_piece: int = COPIES_PER_PIECE
) -> DataFrame:
    """Return one row per copy, with its ``copy_number``. Only multi-chunk rows are repartitioned, to avoid skew."""
    is_large = col(COPIES) > copies_per_piece
    salted_df = split_into_pieces(
        counted_df.filter(is_large), copies_per_piece
    ).repartition(*counted_df.columns, PIECE)
    return expand_pieces(
        counted_df.filter(~is_large).withColumn(PIECE, lit(0)).unionByName(salted_df)
    )


def expand_copies(
    counted_df: DataFrame, copies_per_piece: int = COPIES_PER_PIECE
) -> DataFrame:
    """Repeat each counted row ``copies`` times."""
    return number_copies(counted_df, copies_per_piece).drop(COPY_NUMBER)
