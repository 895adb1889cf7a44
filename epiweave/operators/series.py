"""Time series operators: sampling, gap filling, consecutive runs, and windows over very long series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    getbit,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    unix_date,
    when,
)

from epiweave.functions.dates import is_saturday
from epiweave.functions.windows import SeriesWindow


def on_saturday_or(latest: Column, date_col: str = "date") -> Column:
    """Return a predicate matching Saturdays, plus the ``latest`` date so dashboards include the newest data."""
    return is_saturday(date_col) | (col(date_col) == latest)


def date_occurs_in(lookup_df: DataFrame, lookup_col: str, date_col: str) -> Column:
    """Return a predicate testing whether the date in ``date_col`` occurs in ``lookup_df``.

    The distinct lookup dates are safe to broadcast because their count is bounded by the date range.
    """
    return col(date_col).isin(
        broadcast(lookup_df.select(col(lookup_col).alias("_day")).dropna().distinct())
    )


def find_missing_days(
    actual_df: DataFrame, expected_df: DataFrame, place: str, date_col: str = "date"
) -> DataFrame:
    """Return the distinct (date, ``place``) pairs in ``expected_df`` that are missing from ``actual_df``.

    Null dates are ignored. Dates are aggregated into 64-day bitmasks per location, which keeps the
    shuffle small regardless of row count.
    """
    day = unix_date(date_col)
    zero = lit(0).cast("bigint")
    block = shiftright(day, 6).alias("_block")
    bit = call_function("shiftleft", zero + 1, day.bitwiseAND(63))
    return (
        expected_df.select(place, block, bit.alias("_ours"), zero.alias("_theirs"))
        .union(actual_df.select(place, block, zero, bit))
        .groupBy(place, "_block")
        .agg(
            bit_or("_ours").bitwiseAND(bitwise_not(bit_or("_theirs"))).alias("_missing")
        )
        .filter(col("_missing") != 0)
        .withColumn("_offset", explode(sequence(lit(0), lit(63))))
        .filter(getbit("_missing", "_offset") == 1)
        .select(
            date_from_unix_date(col("_block") * 64 + col("_offset")).alias(date_col),
            place,
        )
    )


def complete_calendar(
    df: DataFrame,
    series: SeriesWindow,
    *,
    through: dt.date | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add rows for missing dates from each series' first date to ``through`` (default: its last date).

    Requires one row per series and date. In added rows, the ``carry`` columns are copied from the
    preceding existing row and other measures are null. Existing rows are kept, even after ``through``.
    """
    date_col = series.order_by[0]
    fill_until = greatest(
        date_col, least(date_sub(series.next(date_col), 1), lit(through).cast("date"))
    )
    cols_to_null = [
        name for name in df.columns if name not in (*series.by, date_col, *carry)
    ]
    return (
        df.withColumn("_until", fill_until)
        .withColumn("_offset", explode(sequence(lit(0), datediff("_until", date_col))))
        .withColumns(
            {name: when(col("_offset") == 0, col(name)) for name in cols_to_null}
        )
        .withColumn(date_col, date_add(date_col, col("_offset")))
        .drop("_until", "_offset")
    )


def find_consecutive_runs(
    df: DataFrame, series: SeriesWindow, *aggregates: Column
) -> DataFrame:
    """Return one row per run of consecutive dates, with its ``start_date``, ``end_date`` and ``days``.

    Requires one row per series and date.
    """
    date_col = series.order_by[0]
    return (
        df.withColumn("_run", unix_date(date_col) - row_number().over(series.forwards))
        .groupBy(*series.by, "_run")
        .agg(
            F.min(date_col).alias("start_date"),
            F.max(date_col).alias("end_date"),
            count("*").cast("int").alias("days"),
            *aggregates,
        )
        .drop("_run")
    )


def derive_in_blocks(
    df: DataFrame,
    series: SeriesWindow,
    transform: Callable[[DataFrame, SeriesWindow], DataFrame],
    reach: int,
    block: Column,
) -> DataFrame:
    """Compute ``transform(df, series)`` without loading an entire series into one task.

    Each series is split into blocks, and each block is padded with the preceding rows it needs for
    lookback, which may span several blocks. Only the last ``reach`` rows of each block are sorted
    in a series-wide window.

    Args:
        transform: Adds window columns that look back at most ``reach`` rows. Rows that tie in the
            series' sort order must be equal in the columns that it reads.
        block: Expression for a row's block ID. Each block must be a contiguous range of its series.
    """
    block_window = SeriesWindow([*series.by, "_block"], series.order_by)
    blocks_df = df.withColumn("_block", block)
    following_blocks = collect_set("_block").over(series.forwards.rowsBetween(1, reach))
    overlap_df = (
        blocks_df.withColumn("_from_end", row_number().over(block_window.backwards))
        .filter(col("_from_end") <= reach)
        .withColumn("_borrowers", array_except(following_blocks, array("_block")))
        .select(*df.columns, explode("_borrowers").alias("_block"))
    )
    padded_df = blocks_df.withColumn("_own", lit(True)).unionByName(
        overlap_df.withColumn("_own", lit(False))
    )
    return transform(padded_df, block_window).filter("_own").drop("_block", "_own")
