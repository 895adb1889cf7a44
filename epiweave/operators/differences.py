"""Diff two versions of a large table by date, without shuffling rows from unchanged days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, when, xxhash64

from epiweave.functions.columns import quoted
from epiweave.operators.copies import COPIES


def diff_row_counts(old_df: DataFrame, new_df: DataFrame, date_col: str) -> DataFrame:
    """Return each distinct row whose count changed, with the delta in ``copies`` (negative if ``new_df`` has fewer).

    Nulls compare equal. A first pass computes a checksum for each day of ``date_col``, a date or timestamp column,
    and only rows from days whose checksums differ are then compared. Rows with a null date form their own group.
    """
    columns = [col(quoted(name)) for name in new_df.columns]
    signed_df = new_df.withColumn(COPIES, lit(1)).unionByName(
        old_df.withColumn(COPIES, lit(-1))
    )
    day = unix_date(col(quoted(date_col)).cast("date"))
    checksum_delta = F.sum(col(COPIES) * _row_hash(columns).cast("decimal(19, 0)"))
    daily_deltas = signed_df.groupBy(day.alias("day")).agg(
        checksum_delta.alias("balance")
    )
    changed_days = [row.day for row in daily_deltas.filter("balance != 0").collect()]
    changed_df = signed_df.filter(
        when(day.isNull(), None in changed_days).otherwise(day.isin(changed_days))
    )
    return (
        changed_df.groupBy(*columns)
        .agg(F.sum(COPIES).alias(COPIES))
        .filter(col(COPIES) != 0)
    )


def _row_hash(columns: list[Column]) -> Column:
    """Hash values and null flags. Spark's hash skips nulls, so it would miss a value moving to an adjacent null column."""
    return xxhash64(*columns, *(column.isNull() for column in columns))
