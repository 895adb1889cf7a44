"""Aggregations and per-group filters that tolerate heavily skewed groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, when, xxhash64

from epiweave.functions.geography import NATION
from epiweave.operators.joins import null_safe_join, union_tables
from epiweave.workspace import materialize

ROWS_PER_TASK = 250_000


def with_national_total(
    df: DataFrame, *aggregates: Column, period: str, geography: str
) -> DataFrame:
    """Aggregate per period and geography, and per period over all rows, in one pass.

    National rows are flagged ``is_national`` to distinguish them from rows whose geography is null
    or is itself called "United States".
    """
    return (
        df.groupingSets([[period, geography], [period]], period, geography)
        .agg((grouping(geography) == 1).alias("is_national"), *aggregates)
        .withColumn(
            geography, when(col("is_national"), NATION).otherwise(col(geography))
        )
    )


def latest_date(df: DataFrame, date_col: str) -> Column:
    """Return the maximum date as a scalar subquery that can be used to filter other tables."""
    return df.agg(F.max(date_col)).scalar()


def checksums(tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Return a checksum for each non-empty table, keyed by name and independent of row order."""
    hashes = union_tables(
        table.select(
            lit(name).alias("name"), xxhash64("*").cast("decimal(38,0)").alias("hash")
        )
        for name, table in tables.items()
    )
    return dict(hashes.groupBy("name").agg(F.sum("hash").cast("string")).collect())


def keep_group_max(df: DataFrame, value_col: str, *, by: Sequence[str]) -> DataFrame:
    """Return the rows with the maximum value in each group, including ties.

    Uses an aggregate and a semi join, because a ranking window would send all ties to one task.
    """
    max_df = df.groupBy(*by).agg(F.max(value_col).alias(value_col))
    return null_safe_join(df, max_df, [*by, value_col], "left_semi")


def large_groups(
    df: DataFrame, by: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the keys with more rows than one task should sort, materialized so Spark has accurate size statistics."""
    return materialize(
        df.groupBy(*by).count().filter(col("count") > rows_per_task).select(*by),
        "large-groups",
    )


def with_cumulative_counts(
    df: DataFrame, value_col: str, *, large: DataFrame, band: Column
) -> DataFrame:
    """Add the number of rows in each row's group that are ``at_or_below`` its value, and the group's ``total``.

    Args:
        large: Groups too large to sort in one task, from :func:`large_groups`. Its columns are the grouping key.
        band: Maps values to a bounded number of range buckets; must be non-decreasing in the value.
    """
    by = large.columns
    group_window = Window.partitionBy(*by)
    count_exprs = {
        "at_or_below": count("*").over(group_window.orderBy(value_col)),
        "total": count("*").over(group_window),
    }
    if large.isEmpty():
        return df.withColumns(count_exprs)
    skewed_df, unskewed_df = (
        df.join(large, by, how) for how in ("left_semi", "left_anti")
    )
    return union_tables(
        [
            unskewed_df.withColumns(count_exprs),
            skewed_df.join(
                _cumulative_counts(skewed_df, value_col, by, band), [*by, value_col]
            ),
        ]
    )


def _cumulative_counts(
    df: DataFrame, value_col: str, by: Sequence[str], band: Column
) -> DataFrame:
    """Compute each distinct value's cumulative count as a running count within its bucket plus the bucket's offset."""
    counts = (
        df.groupBy(*by, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", band)
    )
    group_window = Window.partitionBy(*by)
    offsets = (
        counts.groupBy(*by, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *by,
            "_band",
            (F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")).alias(
                "_below_band"
            ),
            F.sum("_rows").over(group_window).alias("total"),
        )
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*by, "_band").orderBy(value_col)
    )
    return counts.join(offsets, [*by, "_band"]).select(
        *by,
        value_col,
        (col("_below_band") + running_count).alias("at_or_below"),
        "total",
    )
