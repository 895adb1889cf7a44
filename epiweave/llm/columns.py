"""Helpers for adding result columns regardless of a DataFrame's other column names, and for grouped-map functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from epiweave.functions.columns import unique_column_name
from epiweave.operators.joins import null_safe_join


def with_fields(df: DataFrame, struct_col: Column, *names: str) -> DataFrame:
    """Add fields of a struct as columns. Spark computes the struct only once."""
    return df.withColumns({name: struct_col[name] for name in names})


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns derived from a null-safe left join of ``key`` to the first column of ``lookup_df``.

    ``build_columns`` receives the matched row's remaining columns as a struct, which is null if there is no match.
    """
    key_name = unique_column_name("key", df.columns)
    match_name = unique_column_name("match", df.columns)
    lookup_key, *value_cols = lookup_df.columns
    matches = lookup_df.select(
        col(lookup_key).alias(key_name), struct(*value_cols).alias(match_name)
    )
    joined = null_safe_join(df.withColumn(key_name, key), matches, [key_name], "left")
    return joined.withColumns(dict(build_columns(col(match_name)))).drop(
        key_name, match_name
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply any callable to each group with ``applyInArrow``. Groups must be bounded in size."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply, schema)
