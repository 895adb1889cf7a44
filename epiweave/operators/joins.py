"""Helpers for joining feeds on shared keys.

No join here uses a broadcast hint, because every table grows with the number of locations. Spark
broadcasts a side based on its estimated size, and otherwise shuffles and splits hot keys adaptively.
For cases where that estimate is wrong, see :func:`without_broadcast`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    inline_outer,
    lit,
    row_number,
    shiftleft,
    struct,
    unix_date,
)

from epiweave.concurrency import repartition_by_input_size
from epiweave.functions.columns import all_of, unique_column_name
from epiweave.operators.copies import COPIES

_MAIN, _GIVES_KEYS, _ONLY_ATTACHES = range(3)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, left semi or left anti join using null-safe key equality.

    Also use this to join rows to their own group's aggregate. With plain equality Spark would
    reuse the aggregate's partitioning, and could then no longer split a skewed group.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would lose the right side's keys; see merge_feeds"
        )
    right_aliases = {
        key: unique_column_name(f"_right_{key}", [*left.columns, *right.columns])
        for key in keys
    }
    join_condition = all_of(
        col(key).eqNullSafe(col(right_aliases[key])) for key in keys
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``df`` so that neither side is broadcast. Hot keys are still split.

    Spark estimates table size from compressed file sizes and ignores the rows that an explode adds. It can
    therefore mistake millions of exploded or repetitive rows for a small table and collect them to the driver.
    """
    return df.hint("merge")


def merge_feeds(
    main_df: DataFrame,
    *,
    full: Sequence[DataFrame] = (),
    left: Sequence[DataFrame] = (),
    keys: Sequence[str],
    cluster_by: Sequence[str] | None = None,
    one_per_key: bool = False,
) -> DataFrame:
    """Full-join ``main_df`` with each ``full`` table and left-join each ``left`` one, in one shuffle.

    Chained full joins reshuffle everything at each join. Instead, the tables are unioned, and each key's rows
    from the other tables are attached to its ``main_df`` rows, or to one placeholder row if it has none.
    Null keys match, and the result is counted rows: the ``copies`` of matching rows are multiplied.

    Args:
        main_df: May have any number of rows per key. The other tables must have only a few, so aggregate
            them or collapse their duplicates into counts first.
        cluster_by: Subset of ``keys`` to partition by; windows over these then need no further shuffle. If
            omitted, Spark sizes partitions from the shuffled rows, which suits small subsets of large feeds.
        one_per_key: Whether the other tables are already unique on ``keys``, which avoids ``collect_list``.
    """
    feeds = {f"_feed_{i}": table for i, table in enumerate([*full, *left])}
    tagged_dfs, feed_cols = [main_df.withColumn("_role", lit(_MAIN))], []
    for i, (name, table) in enumerate(feeds.items()):
        table = table.withColumnRenamed(COPIES, f"{name}_copies")
        value_cols = [c for c in table.columns if c not in keys]
        feed_cols += value_cols if one_per_key else [name]
        table = (
            table
            if one_per_key
            else table.select(*keys, struct(*value_cols).alias(name))
        )
        tagged_dfs.append(
            table.withColumn(
                "_role", lit(_GIVES_KEYS if i < len(full) else _ONLY_ATTACHES)
            )
        )

    key_window = Window.partitionBy(
        "_key_number", *dict.fromkeys([*(cluster_by or ()), *keys])
    ).orderBy("_role")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_placeholder = (col("_role") == _GIVES_KEYS) & (
        row_number().over(key_window) == 1
    )
    agg_fn = partial(first, ignorenulls=True) if one_per_key else collect_list
    partitioned_df = (
        repartition_by_input_size(union_tables(tagged_dfs), *cluster_by)
        if cluster_by
        else union_tables(tagged_dfs).repartition(*keys)
    )
    merged_df = (
        partitioned_df.withColumn("_key_number", _key_number(partitioned_df, keys))
        .withColumns(
            {
                "_stands_in": is_placeholder,
                **{name: agg_fn(name).over(unbounded_window) for name in feed_cols},
            }
        )
        .filter((col("_role") == _MAIN) | col("_stands_in"))
    )
    for name in () if one_per_key else feeds:
        merged_df = merged_df.select("*", inline_outer(name))
    count_cols = [
        f"{name}_copies" for name, table in feeds.items() if COPIES in table.columns
    ]
    main_copies = (
        coalesce(COPIES, lit(1)) if COPIES in main_df.columns else lit(1).cast("bigint")
    )
    copies = math.prod(
        (coalesce(count_col, lit(1)) for count_col in count_cols), start=main_copies
    )
    return merged_df.withColumn(COPIES, copies).drop(
        "_role", "_key_number", "_stands_in", *feeds, *count_cols
    )


def _key_number(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a numeric sort prefix from ``keys`` that increases with date within a series. Rare collisions are possible.

    Sorting is fast when the first column distinguishes rows, which a location name does not within its series.
    """
    date_col = next(
        (name for name, dtype in df.dtypes if name in keys and dtype == "date"), None
    )
    series_hash = F.hash(lit(0), *(key for key in keys if key != date_col)).cast(
        "bigint"
    )
    return shiftleft(series_hash, 31) + (
        coalesce(unix_date(date_col), lit(0)) if date_col else 0
    )


def with_state_name(df: DataFrame, state_names: DataFrame) -> DataFrame:
    """Add the ``state_name`` for each row's ``state_code``; rows with unknown codes are kept with a null name."""
    lookup = state_names.select(col("code").alias("state_code"), "state_name")
    return df.join(lookup, "state_code", "left")


def only_states(df: DataFrame, state_names: DataFrame) -> DataFrame:
    """Add ``state_name`` to rows whose ``state_code`` is a state; drop territories and unknown codes."""
    return with_state_name(df, state_names.filter("is_state")).filter(
        col("state_name").isNotNull()
    )
