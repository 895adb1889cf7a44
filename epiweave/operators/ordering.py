"""Global ordering and row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from epiweave.workspace import materialize


def sort_evenly(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort globally, breaking ties by source partition ID so that tied rows can span several partitions."""
    return (
        rows.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def number_rows(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a consecutive, 1-based ``position`` as the first column.

    Rows are numbered within each sorted partition, then offset by the row counts of the preceding
    partitions. The sorted rows are materialized in between, because recomputing the sort could change
    the partition boundaries.
    """
    id_cols = {"_partition": spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_df = materialize(sort_evenly(rows, order).withColumns(id_cols), "sorted")

    offsets, next_position = {}, 1
    for partition, first_id, row_count in sorted(
        sorted_df.groupBy("_partition").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets[partition] = next_position - first_id
        next_position += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition, 0)}L"
        for partition in range(max(offsets, default=0) + 1)
    )
    position = col("_id") + expr(f"array({offsets_sql})[_partition]")
    return sorted_df.select(position.alias("position"), *rows.columns)


def newest_rows(
    rows: DataFrame, limit: int, *, date: str, then: Sequence[Column]
) -> DataFrame:
    """Return the top ``limit`` rows by ``date`` descending and ``then``, with ``position`` and a ``rows_cut`` count.

    Daily row counts (one collected row per calendar day) determine the cutoff date, so that only rows
    on or after it are read again and sorted.
    """
    daily_counts = rows.groupBy(date).count().collect()
    total = sum(count for _, count in daily_counts)
    candidates, running_count = rows, 0
    for day, count in sorted(
        (row for row in daily_counts if row[0] is not None), reverse=True
    ):
        running_count += count
        if running_count >= limit:
            candidates = rows.filter(col(date) >= day)
            break
    return (
        number_rows(candidates, [desc_nulls_last(date), *then])
        .filter(col("position") <= limit)
        .withColumn("rows_cut", lit(max(total - limit, 0)).cast("bigint"))
    )
