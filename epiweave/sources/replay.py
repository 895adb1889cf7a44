"""Replay a stored feed in arrival order to backfill incremental and streaming jobs."""

from __future__ import annotations

import logging
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, percentile_approx

from epiweave.operators.copies import COPIES, expand_copies
from epiweave.operators.differences import diff_row_counts
from epiweave.sinks.versions import Versions
from epiweave.sources.feeds import Feed
from epiweave.sources.tables import read_stream
from epiweave.workspace import materialize, scratch_space

log = logging.getLogger(__name__)

DEFAULT_NUM_BATCHES = 3


def cut_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into consecutive, roughly equal-sized ranges of ``arrival_col``; nulls go in the first batch."""
    if num_batches == 1:
        return [df]
    # Collect the bounds as strings to avoid time zone conversion on the driver.
    quantiles = percentile_approx(
        arrival_col, [n / num_batches for n in range(1, num_batches)], 100
    ).cast("array<string>")
    raw_bounds = df.agg(quantiles).first()[0] or [None] * (num_batches - 1)
    bounds = [lit(bound).cast(df.schema[arrival_col].dataType) for bound in raw_bounds]
    column = col(arrival_col)
    inner_ranges = [(column > low) & (column <= high) for low, high in pairwise(bounds)]
    return [
        df.filter(cond)
        for cond in (
            column.isNull() | (column <= bounds[0]),
            *inner_ranges,
            column > bounds[-1],
        )
    ]


def replay(
    df: DataFrame,
    feed: Feed,
    arrival_col: str,
    folder: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream each row of ``df`` once, in ``arrival_col`` order, in roughly ``num_batches`` micro-batches.

    The stream reads a copy staged in ``folder``. Later calls append only the rows not yet staged, including
    backdated rows and additional duplicates, so a resumed stream picks up the new data. Staged rows cannot be
    retracted: if any have since been deleted from the feed, their count is logged as a warning.
    """
    spark = df.sparkSession
    staging_store = Versions(spark, f"{folder}/{feed.name}")

    def append_batches(pending_df: DataFrame, target_path: str) -> None:
        for batch_df in cut_into_batches(pending_df, arrival_col, num_batches):
            batch_df.write.parquet(target_path, mode="append")

    def read_staged() -> DataFrame:
        return spark.read.schema(df.schema).parquet(staging_store.current_folder())

    if not staging_store.latest():
        with staging_store.next_folder() as target_path:
            append_batches(df, target_path)
    else:
        # The staged copy also tracks progress, so rows missed by an interrupted call are appended by the next one.
        with scratch_space():
            diff_df = materialize(
                diff_row_counts(read_staged(), df, arrival_col), "undelivered"
            )
            delta = col(COPIES)
            added, deleted = diff_df.agg(
                F.sum(greatest(delta, lit(0))), -F.sum(least(delta, lit(0)))
            ).first()
            if deleted:
                log.warning(
                    "Feed %s has lost %d rows that were delivered already; they still count",
                    feed.name,
                    deleted,
                )
            if added:
                append_batches(
                    expand_copies(diff_df.filter(delta > 0)),
                    staging_store.current_folder(),
                )
    return read_stream(
        spark,
        staging_store.current_folder(),
        feed,
        max(len(read_staged().inputFiles()) // num_batches, 1),
    )
