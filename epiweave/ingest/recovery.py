"""Recover CSV records with too few fields by filling the leading columns and padding the rest with nulls."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode, size, trim

from epiweave.concurrency import run_concurrently
from epiweave.functions import csv_text
from epiweave.sinks.table import StoredTable
from epiweave.sources.feeds import CASES_COUNTY_WIDE, RESPIRATORY, WASTEWATER, Feed
from epiweave.sources.landing import LACKING, load_csv_feed, log_ragged_records
from epiweave.sources.pages import (
    as_daily_cases,
    as_declared,
    as_readings,
    explode_numbered_records,
)
from epiweave.workspace import materialize

# Convert each feed's recovered records to the same schema as its complete records.
_FEED_CONVERTERS = {
    WASTEWATER.name: as_readings,
    RESPIRATORY.name: partial(as_declared, feed=RESPIRATORY),
    CASES_COUNTY_WIDE.name: as_daily_cases,
}


def recover_pages(files: DataFrame, output: str) -> DataFrame:
    """Write short records from downloaded pages to a typed table per feed, and warn about short and overlong records.

    Returns one row per short record and header column, with its ``field_text`` and a ``padded`` flag.
    """
    spark = files.sparkSession
    missing_count = col(LACKING)
    all_records = explode_numbered_records(files).withColumn(
        LACKING, size("header") - size("fields")
    )
    ragged_records = materialize(all_records.filter(missing_count != 0), "ragged")
    log_ragged_records(ragged_records)
    short_records = ragged_records.filter(missing_count > 0)

    def write_feed(feed: str) -> None:
        records = short_records.filter(col("feed") == feed).select(
            "file_id", "record_number", "header", "fields"
        )
        StoredTable(spark, f"{output}/{feed}").replace(
            _FEED_CONVERTERS[feed](records.withColumns)
        )

    run_concurrently(spark, [partial(write_feed, feed) for feed in _FEED_CONVERTERS])
    field_index = col("place")
    return short_records.select(
        "*", posexplode("header").alias("place", "column_name")
    ).select(
        "file_id",
        "feed",
        "record_number",
        (field_index + 1).alias("field_number"),
        "column_name",
        csv_text.null_if_missing(
            trim(csv_text.unquote(get("fields", field_index)))
        ).alias("field_text"),
        (field_index >= size("fields")).alias("padded"),
    )


def recover_landed(
    spark: SparkSession, path: str, feed: Feed, output: str
) -> DataFrame:
    """Write and return the short records from any feed's landed CSV file or directory.

    Logs the same warning as :func:`recover_pages`.
    """
    return (
        StoredTable(spark, f"{output}/{feed.name}")
        .replace(load_csv_feed(spark, path, feed).recovered())
        .read()
    )
