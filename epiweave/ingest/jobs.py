"""Ingestion and incremental jobs that run on a directory of Parquet feeds.

Each job writes its tables to ``output`` (by default a new directory in the shared workspace), then
reads back and returns its main table. Rerun a job with the same ``output`` to resume it or to ingest
newly arrived data.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from epiweave.ingest.changes import make_asof_reader, diff_extracts, diff_rows
from epiweave.ingest.crosswalk import check_crosswalk
from epiweave.ingest.pages import PageLoader
from epiweave.ingest.postings import PostingHistory
from epiweave.ingest.recovery import recover_pages
from epiweave.ingest.wastewater import CountyMeans, CurrentReadings
from epiweave.parameters import DEFAULTS, Parameters
from epiweave.plans import county, state
from epiweave.sinks.extract import Extract
from epiweave.sinks.table import StoredTable
from epiweave.sources.feeds import (
    CASES_COUNTY_WIDE,
    FEED_FILES,
    LAB_TESTS,
    SITE_CROSSWALK,
    WASTEWATER,
    with_received_cutoff,
)
from epiweave.sources.pages import daily_case_records, wastewater_records
from epiweave.sources.replay import DEFAULT_NUM_BATCHES, cut_into_batches
from epiweave.sources.tables import read_table, table_reader
from epiweave.workspace import make_unique_path


def ingest_wastewater_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load downloaded wastewater pages into a typed table, regardless of column order."""
    loader = PageLoader(
        spark,
        output or make_unique_path(spark, "wastewater-pages"),
        WASTEWATER,
        wastewater_records,
    )
    return loader.load(read_table(spark, data_dir, FEED_FILES)).rows.read()


def ingest_wide_case_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpivot downloaded county case pages, each with its own date columns, into a long-format table."""
    loader = PageLoader(
        spark,
        output or make_unique_path(spark, "case-pages"),
        CASES_COUNTY_WIDE,
        daily_case_records,
    )
    return loader.load(read_table(spark, data_dir, FEED_FILES)).rows.read()


def recover_short_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pad truncated records from downloaded pages with nulls, store them, and return their individual fields."""
    return recover_pages(
        read_table(spark, data_dir, FEED_FILES),
        output or make_unique_path(spark, "recovered"),
    )


def load_crosswalk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the site-to-county crosswalk, flagging conflicts and unused entries."""
    reader = table_reader(spark, data_dir)
    validated_df = check_crosswalk(reader(SITE_CROSSWALK), reader(WASTEWATER))
    return (
        StoredTable(spark, output or make_unique_path(spark, "crosswalk"))
        .replace(validated_df)
        .read()
    )


def upsert_wastewater_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert the wastewater feed in batches, keeping the latest reading for each site and day."""
    current_readings = CurrentReadings(
        spark, output or make_unique_path(spark, "current-readings")
    )
    for batch_df in cut_into_batches(
        read_table(spark, data_dir, WASTEWATER), "received_at", batches
    ):
        current_readings.upsert(batch_df)
    return current_readings.table.read()


def wastewater_county_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Store daily county means as of the previous load, then incrementally merge readings received since."""
    reader = table_reader(spark, data_dir)
    county_means = CountyMeans(spark, output or make_unique_path(spark, "county-means"))
    if not county_means.table.exists():
        county_means.catch_up(
            reader(WASTEWATER), reader(SITE_CROSSWALK), before=parameters.previous_load
        )
    county_means.catch_up(reader(WASTEWATER), reader(SITE_CROSSWALK))
    return county_means.read(since=parameters.previous_load)


def county_extract_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Store the inserts, updates and deletes between the previous and current county extracts."""
    reader = table_reader(spark, data_dir)
    output = output or make_unique_path(spark, "county-changes")
    previous_df = county.counted_extract(
        with_received_cutoff(reader, parameters.previous_load), parameters
    )
    previous_extract = Extract(spark, f"{output}/previous", county.LAYOUT).publish(
        previous_df
    )
    changes_df = diff_extracts(
        previous_extract.read(), county.counted_extract(reader, parameters)
    )
    return StoredTable(spark, f"{output}/changes").replace(changes_df).read()


def state_extract_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Store changes to the state extract, across all measures, since the previous posting of the lab test feed."""
    reader = table_reader(spark, data_dir)
    output = output or make_unique_path(spark, "state-changes")
    previous_parameters = replace(parameters, posting_date=parameters.previous_posting)
    previous_df = state.counted_extract(
        make_asof_reader(reader, previous_parameters.posting_date), previous_parameters
    )
    previous_extract = Extract(spark, f"{output}/previous", state.LAYOUT).publish(
        previous_df
    )
    changes_df = diff_rows(
        previous_extract.read(), state.counted_extract(reader, parameters), state.KEYS
    )
    return StoredTable(spark, f"{output}/changes").replace(changes_df).read()


def merge_test_postings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Merge successive postings of the lab test feed into a point-in-time history table."""
    history = PostingHistory(spark, output or make_unique_path(spark, "test-history"))
    for batch_df in cut_into_batches(
        read_table(spark, data_dir, LAB_TESTS), "posted", batches
    ):
        history.merge(batch_df)
    return history.read()
