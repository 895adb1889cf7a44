"""Data-quality reports over a folder of Parquet feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiweave.operators.joins import union_tables
from epiweave.parameters import DEFAULTS, Parameters
from epiweave.plans.refresh import for_state_and_county
from epiweave.quality import (
    accounting,
    drift,
    extracts,
    feeds,
    parsing,
    releases,
    reporting,
)
from epiweave.sinks.table import StoredTable
from epiweave.sources.feeds import (
    CASES_COUNTY_WIDE,
    CASES_STATE,
    FEED_FILES,
    HOSPITAL_COUNTY,
    HOSPITAL_COUNTY_LEGACY,
    HOSPITAL_STATE,
    PUBLISHED_FEEDS,
    SITE_CROSSWALK,
    STATE_NAMES,
    WASTEWATER,
)
from epiweave.sources.tables import read_table, table_reader
from epiweave.workspace import make_unique_path


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit downloads for invalid headers, records with the wrong field count and duplicate files."""
    return feeds.audit_files(read_table(spark, data_dir, FEED_FILES))


def feed_parse_problems(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the malformed records and unparseable values found in downloads, and log the error count per feed."""
    output = output or make_unique_path(spark, "parse-problems")
    errors_df = (
        StoredTable(spark, output)
        .replace(
            parsing.find_page_parse_errors(read_table(spark, data_dir, FEED_FILES))
        )
        .read()
    )
    parsing.log_parse_errors(errors_df, output)
    return errors_df.drop("feed")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns added, removed or restored between downloads, and whether the extracts require them."""
    return drift.detect_header_changes(read_table(spark, data_dir, FEED_FILES))


def refresh_row_accounting(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Count the source rows of the state and county extracts by outcome, and store those that are not published."""
    lineage = accounting.trace_rows(table_reader(spark, data_dir), parameters)
    accounting.store_lost_rows(
        spark, lineage, output or make_unique_path(spark, "lost-rows")
    )
    return accounting.count_outcomes(lineage)


def extract_release_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Store the duplicate keys, null geographies and out-of-range values found in the state and county extracts."""
    findings_df = for_state_and_county(
        table_reader(spark, data_dir), parameters, releases.release_findings
    )
    return (
        StoredTable(spark, output or make_unique_path(spark, "release-check"))
        .replace(findings_df)
        .read()
    )


def feed_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's duplicate rows, null keys and conflicting keys; NaN is treated as null."""
    return union_tables(
        feeds.audit_keys(read_table(spark, data_dir, feed), feed)
        for feed in PUBLISHED_FEEDS
    )


def feed_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column of the dated feeds by month, to reveal outages and sentinel values."""
    read = table_reader(spark, data_dir)
    return union_tables(
        feeds.profile_measures(read(feed), feed)
        for feed in PUBLISHED_FEEDS
        if feed.date
    )


def unmatched_geographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the jurisdictions that the state lookup cannot resolve, with a suggested match."""
    return feeds.unmatched_geographies(table_reader(spark, data_dir))


def lost_county_admissions(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """List the admission reports dropped from the county panel, with the reason for each."""
    return extracts.find_unmatched_admissions(table_reader(spark, data_dir), parameters)


def national_sum_blockers(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """List the states whose missing values make a national hospital total null."""
    return extracts.national_sum_blockers(
        read_table(spark, data_dir, HOSPITAL_STATE), parameters.start_date
    )


def repeat_inflation(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Measure how much duplicate records inflate the national totals of admissions and cases."""
    return extracts.repeat_inflation(
        table_reader(spark, data_dir), parameters.start_date
    )


def county_state_case_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's reported weekly cases with the sum over its counties."""
    read = table_reader(spark, data_dir)
    return extracts.reconcile_cases(
        read(CASES_STATE), read(CASES_COUNTY_WIDE), read(STATE_NAMES)
    )


def join_full_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join both county hospital feeds and wastewater, counting the feeds that contain each key."""
    read = table_reader(spark, data_dir)
    return extracts.compare_county_feed_coverage(
        read(HOSPITAL_COUNTY), read(HOSPITAL_COUNTY_LEGACY), read(WASTEWATER)
    )


def site_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a wastewater site has no reports."""
    return reporting.find_reporting_gaps(read_table(spark, data_dir, WASTEWATER))


def wastewater_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each jurisdiction's readings arrive and how often they are revised."""
    return reporting.compute_reporting_delay(read_table(spark, data_dir, WASTEWATER))


def approx_dominant_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the counties with enough readings to dominate the unweighted national mean."""
    return reporting.find_dominant_counties(read_table(spark, data_dir, WASTEWATER))


def crosswalk_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sites that still need a crosswalk entry, with a suggested county."""
    read = table_reader(spark, data_dir)
    return reporting.crosswalk_gaps(read(WASTEWATER), read(SITE_CROSSWALK))
