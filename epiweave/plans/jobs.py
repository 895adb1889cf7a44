"""Jobs that build the extracts and their intermediate tables from a directory of Parquet feeds.

Jobs that write take an ``output`` directory, by default a new one in the shared workspace, and
return the written data read back from storage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epiweave.operators.joins import union_tables
from epiweave.parameters import DEFAULTS, Parameters
from epiweave.plans import county, directory, headlines, refresh, state, wastewater
from epiweave.sinks.extract import Extract
from epiweave.sinks.table import StoredTable
from epiweave.sources.feeds import (
    CASES_COUNTY_WIDE,
    CASES_STATE,
    DEATHS,
    HOSPITAL_COUNTY,
    HOSPITAL_COUNTY_LEGACY,
    HOSPITAL_STATE,
    LAB_TESTS,
    SITE_CROSSWALK,
    STATE_NAMES,
    WASTEWATER,
    FeedReader,
    with_received_cutoff,
)
from epiweave.sources.tables import read_table, table_reader
from epiweave.workspace import make_unique_path


def _extract_reader(spark: SparkSession, data_dir: str) -> FeedReader:
    """Return a reader for plans that only use valid percentiles.

    NaN fails the validity filter anyway, so it is left as is to allow predicate pushdown.
    """
    return table_reader(spark, data_dir, keep_nan=["percentile"])


def _publish(
    product: refresh.ExtractSpec,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    parameters: Parameters,
) -> DataFrame:
    extract_df = product.build(_extract_reader(spark, data_dir), parameters)
    return (
        product.at(spark, output or make_unique_path(spark, "extracts"))
        .publish(extract_df)
        .read()
    )


def state_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Publish weekly beds, admissions, deaths, wastewater, tests and cases by state and nation."""
    return _publish(refresh.STATE, spark, data_dir, output, parameters)


def county_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Publish weekly admissions, wastewater and cases by county."""
    return _publish(refresh.COUNTY, spark, data_dir, output, parameters)


def respiratory_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Publish weekly hospitalization rates by stratum, with a column for each surveillance network."""
    return _publish(refresh.RESPIRATORY, spark, data_dir, output, parameters)


def refresh_all_extracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Write the feeds to a landing directory as CSV, publish all three extracts from it, and return a summary."""
    output = output or make_unique_path(spark, "extracts")
    refresh.land_tables(spark, data_dir, f"{output}/landing")
    state_names_df = read_table(spark, data_dir, STATE_NAMES)
    return refresh.refresh_extracts(
        spark, f"{output}/landing", output, parameters, state_names_df
    )


def publish_current_extracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Publish extracts for the previous load, then the current one, summarising their fixed paths after each run."""
    read, output = _extract_reader(spark, data_dir), output or make_unique_path(
        spark, "extracts"
    )
    return union_tables(
        refresh.publish_and_summarise(spark, reader, output, parameters).select(
            lit(run_number).alias("refresh"), "*"
        )
        for run_number, reader in enumerate(
            [with_received_cutoff(read, parameters.previous_load), read], start=1
        )
    )


def extract_latest_values(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Publish each measure's latest value by state and county, with its age and the value at least a week earlier."""
    get_latest_values = partial(headlines.latest_values, as_of=parameters.as_of)
    headlines_df = refresh.for_state_and_county(
        _extract_reader(spark, data_dir), parameters, get_latest_values
    )
    return (
        Extract(spark, output or make_unique_path(spark, "headlines"), headlines.LAYOUT)
        .publish(headlines_df)
        .read()
    )


def county_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every county found in any feed, with its name, state, population and coordinates."""
    counties_df = directory.county_directory(table_reader(spark, data_dir))
    return (
        Extract(spark, output or make_unique_path(spark, "directory"), directory.LAYOUT)
        .publish(counties_df)
        .read()
    )


def state_hospital_daily(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return six bed measures and total admissions per jurisdiction and day."""
    return state.hospital_daily(
        read_table(spark, data_dir, HOSPITAL_STATE), parameters.start_date
    )


def hospital_with_national(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return daily hospital rows with jurisdiction names, plus national totals."""
    daily_df = state_hospital_daily(spark, data_dir, parameters)
    return state.hospital_with_national(
        daily_df, read_table(spark, data_dir, STATE_NAMES)
    )


def state_admissions_trend(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return the seven-day rolling mean of admissions and its weekly change for each Saturday."""
    daily_df = state_hospital_daily(spark, data_dir, parameters)
    return state.admissions_trend(daily_df, read_table(spark, data_dir, STATE_NAMES))


def weekly_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly deaths per jurisdiction, with New York counted once."""
    return state.weekly_deaths(read_table(spark, data_dir, DEATHS))


def wastewater_state_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean wastewater level and change by state and nation."""
    return wastewater.compute_state_national_means(
        _extract_reader(spark, data_dir)(WASTEWATER)
    )


def national_test_positivity(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return national weekly test positivity and volume for the configured posting date."""
    return state.national_tests(
        read_table(spark, data_dir, LAB_TESTS), parameters.posting_date
    )


def state_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly new cases per state, aligned to week-ending Saturdays."""
    read = table_reader(spark, data_dir)
    return state.state_weekly_cases(read(CASES_STATE), read(STATE_NAMES))


def cases_with_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly new cases per state, plus a national total over all jurisdictions."""
    read = table_reader(spark, data_dir)
    return state.cases_with_national(read(CASES_STATE), read(STATE_NAMES))


def state_panel(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return the daily panel of five feeds from which the state extract is selected."""
    return state.state_panel(_extract_reader(spark, data_dir), parameters)


def county_admissions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly county admissions from the current hospital feed."""
    return county.current_admissions(read_table(spark, data_dir, HOSPITAL_COUNTY))


def county_admissions_legacy(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return weekly county admissions up to the cutover, derived from the legacy feed's rates."""
    return county.legacy_admissions(
        read_table(spark, data_dir, HOSPITAL_COUNTY_LEGACY), parameters.legacy_cutover
    )


def county_admissions_spliced(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return the union of weekly county admissions from the current and legacy hospital feeds."""
    read = table_reader(spark, data_dir)
    return county.spliced_admissions(
        read(HOSPITAL_COUNTY), read(HOSPITAL_COUNTY_LEGACY), parameters.legacy_cutover
    )


def join_crosswalk_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every wastewater reading with its county FIPS code and the source of that code."""
    read = table_reader(spark, data_dir)
    imputed_df = wastewater.impute_county_codes(read(WASTEWATER), read(SITE_CROSSWALK))
    return imputed_df.select(
        "date_end", "key_plot_id", "percentile", "fips", "fips_source"
    )


def wastewater_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean wastewater level and change by county, imputing missing FIPS codes."""
    read = _extract_reader(spark, data_dir)
    return wastewater.county_means(read(WASTEWATER), read(SITE_CROSSWALK))


def unpivot_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpivot the wide county case table and write it as a long-format daily table."""
    long_df = county.daily_cumulative_cases(
        read_table(spark, data_dir, CASES_COUNTY_WIDE)
    )
    return (
        StoredTable(spark, output or make_unique_path(spark, "daily-cases"))
        .replace(long_df)
        .read()
    )


def cumulative_to_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily new cases and their seven-day rolling sum, derived from cumulative county counts."""
    return county.daily_new_cases(read_table(spark, data_dir, CASES_COUNTY_WIDE))


def county_weekly_cases(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return new cases per county for every Saturday through the as-of date."""
    return county.weekly_cases(
        read_table(spark, data_dir, CASES_COUNTY_WIDE), parameters.as_of
    )


def county_panel(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return the panel of cases, admissions and wastewater from which the county extract is selected."""
    return county.county_panel(_extract_reader(spark, data_dir), parameters)
