"""Individual extract transformations, each run in isolation on a full feed.

Use these to debug a published value: each shows the effect of one rule, using the same code as
the extracts. Most return the step's input columns alongside its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dayofweek,
    desc_nulls_last,
    explode,
    lit,
    when,
)

from epiweave.functions import csv_text, geography
from epiweave.functions.columns import all_not_null
from epiweave.functions.dates import DAYS_PER_WEEK, is_saturday
from epiweave.functions.measures import lenient_sum, strict_sum
from epiweave.functions.windows import SeriesWindow
from epiweave.operators import crosstab, groups, ordering, series
from epiweave.operators.copies import COPIES, count_copies, expand_copies
from epiweave.operators.joins import (
    null_safe_join,
    only_states,
    union_tables,
    with_state_name,
)
from epiweave.parameters import DEFAULTS, Parameters
from epiweave.plans import county, jobs, respiratory, state, wastewater
from epiweave.sinks.extract import Extract
from epiweave.sinks.table import StoredTable
from epiweave.sources import pages
from epiweave.sources.feeds import (
    CASES_COUNTY_WIDE,
    CASES_STATE,
    DEATHS,
    FEED_FILES,
    HOSPITAL_COUNTY_LEGACY,
    HOSPITAL_STATE,
    LAB_TESTS,
    PUBLISHED_FEEDS,
    RESPIRATORY,
    SITE_CROSSWALK,
    STATE_NAMES,
    WASTEWATER,
    Feed,
)
from epiweave.sources.landing import read_csv_feed, write_csv
from epiweave.sources.tables import read_table, table_reader
from epiweave.workspace import make_unique_path

ROW_CAP = 60_000

_COUNTY_SERIES = SeriesWindow(["fips"])


# Reading and writing


def _round_trip_csv(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    landing_dir = write_csv(
        read_table(spark, data_dir, feed), make_unique_path(spark, "landing")
    )
    return read_csv_feed(spark, landing_dir, feed)


def scan_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wastewater feed to CSV and read it back as the refresh would."""
    return _round_trip_csv(spark, data_dir, WASTEWATER)


def scan_wide_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the wide case feed through CSV and unpivot the date columns found in its header."""
    return county.daily_cumulative_cases(
        _round_trip_csv(spark, data_dir, CASES_COUNTY_WIDE)
    )


def sink_csv_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish only current county admissions in the county extract's layout and read them back."""
    admissions = jobs.county_admissions_current(spark, data_dir)
    return (
        Extract(spark, output or make_unique_path(spark, "admissions"), county.LAYOUT)
        .publish(admissions)
        .read()
    )


# Column transformations


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the respiratory columns used by the extract."""
    return read_table(spark, data_dir, RESPIRATORY).select(
        *respiratory.REPORT_KEY, "weekly_rate"
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the wastewater columns that the extracts do not need."""
    return read_table(spark, data_dir, WASTEWATER).drop(*WASTEWATER.optional)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the state hospital feed's bed measures to the panel's column names."""
    rename_map = {source: measure for measure, source in state.BED_MEASURES.items()}
    return read_table(spark, data_dir, HOSPITAL_STATE).withColumnsRenamed(rename_map)


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the dashboard's column labels to current county admissions."""
    return county.LAYOUT.label(jobs.county_admissions_current(spark, data_dir))


def tag_constant(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return daily hospital totals with the national code and name as constant columns."""
    return state.national_hospital(
        jobs.state_hospital_daily(spark, data_dir, parameters)
    )


def add_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum adult and pediatric admissions for each hospital row."""
    return read_table(spark, data_dir, HOSPITAL_STATE).select(
        "date", "state", state.total_admissions()
    )


def available_capacity(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Add available inpatient and ICU bed counts to the daily hospital rows."""
    return state.with_available_beds(
        jobs.state_hospital_daily(spark, data_dir, parameters)
    )


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wastewater row's jurisdiction and the state it maps to."""
    readings = wastewater.add_date_and_state(read_table(spark, data_dir, WASTEWATER))
    return readings.select(
        "date", "key_plot_id", "reporting_jurisdiction", "state_name"
    )


def coalesce_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's reported, crosswalk and coalesced county codes."""
    read_feed = table_reader(spark, data_dir)
    reported_codes = (
        read_feed(WASTEWATER).select("key_plot_id", "county_fips").distinct()
    )
    return wastewater.impute_county_codes(
        reported_codes, read_feed(SITE_CROSSWALK).distinct()
    ).drop("fips_source")


def impute_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing respiratory rates with zero."""
    return respiratory.zero_missing_rates(read_table(spark, data_dir, RESPIRATORY))


def panel_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the panel key, a concatenation of date and state name, to weekly deaths."""
    deaths = jobs.weekly_deaths(spark, data_dir)
    return deaths.withColumn("panel_key", geography.panel_key("date", "state_name"))


def concat_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct labels for each county in the current hospital feed."""
    return (
        jobs.county_admissions_current(spark, data_dir)
        .select("fips", "county_label")
        .distinct()
    )


def pad_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw county code in the wastewater feed with its row count and normalized form."""
    raw_code_counts = count_copies(
        read_table(spark, data_dir, WASTEWATER).select("county_fips")
    )
    return raw_code_counts.withColumn("fips", geography.county_code("county_fips"))


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per downloaded wastewater page and date; unparseable dates become null."""
    records = pages.wastewater_records(
        pages.filter_feed_pages(read_table(spark, data_dir, FEED_FILES), WASTEWATER)
    )
    return records.groupBy("file_id", "date_end").agg(count("*").alias("records"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column header of the downloaded case pages with its parsed date, if any."""
    case_pages = pages.with_header(
        pages.filter_feed_pages(
            read_table(spark, data_dir, FEED_FILES), CASES_COUNTY_WIDE
        )
    )
    headers = case_pages.select("file_id", explode("header").alias("heading"))
    return headers.withColumn("date", csv_text.header_date(col("heading")))


def shift_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift state case report dates from Wednesday to Saturday, without aggregating."""
    return state.case_reports(read_table(spark, data_dir, CASES_STATE))


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dated feed's rows by weekday (Sunday is 1) to check that its date offset is still valid."""
    read_feed = table_reader(spark, data_dir)
    weekdays = union_tables(
        read_feed(feed).select(
            lit(feed.name).alias("feed"), dayofweek(feed.date).alias("weekday")
        )
        for feed in PUBLISHED_FEEDS
        if feed.date
    )
    return weekdays.groupBy("feed", "weekday").agg(count("*").alias("row_count"))


def rate_to_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive admission counts from rates for all legacy county reports, including those after the cutover."""
    return county.legacy_reports(read_table(spark, data_dir, HOSPITAL_COUNTY_LEGACY))


# Filtering, deduplication and sorting


def filter_date_range(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return state hospital rows between the start date and the as-of date, inclusive."""
    in_range = col("date").between(parameters.start_date, parameters.as_of)
    return read_table(spark, data_dir, HOSPITAL_STATE).filter(in_range)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the deaths feed to rows that cover a single week."""
    return state.weekly_periods(read_table(spark, data_dir, DEATHS))


def filter_vintage(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Filter the lab test feed to a single posting date."""
    return state.filter_by_posting_date(
        read_table(spark, data_dir, LAB_TESTS), parameters.posting_date
    )


def filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude the two partial New York series from the deaths feed."""
    return state.without_new_york_parts(read_table(spark, data_dir, DEATHS))


def filter_valid_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wastewater rows with a valid percentile."""
    return wastewater.valid_readings(read_table(spark, data_dir, WASTEWATER))


def filter_not_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude multi-state regions from weekly deaths."""
    return state.without_regions(jobs.weekly_deaths(spark, data_dir))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current county admissions with a non-null date and county code."""
    return jobs.county_admissions_current(spark, data_dir).filter(
        all_not_null(*county.KEYS)
    )


def sample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter daily county cases to Saturdays."""
    return county.daily_new_cases(
        read_table(spark, data_dir, CASES_COUNTY_WIDE)
    ).filter(is_saturday("date"))


def sample_weekly_or_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter state hospital rows to Saturdays and the wastewater feed's latest date."""
    read_feed = table_reader(spark, data_dir)
    return read_feed(HOSPITAL_STATE).filter(
        series.on_saturday_or(groups.latest_date(read_feed(WASTEWATER), "date_end"))
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate respiratory reports and count occurrences; conflicting rates remain separate rows."""
    return count_copies(project_columns(spark, data_dir))


def keep_group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the respiratory reports with the highest rate per key, including ties."""
    return groups.keep_group_max(
        impute_zero(spark, data_dir), "weekly_rate", by=respiratory.REPORT_KEY
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all wastewater rows in a deterministic order and add the panel key."""
    sort_columns = (
        "date_end",
        "reporting_jurisdiction",
        "received_at",
        "key_plot_id",
        "percentile",
    )
    df = read_table(spark, data_dir, WASTEWATER).select(*sort_columns)
    key = geography.panel_key("date_end", "reporting_jurisdiction").alias("panel_key")
    return ordering.number_rows(
        df, [asc_nulls_last(name) for name in sort_columns]
    ).select("position", key, *sort_columns)


def limit_rows(spark: SparkSession, data_dir: str, cap: int = ROW_CAP) -> DataFrame:
    """Return the latest ``cap`` wastewater rows and the dropped row count, breaking ties deterministically."""
    df = read_table(spark, data_dir, WASTEWATER).select(
        "date_end", "received_at", "key_plot_id", "percentile"
    )
    tiebreakers = [
        desc_nulls_last("received_at"),
        asc_nulls_last("key_plot_id"),
        asc_nulls_last("percentile"),
    ]
    return ordering.newest_rows(df, cap, date="date_end", then=tiebreakers)


# Joins and unions


def lookup_state_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add jurisdiction names to state case reports; unmatched codes are kept with a null name."""
    return with_state_name(
        shift_date(spark, data_dir), read_table(spark, data_dir, STATE_NAMES)
    )


def lookup_known_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add state names to case reports, excluding jurisdictions that are not states."""
    return only_states(
        shift_date(spark, data_dir), read_table(spark, data_dir, STATE_NAMES)
    )


def join_left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join weekly deaths to the same week's cases, dropping weeks that only have cases."""
    read_feed = table_reader(spark, data_dir)
    cases = state.cases_with_national(
        read_feed(CASES_STATE), read_feed(STATE_NAMES)
    ).drop("is_national")
    return null_safe_join(
        state.weekly_deaths(read_feed(DEATHS)),
        cases.filter(all_not_null("date")),
        ["date", "state_name"],
        "left",
    )


def join_anchored_panel(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return the county panel before county labels are propagated across rows."""
    merged = county.merged_feeds(table_reader(spark, data_dir), parameters)
    return expand_copies(merged.select(*county.LAYOUT.labels, COPIES))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both county hospital feeds by column name, without applying the cutover."""
    return union_tables(
        [
            jobs.county_admissions_current(spark, data_dir),
            rate_to_count(spark, data_dir),
        ]
    )


# Aggregations


def agg_sum_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum national admissions per day; the total is null if any jurisdiction's value is null."""
    return (
        add_components(spark, data_dir)
        .groupBy("date")
        .agg(strict_sum("admissions").alias("admissions"))
    )


def agg_sum_skip_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum national COVID beds per day, ignoring nulls."""
    total = lenient_sum(state.BED_MEASURES["beds_covid"]).alias("beds_covid")
    return read_table(spark, data_dir, HOSPITAL_STATE).groupBy("date").agg(total)


def agg_mean_skip_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily county wastewater means and the count of non-null values in each."""
    read_feed = table_reader(spark, data_dir)
    means = wastewater.with_means(
        wastewater.compute_county_totals(
            read_feed(WASTEWATER), read_feed(SITE_CROSSWALK)
        )
    )
    return means.fillna({"changes": 0}).select(
        "date", "fips", "changes", "ww_pct_change", "readings", "ww_percentile"
    )


def agg_two_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum weekly cases by state code and nationally, before the name lookup; cities roll up to their state."""
    return state.case_totals(read_table(spark, data_dir, CASES_STATE))


def agg_latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extra date each extract publishes: latest reading for state, latest valid reading for county."""
    return read_table(spark, data_dir, WASTEWATER).agg(
        F.max("date_end").alias("state_extract_day"),
        F.max(when(wastewater.is_valid(), col("date_end"))).alias("county_extract_day"),
    )


def pivot_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pivot respiratory rates by age group, store the result and summarize the pivoted columns."""
    rates_by_age = respiratory.rates_by(
        read_table(spark, data_dir, RESPIRATORY).filter(all_not_null("age_group")),
        "age_group",
    )
    table = StoredTable(
        spark, output or make_unique_path(spark, "rates-by-age")
    ).replace(rates_by_age)
    return crosstab.describe_categories(table.read()).withColumnRenamed(
        "cell_sum", "rate_sum"
    )


# Time series


def _county_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum admission rate per county and week in the legacy hospital feed."""
    reports = rate_to_count(spark, data_dir).filter(all_not_null(*county.KEYS))
    return reports.groupBy("fips", "date").agg(
        F.max("admissions_per_100k").alias("rate")
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each jurisdiction's rolling mean of admissions over seven reported days, after deduplication."""
    daily_admissions = (
        add_components(spark, data_dir).filter(all_not_null("date", "state")).distinct()
    )
    return daily_admissions.withColumn(
        "mean7", SeriesWindow(["state"]).rolling_mean("admissions", DAYS_PER_WEEK)
    )


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily new cases and their seven-day rolling sum per county from the unpivoted case pages."""
    records = pages.daily_case_records(
        pages.filter_feed_pages(
            read_table(spark, data_dir, FEED_FILES), CASES_COUNTY_WIDE
        )
    )
    cumulative_cases = (
        records.filter(all_not_null("fips"))
        .groupBy("fips", "date")
        .agg(F.max("cases").alias("cases"))
    )
    daily_cases = cumulative_cases.withColumn(
        "new_cases", _COUNTY_SERIES.difference("cases")
    )
    return daily_cases.withColumn(
        "sum7", _COUNTY_SERIES.rolling_sum("new_cases", DAYS_PER_WEEK)
    )


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change in each county's legacy admission rate since its previous report."""
    return _county_weeks(spark, data_dir).withColumn(
        "pct_change", _COUNTY_SERIES.percent_change("rate")
    )


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing legacy admission rates within each county."""
    return _county_weeks(spark, data_dir).withColumn(
        "filled", _COUNTY_SERIES.fill_forward("rate")
    )


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing legacy admission rates within each county."""
    return _county_weeks(spark, data_dir).withColumn(
        "filled", _COUNTY_SERIES.fill_backward("rate")
    )


def complete_calendar(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Fill each jurisdiction's date gaps through the as-of date, with null admissions on unreported days."""
    daily_admissions = (
        add_components(spark, data_dir).filter(all_not_null("date", "state")).distinct()
    )
    return series.complete_calendar(
        daily_admissions, SeriesWindow(["state"]), through=parameters.as_of
    )
