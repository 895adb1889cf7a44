"""The state and national extract: beds, admissions, deaths, wastewater, tests and cases."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, isnull, lit, struct, unix_date, when

from epiweave.concurrency import repartition_by_input_size
from epiweave.functions.columns import all_not_null, recode, is_not_true
from epiweave.functions.dates import is_saturday
from epiweave.functions.geography import NATION, NATION_CODE
from epiweave.functions.measures import lenient_sum, strict_sum
from epiweave.functions.windows import SeriesWindow
from epiweave.operators.copies import (
    COPIES,
    COPY_NUMBER,
    as_single_copies,
    count_copies,
    count_crowded_copies,
    expand_copies,
    separate_copies,
)
from epiweave.operators.groups import latest_date, with_national_total
from epiweave.operators.joins import (
    merge_feeds,
    only_states,
    union_tables,
    with_state_name,
)
from epiweave.operators.series import (
    find_missing_days,
    derive_in_blocks,
    date_occurs_in,
    on_saturday_or,
)
from epiweave.parameters import DEFAULTS, Parameters
from epiweave.plans.wastewater import (
    add_date_and_state,
    compute_state_national_means,
    valid_readings,
)
from epiweave.sinks.extract import ExtractLayout
from epiweave.sources.feeds import (
    CASES_STATE,
    DEATHS,
    HOSPITAL_STATE,
    LAB_TESTS,
    STATE_NAMES,
    WASTEWATER,
    FeedReader,
    with_feed_filter,
)
from epiweave.workspace import estimate_size_bytes

FEEDS = (HOSPITAL_STATE, DEATHS, WASTEWATER, LAB_TESTS, CASES_STATE, STATE_NAMES)
KEYS = ("date", "state_name")

# Maps each bed measure to its source column in the hospital feed.
BED_MEASURES = {
    "beds_total": "inpatient_beds",
    "beds_used": "inpatient_beds_used",
    "beds_covid": "inpatient_beds_used_covid",
    "icu_total": "total_staffed_adult_icu_beds",
    "icu_used": "staffed_adult_icu_bed_occupancy",
    "icu_covid": "staffed_icu_adult_patients_confirmed_covid",
}

# National totals that ignore nulls. Every other total is null if any input is null.
LENIENT_TOTALS = ("beds_covid",)

# The deaths feed reports New York three times; only the combined row covers the whole state.
NEW_YORK_PARTS = ("New York", "New York City")
NEW_YORK_COMBINED = {"New York and New York City": "New York"}

# Multi-state regions have this word in their name.
REGION_MARK = "Region"

# The case feed reports New York City separately from its state, and its weeks end on Wednesday.
CITY_CODES = {"NYC": "NY"}
CASE_SHIFT_DAYS = 3

# The admissions trend compares a seven-row rolling mean with its value seven rows earlier.
TREND_ROWS = 7
TREND_REACH = 2 * TREND_ROWS - 1

# Sort columns for the trend window, and the measures used as tiebreakers.
TREND_ORDER = ("date", "state_code", "admissions")
TREND_TIES = (*BED_MEASURES, "ww_percentile", "ww_pct_change", "new_cases")

# Up to this hospital feed size, every window partition fits in a single task.
SMALL_FEED_BYTES = 8 << 20

# The extract's columns in order, with the headers that the dashboard expects.
LAYOUT = ExtractLayout(
    order_by=KEYS,
    labels={
        "date": "date",
        "state_name": "State",
        "beds_total": "Total Inpatient Beds",
        "beds_used": "Inpatient Beds Used",
        "beds_available": "Inpatient Beds Available",
        "beds_covid": "Inpatient Beds Used by COVID Patients",
        "icu_total": "Total Adult ICU Beds",
        "icu_used": "Adult ICU Beds Used",
        "icu_available": "Adult ICU Beds Available",
        "icu_covid": "Adult ICU Beds Used by COVID Patients",
        "deaths": "Weekly COVID Deaths",
        "deaths_pct": "Percent of Total Deaths that are COVID",
        "ww_pct_change": "Wastewater 15-day Percent Change",
        "ww_percentile": "Wastewater Percentile of Maximum",
        "test_positivity": "Weekly Test Positivity",
        "tests": "Weekly Tests",
        "new_cases": "Weekly New Cases",
        "admissions_avg7": "New COVID Admissions (7-day average)",
        "admissions_pct_change": "Weekly Change in COVID Hospital Admissions",
    },
)


def total_admissions() -> Column:
    """Sum adult and pediatric admissions, returning null if either is null to avoid a misleading partial total."""
    adult = col("previous_day_admission_adult_covid_confirmed")
    return (adult + col("previous_day_admission_pediatric_covid_confirmed")).alias(
        "admissions"
    )


def hospital_daily(
    hospital_df: DataFrame, start_date: dt.date = DEFAULTS.start_date
) -> DataFrame:
    """Select the six bed measures and total admissions for hospital rows on or after ``start_date``."""
    return hospital_df.filter(col("date") >= start_date).select(
        "date",
        col("state").alias("state_code"),
        *(
            col(source_col).alias(measure)
            for measure, source_col in BED_MEASURES.items()
        ),
        total_admissions(),
    )


def national_hospital(daily_df: DataFrame) -> DataFrame:
    """Aggregate daily national totals across all state codes, including unknown ones.

    A total is null if any input is null, except for COVID beds, where nulls are ignored.
    """
    totals = [
        (lenient_sum if measure in LENIENT_TOTALS else strict_sum)(measure).alias(
            measure
        )
        for measure in (*BED_MEASURES, "admissions")
    ]
    national_cols = {"state_code": lit(NATION_CODE), "state_name": lit(NATION)}
    return daily_df.groupBy("date").agg(*totals).withColumns(national_cols)


def hospital_with_national(daily_df: DataFrame, state_names: DataFrame) -> DataFrame:
    """Add state names to the daily hospital rows and append the national totals."""
    combined_df = with_state_name(daily_df, state_names).unionByName(
        national_hospital(daily_df)
    )
    return combined_df.select(
        "date", "state_code", "state_name", *BED_MEASURES, "admissions"
    )


def with_available_beds(rows: DataFrame) -> DataFrame:
    """Add available inpatient and ICU beds. Negative values indicate occupancy above capacity and are kept."""
    free_beds = col("beds_total") - col("beds_used")
    free_icu = col("icu_total") - col("icu_used")
    return rows.withColumns({"beds_available": free_beds, "icu_available": free_icu})


def is_weekly() -> Column:
    return col("period_group") == "weekly"


def is_new_york_part() -> Column:
    return col("jurisdiction_residence").isin(*NEW_YORK_PARTS).eqNullSafe(True)


def is_region(name: Column) -> Column:
    return name.contains(REGION_MARK).eqNullSafe(True)


def deaths_jurisdiction_name() -> Column:
    """Map a jurisdiction in the deaths feed to its published name."""
    return recode("jurisdiction_residence", NEW_YORK_COMBINED)


def weekly_periods(deaths: DataFrame) -> DataFrame:
    return deaths.filter(is_weekly())


def without_new_york_parts(deaths: DataFrame) -> DataFrame:
    return deaths.filter(~is_new_york_part())


def without_regions(rows: DataFrame) -> DataFrame:
    return rows.filter(~is_region(col("state_name")))


def weekly_deaths(deaths: DataFrame) -> DataFrame:
    """Return weekly COVID deaths and their share of all deaths, with a single New York series."""
    return without_new_york_parts(weekly_periods(deaths)).select(
        col("data_period_end").alias("date"),
        deaths_jurisdiction_name().alias("state_name"),
        col("covid_deaths").alias("deaths"),
        col("covid_pct_of_total").alias("deaths_pct"),
    )


def is_posted(posting_date: dt.date) -> Column:
    return col("posted") == posting_date


def is_national_level() -> Column:
    return col("level") == "National"


def filter_by_posting_date(
    lab_tests: DataFrame, posting_date: dt.date = DEFAULTS.posting_date
) -> DataFrame:
    """Return the lab test snapshot posted on ``posting_date``, or an empty DataFrame if there is none."""
    return lab_tests.filter(is_posted(posting_date))


def national_tests(
    lab_tests: DataFrame, posting_date: dt.date = DEFAULTS.posting_date
) -> DataFrame:
    """Return national weekly positivity and test volume from the ``posting_date`` snapshot."""
    return (
        filter_by_posting_date(lab_tests, posting_date)
        .filter(is_national_level())
        .select(
            col("mmwrweek_end").alias("date"),
            lit(NATION).alias("state_name"),
            col("percent_pos").alias("test_positivity"),
            col("number_tested").alias("tests"),
        )
    )


def case_week() -> Column:
    """Shift a case report's end date to the week-ending Saturday."""
    return date_add("end_date", CASE_SHIFT_DAYS)


def case_code() -> Column:
    """Return a case report's state code, mapping city codes to their state."""
    return recode("state", CITY_CODES)


def case_reports(cases_df: DataFrame) -> DataFrame:
    """Normalize case reports to Saturday week-ending dates and state codes."""
    return cases_df.select(
        case_week().alias("date"), case_code().alias("state_code"), "new_cases"
    )


def state_weekly_cases(cases_df: DataFrame, state_names: DataFrame) -> DataFrame:
    """Sum weekly new cases per state, excluding territories and unknown codes."""
    totals_df = (
        case_reports(cases_df)
        .groupBy("date", "state_code")
        .agg(strict_sum("new_cases").alias("new_cases"))
    )
    return only_states(totals_df, state_names).select("date", "state_name", "new_cases")


def case_totals(cases_df: DataFrame) -> DataFrame:
    """Sum weekly new cases per state code and across all codes."""
    total = strict_sum("new_cases").alias("new_cases")
    return with_national_total(
        case_reports(cases_df), total, period="date", geography="state_code"
    )


def cases_with_national(cases_df: DataFrame, state_names: DataFrame) -> DataFrame:
    """Return weekly new cases per state, plus a national total that includes territories and unknown codes."""
    return (
        with_state_name(case_totals(cases_df), state_names.filter("is_state"))
        .withColumn(
            "state_name", when(col("is_national"), NATION).otherwise(col("state_name"))
        )
        .filter(all_not_null("state_name"))
        .select("date", "state_name", "is_national", "new_cases")
    )


def _counted_hospital(
    daily_df: DataFrame,
    state_names: DataFrame,
    count: Callable[[DataFrame], DataFrame] = count_copies,
) -> DataFrame:
    """Return the :func:`hospital_with_national` rows with duplicate counts, flagging national rows as ``is_total``."""
    states_df = with_state_name(count(daily_df), state_names).withColumn(
        "is_total", lit(False)
    )
    return states_df.unionByName(
        as_single_copies(national_hospital(daily_df)).withColumn("is_total", lit(True))
    )


def _with_trend(rows: DataFrame, series: SeriesWindow) -> DataFrame:
    averaged_df = rows.withColumn(
        "admissions_avg7", series.rolling_mean("admissions", TREND_ROWS)
    )
    return averaged_df.withColumn(
        "admissions_pct_change", series.percent_change("admissions_avg7", TREND_ROWS)
    )


def admissions_trend(daily_df: DataFrame, state_names: DataFrame) -> DataFrame:
    """Return each Saturday's seven-row rolling mean of admissions and its weekly change, by state and nationally."""
    named_df = _counted_hospital(daily_df, state_names).filter(
        all_not_null("state_name")
    )
    series = SeriesWindow(
        ["state_code", "is_total"], ["date", "admissions", COPY_NUMBER]
    )
    saturdays_df = _with_trend(separate_copies(named_df, TREND_REACH), series).filter(
        is_saturday("date")
    )
    return expand_copies(
        saturdays_df.select(
            "date", "state_name", "admissions_avg7", "admissions_pct_change", COPIES
        )
    )


def _merged_feeds(
    read: FeedReader, parameters: Parameters, cluster_by: Sequence[str] | None
) -> DataFrame:
    """Join the feeds, with duplicate counts, for every date and state name with hospital, deaths or wastewater data."""
    has_date = all_not_null("date")
    names_df = read(STATE_NAMES)
    hospital = without_regions(
        _counted_hospital(
            hospital_daily(read(HOSPITAL_STATE), parameters.start_date), names_df
        )
    )
    deaths = count_copies(without_regions(weekly_deaths(read(DEATHS)).filter(has_date)))
    wastewater = compute_state_national_means(
        read(WASTEWATER).filter(all_not_null("date_end"))
    ).drop("is_national")
    tests = count_copies(
        national_tests(read(LAB_TESTS), parameters.posting_date).filter(has_date)
    )
    cases = cases_with_national(
        read(CASES_STATE).filter(all_not_null("end_date")), names_df
    ).drop("is_national")
    return merge_feeds(
        hospital,
        full=[deaths, wastewater],
        left=[tests, cases],
        keys=KEYS,
        cluster_by=cluster_by,
    )


def _unnamed_rows_reader(read: FeedReader) -> FeedReader:
    """Return a reader prefiltered to rows that can have a null state name, to avoid shuffling the rest."""
    filtered_feeds = {
        HOSPITAL_STATE: read(HOSPITAL_STATE).join(
            read(STATE_NAMES), col("state") == col("code"), "left_anti"
        ),
        WASTEWATER: read(WASTEWATER).filter(~all_not_null("reporting_jurisdiction")),
        CASES_STATE: read(CASES_STATE).filter(lit(False)),
    }
    return lambda feed: filtered_feeds[feed] if feed in filtered_feeds else read(feed)


def _needs_merging(
    read: FeedReader, parameters: Parameters, date: str = "date"
) -> Column:
    """Check whether a date is published or has rows in another feed that could fan out its hospital rows in a join."""
    fanout_dfs = [
        weekly_deaths(read(DEATHS)),
        national_tests(read(LAB_TESTS), parameters.posting_date),
        case_reports(read(CASES_STATE)),
        add_date_and_state(
            read(WASTEWATER).filter(col("reporting_jurisdiction") == NATION)
        ),
    ]
    return _is_published(read, date) | date_occurs_in(
        union_tables(df.select("date") for df in fanout_dfs), "date", date
    )


def _unmerged_admissions(read: FeedReader, parameters: Parameters) -> DataFrame:
    """Return admissions with duplicate counts, plus a null placeholder for each wastewater-only date and state name."""
    daily_df = hospital_daily(read(HOSPITAL_STATE), parameters.start_date)
    names_df = read(STATE_NAMES)
    hospital = without_regions(
        _counted_hospital(
            daily_df, names_df, partial(count_crowded_copies, place="state_code")
        )
    )
    ww_keys_df = add_date_and_state(valid_readings(read(WASTEWATER))).select(*KEYS)
    ww_keys_df = union_tables(
        [
            ww_keys_df,
            ww_keys_df.select("date").distinct().withColumn("state_name", lit(NATION)),
        ]
    )
    gaps_df = find_missing_days(
        without_regions(hospital_with_national(daily_df, names_df)),
        ww_keys_df,
        "state_name",
    )
    return union_tables(
        [hospital.select("state_name", *TREND_ORDER, COPIES), as_single_copies(gaps_df)]
    )


def _named_trend_for_extract(read: FeedReader, parameters: Parameters) -> DataFrame:
    """Compute the trend for rows with a state name, joining the other measures only on dates that need merging.

    The remaining dates, usually six in seven, contribute only their admissions to the trend.
    """
    needs_merge = partial(_needs_merging, read, parameters)
    reader = with_feed_filter(
        with_feed_filter(read, HOSPITAL_STATE, needs_merge()),
        WASTEWATER,
        needs_merge("date_end"),
    )
    merged_df = _merged_feeds(reader, parameters, cluster_by=None)
    base_cols = ["state_name", *TREND_ORDER, COPIES]
    # Pack measures into structs so that rows without them stay narrow. The null flags make the struct sort nulls last.
    tiebreakers = struct(
        *(
            field
            for name in TREND_TIES
            for field in (isnull(name).alias(f"_no_{name}"), name)
        )
    )
    payload = struct(*merged_df.drop(*base_cols, *TREND_TIES).columns)
    packed_df = merged_df.select(
        *base_cols, tiebreakers.alias("_ties"), payload.alias("_rest")
    )
    named_df = union_tables(
        [
            packed_df,
            _unmerged_admissions(read, parameters).filter(is_not_true(needs_merge())),
        ]
    ).filter(all_not_null("state_name"))
    series = SeriesWindow(["state_name"], [*TREND_ORDER, "_ties", COPY_NUMBER])
    trend_df = _with_trend(
        separate_copies(repartition_by_input_size(named_df, *series.by), TREND_REACH),
        series,
    )
    return trend_df.select("*", "_ties.*", "_rest.*")


def _counted_panel(
    read: FeedReader, parameters: Parameters, only_published: bool = False
) -> DataFrame:
    series = SeriesWindow(["state_name"], [*TREND_ORDER, *TREND_TIES, COPY_NUMBER])
    is_large = estimate_size_bytes(read(HOSPITAL_STATE)) > SMALL_FEED_BYTES
    has_name = all_not_null("state_name")
    if is_large and only_published:
        trend_df = _named_trend_for_extract(read, parameters)
    else:
        merged_df = separate_copies(
            _merged_feeds(read, parameters, cluster_by=series.by), TREND_REACH
        )
        trend_df = _with_trend(
            merged_df.filter(has_name) if is_large else merged_df, series
        )
    if is_large:
        # The date range bounds each named partition, but all unknown codes share the null state name. A stale
        # lookup can skew that partition to the size of the whole feed, so merge and evaluate it in daily blocks.
        unnamed_df = _merged_feeds(
            _unnamed_rows_reader(read), parameters, cluster_by=None
        ).filter(~has_name)
        day = unix_date("date")
        unnamed_trend_df = derive_in_blocks(
            separate_copies(unnamed_df, TREND_REACH),
            series,
            _with_trend,
            TREND_REACH,
            day,
        )
        trend_df = union_tables([trend_df, unnamed_trend_df])
    panel_df = with_available_beds(trend_df).select(*LAYOUT.labels, COPIES)
    return panel_df.filter(_is_published(read)) if only_published else panel_df


def state_panel(read: FeedReader, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Join the five feeds on date and state name, then add available beds and the admissions trend.

    Tests and cases are left-joined, and duplicate join keys fan out. The trend window spans
    rows rather than days, so a row without hospital data makes any window containing it null.
    """
    return expand_copies(_counted_panel(read, parameters))


def _is_published(read: FeedReader, date: str = "date") -> Column:
    return on_saturday_or(latest_date(read(WASTEWATER), "date_end"), date)


def panel_keys(read: FeedReader, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Return the panel's distinct date and state name keys, flagging those in the extract as ``is_published``."""
    keys_df = _merged_feeds(read, parameters, cluster_by=KEYS).select(*KEYS).distinct()
    return keys_df.withColumn("is_published", _is_published(read).eqNullSafe(True))


def counted_extract(read: FeedReader, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Return panel rows with duplicate counts for Saturdays and the latest date of any wastewater row, valid or not."""
    return _counted_panel(read, parameters, only_published=True)


def extract_rows(read: FeedReader, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Return the extract with duplicate counts expanded into rows, for use without publishing."""
    return expand_copies(counted_extract(read, parameters))
