"""The county extract: hospital admissions, wastewater and cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_add,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    transform,
    when,
)

from epiweave.functions.columns import all_not_null
from epiweave.functions.dates import DAYS_PER_WEEK, date_array, saturdays_between
from epiweave.functions.geography import county_code, county_label
from epiweave.functions.measures import rate_to_count
from epiweave.functions.windows import SeriesWindow
from epiweave.operators.copies import (
    COPIES,
    COPY_NUMBER,
    count_crowded_copies,
    expand_copies,
    separate_copies,
)
from epiweave.operators.groups import latest_date
from epiweave.operators.joins import merge_feeds, union_tables
from epiweave.operators.series import date_occurs_in, on_saturday_or
from epiweave.operators.wide import (
    available_dates,
    pack_days,
    rise,
    strict_diff_sum,
    unpivot_days,
    explode_days,
)
from epiweave.parameters import DEFAULTS, Parameters
from epiweave.plans.wastewater import county_means, valid_readings
from epiweave.sinks.extract import ExtractLayout
from epiweave.sources.feeds import (
    CASES_COUNTY_WIDE,
    HOSPITAL_COUNTY,
    HOSPITAL_COUNTY_LEGACY,
    SITE_CROSSWALK,
    WASTEWATER,
    FeedReader,
    with_feed_filter,
)

FEEDS = (
    CASES_COUNTY_WIDE,
    HOSPITAL_COUNTY,
    HOSPITAL_COUNTY_LEGACY,
    WASTEWATER,
    SITE_CROSSWALK,
)
KEYS = ["date", "fips"]

# The legacy hospital feed was updated on Thursdays, two days before the common week-ending date.
LEGACY_SHIFT_DAYS = 2

# The extract's columns in order, with the headers that the dashboard expects.
LAYOUT = ExtractLayout(
    order_by=KEYS,
    labels={
        "date": "date",
        "fips": "fips_code",
        "county_label": "County",
        "admissions": "New Weekly COVID-19 Hospital Admissions",
        "admissions_per_100k": "New Weekly COVID-19 Hospital Admissions per 100,000",
        "admissions_pct_change": "Weekly Change in COVID-19 Hospital Admissions",
        "ww_pct_change": "Wastewater 15-day Percent Change",
        "ww_percentile": "Wastewater Percentile of Maximum",
        "new_cases": "Weekly New Cases",
    },
)


def current_admissions(hospital_county: DataFrame) -> DataFrame:
    """Map the current weekly hospital feed to the panel schema."""
    return hospital_county.select(
        col("week_end_date").alias("date"),
        county_code("fips_code").alias("fips"),
        county_label("county", "state").alias("county_label"),
        col("total_adm_all_covid_confirmed").alias("admissions"),
        col("total_adm_all_covid_confirmed_per_100k").alias("admissions_per_100k"),
        # Despite its name, this column holds the publisher's percent change.
        col("admissions_covid_confirmed").alias("admissions_pct_change"),
    )


def legacy_week() -> Column:
    """Return the week-ending Saturday for a legacy report."""
    return date_add("date_updated", LEGACY_SHIFT_DAYS)


def legacy_reports(legacy_df: DataFrame) -> DataFrame:
    """Align the legacy hospital feed to week-ending Saturdays and derive admission counts from its rates."""
    return legacy_df.select(
        legacy_week().alias("date"),
        col("county_fips").alias("fips"),
        county_label("county", "state").alias("county_label"),
        rate_to_count("covid_hospital_admissions_per_100k", "county_population").alias(
            "admissions"
        ),
        col("covid_hospital_admissions_per_100k").alias("admissions_per_100k"),
    )


def _counted_legacy(legacy_df: DataFrame, cutover: dt.date) -> DataFrame:
    pre_cutover_df = legacy_df.filter(
        col("date_updated") <= cutover - dt.timedelta(days=LEGACY_SHIFT_DAYS)
    )
    series = SeriesWindow(
        ["fips"],
        ["date", "admissions", "admissions_per_100k", "county_label", COPY_NUMBER],
    )
    return (
        separate_copies(
            count_crowded_copies(legacy_reports(pre_cutover_df), "fips"), reach=1
        )
        .withColumn("admissions_pct_change", series.percent_change("admissions"))
        .drop(COPY_NUMBER)
    )


def legacy_admissions(
    legacy_df: DataFrame, cutover: dt.date = DEFAULTS.legacy_cutover
) -> DataFrame:
    """Return legacy reports up to the cutover, with the percent change from each county's previous report."""
    return expand_copies(_counted_legacy(legacy_df, cutover))


def spliced_admissions(
    current_df: DataFrame,
    legacy_df: DataFrame,
    cutover: dt.date = DEFAULTS.legacy_cutover,
) -> DataFrame:
    """Union the current and legacy hospital feeds. Weeks covered by both are not deduplicated."""
    return current_admissions(current_df).unionByName(
        legacy_admissions(legacy_df, cutover)
    )


def counted_admissions(read: FeedReader, cutover: dt.date) -> DataFrame:
    """Return :func:`spliced_admissions` as rows with duplicate counts and an ``is_legacy`` flag."""
    current_df = count_crowded_copies(current_admissions(read(HOSPITAL_COUNTY)), "fips")
    legacy_df = _counted_legacy(read(HOSPITAL_COUNTY_LEGACY), cutover)
    return current_df.withColumn("is_legacy", lit(False)).unionByName(
        legacy_df.withColumn("is_legacy", lit(True))
    )


def daily_cumulative_cases(wide: DataFrame) -> DataFrame:
    """Unpivot the wide case table to one row per ``uid`` and date."""
    return unpivot_days(wide, "uid", county_code("fips").alias("fips"), value="cases")


def daily_new_cases(wide: DataFrame) -> DataFrame:
    """Compute daily new cases per ``uid`` and their seven-day rolling sum, keeping negative corrections."""
    index = col("index")
    return explode_days(wide, "uid").select(
        "uid",
        "date",
        rise(index, 1).alias("new_cases"),
        strict_diff_sum(index, DAYS_PER_WEEK).alias("new_cases_sum7"),
    )


def spine_dates(wide: DataFrame, as_of: dt.date) -> list[dt.date]:
    """Return the date spine: every Saturday from the start of the case feed through ``as_of``."""
    return saturdays_between(available_dates(wide)[0], as_of)


def weekly_cases(wide: DataFrame, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Build the panel's spine: each county's new cases for every Saturday through ``as_of``.

    Saturdays after the feed ends have null counts, but still give the other feeds a row to join to.
    If several rows share a FIPS code, the one with the lowest ``uid`` is used.
    """
    saturdays = spine_dates(wide, as_of)
    index_by_date = {day: index for index, day in enumerate(available_dates(wide))}
    indexes = expr(
        f"array({', '.join(str(index_by_date.get(day, 'NULL')) for day in saturdays)})"
    ).cast("array<int>")
    return (
        pack_days(
            wide.filter(all_not_null("fips")), "uid", county_code("fips").alias("fips")
        )
        .select(
            "uid",
            "fips",
            transform(
                indexes, lambda index: strict_diff_sum(index, DAYS_PER_WEEK)
            ).alias("weeks"),
        )
        .groupBy("fips")
        .agg(min_by("weeks", "uid").alias("weeks"))
        .select("fips", posexplode("weeks").alias("week", "new_cases"))
        .select(
            get(date_array(saturdays), col("week")).alias("date"), "fips", "new_cases"
        )
    )


def merged_feeds(read: FeedReader, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Left join admissions onto every key in the spine or wastewater data, returning rows with duplicate counts."""
    admissions_df = counted_admissions(read, parameters.legacy_cutover).filter(
        all_not_null(*KEYS)
    )
    spine_df = weekly_cases(read(CASES_COUNTY_WIDE), parameters.as_of).withColumn(
        "on_spine", lit(True)
    )
    wastewater_df = county_means(read(WASTEWATER), read(SITE_CROSSWALK)).withColumn(
        "sampled", lit(True)
    )
    full_join_dfs = [spine_df, wastewater_df.filter(all_not_null(*KEYS))]
    merged_df = merge_feeds(
        admissions_df,
        full=full_join_dfs,
        keys=KEYS,
        cluster_by=["fips"],
        one_per_key=True,
    )
    return merged_df.filter(col("on_spine") | col("sampled"))


def _fill_labels(merged_df: DataFrame) -> DataFrame:
    """Backward-fill county labels among spine rows, then forward-fill them across all rows."""
    series = SeriesWindow(["fips"], ["date", "is_legacy", "county_label"])
    on_spine = col("on_spine")
    next_spine_label = when(
        on_spine, series.fill_backward(when(on_spine, col("county_label")))
    )
    return (
        merged_df.withColumn("spine_label", coalesce("county_label", next_spine_label))
        .withColumn("county_label", series.fill_forward("spine_label"))
        .select(*LAYOUT.labels, COPIES)
    )


def county_panel(read: FeedReader, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Build the panel of cases, admissions and wastewater by date and county, filling in missing labels.

    County labels come only from the hospital feeds, so they are propagated to the other rows. Measures
    are never filled, and admissions whose join key matches neither of the other feeds are dropped.
    """
    return expand_copies(_fill_labels(merged_feeds(read, parameters)))


def is_report_day(read: FeedReader, date: str) -> Column:
    """Return a predicate testing whether any county has a hospital report on ``date``."""
    reports_df = union_tables(
        [
            current_admissions(read(HOSPITAL_COUNTY)),
            legacy_reports(read(HOSPITAL_COUNTY_LEGACY)),
        ]
    )
    return date_occurs_in(reports_df, "date", date)


def _latest_reading_date(read: FeedReader) -> Column:
    return latest_date(valid_readings(read(WASTEWATER)), "date_end")


def _is_published(latest: Column) -> Column:
    return on_saturday_or(latest) & all_not_null("county_label")


def panel_keys(read: FeedReader, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Return the panel's distinct (date, county) keys, with ``is_published`` marking those in the extract."""
    is_published = _is_published(_latest_reading_date(read)).eqNullSafe(True)
    panel_df = _fill_labels(merged_feeds(read, parameters)).withColumn(
        "is_published", is_published
    )
    return panel_df.groupBy(*KEYS).agg(bool_or("is_published").alias("is_published"))


def counted_extract(read: FeedReader, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Return labelled panel rows for Saturdays and the latest date with a valid reading, with duplicate counts."""
    latest = _latest_reading_date(read)
    # A reading on an unpublished date is only needed if it can join to a hospital report, which supplies a label.
    # Filter out the rest (most of the feed) before the first shuffle.
    is_relevant = on_saturday_or(latest, "date_end") | is_report_day(read, "date_end")
    panel_df = _fill_labels(
        merged_feeds(with_feed_filter(read, WASTEWATER, is_relevant), parameters)
    )
    return panel_df.filter(_is_published(latest))


def extract_rows(read: FeedReader, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Return the extract with duplicate counts expanded into rows, for use without publishing it."""
    return expand_copies(counted_extract(read, parameters))
