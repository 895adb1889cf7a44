"""Diagnose missing data in the extracts and reconcile feeds against each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from epiweave.functions.columns import all_not_null, recode, is_not_true
from epiweave.functions.dates import DAYS_PER_WEEK, date_array
from epiweave.functions.geography import county_code
from epiweave.functions.measures import lenient_sum, strict_sum
from epiweave.operators.copies import COPIES, count_copies, expand_copies
from epiweave.operators.joins import only_states, union_tables
from epiweave.operators.series import date_occurs_in
from epiweave.operators.wide import full_date_range, available_dates, rise, explode_days
from epiweave.parameters import DEFAULTS, Parameters
from epiweave.plans import county, state, wastewater
from epiweave.sources.feeds import (
    CASES_COUNTY_WIDE,
    CASES_STATE,
    HOSPITAL_STATE,
    SITE_CROSSWALK,
    WASTEWATER,
    FeedReader,
)


def find_unmatched_admissions(
    read_feed: FeedReader, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return county admission reports with no matching panel row, along with the ``reason``.

    The reason is ``no_key`` for a null date or county code, ``no_case_series`` for a county missing
    from the case table, or ``off_calendar`` for a date that is not a Saturday in the date spine.
    """
    wide_cases = read_feed(CASES_COUNTY_WIDE)
    saturdays = county.spine_dates(wide_cases, parameters.as_of)
    # All counties share the same date spine, so there is no need to read the case counts.
    spine_counties = wide_cases.select(
        county_code("fips").alias("fips"), lit(bool(saturdays)).alias("has_series")
    )
    report_day_readings = read_feed(WASTEWATER).filter(
        county.is_report_day(read_feed, "date_end")
    )
    wastewater_totals = wastewater.compute_county_totals(
        report_day_readings, read_feed(SITE_CROSSWALK)
    )
    reason = (
        when(~all_not_null(*county.KEYS), "no_key")
        .when(is_not_true(col("has_series")), "no_case_series")
        .when(~array_contains(date_array(saturdays), col("date")), "off_calendar")
    )
    unmatched_admissions = (
        county.counted_admissions(read_feed, parameters.legacy_cutover)
        .join(spine_counties.distinct(), "fips", "left")
        .select(
            *county.KEYS, "county_label", "admissions", reason.alias("reason"), COPIES
        )
        .filter(all_not_null("reason"))
        .join(wastewater_totals, county.KEYS, "left_anti")
    )
    return expand_copies(unmatched_admissions)


def national_sum_blockers(
    hospital: DataFrame, start_date: dt.date = DEFAULTS.start_date
) -> DataFrame:
    """Return jurisdictions whose null value makes a national total null, with the sum of the non-null values."""
    source_columns = {
        measure: source
        for measure, source in state.BED_MEASURES.items()
        if measure not in state.LENIENT_TOTALS
    }
    labels = source_columns | {"admissions": "admissions"}
    daily = state.hospital_daily(hospital, start_date)

    null_measures = array_compact(
        array(
            *(when(col(measure).isNull(), label) for measure, label in labels.items())
        )
    )
    incomplete_rows = daily.filter(~all_not_null(*labels))
    missing_values = incomplete_rows.select(
        "date", explode(null_measures).alias("measure"), "state_code"
    ).distinct()
    sum_structs = [
        struct(
            lit(label).alias("measure"),
            count(measure).alias("reporting_rows"),
            lenient_sum(measure).alias("partial_sum"),
        )
        for measure, label in labels.items()
    ]
    partial_sums = (
        daily.groupBy("date")
        .agg(array(*sum_structs).alias("sums"))
        .select("date", inline("sums"))
    )
    return missing_values.join(partial_sums, ["date", "measure"])


def repeat_inflation(
    read_feed: FeedReader, start_date: dt.date = DEFAULTS.start_date
) -> DataFrame:
    """Return national admission and case totals that include duplicates, before and after deduplication."""
    reports_by_measure = {
        "admissions": state.hospital_daily(read_feed(HOSPITAL_STATE), start_date),
        "new_cases": read_feed(CASES_STATE).withColumns(
            {"date": state.case_week(), "state_code": col("state")}
        ),
    }
    reports = union_tables(
        df.select(
            lit(measure).alias("measure"),
            "date",
            "state_code",
            col(measure).alias("value"),
        )
        for measure, df in reports_by_measure.items()
    )
    return (
        count_copies(reports.filter(all_not_null("date")))
        .groupBy("measure", "date")
        .agg(
            F.sum(col(COPIES) - 1).alias("repeated_rows"),
            strict_sum(col("value") * col(COPIES)).alias("published"),
            strict_sum("value").alias("without_repeats"),
        )
        .filter(col("repeated_rows") > 0)
    )


def reconcile_cases(
    state_cases: DataFrame, wide_cases: DataFrame, state_names: DataFrame
) -> DataFrame:
    """Compare each state's reported weekly cases with the weekly change in its counties' cumulative counts."""
    dates = available_dates(wide_cases)
    comparable_dates = sorted(
        set(dates) & {date + dt.timedelta(days=DAYS_PER_WEEK) for date in dates}
    )
    state_totals = (
        state_cases.filter(
            array_contains(date_array(comparable_dates), col("end_date"))
        )
        .distinct()
        .groupBy("end_date", recode("state", state.CITY_CODES).alias("state_code"))
        .agg(strict_sum("new_cases").alias("state_cases"))
    )
    weekly_change = rise(col("index"), DAYS_PER_WEEK)
    county_rollup = (
        explode_days(wide_cases, "province_state", days=full_date_range(wide_cases))
        .filter(date_occurs_in(state_cases, "end_date", "date"))
        .groupBy(
            col("province_state").alias("state_name"), col("date").alias("end_date")
        )
        .agg(
            F.sum(weekly_change).alias("county_cases"),
            count(weekly_change).alias("counties"),
        )
    )
    return (
        only_states(state_totals, state_names)
        .drop("state_code")
        .join(county_rollup, ["state_name", "end_date"], "left")
        .fillna({"counties": 0})
        .withColumn("difference", col("state_cases") - col("county_cases"))
    )


def compare_county_feed_coverage(
    current: DataFrame, legacy: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compare both county hospital feeds and wastewater for every key present in any of them.

    Equivalent to two full outer joins, but a union followed by an aggregation needs only one shuffle.
    """
    rate = col("admissions_per_100k")
    feeds = [
        county.current_admissions(current).select(
            "date", "fips", rate.alias("current_rate")
        ),
        county.legacy_reports(legacy).select(
            "date", county_code("fips").alias("fips"), rate.alias("legacy_rate")
        ),
        wastewater.valid_readings(readings).select(
            col("date_end").alias("date"),
            county_code("county_fips").alias("fips"),
            "percentile",
        ),
    ]
    return (
        union_tables(
            df.withColumn("feed_bit", lit(1 << index)) for index, df in enumerate(feeds)
        )
        .groupBy(*county.KEYS)
        .agg(
            F.max("current_rate").alias("current_rate"),
            F.max("legacy_rate").alias("legacy_rate"),
            avg("percentile").alias("ww_percentile"),
            bit_count(bit_or("feed_bit")).alias("feeds"),
        )
    )
