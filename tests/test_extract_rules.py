"""Test the business rules of the state, county and respiratory extracts against hand-computed results."""

from __future__ import annotations

import math
from dataclasses import replace

from epiweave.parameters import DEFAULTS
from epiweave.plans import county, jobs, jobs_sql, respiratory, state
from epiweave.sources.tables import table_reader
from tests.compare import assert_matches_sql
from tests.odd_feeds import STATE_NAMES
from tests.support import day, collect_sorted_rows, make_wide_row, write_feeds


def make_hospital_row(date, state_code, adults=1, beds=10, covid_beds=1):
    return date, state_code, beds, 12, covid_beds, 5, 2, 1, adults, 0


def make_reading(
    date, percentile=50.0, pct_change=None, place="Texas", fips=None, site="s"
):
    return date, site, place, fips, pct_change, percentile


def test_nulls_propagate_to_national_totals_except_covid_beds(spark, tmp_path):
    rows = [
        make_hospital_row(day("05-06"), "TX", beds=None, covid_beds=None),
        make_hospital_row(day("05-06"), "GU", covid_beds=4),
        make_hospital_row(day("05-07"), "TX", covid_beds=None),
        make_hospital_row(day("2020-07-30"), "TX"),
    ]
    result_df = jobs.hospital_with_national(
        spark, write_feeds(tmp_path, hospital_state=rows, state_names=STATE_NAMES)
    )
    assert collect_sorted_rows(
        result_df, "date", "state_name", "beds_total", "beds_covid", "admissions"
    ) == [
        (day("05-06"), "Texas", None, None, 1),
        (day("05-06"), "United States", None, 4, 2),
        (day("05-06"), None, 10, 4, 1),
        (day("05-07"), "Texas", 10, None, 1),
        (day("05-07"), "United States", 10, 0, 1),
    ]


def test_new_york_deaths_come_from_the_combined_row(spark, tmp_path):
    counts = {
        "New York": 3,
        "New York City": 4,
        "New York and New York City": 7,
        None: 1,
    }
    data_dir = write_feeds(
        tmp_path, deaths=[(day("05-06"), "weekly", *entry) for entry in counts.items()]
    )
    assert collect_sorted_rows(
        jobs.weekly_deaths(spark, data_dir), "state_name", "deaths"
    ) == [("New York", 7), (None, 1)]


def test_national_wastewater_mean_averages_individual_readings(spark, tmp_path):
    values = [
        (10.0, None, "Texas"),
        (20.0, math.nan, "Houston"),
        (90.0, 5.0, "Ohio"),
        (999.0, 50.0, "Ohio"),
    ]
    data_dir = write_feeds(
        tmp_path, wastewater=[make_reading(day("05-06"), *value) for value in values]
    )
    means = collect_sorted_rows(
        jobs.wastewater_state_national(spark, data_dir),
        "state_name",
        "ww_percentile",
        "ww_pct_change",
    )
    assert means == [("Ohio", 90, 5), ("Texas", 15, None), ("United States", 40, 5)]


def test_national_cases_include_territories(spark, tmp_path):
    cases = [
        (day("05-03"), "NY", 10),
        (day("05-03"), "NYC", 5),
        (day("05-03"), "PR", 2),
    ]
    result_df = jobs.cases_with_national(
        spark, write_feeds(tmp_path, cases_state=cases, state_names=STATE_NAMES)
    )
    assert collect_sorted_rows(result_df) == [
        (day("05-06"), "New York", False, 15),
        (day("05-06"), "United States", True, 17),
    ]


def test_state_extract(spark, tmp_path):
    report_dates = [day("05-20", n) for n in (0, 1, 2, 4, 5, 6, 7)]
    data_dir = write_feeds(
        tmp_path,
        state_names=STATE_NAMES,
        hospital_state=[
            make_hospital_row(date, code, adults=7)
            for date in report_dates
            for code in ("TX", "NY", "GU")
        ],
        deaths=[
            (day("05-27"), "weekly", None, 2),
            (day("05-27"), "weekly", "Region 2", 9),
        ],
        wastewater=[
            make_reading(day("05-23")),
            make_reading(day("05-31")),
            make_reading(day("06-01"), 999.0),
        ],
        cases_state=[(day("05-24"), "NY", 30), (day("05-31"), "NY", 40)],
    )
    extract_df = state.extract_rows(table_reader(spark, data_dir)).filter(
        "date > '2023-05-20'"
    )
    # New York's rolling window skips the missing day; for Texas and the US, a wastewater-only row makes the mean null.
    # The latest wastewater date, 1 June, produces no row, and the latest valid date is not published.
    assert collect_sorted_rows(
        extract_df,
        "date",
        "state_name",
        "admissions_avg7",
        "beds_available",
        "deaths",
        "new_cases",
    ) == [
        (day("05-27"), "New York", 7, -2, None, 30),
        (day("05-27"), "Texas", None, -2, None, None),
        (day("05-27"), "United States", None, -6, None, 30),
        (day("05-27"), None, 7, -2, 2, None),
    ]


def test_state_panel_matches_sql_when_null_state_rows_are_partitioned_by_date(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(state, "SMALL_FEED_BYTES", 0)
    assert_matches_sql(jobs.state_panel(spark, odd_dir), jobs_sql.STATE_PANEL, odd_dir)


def test_overlapping_week_keeps_legacy_and_current_hospital_rows(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        hospital_county_legacy=[
            (day(d), "01001", "A", "B", 200_000, 50.0)
            for d in ("04-27", "04-27", "05-04")
        ],
        hospital_county=[
            (day(d), "1001", "A", None, 3.0, -8.0) for d in ("04-29", "05-06")
        ],
    )
    assert collect_sorted_rows(
        jobs.county_admissions_spliced(spark, data_dir).drop("admissions_per_100k")
    ) == [
        (day("04-29"), "01001", "A, B", 100, 0),
        (day("04-29"), "01001", "A, B", 100, None),
        (day("04-29"), "01001", "A, NA", 3, -8),
        (day("05-06"), "01001", "A, NA", 3, -8),
    ]


def test_weekly_cases_require_eight_daily_counts_and_extend_to_as_of_date(
    spark, tmp_path
):
    counts = [0, 1, 3, 6, 10, 9, 12, 20, 22, None, 23, 24, 25, 26, 27]
    rows = [
        make_wide_row(1, "1001.0", day("04-01"), counts),
        make_wide_row(2, "01001", day("04-01"), range(15)),
    ]
    data_dir = write_feeds(tmp_path, cases_county_wide=rows)
    weekly_df = jobs.county_weekly_cases(
        spark, data_dir, replace(DEFAULTS, as_of=day("04-28"))
    )
    assert collect_sorted_rows(weekly_df) == [
        (day("04-01", 7 * n), "01001", cases)
        for n, cases in enumerate([None, 20, None, None])
    ]


def test_county_extract(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        cases_county_wide=[make_wide_row(1, "00001", day("04-01"), range(8))],
        hospital_county=[
            (day("04-08"), "1", "A", "S", 1.0),
            (day("04-01"), "2", "B", "S", 2.0),
            (day("04-08"), "2", "B", "S", 2.0),
        ],
        hospital_county_legacy=[(day("04-06"), "00001", "Old A", "S", 100_000, 3.0)],
        site_crosswalk=[("uncoded", "00001")],
        wastewater=[
            make_reading(day("03-25"), fips="1"),
            make_reading(day("04-05"), fips="1"),
            make_reading(day("04-08"), fips="2"),
            make_reading(day("04-12"), site="uncoded"),
            make_reading(day("04-13"), 999.0, fips="1"),
        ],
    )
    extract_df = county.extract_rows(
        table_reader(spark, data_dir), replace(DEFAULTS, as_of=day("04-08"))
    )
    # 25 March precedes the date spine and gets no label. County B's 1 April report has no row to join to.
    assert collect_sorted_rows(
        extract_df, "fips", "date", "county_label", "admissions", "new_cases"
    ) == [
        ("00001", day("04-01"), "A, S", None, None),
        ("00001", day("04-08"), "A, S", 1, 7),
        ("00001", day("04-08"), "Old A, S", 3, 7),
        ("00001", day("04-12"), "Old A, S", None, None),
        ("00002", day("04-08"), "B, S", 2, None),
    ]


def test_null_rate_becomes_zero_and_missing_report_is_null(spark, tmp_path):
    reports = [
        ("05-06", "a", None),
        ("05-06", "b", 2.0),
        ("05-06", "b", 2.0),
        ("05-06", "b", 3.0),
        ("05-13", "b", 1.0),
    ]
    null_stratum = [None] * 4
    data_dir = write_feeds(
        tmp_path,
        respiratory=[(day(week), *null_stratum, *rest) for week, *rest in reports],
    )
    extract_df = respiratory.extract_rows(
        table_reader(spark, data_dir), replace(DEFAULTS, networks=None)
    )
    assert collect_sorted_rows(extract_df, "week_ending_date", "a", "b") == [
        (day("05-06"), 0, 3),
        (day("05-13"), None, 1),
    ]
