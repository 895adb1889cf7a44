"""Edge-case tests for audits and analyses, using small synthetic inputs and hand-calculated expected results."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest

from epiweave.catalog import JOBS
from epiweave.plans.headlines import latest_values
from epiweave.quality.releases import release_findings
from tests.support import (
    day,
    create_df,
    collect_sorted_rows,
    make_wide_row,
    write_feeds,
)

STATES = [("NY", "New York", True), ("OH", "Ohio", True), ("PR", "Puerto Rico", False)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **feeds: collect_sorted_rows(
        JOBS[job_name](spark, write_feeds(tmp_path, **feeds))
    )


def reading(
    date,
    percentile=None,
    site="s",
    *,
    county=None,
    state=None,
    change=None,
    received=None,
) -> tuple:
    date = day(date) if isinstance(date, str) else date
    received_at = dt.datetime.fromisoformat(f"2023-{received or '08-18'}")
    return (date, site, state, county, change, percentile, None, None, received_at)


def make_hospital_row(date, state, *, beds=1, icu=(1, 0), admissions=(0, 0)) -> tuple:
    return (date, state, beds, 1, None, *icu, 0, *admissions)


def test_feed_file_audit(run):
    page = '\N{BYTE ORDER MARK}date_end,note\r\n\r\n2023-05-01,"a,\r\nb"\r\n2023-05-02\r\n2023-05-03,,\r\n,\r\n'
    pages = [
        ("wastewater", page),
        ("respiratory", page),
        ("wastewater", page),
        ("wastewater", "Date_End\n1\n"),
    ]
    pages += [
        ("wastewater", None),
        ("wastewater", None),
        ("wastewater", "\n\n"),
        ("other", "date_end"),
    ]
    assert run(
        "feed_file_audit",
        feed_files=[(n, feed, None, body) for n, (feed, body) in enumerate(pages)],
    ) == [
        (0, "wastewater", "ok", 2, 2, None),
        (1, "respiratory", "bad_header", 0, 0, None),
        (2, "wastewater", "ok", 2, 2, 0),
        (3, "wastewater", "bad_header", 0, 0, None),
        (4, "wastewater", "empty", 0, 0, None),
        (5, "wastewater", "empty", 0, 0, None),
        (6, "wastewater", "empty", 0, 0, None),
        (7, "other", "bad_header", 0, 0, None),
    ]


def test_feed_parse_problems(run, caplog):
    pages = [
        (
            "wastewater",
            'date_end,percentile,note\n\n2023-05-01T08:00,1e1,x\n 2023-02-30 ,"1,5",\nNA,NaN,\n1\n,inf,\n',
        ),
        ("cases_county_wide", "FIPS,1/9/23,2/30/23\nx,7.0,y\nx,7.5,y\nx,1,2,3\n"),
        ("respiratory", "<html>\nnot,a page"),
    ]
    assert run(
        "feed_parse_problems",
        feed_files=[(n, feed, None, body) for n, (feed, body) in enumerate(pages)],
    ) == [
        (0, 2, 1, "date_end", "bad_date", "2023-02-30"),
        (0, 2, 2, "percentile", "bad_number", "1,5"),
        (0, 4, 0, None, "too_few_fields", "1"),
        (0, 5, 2, "percentile", "bad_number", "inf"),
        (1, 2, 2, "1/9/23", "bad_count", "7.5"),
        (1, 3, 0, None, "too_many_fields", "4"),
    ]
    assert "Feed wastewater has 4 malformed" in caplog.text


def test_feed_key_audit(run):
    readings = [
        reading("05-01", None),
        reading("05-01", math.nan),
        reading("05-02", 1),
        reading("05-02", 2),
    ]
    readings += [reading("05-09", 1, None)] * 2 + [
        reading("05-09", 2, None),
        reading(None, 1),
    ]
    audit = run(
        "feed_key_audit",
        wastewater=readings,
        site_crosswalk=[("a", "1"), ("a", None), ("a ", "1")],
    )
    assert audit[-3:] == [
        ("respiratory", 0, 0, 0, 0, None),
        ("site_crosswalk", 3, 0, 0, 1, None),
        ("wastewater", 8, 2, 4, 1, day("05-09")),
    ]


def test_feed_measure_profile(run):
    deaths = [
        (day("05-01"), None, None, -2, math.nan),
        *[(day("05-31"), None, None, 4, None)] * 2,
        (None, None, None, 0, 1.5),
    ]
    assert run("feed_measure_profile", deaths=deaths) == [
        ("deaths", "covid_deaths", day("05-01"), 3, 0, 1, -2, 4, 2),
        ("deaths", "covid_deaths", None, 1, 0, 0, 0, 0, 0),
        ("deaths", "covid_pct_of_total", day("05-01"), 3, 3, 0, None, None, None),
        ("deaths", "covid_pct_of_total", None, 1, 0, 0, 1.5, 1.5, 1.5),
    ]


def test_unmatched_geographies(run):
    assert run(
        "unmatched_geographies",
        state_names=[*STATES, ("O2", "OHIO", True)],
        cases_state=[
            (day("05-03"), "NYC"),
            (day("05-10"), "NYC"),
            (None, "NYC"),
            (None, " ny"),
            (None, "NY"),
            (None, None),
        ],
        wastewater=[reading("05-01", state="ohio "), reading("05-01", state="Ohio")],
    ) == [
        ("cases_state", " ny", 1, None, None, "New York"),
        ("cases_state", "NYC", 3, day("05-03"), day("05-10"), None),
        ("cases_state", None, 1, None, None, None),
        ("wastewater", "ohio ", 1, day("05-01"), day("05-01"), "OHIO"),
    ]


def test_lost_county_admissions(run):
    keys = [
        ("05-06", "1001"),
        ("05-07", "1001"),
        ("08-26", "1001"),
        ("05-06", "2"),
        ("05-06", "3"),
        ("05-06", "3"),
        ("05-06", None),
    ]
    assert run(
        "lost_county_admissions",
        hospital_county=[(day(date), fips, "A", None, 5.0) for date, fips in keys],
        cases_county_wide=[make_wide_row(1, "1001.0", day("05-01"), [0])],
        wastewater=[
            reading("05-06", 100, county="2"),
            reading("05-06", 999, county="3"),
        ],
    ) == [
        *[(day("05-06"), "00003", "A, NA", 5, "no_case_series")] * 2,
        (day("05-06"), None, "A, NA", 5, "no_key"),
        (day("05-07"), "01001", "A, NA", 5, "off_calendar"),
        (day("08-26"), "01001", "A, NA", 5, "off_calendar"),
    ]


def test_national_sum_blockers(run):
    start_date = day("2020-07-31")
    rows = [make_hospital_row(start_date, "NY", beds=10, admissions=(3, None))] * 2
    rows += [make_hospital_row(start_date, None, beds=None, admissions=(4, 1))]
    rows += [
        make_hospital_row(day("2020-07-30"), "NY", beds=None),
        make_hospital_row(day("05-01"), "OH", beds=None),
    ]
    assert run("national_sum_blockers", hospital_state=rows) == [
        (start_date, "admissions", "NY", 1, 5),
        (start_date, "inpatient_beds", None, 2, 20),
        (day("05-01"), "inpatient_beds", "OH", 0, 0),
    ]


def test_repeat_inflation(run):
    rows = [make_hospital_row(day("05-01"), "NY", admissions=(3, 1))] * 3
    rows += [
        make_hospital_row(day(d), "OH", admissions=(2, 0)) for d in ("05-01", "05-02")
    ]
    assert run(
        "repeat_inflation",
        hospital_state=rows,
        cases_state=[(day("05-03"), "NY", None)] * 2,
    ) == [
        ("admissions", day("05-01"), 2, 14, 6),
        ("new_cases", day("05-06"), 1, None, None),
    ]


def test_county_state_case_reconciliation(run):
    week = day("05-10")
    counties = [
        ("New York", 10, 17),
        ("New York", 5, 3),
        ("New York", None, 9),
        ("new york", 0, 50),
    ]
    assert run(
        "county_state_case_reconciliation",
        state_names=STATES,
        cases_state=[
            (week, "NY", 4),
            (week, "NY", 4),
            (week, "NYC", 4),
            (week, "OH", 6),
            (week, "PR", 1),
            (day("05-03"), "NY", 1),
        ],
        cases_county_wide=[
            make_wide_row(
                uid,
                None,
                day("05-03"),
                [start_count, *[None] * 6, end_count],
                province_state=state,
            )
            for uid, (state, start_count, end_count) in enumerate(counties)
        ],
    ) == [("New York", week, 8, 5, 2, 3), ("Ohio", week, 6, None, 0, None)]


def test_join_full_panel(run):
    week = day("05-13")
    assert run(
        "join_full_panel",
        hospital_county=[
            (week, fips, None, None, None, None, rate)
            for fips, rate in (("1001", 2), ("01001", 3), (None, math.nan))
        ],
        hospital_county_legacy=[(day("05-11"), "01001", None, None, None, 7.0)],
        wastewater=[
            reading(week, percentile, county="1001.0")
            for percentile in (10, 10, 40, 999)
        ]
        + [reading(week, 5), reading(None, 6)],
    ) == [
        (week, "01001", 3, 7, 20, 3),
        (week, None, None, None, 5, 2),
        (None, None, None, None, 6, 1),
    ]


def test_site_reporting_gaps(run):
    readings = [reading(date) for date in ("05-01", "05-02", "05-02", "05-04", None)]
    readings += [reading("05-07", site=None), reading("05-07", site="new")]
    assert run("site_reporting_gaps", wastewater=readings) == [
        ("s", day("05-03"), day("05-03"), 1, False),
        ("s", day("05-05"), day("05-07"), 3, True),
    ]


def test_wastewater_reporting_delay(run):
    delays = [-1, 0, 1, 2, 3, 4, 5, 6, 7, 20]
    readings = [
        reading("05-10", None, f"s{n}", state="Ohio", received=f"05-{10 + n:02d}T23:59")
        for n in delays
    ]
    readings += [
        reading("05-10", percentile, site, state="Ohio")
        for percentile, site in ((math.nan, "s0"), (5, "s1"), (5, None))
    ]
    assert run("wastewater_reporting_delay", wastewater=readings) == [
        ("Ohio", day("05-01"), 10, 1, 3, 7, 20)
    ]


def test_approx_dominant_counties(run):
    fips_codes = ["7001"] * 500 + ["07001"] * 495 + ["2.0"] * 4 + ["3"] + [None] * 50
    readings = [reading("05-01", 100, county=fips) for fips in fips_codes] + [
        reading("05-01", 101, county="3")
    ] * 50
    assert run("approx_dominant_counties", wastewater=readings) == [
        ("00002", 4, 1000),
        ("07001", 995, 1000),
    ]


def test_crosswalk_gaps(run):
    readings = [
        reading("05-01", 1, "tie", county=fips) for fips in ("9", "8", None)
    ] + [reading("05-09", 999, "tie")]
    readings += [reading("05-02", 1, site) for site in ("listed", "listed blank")]
    readings += [reading("05-01", 1, "coded", county="1")]
    assert run(
        "crosswalk_gaps",
        wastewater=readings,
        site_crosswalk=[("listed", "1"), ("listed blank", None)],
    ) == [
        ("listed blank", 1, 1, day("05-02"), None),
        ("tie", 3, 1, day("05-01"), "00008"),
    ]


def test_county_wastewater_asof_excludes_readings_received_after_report_date(run):
    readings = [
        reading("05-01", 10, county="1", received="05-06T23:59"),
        reading("05-01", 20, county="1.0", received="05-02"),
        reading("05-01", 90, county="1", received="05-07"),
        reading("05-05", 70, county="1", received="05-14"),
        reading("05-06", 999, county="1", received="05-06"),
    ]
    reports = [
        (day(date), "1") for date in ("04-29", "05-06", "05-06", "05-13", "05-20")
    ] + [(day("05-06"), None)]
    assert run(
        "county_wastewater_asof", hospital_county=reports, wastewater=readings
    ) == [
        (day("04-29"), "00001", None, None, None),
        (day("05-06"), "00001", day("05-01"), 15, 5),
        (day("05-13"), "00001", day("05-01"), 40, 12),
        (day("05-20"), "00001", day("05-05"), 70, 15),
    ]


def test_top_counties_break_ties_by_fips_and_report_previous_rank_outside_top_20(run):
    rates = [("05-06", fips, 1) for fips in range(1, 24)] + [
        ("05-13", 23, 9),
        ("05-13", "00023", 2),
        ("05-13", 40, 9),
    ]
    rates += [("05-13", 2, 9), ("05-13", 5, math.nan), ("05-21", 2, 1)]
    reports = [
        (day(date), str(fips), None, None, None, None, rate)
        for date, fips, rate in rates
    ]
    assert run("top_counties_by_admissions", hospital_county=reports) == [
        *((day("05-06"), fips, f"{fips:05d}", 1, None) for fips in range(1, 21)),
        (day("05-13"), 1, "00002", 9, 2),
        (day("05-13"), 2, "00023", 9, 23),
        (day("05-13"), 3, "00040", 9, None),
        (day("05-21"), 1, "00002", 1, None),
    ]


def test_site_outliers_require_deviation_over_25_points_and_five_values_within_a_week(
    run,
):
    sites = {"exact": (35, -7), "over": (35.5, -7), "sparse": (90, -8)}
    readings = [reading("05-15", value, site) for site, (value, _) in sites.items()] + [
        reading("05-15", 999, "exact")
    ]
    readings += [
        reading(day("05-15", n), 10, site)
        for site, (_, offset) in sites.items()
        for n in (offset, 0, 1, 2, 7)
    ]
    readings += [
        reading(day("05-15", n), value, "even")
        for n, value in enumerate([20, 44, 45, 46, 47, 48])
    ]
    assert run("site_outliers", wastewater=readings) == [
        ("even", day("05-15"), 20, 45.5, 6),
        ("over", day("05-15"), 35.5, 10, 5),
    ]


def test_smoothing_decays_by_calendar_days(run):
    daily_percentiles = [
        ("05-01", 16),
        ("05-01", 8),
        ("05-02", 32),
        ("05-03", 999),
        ("05-04", 36),
        (None, 1),
    ]
    assert run(
        "smooth_site_series", wastewater=itertools.starmap(reading, daily_percentiles)
    ) == [
        ("s", day("05-01"), 16, 16),
        ("s", day("05-02"), 32, pytest.approx(20)),
        ("s", day("05-04"), 36, pytest.approx(27)),
    ]


def test_equal_peak_counts_as_new_wave_only_after_28_days(run):
    # Ten cases reported on one day produce a seven-day plateau, here from day 10 to day 16.
    def make_cumulative_counts(*report_days: int) -> list[int]:
        return [
            10 * sum(n >= report_day for report_day in report_days) for n in range(70)
        ]

    rows = [
        make_wide_row(uid, None, day("01-01"), make_cumulative_counts(*days))
        for uid, days in enumerate([(10, 44), (10, 45), ()])
    ]
    assert run("case_wave_peaks", cases_county_wide=rows) == [
        (0, 1, day("01-11"), 10, None),
        (1, 1, day("01-11"), 10, None),
        (1, 2, day("02-15"), 10, 35),
    ]


def test_icu_strain_starts_at_exactly_90_percent_and_ends_at_missing_data(run):
    icu_by_day = {
        1: (10, 9),
        2: (10, 12),
        3: (100, 89),
        4: (10, 9),
        6: (10, 10),
        7: (10, None),
        8: (0, 0),
    }
    rows = [
        make_hospital_row(day("04-30", n), state, icu=icu)
        for n, icu in icu_by_day.items()
        for state in ("NY", "NY", None)
    ]
    assert run("icu_strain_episodes", hospital_state=rows) == [
        ("NY", day("05-01"), day("05-02"), 2, 1.2, -2),
        ("NY", day("05-04"), day("05-04"), 1, 0.9, 1),
        ("NY", day("05-06"), day("05-06"), 1, 1, 0),
    ]


def test_nowcast_test_volume(run):
    postings = [
        ("01-07", 0, 1),
        ("01-07", 6, 10),
        ("01-07", 35, 40),
        ("01-14", 4, 30),
        ("01-14", 41, 60),
        ("01-14", 42, 99),
    ]
    postings += [
        ("03-04", 4, 8),
        ("03-04", 4, 8),
        ("03-04", 11, 0),
        ("03-11", 34, 5),
        ("03-18", -1, 7),
    ]
    rows = [
        (day(week), "National", day(week, lag_days), None, test_count)
        for week, lag_days, test_count in postings
    ]
    assert run("nowcast_test_volume", lab_tests=rows) == [
        ("National", day("03-04"), 0, 8, 2.5, 20),
        ("National", day("03-11"), 4, 5, None, None),
    ]


def test_alerts_trigger_at_exactly_50_percent_growth_from_baseline_of_20(run):
    weekly_totals = {
        "exact": (20, 30),
        "slower": (20, 29),
        "small": (19, 60),
        "hole": (20, 60),
        None: (20, 60),
    }
    rows = [
        make_hospital_row(
            day("05-01", n),
            state,
            admissions=(
                {0: prev, 13: curr}.get(n, 0),
                None if (state, n) == ("hole", 5) else 0,
            ),
        )
        for state, (prev, curr) in weekly_totals.items()
        for n in [*range(14), 13]
    ]
    assert run("stream_admission_alerts", hospital_state=rows) == [
        ("exact", day("05-14"), 30, 20)
    ]


def test_release_findings(spark):
    week = day("05-06")
    rows = [
        ("A", 0, 100.0, -5.0, 1),
        ("B", -1, 100.5, None, 2),
        ("B", -1, math.inf, -math.inf, 1),
        (None, None, None, None, 1),
    ]
    schema = "date date, name string, beds bigint, deaths_pct double, ww_pct_change double, copies bigint"
    assert collect_sorted_rows(
        release_findings(
            create_df(spark, schema, [(week, *row) for row in rows]), "name"
        ).drop("date")
    ) == [
        ("B", "infinite", "deaths_pct", 1),
        ("B", "infinite", "ww_pct_change", 1),
        ("B", "negative", "beds", 3),
        ("B", "over_100", "deaths_pct", 2),
        ("B", "repeated_key", "row", 3),
        (None, "no_geography", "row", 1),
    ]


def test_latest_values_selects_dates_per_measure(spark):
    rows = [
        ("05-06", 1, 2.5),
        ("05-07", 2, math.inf),
        ("05-13", 3, None),
        ("05-13", 4, None),
        ("05-21", 9, 9.0),
    ]
    extract_df = create_df(
        spark,
        "name string, date date, beds bigint, rate double",
        [(name, day(d), *measures) for d, *measures in rows for name in ("A", None)],
    )
    assert collect_sorted_rows(
        latest_values(extract_df, "name", as_of=day("05-20"))
    ) == [
        ("A", "beds", day("05-13"), 4, 7, day("05-06"), 1),
        ("A", "rate", day("05-06"), 2.5, 14, None, None),
    ]
