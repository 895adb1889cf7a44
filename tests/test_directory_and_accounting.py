"""Test the county directory, wastewater coverage, schema drift and row accounting against hand-computed results."""

from __future__ import annotations

import csv
import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from epiweave.analytics.jobs import wastewater_population_coverage
from epiweave.parameters import Parameters
from epiweave.plans.jobs import county_directory
from epiweave.quality.jobs import feed_schema_drift, refresh_row_accounting
from epiweave.sinks.table import StoredTable
from tests.support import (
    day,
    get_physical_plan,
    collect_sorted_rows,
    make_wide_row,
    write_feeds,
)


def test_county_attributes_use_highest_priority_valid_value(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        hospital_county=[
            (None, "7001", "Undated", "Ohio"),
            (day("05-06"), "7001", 'St. "A", North', None),
        ],
        hospital_county_legacy=[
            (day("05-11"), "07001", "Old", "Iowa", 0),
            (day("05-04"), "07001", "Old", "Iowa", 900),
            (day("05-04"), "7001", "Old", "Iowa", 800),
        ],
        cases_county_wide=[
            make_wide_row(
                1, "7001.0", day("05-01"), [1], admin2="Old", lat=0.0, long_=0.0
            ),
            make_wide_row(2, "7001", day("05-01"), [1], lat=0.0, long_=-80.5),
        ],
        wastewater=[(None, None, None, " 7001, 9003.0,")],
    )
    assert collect_sorted_rows(county_directory(spark, data_dir, f"{tmp_path}/out"))[
        1
    ] == ("09003", *[None] * 5, 0, "wastewater")
    lines = [
        line
        for file in sorted(tmp_path.glob("out/current/*.csv"))
        for line in file.read_text().splitlines()[1:]
    ]
    feeds = "cases_county_wide,hospital_county,hospital_county_legacy,wastewater"
    assert list(csv.reader(lines)) == [
        ["07001", 'St. "A", North', "Ohio", "800", "0.0", "-80.5", "3", feeds],
        ["09003", "", "", "", "", "", "0", "wastewater"],
    ]


def test_coverage_deduplicates_counties_and_includes_uncovered_states(spark, tmp_path):
    counties = [("00001", "Ohio", 300), ("00002", "Ohio", 100), ("00003", "Iowa", None)]
    readings = [
        ("05-01", "a", "1, 1", 5.0),
        ("05-06", "b", None, 5.0),
        ("05-02", "c", "2", 999.0),
    ]
    readings.append(("05-07", "d", None, 5.0))
    data_dir = write_feeds(
        tmp_path,
        hospital_county_legacy=[
            (None, fips, None, state, population)
            for fips, state, population in counties
        ],
        wastewater=[
            (day(date), site, None, fips_codes, None, percentile)
            for date, site, fips_codes, percentile in readings
        ],
        site_crosswalk=[("a", "2"), ("b", "1"), ("b", "3")],
    )
    assert collect_sorted_rows(wastewater_population_coverage(spark, data_dir)) == [
        (day("05-06"), "Iowa", False, 1, 1, 0, 0, None),
        (day("05-06"), "Ohio", False, 2, 1, 400, 300, 0.75),
        (day("05-06"), "United States", True, 3, 2, 400, 300, 0.75),
        (day("05-13"), "Iowa", False, 1, 0, 0, 0, None),
        (day("05-13"), "Ohio", False, 2, 0, 400, 0, 0),
        (day("05-13"), "United States", True, 3, 0, 400, 0, 0),
    ]


def test_schema_drift_reports_added_removed_and_restored_columns(spark, tmp_path):
    # Synthetic downloads; the third is an error page.
    headers = [
        "date_end,percentile,note",
        "note,date_end,Percentile,",
        "<html>Busy</html>",
        "date_end,percentile",
    ]
    pages = [
        (9 - n, "wastewater", dt.datetime(2023, 8, 1 + n), header)
        for n, header in enumerate(headers)
    ]
    drift_df = feed_schema_drift(spark, write_feeds(tmp_path, feed_files=pages))
    assert collect_sorted_rows(drift_df.drop("feed", "fetched_at")) == [
        (6, 8, "Percentile", "removed", False),
        (6, 8, "note", "removed", False),
        (6, 8, "percentile", "restored", True),
        (8, 9, "Percentile", "added", False),
        (8, 9, "percentile", "removed", True),
    ]


def test_row_accounting_counts_rows_at_the_stage_that_drops_them(spark, tmp_path):
    readings = [("05-06", 999.0), ("05-06", 5.0), ("05-06", 5.0), ("05-03", 5.0)]
    data_dir = write_feeds(
        tmp_path,
        wastewater=[
            (day(date), "a", "Ohio", None, None, percentile)
            for date, percentile in readings
        ],
        site_crosswalk=[("a", "00001"), ("a", "00002")],
        hospital_county=[(day("05-06"), "2"), (day("05-06"), "3")],
        lab_tests=[(day(week), "National", day("05-17")) for week in ("05-06", "05-13")]
        + [(day("05-06"), "National")],
    )
    counts_df = refresh_row_accounting(
        spark, data_dir, f"{tmp_path}/lost", Parameters(posting_date=day("05-17"))
    )
    wastewater_counts = [
        ("wastewater", "filtered", 1),
        ("wastewater", "published", 2),
        ("wastewater", "unpublished", 1),
    ]
    assert collect_sorted_rows(counts_df.drop("month_start")) == [
        *(
            ("county", "hospital_county", outcome, 1)
            for outcome in ("published", "unmatched")
        ),
        *(("county", *count) for count in wastewater_counts),
        *(
            ("state", "lab_tests", outcome, 1)
            for outcome in ("filtered", "published", "unmatched")
        ),
        *(("state", *count) for count in wastewater_counts),
    ]
    dropped_df = StoredTable(spark, f"{tmp_path}/lost/hospital_county").read()
    assert [row[:5] for row in collect_sorted_rows(dropped_df)] == [
        ("county", "hospital_county", "unmatched", day("05-06"), "3")
    ]


def test_published_and_dropped_rows_reconcile_with_source_counts(
    spark, odd_dir, tmp_path
):
    published_sum = F.sum(when(col("outcome") == "published", col("row_count")))
    counts_df = (
        refresh_row_accounting(spark, odd_dir, str(tmp_path))
        .groupBy("extract_name", "feed")
        .agg(published_sum)
    )
    for extract, feed, published_count in counts_df.collect():
        dropped_df = (
            StoredTable(spark, f"{tmp_path}/{feed}")
            .read()
            .filter(col("extract_name") == extract)
        )
        assert (
            published_count + dropped_df.count()
            == spark.read.parquet(f"{odd_dir}/{feed}.parquet").count()
        )


def test_row_accounting_avoids_broadcast_joins_on_date_keys(spark, odd_dir, tmp_path):
    plan = get_physical_plan(refresh_row_accounting(spark, odd_dir, str(tmp_path)))
    date_joins = [
        line for line in plan.splitlines() if "Join " in line and "date" in line
    ]
    assert len(date_joins) == 9
    assert all("SortMergeJoin" in line for line in date_joins)
