"""Check analytics that have no SQL equivalent against brute-force results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, length, lit

from epiweave.analytics import jobs, jobs_sql, levels
from epiweave.plans.jobs_sql import UNPIVOT_SERIES
from epiweave.sources.feeds import WASTEWATER
from epiweave.sources.tables import read_table
from epiweave.sql_fragments import VALID_READINGS, week_ending_saturday
from tests.compare import assert_matches_sql, run_sql
from tests.support import day, get_physical_plan, collect_sorted_rows


def get_weekly_values(data_dir: str, column: str) -> dict[tuple, list]:
    """Return a column's sorted non-null values per week, for each jurisdiction and nationally."""
    groups = run_sql(
        f"""SELECT {week_ending_saturday("date_end")} AS week, if(total, 'United States', reporting_jurisdiction) AS place, total,
                   list({column} ORDER BY {column}) AS found
            FROM (SELECT *, unnest([false, true]) AS total FROM {VALID_READINGS})
            WHERE date_end IS NOT NULL AND {column} IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    return {
        (row["week"], row["place"], row["total"]): row["found"]
        for row in groups.to_pylist()
    }


def generate_readings(spark, num_rows: int):
    """Generate two weeks of readings, each with a distinct site and percent change."""
    return spark.range(0, num_rows, numPartitions=8).select(
        date_add(lit(day("05-06")), (col("id") % 2 * 7).cast("int")).alias("date_end"),
        col("id").cast("string").alias("key_plot_id"),
        lit("Ohio").alias("reporting_jurisdiction"),
        (col("id") * 7919 % num_rows / num_rows).alias("ptc_15d"),
        lit(50.0).alias("percentile"),
    )


def test_active_site_estimates_match_exact_counts(spark, odd_dir):
    sites = get_weekly_values(odd_dir, "key_plot_id")
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(jobs.approx_active_sites(spark, odd_dir))
    }
    assert estimates.keys() == sites.keys()
    for key, estimate in estimates.items():
        window_keys = [
            other
            for other in sites
            if other[1:] == key[1:] and 0 <= (key[0] - other[0]).days <= 84
        ]
        assert estimate == (
            len(set(sites[key])),
            len({site for other in window_keys for site in sites[other]}),
        )


def test_site_sketches_stay_small_and_accurate(spark):
    sketches_df = levels.weekly_site_sketches(generate_readings(spark, 200_000))
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000
    national_rows = collect_sorted_rows(
        levels.active_sites(sketches_df).where("is_national"),
        "week",
        "sites_week",
        "sites_13_weeks",
    )
    assert [row[1:] for row in national_rows] == [
        pytest.approx((100_000, n), rel=0.05) for n in (100_000, 200_000)
    ]


def test_quantiles_are_observed_values_within_rank_tolerance(spark, odd_dir):
    pct_changes = get_weekly_values(odd_dir, "ptc_15d")
    quantiles = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(jobs.approx_wastewater_quantiles(spark, odd_dir))
    }
    assert quantiles.keys() == pct_changes.keys()
    for key, (count, *estimates) in quantiles.items():
        assert count == len(pct_changes[key])
        for probability, value in zip((0.1, 0.5, 0.9), estimates):
            ranks = [
                rank
                for rank, change in enumerate(pct_changes[key], start=1)
                if change == value
            ]
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_quantiles_are_accurate_for_large_groups(spark):
    for estimates in collect_sorted_rows(
        levels.change_quantiles(generate_readings(spark, 200_000)), "p10", "p50", "p90"
    ):
        assert estimates == pytest.approx((0.1, 0.5, 0.9), abs=0.01)


def test_ranks_match_sql_when_large_counties_are_split(spark, odd_dir):
    ranks_df = levels.county_ranks(
        read_table(spark, odd_dir, WASTEWATER), rows_per_task=100
    )
    assert_matches_sql(ranks_df, jobs_sql.WASTEWATER_COUNTY_RANK, odd_dir)
    assert "Union" in get_physical_plan(ranks_df)


def test_repaired_counts_match_isotonic_max_min_formula(spark, odd_dir):
    reported = run_sql(
        f"SELECT uid, date, cases FROM ({UNPIVOT_SERIES}) WHERE cases NOT NULL ORDER BY ALL",
        odd_dir,
    )
    repaired = (
        jobs.monotone_case_repair(spark, odd_dir).orderBy("uid", "date").toArrow()
    )
    assert repaired.drop("repaired").to_pylist() == reported.to_pylist()
    for _, county_pdf in repaired.to_pandas().groupby("uid"):
        prefix_sums, days = np.r_[0, county_pdf["cases"].cumsum()], np.arange(
            len(county_pdf)
        )
        means = (prefix_sums[None, 1:] - prefix_sums[:-1, None]) / np.maximum(
            days[None, :] - days[:, None] + 1, 1
        )
        assert county_pdf["repaired"].tolist() == pytest.approx(
            [means[: n + 1, n:].min(axis=1).max() for n in days]
        )
