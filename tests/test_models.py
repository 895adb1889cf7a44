"""Validate the models against exact solutions, ground truth and held-out data."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, datediff, lit, spark_partition_id, when

from epiweave import concurrency
from epiweave.models import (
    admissions,
    imputation,
    jobs,
    reproduction,
    site_effects,
    turning_points,
)
from epiweave.models.curves import cluster_curves, monthly_curves
from epiweave.plans.wastewater import get_site_daily_max
from epiweave.sources.feeds import CASES_COUNTY_WIDE, HOSPITAL_COUNTY_LEGACY, WASTEWATER
from epiweave.sources.tables import read_table
from epiweave.sql_fragments import (
    CASE_DAYS,
    SITE_DAYS,
    VALID_READINGS,
    week_ending_saturday,
)
from epiweave.workspace import materialize
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.odd_feeds import generate_edge_case_rows
from tests.support import (
    day,
    create_feed_df,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    make_wide_row,
    write_feeds,
)

BACKTEST_ROWS = """
WITH observed AS (
    SELECT DISTINCT county_fips AS fips, date_updated AS date, covid_hospital_admissions_per_100k AS rate
    FROM hospital_county_legacy WHERE isfinite(rate))
SELECT a.fips, a.date, a.rate AS actual, b.rate AS baseline
FROM observed a JOIN observed b ON a.fips = b.fips AND a.date - 14 = b.date WHERE a.date >= DATE '2022-12-15'
"""

DAYS_TO_IMPUTE = f"""
WITH daily AS (SELECT *, (length(key_plot_id) + month(date)) % 10 > 0 AS visible FROM {SITE_DAYS}),
calendar AS (
    SELECT key_plot_id, avg(percentile) FILTER (visible) AS baseline,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily GROUP BY key_plot_id)
SELECT key_plot_id, date, percentile AS actual, baseline
FROM calendar LEFT JOIN daily USING (key_plot_id, date) WHERE visible IS NOT TRUE AND baseline IS NOT NULL
"""


@pytest.fixture
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def waves_dir(tmp_path_factory) -> str:
    """Write the edge-case rows plus synthetic counties whose admissions lag wastewater levels by ten days."""
    rng = np.random.default_rng(3)
    edge_cases = generate_edge_case_rows(seed=2)
    legacy_rows = edge_cases["hospital_county_legacy"]
    readings = edge_cases["wastewater"]
    for county in range(60):
        fips = str(30001 + county)
        state = f"State {county % 5}"
        site = "w" * (county + 1)
        wave = np.sin(
            2 * np.pi * (np.arange(450) / 130 + county % 5 / 5) + rng.normal(0, 0.2)
        )
        for n in range(10, 450, 7):
            rate = 10 * math.exp(1.2 * wave[n - 10] + rng.normal(0, 0.15))
            legacy_rows.append((day("2022-02-14", n), fips, None, state, None, rate))
        for n in range(0, 450, 2):
            readings.append(
                (
                    day("2022-02-14", n),
                    site,
                    state,
                    fips,
                    None,
                    50 + 40 * wave[n] + rng.normal(0, 4),
                )
            )
    return write_feeds(
        tmp_path_factory.mktemp("waves"),
        hospital_county_legacy=legacy_rows,
        wastewater=readings,
    )


@pytest.fixture(params=["waves_dir", "sample_dir"])
def learnable_dir(request) -> str:
    return request.getfixturevalue(request.param)


def error_ratio(pdf: pd.DataFrame, estimate_col: str) -> float:
    assert pdf["actual"].count() >= 1000
    return (pdf[estimate_col] - pdf["actual"]).abs().mean() / (
        pdf["baseline"] - pdf["actual"]
    ).abs().mean()


def test_forecast_outperforms_persistence_baseline(spark, learnable_dir, tmp_path):
    forecast_df = jobs.forecast_county_admissions(spark, learnable_dir, str(tmp_path))
    assert error_ratio(forecast_df.toPandas(), "predicted") <= 0.9
    assert list(tmp_path.glob("v000001-*/metadata"))


def test_surges_score_higher_than_other_weeks(spark, learnable_dir):
    scores_df = jobs.predict_admission_surge(spark, learnable_dir)
    expected_sql = f"SELECT fips, date, actual >= 10 AND actual >= 2 * baseline AS surge FROM ({BACKTEST_ROWS})"
    assert_matches_sql(scores_df.drop("risk"), expected_sql, learnable_dir)
    pdf = scores_df.toPandas()
    surge_risks = pdf["risk"][pdf["surge"]].to_numpy()
    non_surge_risks = pdf["risk"][~pdf["surge"]].to_numpy()
    assert pdf["risk"].between(0, 1).all()
    assert (surge_risks[:, None] > non_surge_risks).mean() >= 0.75


def test_forecast_does_not_leak_future_data(spark, odd_dir, tmp_path):
    legacy_df = read_table(spark, odd_dir, HOSPITAL_COUNTY_LEGACY)
    readings_df = read_table(spark, odd_dir, WASTEWATER)
    forecast_df = admissions.forecast_rates(
        admissions.examples(legacy_df, readings_df), str(tmp_path)
    )
    assert_matches_sql(forecast_df.drop("predicted"), BACKTEST_ROWS, odd_dir)
    assert all(
        0 <= predicted < math.inf
        for (predicted,) in collect_sorted_rows(forecast_df, "predicted")
    )

    def halve_after_cutoff(df, date_col, value_col):
        return df.withColumn(
            value_col,
            col(value_col) / when(col(date_col) > day("03-02"), 2).otherwise(1),
        )

    perturbed_df = admissions.examples(
        halve_after_cutoff(
            legacy_df, "date_updated", "covid_hospital_admissions_per_100k"
        ),
        halve_after_cutoff(readings_df, "date_end", "percentile"),
    )
    forecast_dfs = (forecast_df, admissions.forecast_rates(perturbed_df, str(tmp_path)))
    assert_same_rows(
        *(df.where(col("date") <= day("03-16")).drop("actual") for df in forecast_dfs)
    )


def test_models_fall_back_to_baseline_without_training_data(spark, tmp_path):
    legacy_rows = [
        (day("01-05", 14 * n), "01001", None, None, None, rate)
        for n, rate in enumerate([3.0, 20.0])
    ]
    examples_df = admissions.examples(
        create_feed_df(spark, HOSPITAL_COUNTY_LEGACY, legacy_rows),
        create_feed_df(spark, WASTEWATER, []),
    )
    assert collect_sorted_rows(
        admissions.forecast_rates(examples_df, str(tmp_path)), "predicted"
    ) == [(pytest.approx(3),)]
    assert collect_sorted_rows(
        admissions.score_surges(examples_df, str(tmp_path)), "surge", "risk"
    ) == [(True, 0.5)]


@pytest.mark.parametrize("rates", [[4.0] * 3, [4.0] * 7, [1.0, 30.0] * 4])
def test_models_handle_single_example_single_class_and_perfect_separation(
    spark, tmp_path, rates
):
    legacy_rows = [
        (day("2022-12-22", -14 * n), "01001", None, None, None, rate)
        for n, rate in enumerate([4.0, *rates])
    ]
    examples_df = admissions.examples(
        create_feed_df(spark, HOSPITAL_COUNTY_LEGACY, legacy_rows),
        create_feed_df(spark, WASTEWATER, []),
    )
    assert (
        0
        <= admissions.forecast_rates(examples_df, str(tmp_path)).first().predicted
        < math.inf
    )
    assert 0 <= admissions.score_surges(examples_df, str(tmp_path)).first().risk <= 1


def test_fewer_counties_than_clusters(spark):
    wide_df = create_feed_df(
        spark,
        CASES_COUNTY_WIDE,
        [make_wide_row(uid, None, day("01-01"), range(60)) for uid in (1, 2)],
    )
    assert collect_sorted_rows(cluster_curves(monthly_curves(wide_df))) == [
        (1, 0, 0),
        (2, 0, 0),
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_clustering_converges_to_compact_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    month_starts = run_sql(
        f"SELECT uid, date, cases FROM {CASE_DAYS} WHERE day(date) = 1", data_dir
    ).to_pandas()
    new_cases = (
        month_starts.pivot(index="uid", columns="date", values="cases")
        .dropna()
        .diff(axis=1)
        .iloc[:, 1:]
        .clip(lower=0)
    )
    curves = new_cases.div(new_cases.sum(axis=1), axis=0).dropna()

    result_pdf = (
        jobs.cluster_county_curves(spark, data_dir)
        .toPandas()
        .set_index("uid")
        .sort_index()
    )
    assert result_pdf.index.tolist() == curves.index.tolist()
    assert set(result_pdf["cluster_id"]) == set(range(6))
    centroids = curves.groupby(result_pdf["cluster_id"]).mean()
    distances = np.linalg.norm(
        curves.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result_pdf["distance"].tolist() == pytest.approx(
        distances[np.arange(len(result_pdf)), result_pdf["cluster_id"]]
    )
    assert (distances.argmin(axis=1) == result_pdf["cluster_id"]).mean() >= 0.9
    assert (result_pdf["distance"] ** 2).sum() <= 0.7 * (
        (curves - curves.mean()) ** 2
    ).to_numpy().sum()


def test_imputation_outperforms_site_mean_baseline(spark, learnable_dir):
    assert (
        error_ratio(
            jobs.impute_site_readings(spark, learnable_dir).toPandas(), "estimate"
        )
        <= 0.8
    )


def test_imputation_does_not_leak_held_out_values(spark, odd_dir):
    imputed_df = jobs.impute_site_readings(spark, odd_dir)
    is_held_out = imputation.held_out_months()
    assert_matches_sql(imputed_df.drop("estimate"), DAYS_TO_IMPUTE, odd_dir)
    assert all(
        0 <= estimate <= 100
        for (estimate,) in collect_sorted_rows(imputed_df, "estimate")
    )

    daily_df = get_site_daily_max(read_table(spark, odd_dir, WASTEWATER))
    perturbed_df = daily_df.withColumn(
        "percentile", when(is_held_out, 1.0).otherwise(col("percentile"))
    )
    assert_same_rows(
        imputation.impute_levels(perturbed_df, is_held_out).drop("actual"),
        imputed_df.drop("actual"),
    )


def test_adjusted_trend_matches_least_squares_solution(spark, odd_dir):
    site_weeks = run_sql(
        f"""SELECT key_plot_id, {week_ending_saturday("date_end")} AS week, avg(percentile) AS cell FROM {VALID_READINGS}
            WHERE key_plot_id IS NOT NULL AND date_end IS NOT NULL GROUP BY ALL""",
        odd_dir,
    ).to_pandas()
    week_dummies = pd.get_dummies(site_weeks["week"], dtype=float)
    site_dummies = pd.get_dummies(site_weeks["key_plot_id"], dtype=float)
    levels, effects = np.split(
        np.linalg.lstsq(np.c_[week_dummies, site_dummies], site_weeks["cell"])[0],
        [week_dummies.shape[1]],
    )

    trend_pdf = jobs.site_adjusted_trend(spark, odd_dir).toPandas().sort_values("week")
    assert trend_pdf["week"].tolist() == week_dummies.columns.tolist()
    assert trend_pdf["sites"].tolist() == week_dummies.sum().tolist()
    assert trend_pdf["raw_level"].tolist() == pytest.approx(
        site_weeks.groupby("week")["cell"].mean().tolist()
    )
    assert trend_pdf["adjusted_level"].tolist() == pytest.approx(
        levels + effects.mean()
    )


def test_disconnected_sites_are_adjusted_independently(spark):
    site_weeks = [
        ("a", 0, 10),
        ("a", 1, 20),
        ("b", 1, 60),
        ("b", 2, 65),
        ("c", 5, 30),
        ("d", 5, 50),
    ]
    readings = [
        (day("01-07", 7 * week), site, None, None, None, float(level))
        for site, week, level in site_weeks
    ]
    trend = collect_sorted_rows(
        site_effects.adjusted_trend(create_feed_df(spark, WASTEWATER, readings)),
        "week",
        "adjusted_level",
    )
    assert [level for _, level in trend] == pytest.approx([30, 40, 45, 40])


def test_adjusted_trend_is_accurate_over_four_thousand_weeks(spark):
    rng = np.random.default_rng(3)
    overlapping_weeks = [
        range(start, start + 12) for start in range(0, 4010, 9) if start != 1998
    ]
    sparse_weeks = [[100, 3000], range(0, 1500, 70), [4100, 4400], [4400, 4700]]
    site_weeks = pd.DataFrame(
        [
            (f"s{n}", week)
            for n, weeks in enumerate(overlapping_weeks + sparse_weeks)
            for week in weeks
        ],
        columns=["site", "week"],
    )
    site_weeks["level"] = rng.uniform(0, 100, len(site_weeks))
    readings = [
        (day("01-07", 7 * week), site, None, None, None, level)
        for site, week, level in site_weeks.itertuples(index=False)
    ]
    trend = collect_sorted_rows(
        site_effects.adjusted_trend(create_feed_df(spark, WASTEWATER, readings)),
        "week",
        "adjusted_level",
    )

    # Solve each connected component exactly. Unlike the implementation, this eliminates the week effects.
    expected = []
    for _, component in site_weeks.groupby(site_weeks["week"] >= 4100):
        levels = component.pivot(index="week", columns="site", values="level")
        observed_mask = levels.notna().to_numpy(float)
        weekly_means = levels.mean(axis=1)
        weights = observed_mask / observed_mask.sum(axis=1, keepdims=True)
        effects = np.linalg.lstsq(
            np.diag(observed_mask.sum(axis=0)) - observed_mask.T @ weights,
            levels.sub(weekly_means, axis=0).sum(),
        )[0]
        expected += list(weekly_means - weights @ (effects - effects.mean()))
    assert len(trend) > 4000
    assert [level for _, level in trend] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("every", [1, 7])
def test_reproduction_numbers_are_robust_to_corrections_and_backlogs(spark, every):
    steady_counts = [10_000 + 100 * (n - n % every) for n in range(120)]
    series = [
        [count + step * (n >= 59) for n, count in enumerate(steady_counts)]
        for step in (-2000, 5000, 0)
    ]
    series[-1][40], series[-1][79:81] = 0, [None, None]
    wide_df = create_feed_df(
        spark,
        CASES_COUNTY_WIDE,
        [
            make_wide_row(n, None, day("01-01"), counts)
            for n, counts in enumerate(series)
        ],
    )
    result_pdf = reproduction.reproduction_numbers(wide_df).toPandas()
    assert len(result_pdf) == 3 * 99 - 2
    assert set(result_pdf["weekly_cases"]) == {700}
    assert result_pdf["r_mean"].between(0.99, 1.01).all()
    assert set(result_pdf["trend"]) == {"uncertain"}


def test_reproduction_numbers_match_simulated_ground_truth(spark):
    rng = np.random.default_rng(1)
    serial_interval = reproduction.serial_interval()
    start = day("01-01")

    def simulate_epidemic() -> list[int | None]:
        new_cases = [200] * len(serial_interval)
        while len(new_cases) < 110:
            infectiousness = sum(
                weight * cases
                for weight, cases in zip(serial_interval, reversed(new_cases))
            )
            new_cases.append(
                int(rng.poisson((1.2 if len(new_cases) < 60 else 0.8) * infectiousness))
            )
        return list(itertools.accumulate(new_cases))

    series = [simulate_epidemic() for _ in range(20)] + [[5] * 110, [None] * 110]
    series[0][40], series[0][90] = 0, None
    wide_df = create_feed_df(
        spark,
        CASES_COUNTY_WIDE,
        [make_wide_row(n, None, start, counts) for n, counts in enumerate(series)],
    )
    result_pdf = (
        reproduction.reproduction_numbers(wide_df)
        .withColumn("day", datediff("date", lit(start)))
        .toPandas()
    )

    assert (
        (result_pdf["r_lower"] < result_pdf["r_mean"])
        & (result_pdf["r_mean"] < result_pdf["r_upper"])
    ).all()
    assert set(result_pdf.query("uid == 20")["trend"]) == {"uncertain"}
    assert result_pdf.query("uid == 21").empty
    assert result_pdf.query("uid == 0")["r_mean"].between(0.5, 1.6).all()
    for day_filter, true_r, trend in (
        ("day < 60", 1.2, "growing"),
        ("day >= 67", 0.8, "declining"),
    ):
        phase_pdf = result_pdf.query(f"0 < uid < 20 and {day_filter}")
        assert phase_pdf["r_mean"].mean() == pytest.approx(true_r, abs=0.01)
        assert (
            (phase_pdf["r_lower"] < true_r) & (true_r < phase_pdf["r_upper"])
        ).mean() >= 0.93
        assert (phase_pdf["trend"] == trend).mean() >= 0.8


def test_reproduction_numbers_are_finite_for_edge_cases(spark, odd_dir):
    result_pdf = jobs.estimate_reproduction_number(spark, odd_dir).toPandas()
    assert len(result_pdf) and not result_pdf.duplicated(["uid", "date"]).any()
    assert np.isfinite(result_pdf[["r_mean", "r_lower", "r_upper"]]).all(axis=None)


def test_detects_turning_points_in_waves_but_not_noise(spark):
    rng = np.random.default_rng(2)
    start = day("01-01")
    signals = {
        "daily wave": (1, lambda n: 50 + 35 * math.sin(2 * math.pi * n / 120)),
        "weekly wave": (7, lambda n: 50 + 35 * math.sin(2 * math.pi * n / 120)),
        "flat": (1, lambda n: 50),
        "ramp": (1, lambda n: n / 3),
    }
    rows = [
        (name, day("01-01", n), level_fn(n) + rng.normal(0, 3))
        for name, (step, level_fn) in signals.items()
        for n in range(0, 300, step)
    ]
    extrema = collect_sorted_rows(
        turning_points.turning_points(
            create_df(spark, "fips string, date date, level double", rows)
        )
    )
    assert [(name, (date - start).days, kind) for name, date, kind, *_ in extrema] == [
        (name, pytest.approx(n, abs=10), kind)
        for name in ("daily wave", "weekly wave")
        for n, kind in zip(range(30, 300, 60), itertools.cycle(["peak", "trough"]))
    ]


def test_peaks_and_troughs_alternate_every_half_period(spark, waves_dir):
    extrema = collect_sorted_rows(
        jobs.detect_trend_changes(spark, waves_dir), "fips", "date", "turn"
    )
    consecutive_pairs = [(a, b) for a, b in itertools.pairwise(extrema) if a[0] == b[0]]
    assert all(a[2] != b[2] for a, b in consecutive_pairs)
    days_apart = [
        (b[1] - a[1]).days for a, b in consecutive_pairs if a[0].startswith("300")
    ]
    assert len(days_apart) >= 60 * 5
    assert days_apart == pytest.approx([65] * len(days_apart), abs=15)


def test_imputation_sorts_once_and_bounds_partition_size_as_site_count_grows(
    spark, monkeypatch
):
    monkeypatch.setattr(concurrency, "SOURCE_BYTES_PER_TASK", 8_000, raising=False)
    columns = (
        "string(id div 50) AS key_plot_id",
        "date_from_unix_date(int(id % 50 * 2)) AS date",
    )
    max_partition_sizes = []
    for num_sites in (200, 800):
        daily_df = materialize(
            spark.range(num_sites * 50).selectExpr(
                *columns, "rand(1) * 100 AS percentile"
            ),
            "daily",
        )
        imputed_df = imputation.impute_levels(daily_df)
        assert get_physical_plan(imputed_df).count("Sort [") == 1
        partition_sizes = [
            size
            for _, size in imputed_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == num_sites * 49
        max_partition_sizes.append(max(partition_sizes))
    assert max_partition_sizes[1] < 2 * max_partition_sizes[0]
