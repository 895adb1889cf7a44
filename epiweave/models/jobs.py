"""Modelling jobs that read from a directory of Parquet feeds.

Jobs that save a model write it to ``output``, which defaults to a new directory in the shared workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiweave.models import (
    admissions,
    curves,
    imputation,
    nowcast,
    reproduction,
    site_effects,
    turning_points,
)
from epiweave.plans.wastewater import get_site_daily_max
from epiweave.sources.feeds import (
    CASES_COUNTY_WIDE,
    HOSPITAL_COUNTY_LEGACY,
    LAB_TESTS,
    SITE_CROSSWALK,
    WASTEWATER,
)
from epiweave.sources.tables import read_table, table_reader
from epiweave.workspace import make_unique_path


def _admission_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    read = table_reader(spark, data_dir)
    return admissions.examples(read(HOSPITAL_COUNTY_LEGACY), read(WASTEWATER))


def forecast_county_admissions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast county admission rates two weeks ahead, for the weeks after the training period."""
    model_dir = output or make_unique_path(spark, "forecast-model")
    return admissions.forecast_rates(_admission_examples(spark, data_dir), model_dir)


def predict_admission_surge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each county's risk that its admission rate doubles within two weeks."""
    return admissions.score_surges(
        _admission_examples(spark, data_dir),
        output or make_unique_path(spark, "surge-model"),
    )


def cluster_county_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group counties into six clusters by the timing of their case waves."""
    return curves.cluster_curves(
        curves.monthly_curves(read_table(spark, data_dir, CASES_COUNTY_WIDE))
    )


def impute_site_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute site levels for unreported days, and for held-out months used to measure the error."""
    daily_df = get_site_daily_max(read_table(spark, data_dir, WASTEWATER))
    return imputation.impute_levels(daily_df, hidden=imputation.held_out_months())


def site_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the national weekly wastewater trend, adjusted for changes in the set of reporting sites."""
    return site_effects.adjusted_trend(read_table(spark, data_dir, WASTEWATER))


def nowcast_test_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final values of recent test counts from historical revisions."""
    return nowcast.nowcast_tests(read_table(spark, data_dir, LAB_TESTS))


def estimate_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each county's daily effective reproduction number, with a 95% credible interval."""
    return reproduction.reproduction_numbers(
        read_table(spark, data_dir, CASES_COUNTY_WIDE)
    )


def detect_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the peaks and troughs in each county's wastewater level."""
    read = table_reader(spark, data_dir)
    return turning_points.turning_points(
        turning_points.county_daily_levels(read(WASTEWATER), read(SITE_CROSSWALK))
    )
