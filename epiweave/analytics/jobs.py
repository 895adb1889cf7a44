"""Analytics jobs that read from a directory of Parquet feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiweave.analytics import (
    cases,
    coverage,
    hospitals,
    levels,
    respiratory,
    sewersheds,
    signals,
    sites,
)
from epiweave.parameters import DEFAULTS, Parameters
from epiweave.plans.directory import county_directory
from epiweave.plans.wastewater import get_site_daily_max
from epiweave.sinks.table import StoredTable
from epiweave.sources.feeds import (
    CASES_COUNTY_WIDE,
    HOSPITAL_COUNTY,
    HOSPITAL_COUNTY_LEGACY,
    HOSPITAL_STATE,
    RESPIRATORY,
    SITE_CROSSWALK,
    STATE_NAMES,
    WASTEWATER,
)
from epiweave.sources.tables import read_table, table_reader
from epiweave.workspace import make_unique_path


def _read_site_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_site_daily_max(read_table(spark, data_dir, WASTEWATER))


def rolling_mean_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wastewater site's seven-reading rolling mean and its percent change."""
    return sites.rolling_trend(_read_site_daily_values(spark, data_dir))


def complete_calendar_fill(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return one row per site and day, with gaps forward-filled and backward-filled."""
    return sites.fill_calendar(
        _read_site_daily_values(spark, data_dir), parameters.as_of
    )


def site_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers relative to their site's centered rolling median."""
    return sites.find_outliers(_read_site_daily_values(spark, data_dir))


def smooth_site_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each site's wastewater level."""
    return sites.smoothed(_read_site_daily_values(spark, data_dir))


def wastewater_population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of the state and national population living in a sampled county."""
    read = table_reader(spark, data_dir)
    return coverage.population_coverage(
        county_directory(read), read(WASTEWATER), read(SITE_CROSSWALK)
    )


def wastewater_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily state and national mean wastewater levels, weighted by population served."""
    return levels.weighted_means(read_table(spark, data_dir, WASTEWATER))


def wastewater_shared_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly county wastewater levels, attributing each sewershed to every county it serves."""
    return levels.shared_county_means(read_table(spark, data_dir, WASTEWATER))


def wastewater_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week site transitions between level bands."""
    return levels.band_transitions(read_table(spark, data_dir, WASTEWATER))


def wastewater_county_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each reading within its county's full history."""
    return levels.county_ranks(read_table(spark, data_dir, WASTEWATER))


def approx_wastewater_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly median and spread of wastewater change using outlier-robust quantiles."""
    return levels.change_quantiles(read_table(spark, data_dir, WASTEWATER))


def approx_active_sites(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write mergeable HyperLogLog sketches of each week's sites, and estimate weekly and quarterly counts from them."""
    sketches = levels.weekly_site_sketches(read_table(spark, data_dir, WASTEWATER))
    sketch_table = StoredTable(
        spark, output or make_unique_path(spark, "site-sketches")
    ).replace(sketches)
    return levels.active_sites(sketch_table.read())


def sewershed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of counties connected by shared sewersheds."""
    return sewersheds.clusters(read_table(spark, data_dir, WASTEWATER))


def sewershed_alert_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sewershed hops from each county to the nearest county with a high reading."""
    return sewersheds.alert_reach(read_table(spark, data_dir, WASTEWATER))


def nearest_monitored_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest sampled county in the same state for each county without wastewater sampling."""
    read = table_reader(spark, data_dir)
    return sewersheds.nearest_monitored(read(CASES_COUNTY_WIDE), read(WASTEWATER))


def wastewater_admissions_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged correlations between wastewater levels and hospital admissions for each state."""
    read = table_reader(spark, data_dir)
    return signals.lead_lag(read(WASTEWATER), read(HOSPITAL_STATE), read(STATE_NAMES))


def county_wastewater_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest wastewater level available as of each county's weekly hospital report."""
    read = table_reader(spark, data_dir)
    return signals.join_wastewater_asof(read(HOSPITAL_COUNTY), read(WASTEWATER))


def fit_admissions_on_wastewater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-county linear regression of admission rate on the previous week's wastewater level."""
    read = table_reader(spark, data_dir)
    return signals.fit_admissions(read(HOSPITAL_COUNTY_LEGACY), read(WASTEWATER))


def icu_strain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days with high ICU occupancy in each jurisdiction."""
    return hospitals.icu_strain_episodes(read_table(spark, data_dir, HOSPITAL_STATE))


def top_counties_by_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 counties by admission rate, with their rank in the previous week."""
    return hospitals.top_counties(read_table(spark, data_dir, HOSPITAL_COUNTY))


def agg_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly county admissions to state and national totals, with null-propagating and null-skipping sums."""
    return hospitals.admissions_by_state(read_table(spark, data_dir, HOSPITAL_COUNTY))


def case_wave_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak date of each wave of cases in every county."""
    return cases.find_wave_peaks(read_table(spark, data_dir, CASES_COUNTY_WIDE))


def monotone_case_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make cumulative county counts non-decreasing with minimal adjustment (isotonic regression)."""
    return cases.fit_monotonic_counts(read_table(spark, data_dir, CASES_COUNTY_WIDE))


def respiratory_season_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season totals and peak weeks of respiratory hospitalization rates."""
    return respiratory.season_burden(read_table(spark, data_dir, RESPIRATORY))


def respiratory_rate_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each age, sex and race group's weekly rate to the overall rate."""
    return respiratory.rate_ratios(read_table(spark, data_dir, RESPIRATORY))
