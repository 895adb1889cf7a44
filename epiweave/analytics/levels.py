"""Wastewater level aggregations beyond the unweighted means in the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    explode_outer,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    size,
    when,
    xxhash64,
)

from epiweave.functions.dates import DAYS_PER_WEEK, week_ending
from epiweave.functions.geography import county_code, county_codes
from epiweave.functions.windows import SeriesWindow
from epiweave.operators.groups import (
    ROWS_PER_TASK,
    large_groups,
    with_national_total,
    with_cumulative_counts,
)
from epiweave.plans.wastewater import add_date_and_state, valid_readings

BAND_EDGES = (20, 40, 60, 80)
QUARTER_WEEKS = 13

# 2 ** 14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _valid_readings_with_week(wastewater: DataFrame, *required_cols: str) -> DataFrame:
    return valid_readings(wastewater, "date_end", *required_cols).withColumn(
        "week", week_ending("date_end")
    )


def weighted_means(wastewater: DataFrame) -> DataFrame:
    """Compute daily state and national mean levels, weighted by the population that each site serves."""
    population = col("population_served")
    return with_national_total(
        add_date_and_state(
            valid_readings(wastewater, "date_end").filter(population > 0)
        ),
        F.sum(population).alias("population"),
        (F.sum(col("percentile") * population) / F.sum(population)).alias(
            "weighted_percentile"
        ),
        avg("percentile").alias("plain_percentile"),
        period="date",
        geography="state_name",
    )


def shared_county_means(wastewater: DataFrame) -> DataFrame:
    """Compute weekly county mean levels, attributing each reading to every county that its sewershed serves."""
    return (
        _valid_readings_with_week(wastewater, "county_fips")
        .groupBy("week", "county_fips", "key_plot_id")
        .agg(count("*").alias("readings"), F.sum("percentile").alias("percentile_sum"))
        .withColumn("codes", county_codes("county_fips"))
        .withColumn(
            "shared_readings", when(size("codes") > 1, col("readings")).otherwise(0)
        )
        .withColumn("fips", explode_outer("codes"))
        .filter(col("fips").isNotNull())
        .groupBy("week", "fips")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("shared_readings").alias("shared_readings"),
            count_distinct("key_plot_id").alias("sites"),
            (F.sum("percentile_sum") / F.sum("readings")).alias("ww_percentile"),
        )
    )


def band_transitions(wastewater: DataFrame) -> DataFrame:
    """Count week-over-week site transitions between level bands 1 to 5; band 0 means no reading the previous week."""
    window = SeriesWindow(["key_plot_id"], ["week"])
    band = 1 + sum((F.max("percentile") >= edge).cast("int") for edge in BAND_EDGES)
    is_consecutive_week = datediff("week", window.previous("week")) == DAYS_PER_WEEK
    return (
        _valid_readings_with_week(wastewater, "key_plot_id")
        .groupBy("key_plot_id", "week")
        .agg(band.alias("to_band"))
        .withColumn(
            "from_band",
            when(is_consecutive_week, window.previous("to_band")).otherwise(0),
        )
        .groupBy("week", "from_band", "to_band")
        .agg(count("*").alias("sites"))
        .withColumn(
            "share", col("sites") / F.sum("sites").over(Window.partitionBy("week"))
        )
    )


def county_ranks(
    wastewater: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute the rank and cumulative distribution of each site's daily value within its county's full history."""
    readings = valid_readings(wastewater, "key_plot_id", "date_end", "county_fips")
    readings = readings.withColumns(
        {"fips": county_code("county_fips"), "date": col("date_end")}
    )
    daily_max = readings.groupBy("fips", "key_plot_id", "date").agg(
        F.max("percentile").alias("percentile")
    )
    skewed = large_groups(readings, ["fips"], rows_per_task)
    return with_cumulative_counts(
        daily_max,
        "percentile",
        large=skewed,
        band=floor(greatest("percentile", lit(-1.0))),
    ).select(
        *daily_max.columns,
        (col("total") - col("at_or_below") + 1).alias("county_rank"),
        (col("at_or_below") / col("total")).alias("share_at_or_below"),
    )


def change_quantiles(wastewater: DataFrame) -> DataFrame:
    """Estimate the weekly 10th, 50th and 90th percentiles of the 15-day change, by jurisdiction and nationally."""
    quantiles = with_national_total(
        _valid_readings_with_week(wastewater, "ptc_15d"),
        count("*").alias("readings"),
        percentile_approx("ptc_15d", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        period="week",
        geography="reporting_jurisdiction",
    )
    quantile_cols = {
        name: col("quantiles")[index]
        for index, name in enumerate(("p10", "p50", "p90"))
    }
    return quantiles.withColumns(quantile_cols).drop("quantiles")


def weekly_site_sketches(wastewater: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the reporting sites for each week and jurisdiction."""
    # Hash site ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("key_plot_id"), SKETCH_BITS)
    readings = _valid_readings_with_week(wastewater, "key_plot_id")
    return readings.groupBy("week", "reporting_jurisdiction").agg(
        sketch.alias("sketch")
    )


def active_sites(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sites per week and trailing quarter, by jurisdiction and nationally, from sketches alone."""
    window = SeriesWindow(["reporting_jurisdiction", "is_national"], ["week"])
    quarter_sketch = hll_union_agg("sites").over(
        window.days(-DAYS_PER_WEEK * (QUARTER_WEEKS - 1), 0)
    )
    weekly_sketches = with_national_total(
        sketches,
        hll_union_agg("sketch").alias("sites"),
        period="week",
        geography="reporting_jurisdiction",
    )
    estimates = {
        "sites_week": hll_sketch_estimate("sites"),
        "sites_13_weeks": hll_sketch_estimate(quarter_sketch),
    }
    return weekly_sketches.withColumns(estimates).drop("sites")
