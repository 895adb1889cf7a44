"""County-level wastewater sampling coverage and connectivity through shared sewersheds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, explode, lit, struct

from epiweave.functions.columns import all_not_null
from epiweave.functions.dates import week_ending
from epiweave.functions.geography import county_code, county_codes
from epiweave.operators.graph import connected_components, nearest_sources
from epiweave.operators.joins import null_safe_join
from epiweave.operators.nearest import nearest_target
from epiweave.plans.wastewater import is_valid
from epiweave.workspace import materialize

ALERT_WEEK = dt.date(2023, 8, 5)
ALERT_PERCENTILE = 90


def sewersheds(wastewater: DataFrame) -> DataFrame:
    """Parse each distinct county list in the feed into a ``members`` array of FIPS codes."""
    county_lists = wastewater.select("county_fips").dropna().distinct()
    return county_lists.select(county_codes("county_fips").alias("members"))


def clusters(wastewater: DataFrame) -> DataFrame:
    """Find the connected components of counties linked by shared sewersheds."""
    components = connected_components(
        materialize(sewersheds(wastewater), "sewersheds")
    ).toDF("fips", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    return null_safe_join(components, cluster_sizes, ["cluster_id"])


def alert_reach(
    wastewater: DataFrame,
    week: dt.date = ALERT_WEEK,
    min_percentile: float = ALERT_PERCENTILE,
) -> DataFrame:
    """Count the sewershed hops from each county to the nearest county with a high reading.

    Args:
        week: End date (a Saturday) of the week in which high readings trigger an alert.
    """
    is_high = (
        is_valid()
        & (col("percentile") >= min_percentile)
        & (week_ending("date_end") == week)
    )
    county_lists = (
        wastewater.filter(all_not_null("county_fips"))
        .groupBy("county_fips")
        .agg(bool_or(is_high).alias("is_high"))
    )
    groups = materialize(
        county_lists.select(county_codes("county_fips").alias("members"), "is_high"),
        "sewersheds",
    )
    counties = groups.select(explode("members").alias("node"), "is_high")
    distances = nearest_sources(groups, counties.filter("is_high"))
    return (
        counties.select("node")
        .distinct()
        .join(distances, "node", "left")
        .toDF("fips", "hops", "source_fips")
    )


def nearest_monitored(wide_df: DataFrame, wastewater: DataFrame) -> DataFrame:
    """Find the nearest monitored county in the same state for each unmonitored county with valid coordinates."""
    lat, lon = col("lat"), col("long_")
    has_valid_coords = (
        lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    )
    monitored = sewersheds(wastewater).select(
        explode("members").alias("fips"), lit(True).alias("is_served")
    )
    locations = wide_df.filter(
        all_not_null("fips", "province_state") & has_valid_coords
    ).select(
        col("uid").alias("id"),
        county_code("fips").alias("fips"),
        "province_state",
        lat,
        lon.alias("lon"),
    )
    counties = materialize(
        null_safe_join(locations, monitored.distinct(), ["fips"], "left"), "counties"
    )
    unmonitored = counties.filter(col("is_served").isNull())
    targets = counties.filter("is_served").withColumn("target", struct("id", "fips"))
    return unmonitored.join(
        nearest_target(unmonitored, targets, within="province_state"), "id", "left"
    ).select(
        col("id").alias("uid"),
        "fips",
        col("target.id").alias("nearest_uid"),
        col("target.fips").alias("nearest_fips"),
        "distance_km",
    )
