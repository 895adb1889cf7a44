"""Validate the manually maintained crosswalk that maps wastewater sites to counties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from epiweave.functions.columns import all_not_null


def check_crosswalk(crosswalk_df: DataFrame, wastewater_df: DataFrame) -> DataFrame:
    """Return one row per crosswalk site with its county code, if unambiguous, and the count of readings missing one.

    ``status`` is ``ok``, ``conflict`` (multiple codes) or ``no_code``. An entry with no
    ``uncoded_readings`` is unused, and one with no ``readings`` is probably a typo.
    """
    sites_df = (
        crosswalk_df.filter(all_not_null("key_plot_id"))
        .groupBy("key_plot_id")
        .agg(
            F.min("sup_fips").alias("lowest"),
            F.max("sup_fips").alias("highest"),
            count("*").alias("entries"),
        )
    )
    reading_counts_df = wastewater_df.groupBy("key_plot_id").agg(
        count("*").alias("readings"),
        count_if(col("county_fips").isNull()).alias("uncoded_readings"),
    )
    has_single_code = col("lowest") == col("highest")
    return (
        sites_df.join(reading_counts_df, "key_plot_id", "left")
        .fillna({"readings": 0, "uncoded_readings": 0})
        .select(
            "key_plot_id",
            when(has_single_code, col("lowest")).alias("sup_fips"),
            when(has_single_code, "ok")
            .when(~has_single_code, "conflict")
            .otherwise("no_code")
            .alias("status"),
            "entries",
            "readings",
            "uncoded_readings",
        )
    )
