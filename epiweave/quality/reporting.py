"""Reporting gaps, delays and geographic coverage of wastewater sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    min_by,
    struct,
    when,
)

from epiweave.functions.columns import all_not_null
from epiweave.functions.dates import month_start
from epiweave.functions.geography import county_code
from epiweave.functions.measures import has_multiple_values
from epiweave.operators.groups import latest_date
from epiweave.plans.wastewater import SITE_SERIES, valid_readings

DOMINANT_PER_THOUSAND = 4


def find_reporting_gaps(wastewater_df: DataFrame) -> DataFrame:
    """Return each range of consecutive days without a report from a site, up to the latest date in the feed.

    A gap that reaches that date is ``ongoing``: the site may have stopped reporting.
    """
    next_report = col("next_report")
    return (
        wastewater_df.select("key_plot_id", col("date_end").alias("date"))
        .filter(all_not_null("key_plot_id", "date"))
        .distinct()
        .withColumn("next_report", SITE_SERIES.next("date"))
        .select(
            "key_plot_id",
            date_add("date", 1).alias("gap_start"),
            coalesce(
                date_sub(next_report, 1), latest_date(wastewater_df, "date_end")
            ).alias("gap_end"),
            next_report.isNull().alias("ongoing"),
        )
        .withColumn("days", datediff("gap_end", "gap_start") + 1)
        .select("key_plot_id", "gap_start", "gap_end", "days", "ongoing")
        .filter(col("days") > 0)
    )


def compute_reporting_delay(wastewater_df: DataFrame) -> DataFrame:
    """Compute the reporting delay in days and the number of revised readings per jurisdiction and month.

    The quantiles are exact. They are computed from a histogram with one row per day of delay.
    """
    reading_keys = ("reporting_jurisdiction", "key_plot_id", "date_end")
    group_keys = ("reporting_jurisdiction", "month_start")
    histogram_df = (
        wastewater_df.filter(all_not_null(*reading_keys))
        .groupBy(*reading_keys)
        .agg(
            F.min("received_at").alias("arrived"),
            (has_multiple_values("ptc_15d") | has_multiple_values("percentile")).alias(
                "is_revised"
            ),
        )
        .withColumn("month_start", month_start("date_end"))
        .withColumn("delay", datediff(col("arrived").cast("date"), "date_end"))
        .groupBy(*group_keys, "delay")
        .agg(count("*").alias("readings"), count_if("is_revised").alias("revised"))
    )
    window = Window.partitionBy(*group_keys)
    cumulative_df = histogram_df.withColumns(
        {
            "so_far": F.sum("readings").over(window.orderBy("delay")),
            "total": F.sum("readings").over(window),
        }
    )

    def get_delay_percentile(percentile: int) -> Column:
        return F.min(
            when(100 * col("so_far") >= percentile * col("total"), col("delay"))
        )

    return cumulative_df.groupBy(*group_keys).agg(
        F.sum("readings").alias("readings"),
        F.sum("revised").alias("revised"),
        get_delay_percentile(50).alias("median_days"),
        get_delay_percentile(90).alias("p90_days"),
        F.max("delay").alias("max_days"),
    )


def find_dominant_counties(
    wastewater_df: DataFrame, min_per_thousand: int = DOMINANT_PER_THOUSAND
) -> DataFrame:
    """Return the county codes that supply at least ``min_per_thousand`` of every 1,000 readings in the national mean.

    Partial aggregation within each task gives exact counts at about the cost of an approximate sketch.
    """
    counts_df = (
        valid_readings(wastewater_df, "county_fips")
        .groupBy(county_code("county_fips").alias("fips"))
        .agg(count("*").alias("readings"))
    )
    with_total_df = counts_df.withColumn(
        "total_readings", counts_df.agg(F.sum("readings")).scalar()
    )
    return with_total_df.filter(
        1000 * col("readings") >= min_per_thousand * col("total_readings")
    )


def crosswalk_gaps(wastewater_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Return the sites that need a crosswalk entry because they have valid readings that map to no county.

    ``suggested_fips`` is the most frequent county code among the site's other readings, if any.
    """
    fips = col("fips")
    return (
        valid_readings(wastewater_df, "key_plot_id")
        .groupBy("key_plot_id", county_code("county_fips").alias("fips"))
        .agg(count("*").alias("readings"), F.max("date_end").alias("last_date"))
        .groupBy("key_plot_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum(when(fips.isNull(), col("readings"))).alias("lost_readings"),
            F.max(when(fips.isNull(), col("last_date"))).alias("last_lost_date"),
            min_by(
                fips, when(all_not_null(fips), struct(-col("readings"), fips))
            ).alias("suggested_fips"),
        )
        .filter(all_not_null("lost_readings"))
        .join(
            crosswalk_df.filter(all_not_null("sup_fips")).distinct(),
            "key_plot_id",
            "left_anti",
        )
    )
