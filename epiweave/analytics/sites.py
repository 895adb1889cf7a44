"""Per-site wastewater time series analysis: trends, gap filling and outlier detection.

Inputs come from :func:`epiweave.plans.wastewater.get_site_daily_max`, with one row per site and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    get,
    inline,
    shiftright,
    sort_array,
    struct,
    unix_date,
)

from epiweave.concurrency import repartition_by_input_size
from epiweave.functions.sequences import exponential_smoothing
from epiweave.operators.series import complete_calendar
from epiweave.plans.wastewater import SITE_SERIES


def rolling_trend(daily_df: DataFrame) -> DataFrame:
    """Add each site's seven-row rolling mean and its percent change from seven rows earlier."""
    rolling_mean_df = daily_df.withColumn(
        "mean7", SITE_SERIES.rolling_mean("percentile", 7)
    )
    return rolling_mean_df.withColumn(
        "pct_change", SITE_SERIES.percent_change("mean7", 7)
    )


def fill_calendar(daily_df: DataFrame, as_of: dt.date) -> DataFrame:
    """Return one row per site and day through ``as_of``, with forward- and backward-filled values."""
    # Compute both fills before adding the missing dates, so the added rows never need sorting.
    fill_cols = {
        "filled_forward": col("percentile"),
        "filled_backward": SITE_SERIES.next("percentile"),
    }
    calendar_df = complete_calendar(
        daily_df.withColumns(fill_cols),
        SITE_SERIES,
        through=as_of,
        carry=list(fill_cols),
    )
    return calendar_df.withColumn(
        "filled_backward", coalesce("percentile", "filled_backward")
    )


def find_outliers(
    daily_df: DataFrame, days: int = 7, min_values: int = 5, max_deviation: float = 25
) -> DataFrame:
    """Return values more than ``max_deviation`` from the site's centered rolling median (+/- ``days`` days)."""
    sorted_values = sort_array("nearby")
    size = F.size("nearby")
    median = (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
    return (
        daily_df.withColumn(
            "nearby", collect_list("percentile").over(SITE_SERIES.days(-days, days))
        )
        .select(
            "key_plot_id",
            "date",
            "percentile",
            median.alias("window_median"),
            size.alias("window_days"),
        )
        .filter(col("window_days") >= min_values)
        .filter(F.abs(col("percentile") - col("window_median")) > max_deviation)
    )


def smoothed(daily_df: DataFrame, daily_decay: float = 0.75) -> DataFrame:
    """Apply exponential smoothing per site, giving earlier values less weight after longer gaps."""
    series = sort_array(
        collect_list(struct(unix_date("date").alias("day"), "percentile"))
    )
    return (
        repartition_by_input_size(daily_df, "key_plot_id")
        .groupBy("key_plot_id")
        .agg(series.alias("series"))
        .select("key_plot_id", "series.day", "series.percentile")
        .withColumn(
            "smoothed",
            exponential_smoothing(col("percentile"), col("day"), daily_decay),
        )
        .select("key_plot_id", inline(arrays_zip("day", "percentile", "smoothed")))
        .select(
            "key_plot_id",
            date_from_unix_date("day").alias("date"),
            "percentile",
            "smoothed",
        )
    )
