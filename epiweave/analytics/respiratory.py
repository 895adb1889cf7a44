"""Seasonal burden and demographic rate ratios for respiratory hospitalizations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, try_divide, unix_date

from epiweave.functions.columns import all_of, all_not_null
from epiweave.functions.dates import season
from epiweave.plans.respiratory import REPORT_KEY, zero_missing_rates

WEEK = "week_ending_date"
DEMOGRAPHICS = ("age_group", "sex", "race_ethnicity")
OVERALL = "Overall"


def weekly_rates(reports: DataFrame) -> DataFrame:
    """Return the maximum rate per report key, dropping rows with a null key column."""
    valid_reports = zero_missing_rates(reports.filter(all_not_null(*REPORT_KEY)))
    return valid_reports.groupBy(*REPORT_KEY).agg(
        F.max("weekly_rate").alias("weekly_rate")
    )


def season_burden(reports: DataFrame) -> DataFrame:
    """Compute each season's cumulative rate, peak rate and earliest peak week, per stratum, site and network."""
    return (
        weekly_rates(reports)
        .groupBy(
            season(WEEK).alias("season"), *(name for name in REPORT_KEY if name != WEEK)
        )
        .agg(
            count("*").cast("int").alias("weeks"),
            F.sum("weekly_rate").alias("cumulative_rate"),
            F.max("weekly_rate").alias("peak_rate"),
            max_by(WEEK, struct("weekly_rate", -unix_date(WEEK))).alias("peak_week"),
        )
    )


def rate_ratios(reports: DataFrame) -> DataFrame:
    """Compute the ratio of each group's weekly rate to the overall rate for the same site and network."""
    rates = weekly_rates(reports)
    is_overall = all_of(col(name) == OVERALL for name in DEMOGRAPHICS)
    join_keys = [name for name in REPORT_KEY if name not in DEMOGRAPHICS]
    overall_rates = rates.filter(is_overall).select(
        *join_keys, col("weekly_rate").alias("overall_rate")
    )
    return (
        rates.filter(~is_overall)
        .join(overall_rates, join_keys, "left")
        .select(
            *rates.columns,
            "overall_rate",
            try_divide("weekly_rate", "overall_rate").alias("rate_ratio"),
        )
    )
