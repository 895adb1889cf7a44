"""Wastewater as a leading indicator of hospital admissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    regr_slope,
    when,
)

from epiweave.functions.geography import county_code
from epiweave.functions.measures import correlation, has_multiple_values
from epiweave.functions.windows import SeriesWindow
from epiweave.operators.joins import union_tables, with_state_name
from epiweave.plans.county import current_admissions
from epiweave.plans.wastewater import add_date_and_state, valid_readings

LEAD_DAYS = (0, 7, 14, 21, 28)

# Lookback window for the predictor: readings taken 7 to 13 days before a hospital report.
SIGNAL_DAYS = range(7, 14)


def lead_lag(
    wastewater: DataFrame,
    hospital: DataFrame,
    state_names: DataFrame,
    lead_days: Sequence[int] = LEAD_DAYS,
    min_pairs: int = 30,
) -> DataFrame:
    """Correlate each state's daily wastewater level with later adult admissions, for each offset in ``lead_days``."""
    levels = (
        add_date_and_state(valid_readings(wastewater))
        .groupBy("state_name", "date")
        .agg(avg("percentile").alias("x"))
    )
    admissions = hospital.select(
        col("state").alias("state_code"),
        "date",
        col("previous_day_admission_adult_covid_confirmed").alias("y"),
    )
    return (
        levels.withColumn("lead_days", explode(lit(list(lead_days))))
        .withColumn("date", date_add("date", col("lead_days")))
        .join(
            with_state_name(admissions.dropna().distinct(), state_names),
            ["state_name", "date"],
        )
        .groupBy("state_name", "lead_days")
        .agg(count("*").alias("pairs"), correlation("x", "y").alias("correlation"))
        .filter(col("pairs") >= min_pairs)
    )


def _county_readings(wastewater: DataFrame) -> DataFrame:
    readings = valid_readings(wastewater, "county_fips", "date_end")
    return readings.withColumns(
        {"fips": county_code("county_fips"), "sample_date": col("date_end")}
    )


def _aggregate_daily_readings(readings: DataFrame, *extra_group_cols: str) -> DataFrame:
    return readings.groupBy("fips", "sample_date", *extra_group_cols).agg(
        F.sum("percentile").alias("percentile_sum"), count("*").alias("readings")
    )


def join_wastewater_asof(
    hospital_county: DataFrame, wastewater: DataFrame
) -> DataFrame:
    """As-of join each county's weekly report to the latest wastewater level received by the report date.

    Readings and reports are unioned into one timeline per county, where a running maximum gives the latest
    sample date. This avoids joining each report to its county's full history.
    """
    available_date = greatest("date_end", col("received_at").cast("date"))
    readings = _county_readings(wastewater).withColumn("known_on", available_date)
    reports = (
        current_admissions(hospital_county)
        .select("fips", "date", lit(True).alias("is_report"))
        .dropna()
    )
    latest_sample_dates = (
        union_tables(
            [
                reports,
                readings.select("fips", col("known_on").alias("date"), "sample_date"),
            ]
        )
        .groupBy("fips", "date")
        .agg(
            F.max("sample_date").alias("arrived"),
            bool_or("is_report").alias("is_report"),
        )
        .withColumn("sample_date", F.max("arrived").over(SeriesWindow(["fips"]).so_far))
        .filter("is_report")
    )
    is_available = col("known_on") <= col("date")
    mean = F.sum(when(is_available, col("percentile_sum"))) / F.sum(
        when(is_available, col("readings"))
    )
    return (
        latest_sample_dates.join(
            _aggregate_daily_readings(readings, "known_on"),
            ["fips", "sample_date"],
            "left",
        )
        .groupBy("date", "fips", "sample_date")
        .agg(mean.alias("ww_percentile"))
        .withColumn("age_days", datediff("date", "sample_date"))
    )


def fit_admissions(
    hospital_legacy: DataFrame, wastewater: DataFrame, min_pairs: int = 10
) -> DataFrame:
    """Fit a per-county least-squares regression of admission rate on the previous week's wastewater level."""
    reports = hospital_legacy.select(
        "county_fips",
        "date_updated",
        col("covid_hospital_admissions_per_100k").alias("y"),
    )
    pairs = (
        reports.dropna()
        .distinct()
        .withColumn("fips", county_code("county_fips"))
        .withColumn(
            "sample_date",
            explode(array(*(date_sub("date_updated", days) for days in SIGNAL_DAYS))),
        )
        .join(
            _aggregate_daily_readings(_county_readings(wastewater)),
            ["fips", "sample_date"],
        )
        .groupBy("fips", *reports.columns)
        .agg((F.sum("percentile_sum") / F.sum("readings")).alias("x"))
    )
    slope = when(has_multiple_values("y"), regr_slope("y", "x")).otherwise(0.0)
    return (
        pairs.groupBy("fips")
        .agg(
            count("*").alias("pairs"),
            slope.alias("slope"),
            (avg("y") - slope * avg("x")).alias("intercept"),
            (correlation("x", "y") ** 2).alias("r_squared"),
            has_multiple_values("x").alias("has_spread"),
        )
        .filter(col("has_spread") & (col("pairs") >= min_pairs))
        .drop("has_spread")
    )
