"""Estimate each county's daily effective reproduction number.

Follows Cori et al., "A New Framework and Software to Estimate Time-Varying Reproduction Numbers
During Epidemics" (2013): expected weekly cases are R times the infectiousness of earlier cases,
which gives R a gamma posterior. County counts are overdispersed relative to the paper's Poisson
model, so the likelihood is down-weighted by each county's recent dispersion.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    get,
    greatest,
    last,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from epiweave.functions.columns import all_not_null, is_not_true
from epiweave.functions.dates import DAYS_PER_WEEK
from epiweave.functions.geography import county_code
from epiweave.functions.windows import SeriesWindow
from epiweave.operators.wide import COUNTS, full_date_range, explode_days

SERIAL_INTERVAL_MEAN_DAYS = 4.0
SERIAL_INTERVAL_SD_DAYS = 2.5
SERIAL_INTERVAL_MAX_DAYS = 14

# A gamma prior with mean 1 and standard deviation 1.
PRIOR_SHAPE = PRIOR_RATE = 1.0

DISPERSION_DAYS = 28

# A day is treated as a reporting backlog rather than an outbreak if its cases exceed the daily maximum of the
# surrounding weeks times this factor, plus this margin.
BACKLOG_FACTOR, BACKLOG_MARGIN = 2.5, 20

_COUNTY = SeriesWindow(["uid"])


def serial_interval(
    mean: float = SERIAL_INTERVAL_MEAN_DAYS, sd: float = SERIAL_INTERVAL_SD_DAYS
) -> list[float]:
    """Return the serial interval probabilities for lags of 1, 2, ... days, from a discretised gamma density."""
    shape, rate = (mean / sd) ** 2, mean / sd**2
    density = [
        day ** (shape - 1) * math.exp(-rate * day)
        for day in range(1, SERIAL_INTERVAL_MAX_DAYS + 1)
    ]
    return [value / sum(density) for value in density]


def _daily_increments(wide_df: DataFrame) -> DataFrame:
    """Convert cumulative counts to daily increments, interpolating over missing days and one-day spikes or dips."""
    yesterday, today, tomorrow = (
        get(COUNTS, col("index") + offset) for offset in (-1, 0, 1)
    )
    despiked = when(
        is_not_true((yesterday <= tomorrow) & ~today.between(yesterday, tomorrow)),
        today,
    )
    report = when(all_not_null("despiked"), struct("index", "despiked"))
    after = col("after")
    before = col("before")
    return (
        explode_days(
            wide_df,
            "uid",
            county_code("fips").alias("fips"),
            days=full_date_range(wide_df),
        )
        .select(
            "uid",
            "fips",
            "date",
            "index",
            all_not_null(today).alias("is_reported"),
            despiked.alias("despiked"),
        )
        .withColumn("after", _COUNTY.fill_backward(report))
        .withColumn("before", last(report, ignorenulls=True).over(_COUNTY.earlier))
        .withColumn(
            "rise",
            (after["despiked"] - before["despiked"])
            / (after["index"] - before["index"]),
        )
    )


def _weekly_cases(wide_df: DataFrame) -> DataFrame:
    """Compute the trailing 7-day case total for each day.

    A persistent drop is a data correction and a persistent jump is a backlog. Neither reflects the day's true
    cases, so they are imputed from the same weekday in the adjacent weeks, which also handles weekly reporting.
    """
    increment = col("rise")
    window_days = 2 * DAYS_PER_WEEK
    # Exclude the nearest days, which may be part of the same backlog.
    frames = (
        _COUNTY.forwards.rowsBetween(-window_days, -4),
        _COUNTY.forwards.rowsBetween(4, window_days),
    )
    surrounding_max = greatest(*(F.max(increment).over(frame) for frame in frames))
    is_plausible = (increment >= 0) & is_not_true(
        increment > BACKLOG_FACTOR * surrounding_max + BACKLOG_MARGIN
    )
    prev_week, next_week = (
        _COUNTY.previous("cases", lag) for lag in (DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    imputed = coalesce((prev_week + next_week) / 2, prev_week, next_week, lit(0.0))
    return (
        _daily_increments(wide_df)
        .withColumn("cases", when(is_plausible, increment))
        .withColumn("cases", when(all_not_null(increment), coalesce("cases", imputed)))
        .withColumn(
            "weekly_cases",
            F.round(_COUNTY.rolling_sum("cases", DAYS_PER_WEEK)).cast("bigint"),
        )
    )


def _with_dispersion(weekly_df: DataFrame) -> DataFrame:
    """Add the overdispersion of recent weekly cases relative to Poisson counts, with a minimum of 1.

    It is estimated from second differences at daily and weekly lags. Weekly reporting inflates the
    daily estimate and a real turning point inflates the weekly one, so the smaller is used.
    """

    def estimate_dispersion(lag_days: int, poisson_variance: float) -> Column:
        sqrt_cases = [
            sqrt(_COUNTY.previous("weekly_cases", lag_days * i)) for i in range(3)
        ]
        return (
            sqrt_cases[0] - 2 * sqrt_cases[1] + sqrt_cases[2]
        ) ** 2 / poisson_variance

    estimates = {
        "by_day": estimate_dispersion(1, 1 / DAYS_PER_WEEK),
        "by_week": estimate_dispersion(DAYS_PER_WEEK, 1.5),
    }
    trailing_window = _COUNTY.forwards.rowsBetween(1 - DISPERSION_DAYS, 0)
    min_estimate = least(*(avg(name).over(trailing_window) for name in estimates))
    return weekly_df.withColumns(estimates).withColumn(
        "dispersion", greatest(min_estimate, lit(1.0))
    )


def _gamma_quantile(probability: float) -> Column:
    """Approximate a gamma quantile from the ``shape`` and ``rate`` columns (Wilson-Hilferty)."""
    variance = 1 / (9 * col("shape"))
    cube_root = 1 - variance + NormalDist().inv_cdf(probability) * sqrt(variance)
    return col("shape") / col("rate") * greatest(cube_root, lit(0.0)) ** 3


def reproduction_numbers(
    wide_df: DataFrame,
    interval_pmf: list[float] | None = None,
    credible_level: float = 0.95,
) -> DataFrame:
    """Estimate trailing 7-day R and its credible interval for each reported day, from a county's fourth week on.

    ``trend`` is ``growing`` or ``declining`` when the whole interval is above or below 1, and
    ``uncertain`` otherwise. Counties with few cases get a wide interval instead of being dropped.

    Args:
        interval_pmf: The serial interval distribution; defaults to :func:`serial_interval`.
    """
    lag_weights = enumerate(interval_pmf or serial_interval(), start=1)
    infectiousness = sum(
        weight * _COUNTY.previous("weekly_cases", lag) for lag, weight in lag_weights
    )
    tail_probability = (1 - credible_level) / 2
    trend = (
        when(col("r_lower") > 1, "growing")
        .when(col("r_upper") < 1, "declining")
        .otherwise("uncertain")
    )
    return (
        _with_dispersion(
            _weekly_cases(wide_df).withColumn("infectiousness", infectiousness)
        )
        .filter(col("is_reported") & all_not_null("weekly_cases", "infectiousness"))
        .withColumns(
            {
                "shape": PRIOR_SHAPE + col("weekly_cases") / col("dispersion"),
                "rate": PRIOR_RATE + col("infectiousness") / col("dispersion"),
            }
        )
        .select(
            "uid",
            "fips",
            "date",
            "weekly_cases",
            (col("shape") / col("rate")).alias("r_mean"),
            _gamma_quantile(tail_probability).alias("r_lower"),
            _gamma_quantile(1 - tail_probability).alias("r_upper"),
        )
        .withColumn("trend", trend)
    )
