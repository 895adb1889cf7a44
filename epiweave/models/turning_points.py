"""Peak and trough detection for county wastewater levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    lit,
    signum,
    struct,
    try_divide,
    unix_date,
    when,
)

from epiweave.functions.columns import all_not_null
from epiweave.functions.dates import DAYS_PER_WEEK
from epiweave.functions.geography import county_codes
from epiweave.functions.measures import clamp
from epiweave.functions.windows import SeriesWindow
from epiweave.plans.wastewater import MAX_PERCENTILE, compute_county_totals

SLOPE_DAYS = 14
SMOOTHING_DAYS = 5
MIN_DAYS_SAMPLED = 4
MIN_POINTS_PER_WEEK = 2.0
MIN_T_STATISTIC = 3.5

_COUNTY = SeriesWindow(["fips"])


def county_daily_levels(wastewater: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return the daily mean ``level`` per normalized FIPS code. Shared sewersheds count towards each county."""
    return (
        compute_county_totals(wastewater.filter(all_not_null("date_end")), crosswalk)
        .withColumn("fips", explode(county_codes("fips")))
        .groupBy("fips", "date")
        .agg((F.sum("percentile_sum") / F.sum("readings")).alias("level"))
    )


def _with_local_regression(levels: DataFrame) -> DataFrame:
    """Add each day's ``smoothed`` level, and the ``slope`` and ``fit`` (R squared) of a centered rolling regression."""
    x = unix_date("date").cast("bigint")
    y = clamp(col("level"), 0, MAX_PERCENTILE)
    terms = {"sampled": lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    rolling_sums = {
        name: _COUNTY.sum_over_days(term, -SLOPE_DAYS, SLOPE_DAYS)
        for name, term in terms.items()
    }
    total, count = (
        _COUNTY.sum_over_days(term, -SMOOTHING_DAYS, SMOOTHING_DAYS)
        for term in (y, lit(1))
    )
    xx, xy, yy = (
        col("sampled") * col(a + b) - col(a) * col(b) for a, b in ("xx", "xy", "yy")
    )
    return levels.withColumns({**rolling_sums, "smoothed": total / count}).withColumns(
        {
            "slope": DAYS_PER_WEEK * try_divide(xy, xx),
            "fit": try_divide(xy * xy, xx * yy),
        }
    )


def turning_points(
    levels: DataFrame,
    min_slope: float = MIN_POINTS_PER_WEEK,
    min_t_statistic: float = MIN_T_STATISTIC,
) -> DataFrame:
    """Return one row per ``peak`` or ``trough``, with the slopes before and after it in points per week.

    A day is rising or falling if the regression slope over the two weeks on either side is both steep and
    significant. The direction is forward-filled through flat or noisy days until it reverses, so peaks
    and troughs alternate. The turning point is the most extreme smoothed level of the phase it ends.
    """
    slope = col("slope")
    r_squared = col("fit")
    sample_size = col("sampled")
    is_significant = (sample_size >= MIN_DAYS_SAMPLED) & (
        r_squared * (sample_size - 2) >= min_t_statistic**2 * (1 - r_squared)
    )
    extremum = F.max(
        struct(
            col("direction") * col("smoothed"), -unix_date("date"), "date", "smoothed"
        )
    )
    phases = (
        _with_local_regression(levels)
        .withColumn(
            "clear_slope", when(is_significant & (F.abs(slope) >= min_slope), slope)
        )
        .withColumn("direction", signum(_COUNTY.fill_forward("clear_slope")))
        .filter(all_not_null("direction"))
        .withColumn("flips", col("direction") != _COUNTY.previous("direction"))
        .withColumn("phase", count_if("flips").over(_COUNTY.so_far))
        .groupBy("fips", "phase")
        .agg(extremum.alias("extreme"), avg("clear_slope").alias("slope"))
    )
    return phases.select(
        "fips",
        "extreme.date",
        when(slope > 0, "peak").otherwise("trough").alias("turn"),
        col("extreme.smoothed").alias("level"),
        slope.alias("slope_before"),
        SeriesWindow(["fips"], ["phase"]).next("slope").alias("slope_after"),
    ).filter(all_not_null("slope_after"))
