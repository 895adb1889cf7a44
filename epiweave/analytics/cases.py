"""Peak detection and monotonic correction for cumulative county case series, using per-row array operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    date_add,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    transform,
)

from epiweave.concurrency import spread
from epiweave.functions.columns import is_not_true
from epiweave.functions.dates import DAYS_PER_WEEK, date_array
from epiweave.functions.sequences import isotonic_fit
from epiweave.operators.wide import (
    COUNTS,
    full_date_range,
    available_dates,
    pack_days,
    rise,
)

WAVE_DAYS = 28


def find_wave_peaks(wide_df: DataFrame, window_days: int = WAVE_DAYS) -> DataFrame:
    """Find the dates on which a county's weekly cases are the highest within ``window_days`` days on either side.

    Ties resolve to the first day of a plateau, and null values are ignored.
    """
    dates = full_date_range(wide_df)
    weekly, peaks = col("weekly"), col("peaks")

    def is_peak(index: Column) -> Column:
        value = get(weekly, index)
        before = F.slice(
            weekly,
            greatest(index - window_days, lit(0)) + 1,
            least(index, lit(window_days)),
        )
        after = F.slice(weekly, index + 2, window_days)
        # Check the two adjacent values first so that most days short-circuit before the slices are evaluated.
        is_local_max = is_not_true(get(weekly, index - 1) >= value) & is_not_true(
            get(weekly, index + 1) > value
        )
        return (
            (value > 0)
            & is_local_max
            & is_not_true(array_max(before) >= value)
            & is_not_true(array_max(after) > value)
        )

    return (
        spread(pack_days(wide_df, "uid", days=dates))
        .select(
            "uid",
            transform(COUNTS, lambda _, index: rise(index, DAYS_PER_WEEK)).alias(
                "weekly"
            ),
        )
        .withColumn("peaks", F.filter(sequence(lit(0), size(weekly) - 1), is_peak))
        .select("*", posexplode_outer(peaks).alias("earlier_peaks", "index"))
        .filter(col("index").isNotNull())
        .select(
            "uid",
            (col("earlier_peaks") + 1).alias("wave"),
            date_add(lit(dates[0]), col("index")).alias("peak_date"),
            get(weekly, col("index")).alias("weekly_cases"),
            (col("index") - get(peaks, col("earlier_peaks") - 1)).alias(
                "days_since_previous"
            ),
        )
    )


def fit_monotonic_counts(wide_df: DataFrame) -> DataFrame:
    """Return each reported cumulative count with its non-decreasing fit from isotonic regression."""
    daily_counts = arrays_zip(
        date_array(available_dates(wide_df)).alias("date"), col(COUNTS).alias("cases")
    )
    return (
        spread(pack_days(wide_df, "uid"))
        .select(
            "uid",
            F.filter(daily_counts, lambda x: x["cases"].isNotNull()).alias("cells"),
        )
        .select("uid", "cells.date", "cells.cases")
        .withColumn("repaired", isotonic_fit(col("cases")))
        .select("uid", inline(arrays_zip("date", "cases", "repaired")))
    )
