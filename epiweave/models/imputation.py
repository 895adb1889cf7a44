"""Impute wastewater levels for the days a site did not report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    datediff,
    length,
    lit,
    month,
    struct,
    when,
    zeroifnull,
)

from epiweave.concurrency import repartition_by_input_size
from epiweave.functions.columns import all_not_null
from epiweave.functions.measures import clamp
from epiweave.operators.series import complete_calendar
from epiweave.plans.wastewater import MAX_PERCENTILE, SITE_SERIES
from epiweave.workspace import materialize

# AR(1) coefficient: the fraction of a site's residual from the national trend that persists to the next day.
DAILY_PERSISTENCE = 0.98


def held_out_months() -> Column:
    """Flag about one month in ten as a validation holdout, with different months at different sites."""
    return (length("key_plot_id") + month("date")) % 10 == 0


def impute_levels(
    daily_df: DataFrame,
    hidden: Column | None = None,
    persistence: float = DAILY_PERSISTENCE,
) -> DataFrame:
    """Return one imputed row per missing or held-out day between a site's first and last reading.

    ``estimate`` is the sum of the site mean, the national trend on that day, and the site's residual,
    interpolated between the ends of the gap with an autoregressive bridge. ``baseline`` is the
    site mean alone, for comparison.

    Args:
        daily_df: One ``percentile`` per site and day.
        hidden: Flags values to hold out from the model; they are returned as ``actual``.
    """
    site_window = Window.partitionBy("key_plot_id")
    observed = col("percentile") if hidden is None else when(~hidden, col("percentile"))
    level = clamp(observed, 0, MAX_PERCENTILE)
    by_site = repartition_by_input_size(daily_df, *SITE_SERIES.by)
    anomalies = materialize(
        by_site.select(
            "key_plot_id",
            "date",
            col("percentile").alias("actual"),
            avg(observed).over(site_window).alias("baseline"),
            avg(level).over(site_window).alias("usual"),
            (level - avg(level).over(site_window)).alias("anomaly"),
        ).filter(all_not_null("baseline")),
        "site-anomalies",
    )
    # The national trend has one row per day, so broadcast it to avoid shuffling the site rows.
    national_trend = broadcast(
        anomalies.groupBy("date").agg(avg("anomaly").alias("wave"))
    )

    def with_national_trend(df: DataFrame) -> DataFrame:
        return df.join(national_trend, "date", "left").fillna({"wave": 0.0})

    # Compute gap endpoints before adding missing dates, so one sort suffices and the added rows are never sorted.
    dated_residual = when(
        all_not_null("anomaly"),
        struct("date", (col("anomaly") - col("wave")).alias("departure")),
    )
    endpoints = {
        "before": SITE_SERIES.fill_forward(dated_residual),
        "after": SITE_SERIES.next_present(dated_residual),
    }
    endpoints_df = (
        with_national_trend(repartition_by_input_size(anomalies, *SITE_SERIES.by))
        .withColumns(endpoints)
        .drop("wave")
    )
    calendar = complete_calendar(
        endpoints_df, SITE_SERIES, carry=["baseline", "usual", *endpoints]
    )

    estimate = col("usual") + col("wave") + _ar1_bridge_mean(persistence)
    return (
        with_national_trend(calendar)
        .filter(col("anomaly").isNull())
        .select(
            "key_plot_id",
            "date",
            "actual",
            "baseline",
            clamp(estimate, 0, MAX_PERCENTILE).alias("estimate"),
        )
    )


def _ar1_bridge_mean(persistence: float) -> Column:
    """Return the conditional mean of an AR(1) process, given its values ``before`` and ``after`` the row's date."""
    endpoints = ("before", "after")
    a, b = (
        zeroifnull(F.pow(lit(persistence), F.abs(datediff("date", f"{end}.date"))))
        for end in endpoints
    )
    before, after = (zeroifnull(f"{end}.departure") for end in endpoints)
    return (a * (1 - b**2) * before + b * (1 - a**2) * after) / (1 - (a * b) ** 2)
