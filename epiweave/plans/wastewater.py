"""Clean wastewater readings and aggregate them at site, county, state and national level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when

from epiweave.functions.columns import all_not_null, recode
from epiweave.functions.geography import county_code
from epiweave.functions.windows import SeriesWindow
from epiweave.operators.copies import COPIES, count_copies
from epiweave.operators.groups import with_national_total

# Sites report the sentinel value 999 until they have enough history to compute a percentile.
MAX_PERCENTILE = 100

# Cities that report separately from their state.
CITY_STATES = {"New York City": "New York", "Houston": "Texas"}

SITE_SERIES = SeriesWindow(["key_plot_id"])

# Additive columns returned by compute_county_totals.
TOTALS = ("readings", "percentile_sum", "changes", "change_sum")


def is_valid() -> Column:
    """Return true for a valid percentile, false for a sentinel value and null for a missing value."""
    return col("percentile") <= MAX_PERCENTILE


def valid_readings(wastewater: DataFrame, *required_columns: str) -> DataFrame:
    """Return readings with a valid percentile and no nulls in ``required_columns``."""
    valid_df = wastewater.filter(is_valid())
    return (
        valid_df.filter(all_not_null(*required_columns))
        if required_columns
        else valid_df
    )


def add_date_and_state(readings: DataFrame) -> DataFrame:
    """Add the ``date`` and ``state_name`` that readings are reported under."""
    state_name = recode("reporting_jurisdiction", CITY_STATES)
    return readings.withColumns({"date": col("date_end"), "state_name": state_name})


def get_site_daily_max(wastewater: DataFrame) -> DataFrame:
    """Resolve duplicates and revisions by taking the maximum valid percentile per site and day."""
    return (
        valid_readings(wastewater, "key_plot_id", "date_end")
        .groupBy("key_plot_id", col("date_end").alias("date"))
        .agg(F.max("percentile").alias("percentile"))
    )


def compute_state_national_means(wastewater: DataFrame) -> DataFrame:
    """Compute the daily mean percent change and percentile per state and nationally.

    The national mean averages individual readings, not state means.
    """
    return with_national_total(
        add_date_and_state(valid_readings(wastewater)),
        avg("ptc_15d").alias("ww_pct_change"),
        avg("percentile").alias("ww_percentile"),
        period="date",
        geography="state_name",
    )


def impute_county_codes(readings: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add ``fips`` and ``fips_source``, using the reported code and falling back to the crosswalk.

    The join repeats a reading for each crosswalk row that matches its site.
    """
    source = (
        when(all_not_null("county_fips"), "reported")
        .when(all_not_null("sup_fips"), "crosswalk")
        .otherwise("none")
    )
    return readings.join(crosswalk, "key_plot_id", "left").withColumns(
        {
            "fips": coalesce(county_code("county_fips"), "sup_fips"),
            "fips_source": source,
        }
    )


def compute_county_contributions(
    wastewater: DataFrame, crosswalk: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Compute each valid reading's contribution to the totals for its date and imputed county code.

    Duplicate crosswalk rows increase a reading's weight instead of fanning out the join.
    """
    weight = coalesce(COPIES, lit(1))
    return impute_county_codes(
        valid_readings(wastewater), count_copies(crosswalk)
    ).select(
        col("date_end").alias("date"),
        "fips",
        weight.alias("readings"),
        (weight * col("percentile")).alias("percentile_sum"),
        when(all_not_null("ptc_15d"), weight).alias("changes"),
        (weight * col("ptc_15d")).alias("change_sum"),
        *extra_columns,
    )


def aggregate_totals(contributions: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum contributions, previously computed totals, or both by date and county."""
    return contributions.groupBy("date", "fips").agg(
        *(F.sum(name).alias(name) for name in TOTALS), *extra_aggregates
    )


def compute_county_totals(wastewater: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count and sum valid readings by date and county. Unlike means, these are additive across loads."""
    return aggregate_totals(compute_county_contributions(wastewater, crosswalk))


def with_means(totals: DataFrame) -> DataFrame:
    """Add ``ww_pct_change`` and ``ww_percentile`` to county totals."""
    return totals.withColumns(
        {
            "ww_pct_change": col("change_sum") / col("changes"),
            "ww_percentile": col("percentile_sum") / col("readings"),
        }
    )


def county_means(wastewater: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compute the daily mean percent change and percentile per county code.

    A value that lists multiple counties is treated as a single code.
    """
    return with_means(compute_county_totals(wastewater, crosswalk)).select(
        "date", "fips", "ww_pct_change", "ww_percentile"
    )
