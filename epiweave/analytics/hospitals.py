"""Hospital utilization: ICU strain, top counties by admission rate and admissions rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    desc,
    row_number,
    struct,
)

from epiweave.functions.columns import all_not_null
from epiweave.functions.dates import DAYS_PER_WEEK
from epiweave.functions.measures import lenient_sum, strict_sum
from epiweave.functions.windows import SeriesWindow
from epiweave.operators.groups import with_national_total
from epiweave.operators.series import find_consecutive_runs
from epiweave.plans.county import current_admissions
from epiweave.plans.state import BED_MEASURES
from epiweave.workspace import materialize


def icu_strain_episodes(hospital: DataFrame, min_occupancy_pct: int = 90) -> DataFrame:
    """Find consecutive days of high ICU occupancy per jurisdiction, with peak occupancy and minimum available beds."""
    total = col(BED_MEASURES["icu_total"])
    used = col(BED_MEASURES["icu_used"])
    high_occupancy = (
        hospital.filter(
            all_not_null("date", "state")
            & (total > 0)
            & (100 * used >= min_occupancy_pct * total)
        )
        .groupBy(col("state").alias("state_code"), "date")
        .agg(F.max(used / total).alias("share"), F.min(total - used).alias("available"))
    )
    return find_consecutive_runs(
        high_occupancy,
        SeriesWindow(["state_code"]),
        F.max("share").alias("peak_share"),
        F.min("available").alias("min_available"),
    )


def top_counties(hospital_county: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's ``top_n`` counties by admission rate, with their rank in the previous week.

    Avoids fully ranking any week: Spark applies the ``top_n`` limit before the shuffle, and a top county's
    previous rank is the count of counties that sorted at or ahead of it that week.
    """
    rate_col = "admissions_per_100k"
    rates = current_admissions(hospital_county).filter(
        all_not_null("date", "fips", rate_col)
    )
    rates = materialize(
        rates.groupBy("date", "fips").agg(F.max(rate_col).alias(rate_col)), "rates"
    )
    position = row_number().over(
        Window.partitionBy("date").orderBy(desc(rate_col), "fips")
    )
    top_ranked = materialize(
        rates.withColumn("position", position).filter(col("position") <= top_n),
        "leaders",
    )

    sort_key = struct((0.0 - col(rate_col)).alias("shortfall"), "fips")
    prev_week = rates.select(
        date_add("date", DAYS_PER_WEEK).alias("date"),
        "fips",
        sort_key.alias("standing"),
    )
    prev_sort_keys = prev_week.select("date", col("standing").alias("rival"))
    # Safe to broadcast: at most ``top_n`` rows per calendar week, regardless of the number of counties.
    top_prev_week = prev_week.join(broadcast(top_ranked), ["date", "fips"], "left_semi")
    prev_ranks = (
        prev_sort_keys.join(broadcast(top_prev_week), "date")
        .filter(col("rival") <= col("standing"))
        .groupBy("date", "fips")
        .agg(count("*").alias("previous_position"))
    )
    return top_ranked.join(prev_ranks, ["date", "fips"], "left").select(
        "date", "position", "fips", rate_col, "previous_position"
    )


def admissions_by_state(hospital_county: DataFrame) -> DataFrame:
    """Roll up weekly county admissions to state and national totals, with null-propagating and null-skipping sums."""
    admissions = col("total_adm_all_covid_confirmed")
    return with_national_total(
        hospital_county.withColumnRenamed("week_end_date", "date"),
        count("*").alias("reports"),
        count_if(admissions.isNull()).alias("missing"),
        strict_sum(admissions).alias("sum_strict"),
        lenient_sum(admissions).alias("sum_skip_null"),
        period="date",
        geography="state",
    )
