"""Population coverage of wastewater sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, try_divide, when

from epiweave.functions.dates import week_ending
from epiweave.functions.geography import county_code, county_codes
from epiweave.functions.measures import lenient_sum
from epiweave.operators.groups import with_national_total
from epiweave.operators.joins import union_tables
from epiweave.plans.wastewater import valid_readings
from epiweave.workspace import materialize

_COVERAGE_METRICS = ("counties", "covered_counties", "population", "covered_population")


def population_coverage(
    county_directory: DataFrame, wastewater: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Compute county and population coverage, by state and nationally, for each week with a valid reading.

    A reading covers its listed counties, falling back to its site's crosswalk counties if the list is null. Each
    county is counted once per week, with zero population if ``county_directory`` has none for it.
    """
    fallback_site = when(col("county_fips").isNull(), col("key_plot_id")).alias(
        "key_plot_id"
    )
    sampled = valid_readings(wastewater, "date_end").select(
        week_ending("date_end").alias("week"), "county_fips", fallback_site
    )
    sampled = materialize(sampled.distinct(), "sampled")
    listed_fips = sampled.select(
        "week", explode(county_codes("county_fips")).alias("fips")
    )
    crosswalk_fips = sampled.join(crosswalk.distinct(), "key_plot_id").select(
        "week", county_code("sup_fips").alias("fips")
    )

    counties = materialize(
        county_directory.select("fips", "state_name", "population"), "counties"
    )
    covered = (
        union_tables([listed_fips, crosswalk_fips])
        .distinct()
        .join(counties, "fips")
        .groupBy("week", "state_name")
    )
    state_totals = counties.groupBy("state_name").agg(*_county_population_aggs())
    weeks = sampled.agg(collect_set("week")).scalar()
    weekly_state_totals = (
        state_totals.withColumn("weeks", weeks)
        .withColumn("week", explode("weeks"))
        .drop("weeks")
    )

    totals = with_national_total(
        union_tables(
            [weekly_state_totals, covered.agg(*_county_population_aggs("covered_"))]
        ),
        *(lenient_sum(name).alias(name) for name in _COVERAGE_METRICS),
        period="week",
        geography="state_name",
    )
    return totals.withColumn(
        "covered_share", try_divide("covered_population", "population")
    )


def _county_population_aggs(prefix: str = "") -> list[Column]:
    return [
        count("*").alias(f"{prefix}counties"),
        F.sum("population").alias(f"{prefix}population"),
    ]
