"""County dimension table: one record per county in any feed, with attributes for dashboard maps and filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    concat_ws,
    count_distinct,
    explode,
    lit,
    struct,
    unix_date,
    when,
)

from epiweave.functions.columns import all_not_null
from epiweave.functions.geography import county_code, county_codes
from epiweave.operators.joins import union_tables
from epiweave.sinks.extract import ExtractLayout
from epiweave.sources.feeds import (
    CASES_COUNTY_WIDE,
    HOSPITAL_COUNTY,
    HOSPITAL_COUNTY_LEGACY,
    SITE_CROSSWALK,
    WASTEWATER,
    Feed,
    FeedReader,
)

LAYOUT = ExtractLayout(order_by=["fips"])

# Feeds that supply county attributes, highest priority first.
_FEED_PRIORITY = (HOSPITAL_COUNTY, HOSPITAL_COUNTY_LEGACY, CASES_COUNTY_WIDE)
_ATTRIBUTE_COLUMNS = ("county_name", "state_name", "population", "position")


def _county_records_by_feed(read: FeedReader) -> dict[Feed, DataFrame]:
    """Return each feed's county records. Within a feed, the row with the lowest ``turn`` takes precedence."""
    lat = col("lat")
    long = col("long_")
    population = col("county_population")
    has_valid_coordinates = (
        lat.between(-90, 90) & long.between(-180, 180) & ((lat != 0) | (long != 0))
    )

    def read_hospital_records(
        feed: Feed, fips_col: str, *extra_cols: Column
    ) -> DataFrame:
        name_cols = col("county").alias("county_name"), col("state").alias("state_name")
        recency_sort_key = (-unix_date(feed.date)).alias("turn")
        return read(feed).select(
            county_code(fips_col).alias("fips"),
            recency_sort_key,
            *name_cols,
            *extra_cols,
        )

    fips_lists_df = read(WASTEWATER).select("county_fips").distinct()
    return {
        CASES_COUNTY_WIDE: read(CASES_COUNTY_WIDE).select(
            county_code("fips").alias("fips"),
            col("uid").alias("turn"),
            col("admin2").alias("county_name"),
            col("province_state").alias("state_name"),
            when(has_valid_coordinates, struct(lat, long)).alias("position"),
        ),
        HOSPITAL_COUNTY: read_hospital_records(HOSPITAL_COUNTY, "fips_code"),
        HOSPITAL_COUNTY_LEGACY: read_hospital_records(
            HOSPITAL_COUNTY_LEGACY,
            "county_fips",
            when(population > 0, population).alias("population"),
        ),
        SITE_CROSSWALK: read(SITE_CROSSWALK).select(
            county_code("sup_fips").alias("fips")
        ),
        WASTEWATER: fips_lists_df.select(
            explode(county_codes("county_fips")).alias("fips")
        ),
    }


def county_directory(read: FeedReader) -> DataFrame:
    """Return each county's name, state, population, coordinates, distinct name count and source ``feeds``.

    Each attribute is resolved independently to its first non-null value in priority order: the current hospital
    feed, then the legacy one (both newest first, null dates last), then the case feed by ascending ``uid``.
    Ties are broken by the smallest value.
    """
    records_by_feed = _county_records_by_feed(read)
    feed = col("feed")
    records_df = union_tables(
        df.withColumn("feed", lit(source.name))
        for source, df in records_by_feed.items()
    )
    variants_df = (
        records_df.filter(all_not_null("fips"))
        .groupBy("fips", "feed", *_ATTRIBUTE_COLUMNS)
        .agg(F.min("turn").alias("turn"))
    )
    priority = array_position(
        array(*(lit(source.name) for source in _FEED_PRIORITY)), feed
    )

    def resolve_attribute(attribute: str) -> Column:
        sort_key = struct(priority, col("turn").isNull(), "turn", attribute)
        return F.min(when(all_not_null(attribute), sort_key))[attribute].alias(
            attribute
        )

    feeds = concat_ws(
        ",",
        *(
            when(bool_or(feed == source.name), source.name)
            for source in records_by_feed
        ),
    )
    name_count = count_distinct("county_name").alias("name_count")
    counties_df = variants_df.groupBy("fips").agg(
        *map(resolve_attribute, _ATTRIBUTE_COLUMNS), name_count, feeds.alias("feeds")
    )
    return counties_df.select(
        "fips",
        "county_name",
        "state_name",
        "population",
        "position.*",
        "name_count",
        "feeds",
    )
