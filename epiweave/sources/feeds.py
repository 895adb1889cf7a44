"""Schema definitions for the input feeds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from epiweave.operators.wide import day_column_name, day_columns


class FeedError(ValueError):
    """Raised when a feed is missing or lacks a required column."""


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed's declared schema.

    Attributes:
        name: Name of the feed's table or landing folder.
        columns: Mapping of column name to Spark type. All are nullable, and undeclared columns are ignored.
        key: Columns expected to uniquely identify a record.
        date: The record's date column, if any.
        optional: Columns that the extracts do not need; required only by the jobs that use them.
        aliases: Mapping of source header to column name, where they differ by more than case.
        wide: Whether the feed is in wide format, with an additional integer column per day.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str]
    date: str | None = None
    optional: Sequence[str] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    wide: bool = False

    @property
    def needed(self) -> dict[str, str]:
        """The required columns, mapped to their Spark types."""
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in self.optional
        }

    def type_of(self, column: str) -> str:
        """Return the Spark type of a declared column or day column."""
        return self.columns.get(column, "bigint")

    def match(self, headers: Sequence[str]) -> dict[str, str]:
        """Map each declared column and day column to its source header, in schema order."""
        header_by_column = {
            self.aliases.get(header.lower(), header.lower()): header
            for header in headers
        }
        days = (
            {
                day_column_name(day): header
                for day, header in day_columns(headers).items()
            }
            if self.wide
            else {}
        )
        missing = [name for name in self.needed if name not in header_by_column]
        if self.wide and not days:
            missing.append("day columns")
        if missing:
            raise FeedError(f"Feed {self.name} lacks {', '.join(missing)}")
        return {
            name: header_by_column[name]
            for name in self.columns
            if name in header_by_column
        } | days


# Returns a feed as a typed DataFrame, regardless of how the feeds are stored.
FeedReader = Callable[[Feed], DataFrame]


def with_feed_filter(reader: FeedReader, feed: Feed, condition: Column) -> FeedReader:
    """Wrap a reader to filter ``feed`` by ``condition``, leaving other feeds unfiltered."""
    return lambda requested: (
        reader(requested).filter(condition) if requested is feed else reader(requested)
    )


def with_received_cutoff(reader: FeedReader, cutoff_date: dt.date) -> FeedReader:
    """Wrap a reader to keep only rows received before ``cutoff_date``, for feeds that declare ``received_at``."""
    is_before_cutoff = col("received_at") < lit(cutoff_date).cast("timestamp_ntz")
    return lambda feed: (
        reader(feed).filter(is_before_cutoff)
        if "received_at" in feed.columns
        else reader(feed)
    )


HOSPITAL_STATE = Feed(
    "hospital_state",
    {
        "date": "date",
        "state": "string",
        "inpatient_beds": "bigint",
        "inpatient_beds_used": "bigint",
        "inpatient_beds_used_covid": "bigint",
        "total_staffed_adult_icu_beds": "bigint",
        "staffed_adult_icu_bed_occupancy": "bigint",
        "staffed_icu_adult_patients_confirmed_covid": "bigint",
        "previous_day_admission_adult_covid_confirmed": "bigint",
        "previous_day_admission_pediatric_covid_confirmed": "bigint",
    },
    key=("date", "state"),
    date="date",
)
DEATHS = Feed(
    "deaths",
    {
        "data_period_end": "date",
        "period_group": "string",
        "jurisdiction_residence": "string",
        "covid_deaths": "bigint",
        "covid_pct_of_total": "double",
    },
    key=("data_period_end", "period_group", "jurisdiction_residence"),
    date="data_period_end",
    aliases={"group": "period_group"},
)
WASTEWATER = Feed(
    "wastewater",
    {
        "date_end": "date",
        "key_plot_id": "string",
        "reporting_jurisdiction": "string",
        "county_fips": "string",
        "ptc_15d": "double",
        "percentile": "double",
        "population_served": "bigint",
        "note": "string",
        "received_at": "timestamp_ntz",
    },
    key=("date_end", "key_plot_id"),
    date="date_end",
    optional=("population_served", "note", "received_at"),
)
LAB_TESTS = Feed(
    "lab_tests",
    {
        "mmwrweek_end": "date",
        "level": "string",
        "posted": "date",
        "percent_pos": "double",
        "number_tested": "bigint",
    },
    key=("mmwrweek_end", "level", "posted"),
    date="mmwrweek_end",
)
CASES_STATE = Feed(
    "cases_state",
    {
        "end_date": "date",
        "state": "string",
        "new_cases": "bigint",
        "new_deaths": "bigint",
    },
    key=("end_date", "state"),
    date="end_date",
    optional=("new_deaths",),
)
HOSPITAL_COUNTY = Feed(
    "hospital_county",
    {
        "week_end_date": "date",
        "fips_code": "string",
        "county": "string",
        "state": "string",
        "total_adm_all_covid_confirmed": "double",
        "admissions_covid_confirmed": "double",
        "total_adm_all_covid_confirmed_per_100k": "double",
    },
    key=("week_end_date", "fips_code"),
    date="week_end_date",
)
HOSPITAL_COUNTY_LEGACY = Feed(
    "hospital_county_legacy",
    {
        "date_updated": "date",
        "county_fips": "string",
        "county": "string",
        "state": "string",
        "county_population": "bigint",
        "covid_hospital_admissions_per_100k": "double",
    },
    key=("date_updated", "county_fips"),
    date="date_updated",
)
RESPIRATORY = Feed(
    "respiratory",
    {
        "week_ending_date": "date",
        "age_group": "string",
        "sex": "string",
        "race_ethnicity": "string",
        "site": "string",
        "surveillance_network": "string",
        "weekly_rate": "double",
        "received_at": "timestamp_ntz",
    },
    key=(
        "week_ending_date",
        "age_group",
        "sex",
        "race_ethnicity",
        "site",
        "surveillance_network",
    ),
    date="week_ending_date",
    optional=("received_at",),
)
SITE_CROSSWALK = Feed(
    "site_crosswalk",
    {"key_plot_id": "string", "sup_fips": "string"},
    key=("key_plot_id",),
)
CASES_COUNTY_WIDE = Feed(
    "cases_county_wide",
    {
        "uid": "bigint",
        "iso2": "string",
        "iso3": "string",
        "code3": "bigint",
        "fips": "string",
        "admin2": "string",
        "province_state": "string",
        "country_region": "string",
        "lat": "double",
        "long_": "double",
        "combined_key": "string",
    },
    key=("fips",),
    optional=(
        "iso2",
        "iso3",
        "code3",
        "admin2",
        "province_state",
        "country_region",
        "lat",
        "long_",
        "combined_key",
    ),
    wide=True,
)

# The ten feeds delivered by upstream publishers.
PUBLISHED_FEEDS = (
    HOSPITAL_STATE,
    DEATHS,
    WASTEWATER,
    LAB_TESTS,
    CASES_STATE,
    HOSPITAL_COUNTY,
    HOSPITAL_COUNTY_LEGACY,
    RESPIRATORY,
    SITE_CROSSWALK,
    CASES_COUNTY_WIDE,
)

# Downloaded CSV pages, one whole file per row.
FEED_FILES = Feed(
    "feed_files",
    {
        "file_id": "bigint",
        "feed": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    key=("file_id",),
)
STATE_NAMES = Feed(
    "state_names",
    {"code": "string", "state_name": "string", "is_state": "boolean"},
    key=("code",),
)
