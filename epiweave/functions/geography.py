"""Column expressions for county FIPS codes, location labels and distances."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    asin,
    cos,
    greatest,
    left,
    length,
    lit,
    lpad,
    radians,
    sin,
    split,
    sqrt,
    transform,
    translate,
    trim,
    when,
)

from epiweave.functions.columns import ColumnOrName, as_column, concat_label

NATION = "United States"
NATION_CODE = "US"
COUNTY_CODE_WIDTH = 5
EARTH_RADIUS_KM = 6371.0


def county_code(text: ColumnOrName) -> Column:
    """Normalize FIPS codes that spreadsheets converted to numbers: ``7001`` and ``7001.0`` become ``07001``.

    Longer strings, such as lists of codes, are never truncated.
    """
    text = as_column(text)
    stripped = when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)
    return lpad(stripped, greatest(length(stripped), lit(COUNTY_CODE_WIDTH)), "0")


def county_codes(listing: ColumnOrName) -> Column:
    """Parse a comma-separated list into an array of distinct, normalized county codes."""
    listing = trim(listing)
    raw_codes = array_remove(
        transform(split(listing, ","), lambda code: trim(code)), ""
    )
    # Fast path: most lists contain a single code and can skip the slower array functions.
    single_code = when(
        (listing != "") & ~listing.contains(","), array(county_code(listing))
    )
    return single_code.otherwise(array_distinct(transform(raw_codes, county_code)))


def county_label(county: ColumnOrName, state: ColumnOrName) -> Column:
    """Build the "county, state" label displayed in dashboards."""
    return concat_label(", ", county, state)


def panel_key(date: ColumnOrName, geography: ColumnOrName) -> Column:
    """Build a single string join key for a panel row, for tools that cannot join on two columns."""
    return concat_label(" ", date, geography)


def normalize_name(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase ASCII letters for approximate name matching."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in kilometers between two points given in degrees."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lon_term = (
        cos(radians(lat_a)) * cos(radians(lat_b)) * sin(radians(lon_b - lon_a) / 2) ** 2
    )
    half_chord = sqrt(lat_term + lon_term)
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
