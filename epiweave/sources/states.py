"""Built-in lookup table from postal code to jurisdiction name."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epiweave.functions.geography import NATION, NATION_CODE

# Postal codes of the fifty states and the District of Columbia.
STATES = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "DC": "District of Columbia",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}

# The territories that appear in the hospital feed, plus the national entry.
OTHER_JURISDICTIONS = {
    "AS": "American Samoa",
    "PR": "Puerto Rico",
    "VI": "US Virgin Islands",
    NATION_CODE: NATION,
}


def us_state_names(spark: SparkSession) -> DataFrame:
    """Return the 55 built-in jurisdictions with the schema of the ``state_names`` table."""
    names = STATES | OTHER_JURISDICTIONS
    rows = [
        {"code": code, "state_name": name, "is_state": code in STATES}
        for code, name in names.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
