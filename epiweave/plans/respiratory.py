"""The respiratory extract: weekly hospitalization rates by stratum, one column per network."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from epiweave.operators.crosstab import discover_categories, pivot_max
from epiweave.parameters import DEFAULTS, Parameters
from epiweave.sinks.extract import ExtractLayout
from epiweave.sources.feeds import RESPIRATORY, FeedReader

FEEDS = (RESPIRATORY,)
NETWORK = "surveillance_network"
ROW_KEY = ("week_ending_date", "age_group", "sex", "race_ethnicity", "site")
REPORT_KEY = (*ROW_KEY, NETWORK)

LAYOUT = ExtractLayout(order_by=ROW_KEY)


def zero_missing_rates(reports_df: DataFrame) -> DataFrame:
    """Fill null rates with zero. Unlike a missing report, a report without a rate means no admissions."""
    return reports_df.fillna({"weekly_rate": 0.0})


def rates_by(
    reports_df: DataFrame, pivot_col: str, pivot_values: Sequence[str] | None = None
) -> DataFrame:
    """Pivot on one of the report key columns, taking the maximum weekly rate.

    Args:
        pivot_values: Values to pivot into columns. Defaults to all distinct values of ``pivot_col``.
    """
    return pivot_max(
        zero_missing_rates(reports_df),
        "weekly_rate",
        by=[name for name in REPORT_KEY if name != pivot_col],
        category=pivot_col,
        categories=(
            discover_categories(reports_df, pivot_col)
            if pivot_values is None
            else pivot_values
        ),
    )


def extract_rows(read: FeedReader, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Return one row per week and stratum, taking the maximum rate across duplicate or conflicting reports."""
    return rates_by(read(RESPIRATORY), NETWORK, parameters.networks)
