"""Arithmetic and aggregate expressions with explicit null handling."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    covar_pop,
    lit,
    nanvl,
    stddev_pop,
    try_divide,
    when,
)

from epiweave.functions.columns import ColumnOrName, as_column

RATE_BASE = 100_000


def nan_to_null(value: ColumnOrName) -> Column:
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN or +/- infinity, and null for null."""
    return F.abs(value) < math.inf


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change from ``previous``: signed infinity if it is zero, or null if both are zero."""
    previous = as_column(previous)
    change = as_column(current) - previous
    return nan_to_null(
        when(previous != 0, 100 * change / previous).otherwise(change * math.inf)
    )


def rate_to_count(rate: ColumnOrName, population: ColumnOrName) -> Column:
    """Convert a rate per 100,000 people to a (fractional) count."""
    return as_column(rate) / RATE_BASE * as_column(population)


def strict_sum(value: ColumnOrName) -> Column:
    """Sum a group, returning null if any value is null so that a partial total is not mistaken for a complete one."""
    return when(count(value) == count("*"), F.sum(value))


def lenient_sum(value: ColumnOrName) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return whether a group has more than one distinct value, counting null as a value.

    This is cheaper than a distinct count and avoids the floating-point error of a variance check.
    """
    is_partially_null = (count(value) > 0) & (count(value) < count("*"))
    return is_partially_null | ~F.min(value).eqNullSafe(F.max(value))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of a group's complete pairs, or null (not an error) if either side is constant."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )
