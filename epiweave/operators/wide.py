"""Operators for wide tables with one column per date.

A wide row already holds its whole series in order. Packing the date columns into an array allows
differences and rolling sums to be computed within the row, without shuffling long-format data.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, posexplode_outer, when

from epiweave.concurrency import spread
from epiweave.functions.columns import ColumnOrName, all_not_null, quoted
from epiweave.functions.dates import date_array, days_between

COUNTS = "counts"

# Matches month, day and year in source headers (1/9/23) or table column names (d_1_9_23).
_DAY_NAME = re.compile(r"(?:d_)?(\d{1,2})[/_](\d{1,2})[/_](\d{2}|\d{4})")


def day_columns(names: Iterable[str]) -> dict[dt.date, str]:
    """Return the column names that parse as valid dates, keyed and sorted by date."""
    columns_by_date = {}
    for name in names:
        if match := _DAY_NAME.fullmatch(name):
            month, day, year = map(int, match.groups())
            with contextlib.suppress(ValueError):
                columns_by_date[
                    dt.date(year + 2000 if year < 100 else year, month, day)
                ] = name
    return dict(sorted(columns_by_date.items()))


def day_column_name(day: dt.date) -> str:
    return (
        f"d_{day.month}_{day.day}_{day:%y}"
        if 2000 <= day.year < 2100
        else f"d_{day.month}_{day.day}_{day:%Y}"
    )


def available_dates(wide: DataFrame) -> list[dt.date]:
    """Return the dates that have a column, in ascending order."""
    return list(day_columns(wide.columns))


def full_date_range(wide: DataFrame) -> list[dt.date]:
    """Return every date from the earliest to the latest date column, including dates with no column."""
    days = available_dates(wide)
    return days_between(days[0], days[-1])


def pack_days(
    wide: DataFrame, *id_cols: ColumnOrName, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """Select ``id_cols`` and a ``counts`` array with one element per date in ``days``.

    ``days`` defaults to the dates that have a column. Any other date produces a null element.
    """
    columns = day_columns(wide.columns)
    elements = (
        quoted(columns[day]) if day in columns else "NULL"
        for day in (columns if days is None else days)
    )
    return wide.select(
        *id_cols,
        expr(f"array({', '.join(elements)})").cast("array<bigint>").alias(COUNTS),
    )


def explode_days(
    wide: DataFrame, *id_cols: ColumnOrName, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """Explode each wide row into one row per day, with its ``date``, ``count``, and ``index`` into ``counts``.

    Drop ``counts`` before shuffling or writing the result.
    """
    days = available_dates(wide) if days is None else days
    return (
        spread(pack_days(wide, *id_cols, days=days))
        .select("*", posexplode_outer(COUNTS).alias("index", "count"))
        .withColumn("date", get(date_array(days), col("index")))
    )


def unpivot_days(wide: DataFrame, *id_cols: ColumnOrName, value: str) -> DataFrame:
    """Unpivot to long format (``id_cols``, ``date`` and ``value``), keeping null values."""
    return (
        explode_days(wide, *id_cols)
        .withColumn(value, col("count"))
        .drop(COUNTS, "index", "count")
    )


def rise(index: Column, periods: int) -> Column:
    """Return ``counts[index] - counts[index - periods]``, or null if either element is null or out of bounds."""
    return get(COUNTS, index) - get(COUNTS, index - periods)


def strict_diff_sum(index: Column, periods: int) -> Column:
    """Return the sum of the last ``periods`` differences, or null if any element in that range is missing."""
    return when(
        all_not_null(*(get(COUNTS, index - lag) for lag in range(periods + 1))),
        rise(index, periods),
    )
