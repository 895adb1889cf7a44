"""Date helpers for the surveillance calendar, where weeks end on Saturday and seasons start in October."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofweek,
    expr,
    month,
    next_day,
    trunc,
    year,
)

from epiweave.functions.columns import ColumnOrName

DAYS_PER_WEEK = 7
SATURDAY = 7
SEASON_START_MONTH = 10


def is_saturday(date: ColumnOrName) -> Column:
    return dayofweek(date) == SATURDAY


def week_ending(date: ColumnOrName) -> Column:
    """Return the Saturday on or after ``date``."""
    return next_day(date_sub(date, 1), "Sat")


def month_start(date: ColumnOrName) -> Column:
    return trunc(date, "month")


def season(date: ColumnOrName) -> Column:
    """Return the start year of the respiratory season (October to September) that contains ``date``."""
    return year(date) - (month(date) < SEASON_START_MONTH).cast("int")


def days_between(start_date: dt.date, end_date: dt.date) -> list[dt.date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + dt.timedelta(days=n)
        for n in range((end_date - start_date).days + 1)
    ]


def saturdays_between(start_date: dt.date, end_date: dt.date) -> list[dt.date]:
    return [day for day in days_between(start_date, end_date) if day.isoweekday() == 6]


def date_array(dates: Iterable[dt.date]) -> Column:
    """Build a constant date array as a single expression, regardless of its length."""
    return expr("array(" + ", ".join(f"DATE '{date}'" for date in dates) + ")").cast(
        "array<date>"
    )
