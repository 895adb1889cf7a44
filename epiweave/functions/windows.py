"""Window functions for rolling aggregates, lags and null filling over ordered series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    count,
    desc_nulls_first,
    lag,
    last,
    lead,
    lit,
    unix_date,
    when,
)

from epiweave.functions import measures
from epiweave.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class SeriesWindow:
    """Window definition for a series, partitioned by ``by`` and sorted by ``order_by`` (ascending, nulls last).

    Each series is processed by a single task, so first aggregate to one row per series and date to
    bound its length by the date range. If that is not possible, see
    :func:`epiweave.operators.series.derive_in_blocks`.
    """

    by: Sequence[str]
    order_by: Sequence[str] = ("date",)

    @property
    def forwards(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(*map(asc_nulls_last, self.order_by))

    @property
    def backwards(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(
            *map(desc_nulls_first, self.order_by)
        )

    @property
    def so_far(self) -> WindowSpec:
        """Cumulative frame covering all preceding rows and the current row."""
        return self.forwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def earlier(self) -> WindowSpec:
        """Frame covering all preceding rows, excluding the current row."""
        return self.forwards.rowsBetween(Window.unboundedPreceding, -1)

    def days(self, start: int, end: int) -> WindowSpec:
        """Return a range frame ``start`` to ``end`` calendar days from the current row (negative is earlier)."""
        return (
            Window.partitionBy(*self.by)
            .orderBy(unix_date(self.order_by[0]))
            .rangeBetween(start, end)
        )

    def previous(self, col: ColumnOrName, offset: int = 1) -> Column:
        return lag(col, offset).over(self.forwards)

    def next(self, col: ColumnOrName) -> Column:
        return lead(col).over(self.forwards)

    def next_present(self, col: ColumnOrName) -> Column:
        """Return the first non-null value after the current row."""
        # F.lead does not expose the ignoreNulls argument, so call the SQL function directly.
        return call_function("lead", as_column(col), lit(1), lit(None), lit(True)).over(
            self.forwards
        )

    def difference(self, col: ColumnOrName) -> Column:
        """Return the difference from the previous row, converting cumulative counts to incremental counts."""
        return as_column(col) - self.previous(col)

    def percent_change(self, col: ColumnOrName, offset: int = 1) -> Column:
        return measures.percent_change(col, self.previous(col, offset))

    def rolling_sum(self, col: ColumnOrName, window_size: int) -> Column:
        """Sum the last ``window_size`` rows, returning null if the window is incomplete or contains a null."""
        frame = self.forwards.rowsBetween(1 - window_size, Window.currentRow)
        return when(count(col).over(frame) == window_size, F.sum(col).over(frame))

    def rolling_mean(self, col: ColumnOrName, window_size: int) -> Column:
        return self.rolling_sum(col, window_size) / window_size

    def sum_over_days(self, col: ColumnOrName, start: int, end: int) -> Column:
        """Sum over the :meth:`days` frame, or 0 if it has no values. Assumes finite values of similar magnitude.

        Spark recomputes a sliding frame for every row; subtracting two running sums costs the same at any width.
        """
        end_sum, prior_sum = (
            F.sum(col).over(self.days(Window.unboundedPreceding, bound))
            for bound in (end, start - 1)
        )
        return coalesce(end_sum, lit(0)) - coalesce(prior_sum, lit(0))

    def fill_forward(self, col: ColumnOrName) -> Column:
        """Forward-fill nulls with the most recent non-null value."""
        return last(col, ignorenulls=True).over(self.so_far)

    def fill_backward(self, col: ColumnOrName) -> Column:
        """Backward-fill nulls with the next non-null value."""
        return coalesce(col, self.next_present(col))
