"""Wastewater means, updated incrementally as readings arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, lit, when

from epiweave.concurrency import run_concurrently
from epiweave.functions.columns import all_not_null, is_not_true
from epiweave.functions.dates import DAYS_PER_WEEK, week_ending
from epiweave.functions.geography import NATION
from epiweave.plans.wastewater import (
    add_date_and_state,
    compute_county_totals,
    is_valid,
    valid_readings,
    with_means,
)
from epiweave.sinks.table import Batch, StoredTable
from epiweave.streaming.base import StreamJob

MAX_DELAY_DAYS = 30
SLIDING_WEEKS = 4


def _sum_by(sums: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return sums.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in sums.columns if name not in by)
    )


class StateMeans(StreamJob):
    """Maintains daily state and national means. Rejected rows are quarantined in ``set_aside`` with a ``reason``.

    Lateness is computed from each row's own dates rather than from a watermark, which would depend on
    arrival order. Each batch writes partial sums and counts, one row per date and state.
    """

    KEY = ("date", "state_name", "is_national")

    def __init__(
        self, spark: SparkSession, output: str, max_delay_days: int = MAX_DELAY_DAYS
    ):
        super().__init__(spark, output)
        self.table = StoredTable(
            spark, f"{output}/means", combine=partial(_sum_by, by=self.KEY)
        )
        self.set_aside = StoredTable(spark, f"{output}/set_aside")
        self._max_delay_days = max_delay_days

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_late = (
            datediff(col("received_at").cast("date"), "date_end") > self._max_delay_days
        )
        reason = when(~all_not_null("date_end"), "undated").when(
            is_not_true(is_valid()), "invalid_percentile"
        )
        return stream_df.withColumn("reason", reason.when(is_late, "late"))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        valid_df = add_date_and_state(
            batch_df.filter(~all_not_null("reason"))
        ).withColumn("is_national", explode(lit([False, True])))
        contributions_df = valid_df.select(
            "date",
            when(col("is_national"), NATION)
            .otherwise(col("state_name"))
            .alias("state_name"),
            "is_national",
            lit(1).alias("readings"),
            col("percentile").alias("percentile_sum"),
            when(all_not_null("ptc_15d"), 1).alias("changes"),
            col("ptc_15d").alias("change_sum"),
        )
        appends = {
            self.table: contributions_df,
            self.set_aside: batch_df.filter(all_not_null("reason")),
        }
        run_concurrently(
            self.spark,
            [partial(table.append, df, batch) for table, df in appends.items()],
        )

    def result(self) -> DataFrame:
        return with_means(self.table.read()).select(
            *self.KEY, "readings", "ww_pct_change", "ww_percentile"
        )


class CountySlidingMeans(StreamJob):
    """Maintains county means over ``weeks`` weeks ending each Saturday, filling missing FIPS from the crosswalk."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        crosswalk: DataFrame,
        weeks: int = SLIDING_WEEKS,
    ):
        super().__init__(spark, output)
        self.table = StoredTable(
            spark,
            f"{output}/windows",
            combine=partial(_sum_by, by=("window_end", "fips")),
        )
        self._crosswalk = crosswalk
        self._weeks = weeks

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return valid_readings(stream_df, "date_end").select(
            week_ending("date_end").alias("date_end"),
            "key_plot_id",
            "county_fips",
            "ptc_15d",
            "percentile",
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        # Pre-aggregate by week so that only the weekly sums are exploded into their sliding windows.
        windowed_df = (
            compute_county_totals(batch_df, self._crosswalk)
            .filter(all_not_null("fips"))
            .withColumn(
                "ahead",
                explode(lit([DAYS_PER_WEEK * week for week in range(self._weeks)])),
            )
            .select(
                date_add("date", col("ahead")).alias("window_end"),
                "fips",
                "readings",
                "percentile_sum",
            )
        )
        self.table.append(windowed_df, batch)

    def result(self) -> DataFrame:
        mean = col("percentile_sum") / col("readings")
        return self.table.read().select(
            "window_end", "fips", "readings", mean.alias("ww_percentile")
        )
