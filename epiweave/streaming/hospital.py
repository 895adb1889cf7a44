"""Hospital streaming jobs: alert on rising admissions, and join reports to wastewater readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, explode, lit, sequence

from epiweave.concurrency import run_concurrently
from epiweave.functions.columns import all_not_null
from epiweave.functions.dates import DAYS_PER_WEEK
from epiweave.functions.geography import county_code
from epiweave.functions.windows import SeriesWindow
from epiweave.operators.joins import union_tables
from epiweave.plans.county import current_admissions
from epiweave.plans.state import total_admissions
from epiweave.plans.wastewater import valid_readings
from epiweave.sinks.table import Batch, StoredTable
from epiweave.streaming.base import StreamJob

ALERT_RATIO = 1.5
ALERT_MIN_LAST_WEEK = 20


class AdmissionAlerts(StreamJob):
    """Emits an alert per state and date when weekly admissions are at least ``ratio`` times the previous week's.

    All 14 days must be reported, and the previous week must have at least ``min_last_week`` admissions.
    Each alert is emitted exactly once, by the batch that completes its 14-day window.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        ratio: float = ALERT_RATIO,
        min_last_week: int = ALERT_MIN_LAST_WEEK,
    ):
        super().__init__(spark, output)
        self.table = StoredTable(spark, f"{output}/alerts")
        self._days = StoredTable(spark, f"{output}/days", by_month_of="date")
        self._is_rise = (col("last_week") >= min_last_week) & (
            col("this_week") >= ratio * col("last_week")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        daily_df = stream_df.select(
            col("state").alias("state_code"), "date", total_admissions()
        )
        return daily_df.filter(all_not_null(*daily_df.columns))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._days.append(
            batch_df.distinct().withColumn("batch", lit(batch.number)), batch
        )

        window_days = 2 * DAYS_PER_WEEK
        series = SeriesWindow(["state_code"])
        window = series.days(1 - window_days, 0)
        is_new = (count("*").over(window) == window_days) & (
            F.max("batch").over(window) == batch.number
        )
        date_range = sequence(
            date_sub("date", window_days - 1), date_add("date", window_days - 1)
        )
        required_dates_df = (
            batch_df.select("date").distinct().select(explode(date_range).alias("date"))
        )
        alerts_df = (
            self._days.read_near(required_dates_df)
            .groupBy("state_code", "date")
            .agg(F.max("admissions").alias("admissions"), F.min("batch").alias("batch"))
            .select(
                "state_code",
                "date",
                F.sum("admissions")
                .over(series.days(1 - DAYS_PER_WEEK, 0))
                .alias("this_week"),
                F.sum("admissions")
                .over(series.days(1 - window_days, -DAYS_PER_WEEK))
                .alias("last_week"),
                is_new.alias("is_new"),
            )
            .filter(col("is_new") & self._is_rise)
            .drop("is_new")
        )
        self.table.append(alerts_df, batch)


class CountySignalJoin(StreamJob):
    """Joins each county hospital report to the county's valid readings for the same week.

    Build the input stream with :meth:`both`. Each report is exploded into seven daily rows, which turns the
    range join into an equi-join and spreads a skewed county across its dates. A matched pair is written by
    the batch in which the second of its two rows arrives.
    """

    KEYS = ["fips", "date_end"]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = StoredTable(spark, f"{output}/pairs")
        self._reports = StoredTable(spark, f"{output}/reports", by_month_of="date_end")
        self._readings = StoredTable(
            spark, f"{output}/readings", by_month_of="date_end"
        )

    @staticmethod
    def both(hospital_county_df: DataFrame, wastewater_df: DataFrame) -> DataFrame:
        """Union the two streams so that a single checkpoint tracks both."""
        week_dates = sequence(date_sub("date", DAYS_PER_WEEK - 1), "date")
        reports_df = current_admissions(hospital_county_df).select(
            "fips",
            col("date").alias("week_end_date"),
            "admissions_per_100k",
            explode(week_dates).alias("date_end"),
        )
        readings_df = valid_readings(wastewater_df).select(
            county_code("county_fips").alias("fips"),
            "key_plot_id",
            "date_end",
            "percentile",
        )
        return union_tables([reports_df, readings_df])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(all_not_null(*self.KEYS))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        is_report = all_not_null("week_end_date")
        reports_df = (
            batch_df.filter(is_report)
            .drop("key_plot_id", "percentile")
            .withColumn("batch", lit(batch.number))
        )
        readings_df = batch_df.filter(~is_report).drop(
            "week_end_date", "admissions_per_100k"
        )
        run_concurrently(
            self.spark,
            [
                partial(self._reports.append, reports_df, batch),
                partial(self._readings.append, readings_df, batch),
            ],
        )

        prior_reports_df = self._reports.read_near(readings_df).filter(
            col("batch") < batch.number
        )
        all_readings_df = self._readings.read_near(reports_df)
        self.table.append(
            union_tables(
                [
                    self.pairs(prior_reports_df, readings_df),
                    self.pairs(reports_df, all_readings_df),
                ]
            ),
            batch,
        )

    @classmethod
    def pairs(cls, reports_df: DataFrame, readings_df: DataFrame) -> DataFrame:
        """Equi-join the two scans directly, so that Spark can split a skewed (county, date) key across tasks."""
        joined_df = reports_df.join(readings_df, cls.KEYS)
        return joined_df.select(
            "fips",
            "week_end_date",
            "admissions_per_100k",
            "key_plot_id",
            "date_end",
            "percentile",
        )
