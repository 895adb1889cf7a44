"""Per-site views of the wastewater stream: deduplicated readings, latest status and upload sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, make_dt_interval, stack

from epiweave.functions.columns import all_not_null
from epiweave.functions.windows import SeriesWindow
from epiweave.operators.joins import null_safe_join
from epiweave.plans.wastewater import SITE_SERIES, is_valid, valid_readings
from epiweave.sinks.table import Batch, StoredTable
from epiweave.streaming.base import StreamJob

SESSION_GAP = dt.timedelta(hours=192)


class ReadingDeduplicator(StreamJob):
    """Deduplicates readings. Resends are dropped no matter how late they arrive; revisions are kept."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = StoredTable(spark, f"{output}/readings", by_month_of="date_end")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        keyed_df = stream_df.filter(all_not_null("key_plot_id", "date_end"))
        return keyed_df.select("key_plot_id", "date_end", "ptc_15d", "percentile")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        new_df = batch_df.distinct()
        if self.table.exists():
            new_df = null_safe_join(
                new_df, self.table.read_near(batch_df), batch_df.columns, "left_anti"
            )
        self.table.append(new_df, batch)


class SiteStatus(StreamJob):
    """Tracks each site's first date and its percentiles on its two latest dates, regardless of arrival order."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = StoredTable(spark, f"{output}/status", combine=self._combine)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Map each valid reading to a partial site status based on that reading alone."""
        return valid_readings(stream_df, "key_plot_id", "date_end").select(
            "key_plot_id",
            col("date_end").alias("first_date"),
            col("date_end").alias("last_date"),
            col("percentile").alias("last_percentile"),
            lit(None).cast("date").alias("previous_date"),
            lit(None).cast("double").alias("previous_percentile"),
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.append(batch_df, batch)

    @staticmethod
    def _combine(statuses_df: DataFrame) -> DataFrame:
        unpivot_expr = stack(
            lit(2),
            "last_date",
            "last_percentile",
            "previous_date",
            "previous_percentile",
        )
        return (
            statuses_df.select(
                "key_plot_id", "first_date", unpivot_expr.alias("date", "percentile")
            )
            .filter(all_not_null("date"))
            .groupBy("key_plot_id", "date")
            .agg(
                F.min("first_date").alias("earliest"),
                F.max("percentile").alias("percentile"),
            )
            .select(
                "key_plot_id",
                F.min("earliest").over(SITE_SERIES.so_far).alias("first_date"),
                col("date").alias("last_date"),
                col("percentile").alias("last_percentile"),
                SITE_SERIES.previous("date").alias("previous_date"),
                SITE_SERIES.previous("percentile").alias("previous_percentile"),
                SITE_SERIES.next("date").isNull().alias("is_latest"),
            )
            .filter("is_latest")
            .drop("is_latest")
        )


class SiteSessions(StreamJob):
    """Sessionizes each site's uploads, splitting on inactivity longer than ``gap``. Open sessions are included.

    Spark's session windows only emit a session once a watermark has closed it. Merging stored
    sessions also exposes open ones, and lets a late upload bridge two sessions.
    """

    def __init__(
        self, spark: SparkSession, output: str, gap: dt.timedelta = SESSION_GAP
    ):
        if gap < dt.timedelta(days=1):
            raise ValueError("The gap between sessions must be at least a day")
        super().__init__(spark, output)
        self.table = StoredTable(spark, f"{output}/sessions", combine=self._combine)
        self._gap = make_dt_interval(secs=lit(int(gap.total_seconds())))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Map each upload to a single-reading session."""
        return stream_df.filter(all_not_null("key_plot_id")).select(
            "key_plot_id",
            col("received_at").alias("first_received"),
            col("received_at").alias("last_received"),
            lit(1).cast("bigint").alias("readings"),
            is_valid().eqNullSafe(True).cast("bigint").alias("valid_readings"),
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.append(batch_df, batch)

    def _combine(self, sessions_df: DataFrame) -> DataFrame:
        # Sessions that start on the same day always merge. Pre-aggregating them limits each window
        # partition to one row per day, regardless of the site's upload volume.
        daily_df = self._fuse(
            sessions_df.withColumn("group", col("first_received").cast("date"))
        )
        series = SeriesWindow(["key_plot_id"], ["first_received"])
        previous_end = F.max("last_received").over(series.earlier)
        flagged_df = daily_df.withColumn(
            "starts_session", col("first_received") > previous_end + self._gap
        )
        return self._fuse(
            flagged_df.withColumn(
                "group", count_if("starts_session").over(series.so_far)
            )
        )

    @staticmethod
    def _fuse(sessions_df: DataFrame) -> DataFrame:
        return (
            sessions_df.groupBy("key_plot_id", "group")
            .agg(
                F.min("first_received").alias("first_received"),
                F.max("last_received").alias("last_received"),
                F.sum("readings").alias("readings"),
                F.sum("valid_readings").alias("valid_readings"),
            )
            .drop("group")
        )
