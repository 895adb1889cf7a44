"""Backfill each streaming job from a directory of Parquet feeds.

The stored feed is replayed in arrival order, in several micro-batches, and the job's final table is
returned. Tables and the checkpoint are written to ``output``, which defaults to a new path in the shared
working directory. Rerun a job with the same ``output`` to resume it, or to process rows newly added to the
feed. To consume a live directory instead, pass the job's class a stream from
:func:`epiweave.sources.tables.read_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiweave.sources import feeds
from epiweave.sources.pages import filter_feed_pages
from epiweave.sources.replay import replay
from epiweave.sources.tables import read_table
from epiweave.streaming.hospital import AdmissionAlerts, CountySignalJoin
from epiweave.streaming.means import CountySlidingMeans, StateMeans
from epiweave.streaming.respiratory import RespiratoryRates
from epiweave.streaming.sites import ReadingDeduplicator, SiteSessions, SiteStatus
from epiweave.workspace import make_unique_path


def _replayed(
    spark: SparkSession, data_dir: str, output: str, feed: feeds.Feed = feeds.WASTEWATER
) -> DataFrame:
    """Replay a feed as a stream ordered by ``received_at``, falling back to the feed's date column."""
    arrival_col = "received_at" if "received_at" in feed.columns else feed.date
    return replay(
        read_table(spark, data_dir, feed), feed, arrival_col, f"{output}/arrivals"
    )


def stream_wastewater_state_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily state and national wastewater means, quarantining very late rows."""
    output = output or make_unique_path(spark, "state-means")
    return StateMeans(spark, output).catch_up(_replayed(spark, data_dir, output))


def stream_county_sliding_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain county wastewater means over a four-week window that slides weekly."""
    output = output or make_unique_path(spark, "sliding-means")
    crosswalk_df = read_table(spark, data_dir, feeds.SITE_CROSSWALK)
    return CountySlidingMeans(spark, output, crosswalk_df).catch_up(
        _replayed(spark, data_dir, output)
    )


def stream_dedup_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate wastewater readings, dropping resends but keeping revisions."""
    output = output or make_unique_path(spark, "distinct-readings")
    return ReadingDeduplicator(spark, output).catch_up(
        _replayed(spark, data_dir, output)
    )


def stream_site_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each site's latest and previous wastewater percentile."""
    output = output or make_unique_path(spark, "site-status")
    return SiteStatus(spark, output).catch_up(_replayed(spark, data_dir, output))


def stream_site_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each site's uploads into sessions of continuous reporting."""
    output = output or make_unique_path(spark, "site-sessions")
    return SiteSessions(spark, output).catch_up(_replayed(spark, data_dir, output))


def stream_respiratory_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the respiratory extract as downloaded pages arrive."""
    output = output or make_unique_path(spark, "respiratory-rates")
    pages_df = filter_feed_pages(
        read_table(spark, data_dir, feeds.FEED_FILES), feeds.RESPIRATORY
    )
    return RespiratoryRates(spark, output).catch_up(
        replay(pages_df, feeds.FEED_FILES, "fetched_at", f"{output}/arrivals")
    )


def stream_admission_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert for each day on which a state's weekly admissions are up at least 50% week over week."""
    output = output or make_unique_path(spark, "admission-alerts")
    return AdmissionAlerts(spark, output).catch_up(
        _replayed(spark, data_dir, output, feeds.HOSPITAL_STATE)
    )


def stream_county_signal_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join incoming county hospital reports to wastewater readings for the same county and week."""
    output = output or make_unique_path(spark, "signal-join")
    reports_df, readings_df = (
        _replayed(spark, data_dir, output, feed)
        for feed in (feeds.HOSPITAL_COUNTY, feeds.WASTEWATER)
    )
    return CountySignalJoin(spark, output).catch_up(
        CountySignalJoin.both(reports_df, readings_df)
    )
