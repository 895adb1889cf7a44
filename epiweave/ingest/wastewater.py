"""Incremental wastewater tables that handle late-arriving, duplicate and revised readings."""

from __future__ import annotations

import datetime as dt
import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from epiweave.concurrency import run_concurrently
from epiweave.functions.columns import all_not_null, is_not_true
from epiweave.operators.copies import COPIES, count_copies
from epiweave.operators.groups import checksums
from epiweave.operators.joins import null_safe_join
from epiweave.plans.wastewater import (
    aggregate_totals,
    compute_county_contributions,
    with_means,
)
from epiweave.sinks.table import StoredTable
from epiweave.workspace import cached

log = logging.getLogger(__name__)

READING_KEY = ("key_plot_id", "date_end")
READING_COLUMNS = (*READING_KEY, "ptc_15d", "percentile", "received_at")


def _version_struct() -> Column:
    return struct("received_at", "percentile", "ptc_15d")


def latest_versions(readings: DataFrame) -> DataFrame:
    """Return the most recently received reading for each site and date, breaking ties by the higher values."""
    return (
        readings.groupBy(*READING_KEY)
        .agg(F.max(_version_struct()).alias("latest"))
        .select(
            *READING_KEY, "latest.ptc_15d", "latest.percentile", "latest.received_at"
        )
    )


def _keep_max_copies(counted: DataFrame) -> DataFrame:
    return counted.groupBy(*counted.drop(COPIES).columns).agg(
        F.max(COPIES).alias(COPIES)
    )


class CurrentReadings:
    """Stores the latest version of each reading. Rows without a site or date go to ``quarantine`` with their counts.

    A batch appends only versions that supersede the stored ones, so a late row does not rewrite a monthly partition
    and a replay writes nothing. Superseded versions are filtered out on read and removed when the month is compacted.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.table = StoredTable(
            spark, f"{output}/readings", by_month_of="date_end", combine=latest_versions
        )
        self.quarantine = StoredTable(
            spark, f"{output}/quarantine", combine=_keep_max_copies
        )

    def upsert(self, readings: DataFrame) -> None:
        """Insert new readings and replace older versions. Batches may overlap, repeat and arrive in any order."""
        has_key = all_not_null(*READING_KEY)
        reason = when(col("key_plot_id").isNull(), "no_site").otherwise("no_date")
        rejected = count_copies(readings.filter(~has_key).withColumn("reason", reason))
        steps = [
            partial(self._store, readings.filter(has_key)),
            partial(self._set_aside, rejected),
        ]
        run_concurrently(readings.sparkSession, steps)

    def _store(self, readings: DataFrame) -> None:
        updates = latest_versions(readings)
        if self.table.exists():
            stored = self.table.read_near(readings).select(
                *READING_KEY, _version_struct().alias("stored")
            )
            updates = updates.join(stored, list(READING_KEY), "left").filter(
                is_not_true(_version_struct() <= col("stored"))
            )
        _append_if_nonempty(self.table, updates.select(*READING_COLUMNS))

    def _set_aside(self, counted: DataFrame) -> None:
        if self.quarantine.exists():
            stored = self.quarantine.read().withColumnRenamed(COPIES, "stored")
            counted = null_safe_join(
                counted, stored, counted.drop(COPIES).columns, "left"
            )
            counted = counted.filter(is_not_true(col(COPIES) <= col("stored"))).drop(
                "stored"
            )
        _append_if_nonempty(self.quarantine, counted)


def _append_if_nonempty(table: StoredTable, df: DataFrame) -> None:
    """Append ``df``, skipping the write if it is empty and the table already exists."""
    with cached(df):
        if not table.exists() or df.count():
            table.append(df)


def _timestamp_literal(value: dt.date | str | None) -> Column:
    return lit(value).cast("timestamp_ntz")


class CountyMeans:
    """Daily county means, stored as sums and counts so that each load appends only its partial aggregates."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = StoredTable(spark, output, combine=_sum_load_totals)

    def catch_up(
        self, feed: DataFrame, crosswalk: DataFrame, before: dt.date | None = None
    ) -> None:
        """Load the rows of the full ``feed`` received after the stored watermark and earlier than ``before``.

        The table metadata records the watermark and row count. If the feed's row count up to the watermark
        or the crosswalk has changed, the stored sums are stale and are rebuilt.
        """
        state = self.table.notes()
        received_at = col("received_at")
        is_loaded = coalesce(
            received_at <= _timestamp_literal(state.get("through")),
            received_at.isNull() & lit(bool(state)),
        )
        is_eligible = coalesce(received_at < _timestamp_literal(before), lit(True))
        # Collect the watermark as a string to avoid time zone conversion.
        stats = feed.filter(is_loaded | is_eligible).agg(
            count_if(is_loaded), count("*"), F.max(received_at).cast("string")
        )
        (loaded_count, row_count, watermark), crosswalk_checksum = run_concurrently(
            feed.sparkSession,
            [stats.first, partial(checksums, {"crosswalk": crosswalk})],
        )
        new_state = {
            "through": watermark,
            "rows": row_count,
            "codes": crosswalk_checksum,
        }
        if state and (loaded_count, crosswalk_checksum) != (
            state["rows"],
            state["codes"],
        ):
            log.warning(
                "The crosswalk or rows received up to %s have changed; rebuilding the means",
                state["through"],
            )
            self.table.replace(
                _valid_county_contributions(
                    feed.filter(is_loaded | is_eligible), crosswalk
                ),
                new_state,
            )
        elif new_state != state:
            self.table.append(
                _valid_county_contributions(
                    feed.filter(~is_loaded & is_eligible), crosswalk
                ),
                notes=new_state,
            )

    def read(self, since: dt.date) -> DataFrame:
        """Return the means with a ``last_action`` (inserted, updated or kept) for rows received from ``since`` on."""
        is_inserted, is_updated = (
            col(name) >= _timestamp_literal(since)
            for name in ("first_received", "last_received")
        )
        action = (
            when(is_inserted, "inserted").when(is_updated, "updated").otherwise("kept")
        )
        return with_means(self.table.read()).select(
            "date",
            "fips",
            "readings",
            "ww_pct_change",
            "ww_percentile",
            action.alias("last_action"),
        )


def _valid_county_contributions(readings: DataFrame, crosswalk: DataFrame) -> DataFrame:
    received_cols = (
        col("received_at").alias(name) for name in ("first_received", "last_received")
    )
    return compute_county_contributions(readings, crosswalk, *received_cols).filter(
        all_not_null("date", "fips")
    )


def _sum_load_totals(totals: DataFrame) -> DataFrame:
    received_range = F.min("first_received").alias("first_received"), F.max(
        "last_received"
    ).alias("last_received")
    return aggregate_totals(totals, *received_range)
