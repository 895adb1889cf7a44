"""SCD Type 2 history of the lab test feed, which republishes and revises all weeks in every posting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from epiweave.functions.columns import all_not_null, is_not_true
from epiweave.functions.windows import SeriesWindow
from epiweave.sinks.table import StoredTable

WEEK_KEY = ("level", "mmwrweek_end")
VALUES = ("percent_pos", "number_tested")
_POSTING_WINDOW = SeriesWindow(WEEK_KEY, ["posted"])
_VERSION_WINDOW = SeriesWindow(WEEK_KEY, ["version"])


def versions(postings: DataFrame) -> DataFrame:
    """Collapse consecutive ``postings`` with the same values for a week into one numbered version."""
    values = struct(*VALUES)
    return (
        postings.withColumn(
            "changed", ~values.eqNullSafe(_POSTING_WINDOW.previous(values))
        )
        .withColumn(
            "version", count_if("changed").over(_POSTING_WINDOW.forwards).cast("int")
        )
        .groupBy(*WEEK_KEY, "version", *VALUES)
        .agg(
            F.min("posted").alias("valid_from"),
            sort_array(collect_set("posted")).alias("postings"),
        )
        .withColumn("valid_to", _VERSION_WINDOW.next("valid_from"))
        .select(*WEEK_KEY, "version", "valid_from", "valid_to", *VALUES, "postings")
    )


class PostingHistory:
    """Stores every version of each week's test results with its validity period.

    The table metadata holds a checksum of each merged posting, and each version lists its source postings.
    """

    def __init__(self, spark: SparkSession, output: str):
        # Unpartitioned: each posting covers every week, so all partitions would be rewritten anyway.
        self.table = StoredTable(spark, output)

    def merge(self, lab_tests: DataFrame) -> None:
        """Close changed versions and insert new ones. Postings must be complete but may arrive in any order.

        Previously merged postings are skipped, and nothing is written if none remain. A restart therefore resumes
        where it stopped, regardless of batch boundaries. A posting whose rows have changed replaces the stored one.
        """
        postings = (
            lab_tests.filter(all_not_null(*WEEK_KEY, "posted"))
            .select(*WEEK_KEY, "posted", *VALUES)
            .distinct()
        )
        stored_checksums = self.table.notes()
        posting_date = col("posted").cast("string")
        checksum = bit_xor(xxhash64(struct(*WEEK_KEY, *VALUES).cast("string")))
        batch_checksums = dict(postings.groupBy(posting_date).agg(checksum).collect())
        pending = [
            posted
            for posted in batch_checksums
            if batch_checksums[posted] != stored_checksums.get(posted)
        ]

        def rebuild_versions(combined: DataFrame) -> DataFrame:
            exploded = combined.withColumn("posted", explode("postings"))
            return versions(
                exploded.filter(col("version").isNull() | ~posting_date.isin(pending))
            )

        if pending or not self.table.exists():
            updates = versions(postings.filter(posting_date.isin(pending))).withColumn(
                "version", lit(None).cast("int")
            )
            self.table.merge(
                updates, rebuild_versions, notes=stored_checksums | batch_checksums
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("postings")

    def known_on(self, as_of_date: dt.date) -> DataFrame:
        """Return the version of each week that was valid on ``as_of_date``."""
        return self.read().filter(
            (col("valid_from") <= as_of_date)
            & is_not_true(col("valid_to") <= as_of_date)
        )
