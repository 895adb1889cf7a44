"""Load downloaded CSV pages into a typed table and a quarantine table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epiweave.concurrency import run_concurrently
from epiweave.sinks.table import StoredTable
from epiweave.sources.feeds import Feed
from epiweave.sources.pages import filter_feed_pages, rejects

PageParser = Callable[[DataFrame], DataFrame]


class PageLoader:
    """Loads one feed's pages, writing parsed records to ``rows`` and rejects to ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str, feed: Feed, parse: PageParser):
        self.rows = StoredTable(spark, f"{output}/rows")
        self.quarantine = StoredTable(spark, f"{output}/quarantine")
        self._feed = feed
        self._parse = parse

    def load(self, files: DataFrame) -> PageLoader:
        """Append this feed's pages from ``files``, skipping any ``file_id`` that is already loaded."""
        pages = filter_feed_pages(files, self._feed)
        targets = ((self.rows, self._parse), (self.quarantine, rejects))
        run_concurrently(
            files.sparkSession,
            [partial(_append_new_files, pages, *target) for target in targets],
        )
        return self


def _append_new_files(pages: DataFrame, table: StoredTable, parse: PageParser) -> None:
    """Parse and append the files that are not yet in ``table``.

    Each table is checked against its own file IDs, so a failure between the two writes loses no data.
    """
    if table.exists():
        pages = pages.join(
            table.read().select("file_id").distinct(), "file_id", "left_anti"
        )
    table.append(parse(pages))
