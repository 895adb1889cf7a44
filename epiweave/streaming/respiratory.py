"""The respiratory extract, updated incrementally as downloaded pages arrive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweave.concurrency import run_concurrently
from epiweave.functions.columns import quoted
from epiweave.parameters import DEFAULTS
from epiweave.plans.respiratory import NETWORK, ROW_KEY, rates_by
from epiweave.sinks.table import Batch, StoredTable
from epiweave.sources.feeds import RESPIRATORY
from epiweave.sources.pages import filter_feed_pages, rejects, parse_typed_records
from epiweave.streaming.base import StreamJob


class RespiratoryRates(StreamJob):
    """Maintains the maximum reported rate per row key and network; rejected input goes to ``quarantine``.

    Each micro-batch writes only its own maximum rates, regardless of how much history is already stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        networks: Sequence[str] = DEFAULTS.networks,
    ):
        super().__init__(spark, output)
        self.table = StoredTable(
            spark,
            f"{output}/rates",
            by_month_of="week_ending_date",
            combine=self._highest,
        )
        self.quarantine = StoredTable(spark, f"{output}/quarantine")
        self._networks = list(networks)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_feed_pages(stream_df, RESPIRATORY)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        rates_df = rates_by(
            parse_typed_records(batch_df, RESPIRATORY), NETWORK, self._networks
        )
        writes = partial(self.table.append, rates_df, batch), partial(
            self.quarantine.append, rejects(batch_df), batch
        )
        run_concurrently(self.spark, writes)

    @staticmethod
    def _highest(rates_df: DataFrame) -> DataFrame:
        max_exprs = [
            F.max(quoted(name)).alias(name)
            for name in rates_df.columns
            if name not in ROW_KEY
        ]
        return rates_df.groupBy(*ROW_KEY).agg(*max_exprs)
