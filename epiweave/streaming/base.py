"""Base class for streaming jobs: output directory, checkpointing and idempotent batch commits."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epiweave.sinks.table import Batch, StoredTable


class StreamJob(ABC):
    """A streaming job that incrementally updates the tables in ``output``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, and each table
    skips IDs it has already committed. The checkpoint is stored under ``output`` because it must
    stay consistent with the tables.
    """

    table: StoredTable

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter and project the stream. Only operations applied here are pushed down to the file scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Commit one micro-batch of prepared rows."""

    def result(self) -> DataFrame:
        """Return the results committed so far."""
        return self.table.read()

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger at ``every`` (e.g. ``"5 minutes"``), or stop once caught up if unset."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(batch_df, Batch("stream", batch_id))

        writer = self.prepare(stream_df).writeStream.foreachBatch(process_batch)
        triggered_writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.option(
            "checkpointLocation", f"{self.output}/checkpoints/main"
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, then stop and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
