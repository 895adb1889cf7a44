"""Helpers for building small test feeds and inspecting results."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from epiweave.sinks.versions import Versions
from epiweave.sources.feeds import FEED_FILES, PUBLISHED_FEEDS, STATE_NAMES, Feed
from epiweave.sources.tables import apply_feed_schema

ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(date_str: str, offset_days: int = 0) -> dt.date:
    """Parse ``YYYY-MM-DD``, or ``MM-DD`` in 2023, and add ``offset_days``."""
    return dt.date.fromisoformat(
        date_str if len(date_str) == 10 else f"2023-{date_str}"
    ) + dt.timedelta(days=offset_days)


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a ``"name type, ..."`` schema string and row tuples."""
    schema = pa.schema(
        [
            (name, ARROW_TYPES[data_type])
            for name, data_type in map(str.split, schema_ddl.split(", "))
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def create_feed_table(feed: Feed, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create a feed's Arrow table from dicts or tuples of its leading columns. Omitted values are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(feed.columns, row)) for row in rows
    ]
    column_names = dict.fromkeys(
        [*feed.columns, *(name for record in records for name in record)]
    )
    if feed.wide and not records:
        column_names.update(dict.fromkeys(["d_4_1_23", "d_5_1_23"]))
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, ARROW_TYPES[feed.type_of(name)]) for name in column_names]),
    )


def create_feed_df(
    spark: SparkSession, feed: Feed, rows: Iterable[dict | tuple]
) -> DataFrame:
    return apply_feed_schema(spark.createDataFrame(create_feed_table(feed, rows)), feed)


def write_feeds(folder: Path, **rows: Iterable[dict | tuple]) -> str:
    """Write every feed as a Parquet table, empty unless its rows are given."""
    for feed in (*PUBLISHED_FEEDS, FEED_FILES, STATE_NAMES):
        pq.write_table(
            create_feed_table(feed, rows.pop(feed.name, ())),
            folder / f"{feed.name}.parquet",
        )
    assert not rows, f"Unknown feeds: {list(rows)}"
    return str(folder)


def make_wide_row(
    uid: int,
    fips: str | None,
    start_date: dt.date,
    counts: Iterable[int | None],
    **extra_columns,
) -> dict:
    """Build a row of the wide case feed with ``counts`` on consecutive days from ``start_date``."""
    daily_counts = (
        (start_date + dt.timedelta(days=n), count) for n, count in enumerate(counts)
    )
    return {"uid": uid, "fips": fips, **extra_columns} | {
        f"d_{d.month}_{d.day}_{d:%y}": count for d, count in daily_counts
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def no_spark_jobs(spark: SparkSession) -> Iterator[None]:
    """Assert that the enclosed block triggers no Spark jobs. Building lazy plans is allowed."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert not sc.statusTracker().getJobIdsForGroup(job_group_id)


def count_stored_rows(folder: Path | str) -> int:
    """Count the rows in all Parquet files under ``folder``, including superseded versions."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def fail_at_commit(folder_name: str, version: int):
    """Return a patch that fails an output after it writes a version's files, just before the manifest commit."""
    original_commit = Versions.commit

    def commit_or_fail(store: Versions, after: dict, **changes) -> None:
        if (
            Path(store.path).name == folder_name
            and after.get("version", 0) + 1 == version
        ):
            raise InterruptedError("stopped on purpose")
        original_commit(store, after, **changes)

    return mock.patch.object(Versions, "commit", commit_or_fail)
