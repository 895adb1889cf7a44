"""Read feeds stored as Parquet, either as ``<feed>.parquet`` tables or as streaming source folders."""

from __future__ import annotations

from collections.abc import Collection
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from epiweave.functions.columns import quoted
from epiweave.sources.feeds import Feed, FeedError, FeedReader


def apply_feed_schema(
    df: DataFrame, feed: Feed, *, keep_nan: Collection[str] = ()
) -> DataFrame:
    """Select a feed's columns by name, cast them to their declared types, and replace NaN with null.

    Args:
        keep_nan: Columns in which NaN is preserved. Filters on a double column are only pushed down to the
            Parquet scan if it is listed here.

    Raises:
        FeedError: If a required column is missing.
    """
    select_exprs = []
    for name, source_col in feed.match(df.columns).items():
        expr = f"CAST({quoted(source_col)} AS {feed.type_of(name)})"
        if feed.type_of(name) == "double" and name not in keep_nan:
            expr = f"nanvl({expr}, CAST(NULL AS DOUBLE))"
        select_exprs.append(f"{expr} AS {name}")
    return df.selectExpr(*select_exprs)


def read_table(
    spark: SparkSession, data_dir: str, feed: Feed, *, keep_nan: Collection[str] = ()
) -> DataFrame:
    path = f"{data_dir}/{feed.name}.parquet"
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise FeedError(
            f"Feed {feed.name} cannot be read at {path}: {exc.getCondition()}"
        ) from exc
    return apply_feed_schema(df, feed, keep_nan=keep_nan)


def table_reader(
    spark: SparkSession, data_dir: str, *, keep_nan: Collection[str] = ()
) -> FeedReader:
    """Return a memoized reader for the tables in ``data_dir``, so each table's files are listed only once."""
    return cache(partial(read_table, spark, data_dir, keep_nan=keep_nan))


def read_stream(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, oldest first, using the feed's declared schema."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in feed.columns.items())
    return apply_feed_schema(
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder),
        feed,
    )
