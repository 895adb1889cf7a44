"""Detect schema drift between successive downloads of a feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    asc,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from epiweave.functions import csv_text
from epiweave.functions.columns import any_of, all_not_null
from epiweave.operators.joins import null_safe_join, union_tables
from epiweave.operators.ordering import number_rows
from epiweave.sources.feeds import CASES_COUNTY_WIDE, RESPIRATORY, WASTEWATER
from epiweave.sources.pages import HEADER_MARKERS, with_header
from epiweave.workspace import materialize


def detect_header_changes(files: DataFrame) -> DataFrame:
    """List the columns ``added``, ``removed`` or ``restored`` in each download, flagging required ones as ``needed``.

    Downloads are compared in fetch order, skipping empty files and error pages. The comparison is sensitive to case
    and whitespace but ignores column order. It avoids shuffling all of a feed's downloads into a single partition.
    """
    columns = array_distinct(array_remove("header", "")).alias("columns")
    headers = (
        with_header(files)
        .filter("status = 'ok'")
        .select("file_id", "feed", "fetched_at", columns)
    )
    downloads = number_rows(
        materialize(headers, "headers"),
        [asc("feed"), asc("fetched_at"), asc("file_id")],
    )
    previous = downloads.select(col("position") + 1, "feed", "file_id", "columns")
    previous = previous.toDF("position", "feed", "previous_file_id", "before")
    download_pairs = downloads.join(previous, ["position", "feed"], "left")

    def explode_difference(left: str, right: str) -> DataFrame:
        return download_pairs.withColumn(
            "column_name", explode(coalesce(array_except(left, right), left))
        )

    new_columns = explode_difference("columns", "before")
    join_keys = ["feed", "column_name"]
    first_seen = new_columns.groupBy(*join_keys).agg(F.min("position").alias("debut"))
    change_type = when(col("debut") < col("position"), "restored").otherwise("added")
    changes = [
        null_safe_join(
            new_columns.filter(all_not_null("before")), first_seen, join_keys
        ).withColumn("change", change_type),
        explode_difference("before", "columns").withColumn("change", lit("removed")),
    ]
    output_columns = (
        "file_id",
        "feed",
        "fetched_at",
        "previous_file_id",
        "column_name",
        "change",
    )
    return union_tables(changes).select(
        *output_columns,
        _is_required_column(col("feed"), col("column_name")).alias("needed"),
    )


def _is_required_column(feed: Column, name: Column) -> Column:
    """Check whether the extracts read a column, given its name in the source header."""
    is_date_column = all_not_null(csv_text.header_date(name)) & name.rlike(r"/\d{2}\z")
    is_case_column = (feed == CASES_COUNTY_WIDE.name) & (
        (name == HEADER_MARKERS[CASES_COUNTY_WIDE.name]) | is_date_column
    )
    return any_of(
        [
            is_case_column,
            *(
                (feed == source.name) & name.isin(*source.needed)
                for source in (WASTEWATER, RESPIRATORY)
            ),
        ]
    )
