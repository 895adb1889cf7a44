"""Parse downloaded CSV pages (one whole file per row), resolving columns from each page's own header."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_zip,
    col,
    create_map,
    explode,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    transform,
    trim,
    try_element_at,
    when,
)

from epiweave.concurrency import spread
from epiweave.functions import csv_text
from epiweave.functions.columns import all_not_null
from epiweave.functions.geography import county_code
from epiweave.sources.feeds import CASES_COUNTY_WIDE, RESPIRATORY, WASTEWATER, Feed

# For each feed, the header column that distinguishes a valid page from an error page.
HEADER_MARKERS = {
    WASTEWATER.name: "date_end",
    CASES_COUNTY_WIDE.name: "FIPS",
    RESPIRATORY.name: "week_ending_date",
}

# Returns records with their ``fields`` plus the given columns, which are derived from the ``header``.
RecordReader = Callable[[dict[str, Column]], DataFrame]

_VALUE_PARSERS = {
    "date": csv_text.leading_date,
    "double": csv_text.finite_number,
    "bigint": csv_text.whole_number,
}


def filter_feed_pages(files_df: DataFrame, feed: Feed) -> DataFrame:
    return files_df.filter(col("feed") == feed.name)


def with_header(pages: DataFrame) -> DataFrame:
    """Add each page's ``header`` names and its ``status``: ``ok``, ``empty`` or ``bad_header``."""
    marker = try_element_at(
        create_map(*(lit(text) for pair in HEADER_MARKERS.items() for text in pair)),
        col("feed"),
    )
    header = col("header")
    status = (
        when(header.isNull(), "empty")
        .when(array_contains(header, marker), "ok")
        .otherwise("bad_header")
    )
    column_names = transform(
        csv_text.fields(csv_text.first_record(col("body"))), csv_text.unquote
    )
    return pages.withColumn("header", column_names).withColumn("status", status)


def data_records() -> Column:
    """Return the records after the header of a page from :func:`with_header`; empty unless its status is ``ok``."""
    body = col("body")
    after_header = F.slice(csv_text.records(body), 2, octet_length(body))
    return when(col("status") == "ok", after_header).otherwise(array())


def explode_numbered_records(pages: DataFrame) -> DataFrame:
    """Explode ``ok`` pages into one row per record, with its ``record_number``, ``header`` and ``fields``."""
    records_df = with_header(spread(pages)).select(
        "*", posexplode(data_records()).alias("index", "record")
    )
    number = (col("index") + 1).cast("bigint").alias("record_number")
    return records_df.select(
        "file_id",
        "feed",
        number,
        "header",
        csv_text.fields(col("record")).alias("fields"),
    )


def matches_header_width(fields: Column) -> Column:
    return size(fields) == size("header")


def rejects(pages: DataFrame) -> DataFrame:
    """Return invalid files and records with the wrong field count, each with a rejection ``reason``."""
    status, record = col("status"), col("record")
    reason = when(status != "ok", status).when(
        ~matches_header_width(csv_text.fields(record)), "wrong_field_count"
    )
    return (
        with_header(spread(pages))
        .select("*", posexplode_outer(data_records()).alias("index", "record"))
        .filter((status != "ok") | record.isNotNull())
        .select(
            "file_id",
            reason.alias("reason"),
            (col("index") + 1).alias("record_number"),
            "record",
        )
        .filter(all_not_null("reason"))
    )


def _get_well_formed_records(pages: DataFrame, layout: dict[str, Column]) -> DataFrame:
    """Return the ``fields`` of each well-formed record, plus the ``layout`` columns computed once per page."""
    fields = col("fields")
    return (
        with_header(spread(pages))
        .withColumns(layout)
        .select("file_id", "header", *layout, explode(data_records()).alias("record"))
        .withColumn("fields", csv_text.fields(col("record")))
        # Filter with explode: a plain filter would be pushed below the projection and split every record twice.
        .select(
            "file_id",
            *layout,
            explode(when(matches_header_width(fields), array(fields))).alias("fields"),
        )
    )


def _header_index(column_name: str) -> Column:
    return (array_position("header", column_name) - 1).cast("int")


def read_value(text: Column, kind: str) -> Column:
    """Parse a trimmed, unquoted field; missing and unparseable values become null."""
    return _VALUE_PARSERS.get(kind, csv_text.null_if_missing)(text)


def _parse_field(field: Column, kind: str) -> Column:
    return read_value(trim(csv_text.unquote(field)), kind)


def as_declared(records: RecordReader, feed: Feed) -> DataFrame:
    """Return one row per record, with its raw fields parsed into the feed's required columns.

    Missing columns and empty, ``NA`` or unparseable fields become null.
    """
    typed_cols = {
        name: _parse_field(get("fields", col(name)), dtype)
        for name, dtype in feed.needed.items()
    }
    return (
        records({name: _header_index(name) for name in typed_cols})
        .withColumns(typed_cols)
        .drop("header", "fields")
    )


def as_readings(records: RecordReader) -> DataFrame:
    """Parse records into typed wastewater readings with normalized county FIPS codes."""
    return as_declared(records, WASTEWATER).withColumn(
        "county_fips", county_code("county_fips")
    )


def as_daily_cases(records: RecordReader) -> DataFrame:
    """Unpivot wide case records to long format, with one row per record and date column."""
    return (
        records(
            {
                "fips": _header_index("FIPS"),
                "days": transform("header", csv_text.header_date),
            }
        )
        .withColumn("fips", _parse_field(get("fields", col("fips")), "string"))
        .withColumn("fips", county_code("fips"))
        .select("*", inline(arrays_zip("days", "fields")).alias("date", "cases"))
        .drop("header", "days", "fields")
        .filter(all_not_null("date"))
        .withColumn("cases", _parse_field(col("cases"), "bigint"))
    )


def parse_typed_records(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per well-formed record, with ``file_id`` and the feed's required columns."""
    return as_declared(partial(_get_well_formed_records, pages), feed)


def wastewater_records(pages: DataFrame) -> DataFrame:
    return as_readings(partial(_get_well_formed_records, pages))


def daily_case_records(pages: DataFrame) -> DataFrame:
    return as_daily_cases(partial(_get_well_formed_records, pages))
