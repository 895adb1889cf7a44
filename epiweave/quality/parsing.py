"""Detect field count mismatches and unparseable values in downloaded or landed CSV files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    create_map,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    zip_with,
)

from epiweave.concurrency import spread
from epiweave.functions import csv_text
from epiweave.functions.columns import all_not_null
from epiweave.sources.feeds import RESPIRATORY, WASTEWATER
from epiweave.sources.landing import (
    ParsedFeed,
    get_parse_metadata,
    get_malformed_records,
    typed,
)
from epiweave.sources.pages import data_records, read_value, with_header

log = logging.getLogger(__name__)

# Error code reported for an unparseable field, by data type.
PARSE_ERROR_CODES = {
    "date": "bad_date",
    "double": "bad_number",
    "bigint": "bad_count",
    "timestamp_ntz": "bad_time",
}

_PAGE_COLUMN_TYPES = WASTEWATER.needed | RESPIRATORY.needed


def _detect_record_errors(parse_value: Callable[[Column, str], Column]) -> Column:
    """Validate ``fields`` against ``header`` and the types in ``kinds``. Return an array of errors, or null if valid."""
    fields = col("fields")
    header = col("header")
    dtypes = col("kinds")

    def get_error_code(field: Column, dtype: Column) -> Column:
        has_value = csv_text.has_value(field)
        return coalesce(
            *(
                when((dtype == t) & parse_value(field, t).isNull() & has_value, code)
                for t, code in PARSE_ERROR_CODES.items()
            )
        )

    def build_error(*values: Column) -> Column:
        return struct(*values).cast(
            "struct<field_number: int, column_name: string, problem: string, found: string>"
        )

    error_codes = zip_with(fields, dtypes, get_error_code)
    field_count = size(fields)
    field_errors = transform(
        error_codes,
        lambda code, i: when(
            all_not_null(code), build_error(i + 1, header[i], code, fields[i])
        ),
    )
    count_error_code = when(field_count < size(header), "too_few_fields").otherwise(
        "too_many_fields"
    )
    count_errors = when(
        field_count != size(header),
        array(build_error(lit(0), lit(None), count_error_code, field_count)),
    )
    return count_errors.when(
        all_not_null(array_max(error_codes)), array_compact(field_errors)
    )


def find_page_parse_errors(files_df: DataFrame) -> DataFrame:
    """Return one row per field count mismatch or unparseable field in downloaded pages with a valid header."""
    type_map = create_map(
        *(lit(text) for pair in _PAGE_COLUMN_TYPES.items() for text in pair)
    )

    def get_column_type(name: Column) -> Column:
        return when(all_not_null(csv_text.header_date(name)), "bigint").otherwise(
            try_element_at(type_map, name)
        )

    fields = transform(
        csv_text.fields(col("record")), lambda field: trim(csv_text.unquote(field))
    )
    errors = _detect_record_errors(read_value)
    return (
        with_header(spread(files_df))
        .withColumn("kinds", transform("header", get_column_type))
        .select(
            "feed",
            "file_id",
            "header",
            "kinds",
            posexplode(data_records()).alias("index", "record"),
        )
        .withColumn("fields", fields)
        .select(
            "feed",
            "file_id",
            (col("index") + 1).cast("bigint").alias("record_number"),
            inline(errors),
        )
    )


def find_landed_parse_errors(feeds: Iterable[ParsedFeed]) -> DataFrame:
    """Return one row per field count mismatch or unparseable field found when the stored feeds were parsed."""
    return get_malformed_records(get_parse_metadata(feeds)).select(
        "feed", "file", "record_number", inline(_detect_record_errors(typed))
    )


def log_parse_errors(errors_df: DataFrame, report_path: str) -> None:
    """Log a warning with each feed's parse error count, pointing to ``report_path`` for details."""
    for feed, count in sorted(errors_df.groupBy("feed").count().collect()):
        log.warning(
            "Feed %s has %d malformed records or unreadable values; see %s",
            feed,
            count,
            report_path,
        )
