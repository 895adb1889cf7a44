"""Parse a column of CSV text into records, fields and typed values.

Spark's CSV reader applies one header to an entire directory, and ``from_csv`` does not expose a
record's field count. Each downloaded page has its own header, so pages are parsed with built-in
string functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    split_part,
    substring,
    trim,
    when,
)

from epiweave.functions.columns import MISSING_TEXT
from epiweave.functions.measures import is_finite

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long input.
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++'
_FIELD_AFTER_COMMA = r',((?:[^",]++|"[^"]*+"?+)*+)'
_DECIMAL = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def records(body: Column) -> Column:
    """Split RFC 4180 text into non-blank records, preserving line breaks inside quoted fields."""
    return regexp_extract_all(ltrim(body, lit(BYTE_ORDER_MARK)), lit(_RECORD), 0)


def first_record(body: Column) -> Column:
    """Return the first of :func:`records` without parsing the rest, or null if there are none."""
    return regexp_substr(ltrim(body, lit(BYTE_ORDER_MARK)), lit(_RECORD))


def fields(record: Column) -> Column:
    """Split a record into fields, keeping any enclosing quotes."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1
    )
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Convert empty strings and ``NA`` to null, leaving other values unchanged."""
    return when(~text.isin("", MISSING_TEXT), text)


def has_value(text: Column) -> Column:
    """Return whether a field is expected to parse, i.e. it is not blank, ``NA`` or ``NaN``."""
    return ~trim(text).isin("", MISSING_TEXT, "NaN")


def leading_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` prefix as a date, ignoring trailing text. Return null if invalid."""
    return when(
        text.rlike(r"\A\d{4}-\d{2}-\d{2}"), substring(text, 1, 10).try_cast("date")
    )


def header_date(text: Column) -> Column:
    """Parse a month/day/year header such as ``1/9/23`` or ``1/9/2023``. Return null if invalid."""
    month, day, year = (
        split_part(text, lit("/"), lit(part)).try_cast("int") for part in (1, 2, 3)
    )
    iso_date = format_string(
        "%04d-%02d-%02d", when(year < 100, year + 2000).otherwise(year), month, day
    )
    return when(
        text.rlike(r"\A\d{1,2}/\d{1,2}/(\d{2}|\d{4})\z"), iso_date.try_cast("date")
    )


def finite_number(text: Column) -> Column:
    """Parse a finite decimal number. Return null for anything else, such as ``NaN`` or ``12,5``."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & is_finite(number), number)


def whole_number(text: Column) -> Column:
    """Parse an integer such as ``7`` or ``7.0``. Return null for anything else."""
    decimal_value = text.try_cast("decimal(38,18)")
    return coalesce(
        text.try_cast("bigint"),
        when(decimal_value % 1 == 0, decimal_value.try_cast("bigint")),
    )
