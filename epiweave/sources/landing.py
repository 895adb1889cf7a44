"""Read feeds from the landing directory: CSV files with header rows, one folder per feed.

A first pass over the lines finds each file's header and detects multiline records. Spark's CSV parser
then reads the records, with the same parallelism for one large file as for many small ones.
"""

from __future__ import annotations

import csv
import io
import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    from_csv,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from epiweave.concurrency import run_concurrently
from epiweave.filesystem import FileSystem, escape_glob
from epiweave.functions import csv_text
from epiweave.functions.columns import (
    any_of,
    all_not_null,
    quoted,
    string_array,
    is_not_true,
)
from epiweave.functions.measures import nan_to_null
from epiweave.operators.joins import union_tables
from epiweave.sources.feeds import Feed, FeedError
from epiweave.sources.lines import (
    describe_files,
    is_blank,
    has_unclosed_quote,
    file_position_columns,
    read_multiline_records,
)
from epiweave.workspace import cached, materialize

log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, quoted fields may span lines, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Number of fields a record is missing relative to its header; negative if it has extra fields.
LACKING = "_lacking"

# Corrupt record column: holds the raw text of a record with the wrong field count.
# Spark only checks the field count when column pruning is disabled.
_RAGGED = "_ragged"
_PARSING = {
    "escape": '"',
    "columnNameOfCorruptRecord": _RAGGED,
    "columnPruning": "false",
}

_PLACE = ("_file", "_split", "_serial")
_NOTES = (*_PLACE, LACKING, "_suspect")


def typed(field: Column, kind: str) -> Column:
    """Cast a CSV field to the Spark type ``kind``; empty, ``NA`` and unparseable values become null."""
    text = csv_text.null_if_missing(field)
    if kind == "date":
        return csv_text.leading_date(field)
    if kind == "bigint":
        return csv_text.whole_number(text)
    return nan_to_null(text.try_cast(kind)) if kind == "double" else text.try_cast(kind)


@dataclass(frozen=True)
class ParsedFeed:
    """All ``records`` of a landed feed, with their typed values, source positions and parse errors."""

    feed: Feed
    records: DataFrame

    def rows(self) -> DataFrame:
        """Return the typed rows. Records with too few fields are padded with nulls.

        Records with too many fields are dropped, because an unquoted comma shifts values into the wrong columns.
        """
        return self.records.filter(col(LACKING) >= 0).drop(*_NOTES)

    def recovered(self) -> DataFrame:
        """Return the subset of ``rows`` that had too few fields, with their source ``file``."""
        return (
            self.records.filter(col(LACKING) > 0)
            .withColumnRenamed("_file", "file")
            .drop(*_NOTES)
        )


def parse_csv_feed(spark: SparkSession, path: str, feed: Feed) -> ParsedFeed:
    """Validate and lazily parse a CSV file or folder, using each file's own header and skipping empty files.

    Raises:
        FeedError: If no data has landed, or if any file is missing a required column.
    """
    raw_dfs = (
        list(_scan_by_header(spark, path))
        if FileSystem(spark, path).exists(path)
        else []
    )
    if not raw_dfs:
        raise FeedError(f"Feed {feed.name} has not landed at {path}")
    return ParsedFeed(
        feed, union_tables([_parse_text_records(raw_df, feed) for raw_df in raw_dfs])
    )


def load_csv_feed(spark: SparkSession, path: str, feed: Feed) -> ParsedFeed:
    """Parse a CSV file or folder, materialize it in the shared workspace, and warn about wrong field counts."""
    parsed = parse_csv_feed(spark, path, feed)
    materialized = replace(parsed, records=materialize(parsed.records, feed.name))
    log_ragged_records(get_parse_metadata([materialized]))
    return materialized


def read_csv_feed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a CSV file or folder as a typed DataFrame; see :func:`load_csv_feed`."""
    return load_csv_feed(spark, path, feed).rows()


def parse_landed_feeds(
    spark: SparkSession, landing_dir: str, feeds: Sequence[Feed]
) -> list[ParsedFeed]:
    """Validate and lazily parse every feed, raising a single :class:`FeedError` that lists all failures."""

    def try_parse(feed: Feed) -> ParsedFeed | FeedError:
        try:
            return parse_csv_feed(spark, f"{landing_dir}/{feed.name}", feed)
        except FeedError as exc:
            return exc

    results = run_concurrently(spark, [partial(try_parse, feed) for feed in feeds])
    if errors := [str(result) for result in results if isinstance(result, FeedError)]:
        raise FeedError("; ".join(errors))
    return results


def get_parse_metadata(feeds: Iterable[ParsedFeed]) -> DataFrame:
    """Union the per-record parse metadata of materialized feeds, tagged with the ``feed`` name."""
    return union_tables(
        parsed.records.select(lit(parsed.feed.name).alias("feed"), *_NOTES)
        for parsed in feeds
    )


def get_malformed_records(notes: DataFrame) -> DataFrame:
    """Return the records that have a wrong field count or unparseable values.

    Each row has the raw ``fields``, the ``header`` and the declared types (``kinds``). ``record_number`` is the
    1-based position within the whole ``file``, regardless of how many tasks read it.
    """
    split_keys = ["feed", "_file", "_split"]
    count = F.count("*")
    preceding_count = (
        F.sum(count).over(Window.partitionBy("feed", "_file").orderBy("_split")) - count
    )
    offsets_df = notes.groupBy(*split_keys).agg(
        (preceding_count - F.min("_serial") + 1).alias("shift")
    )
    record_number = (col("_serial") + col("shift")).alias("record_number")
    malformed_df = notes.filter(all_not_null("_suspect")).join(offsets_df, split_keys)
    return malformed_df.select(
        "feed", col("_file").alias("file"), record_number, "_suspect.*"
    )


def log_ragged_records(records: DataFrame) -> None:
    """Log per-feed counts of records recovered with too few fields and records dropped for having too many."""
    missing = col(LACKING)
    counts_df = (
        records.filter(missing != 0)
        .groupBy("feed")
        .agg(count_if(missing > 0), count_if(missing < 0))
    )
    for row in sorted(counts_df.collect()):
        log.warning(
            "Feed %s: %d short records recovered, %d overlong records left out", *row
        )


def _scan_by_header(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield DataFrames of raw strings. Each header needs its own scan, because Spark maps columns by position."""
    first_line = col("first_line")
    spans_lines = col("spans_lines")
    needs_quote_tracking = (
        spans_lines & col("is_large") | has_unclosed_quote(first_line)
    ).alias("needs_tracing")
    with cached(describe_files(spark, path)) as files_df:
        grouped_files = files_df.groupBy(first_line, spans_lines, needs_quote_tracking)
        # Only pass explicit file paths to Spark when the files need different schemas or read options.
        groups = grouped_files.agg(array().alias("files")).collect()
        if len(groups) > 1:
            groups = grouped_files.agg(collect_list("file").alias("files")).collect()
    for group in sorted(groups):
        paths = [escape_glob(unquote(file)) for file in group.files] or [
            escape_glob(path)
        ]
        if group.needs_tracing:
            yield from _scan_multiline_by_header(read_multiline_records(spark, paths))
        else:
            reader = spark.read.schema(_build_text_schema(group.first_line)).options(
                header=True, **_PARSING
            )
            raw_df = reader.csv(paths, multiLine=group.spans_lines).filter(
                is_not_true(is_blank(col(_RAGGED)))
            )
            yield raw_df.select(*file_position_columns(), "*")


def _scan_multiline_by_header(records: DataFrame) -> Iterator[DataFrame]:
    headers_df = materialize(
        records.filter("_serial = 0").select("_file", col("record").alias("header")),
        "headers",
    )
    for (header,) in sorted(headers_df.select("header").distinct().collect()):
        df = records.filter("_serial > 0").join(
            headers_df.filter(col("header") == header), "_file", "left_semi"
        )
        fields = from_csv("record", _build_text_schema(header), _PARSING).alias(
            "_fields"
        )
        yield df.select(
            "_file", lit(0).cast("long").alias("_split"), "_serial", fields
        ).select(*_PLACE, "_fields.*")


def _build_text_schema(header_record: str) -> str:
    """Build an all-string DDL schema from a header. Blank, duplicate and reserved names become ``_c<index>``."""
    try:
        header = next(csv.reader(io.StringIO(header_record, newline="")))
    except csv.Error as exc:
        raise FeedError(f"{header_record[:80]!r} is not a CSV header: {exc}") from exc
    first_index = {
        name.lower(): index for index, name in reversed([*enumerate(header)])
    }
    first_index.update(dict.fromkeys(["", "_metadata", _RAGGED, *_NOTES]))
    names = [
        name if first_index[name.lower()] == index else f"_c{index}"
        for index, name in enumerate(header)
    ]
    return ", ".join(f"{quoted(name)} string" for name in [*names, _RAGGED])


def _parse_text_records(text: DataFrame, feed: Feed) -> DataFrame:
    """Cast records to the feed's schema and add parse metadata. Only malformed records keep their raw fields."""
    header = [name for name in text.columns if name not in (*_PLACE, _RAGGED)]
    source_cols = feed.match(header)
    fields = {
        name: col(quoted(source_col))
        for name, source_col in source_cols.items()
        if name in feed.columns
    }
    typed_cols = {
        f"_{name}": typed(field, feed.type_of(name)) for name, field in fields.items()
    }
    non_string_fields = {
        name: field for name, field in fields.items() if feed.type_of(name) != "string"
    }
    error_conditions = [
        _is_unparseable(field, col(f"_{name}"))
        for name, field in non_string_fields.items()
    ]

    # Cast the day columns as a single array to keep the query plan small, regardless of the number of days.
    if day_cols := [name for name in source_cols if name not in fields]:
        day_fields = _array_of(source_cols[name] for name in day_cols)
        typed_cols["_days"] = transform(
            day_fields, lambda field: typed(field, "bigint")
        )
        error_conditions.append(
            array_contains(zip_with(day_fields, "_days", _is_unparseable), True)
        )

    dtypes = {
        source_col: feed.type_of(name) for name, source_col in source_cols.items()
    }
    ragged_fields = csv_text.fields(col(_RAGGED))
    error_details = struct(
        coalesce(ragged_fields, _array_of(header)).alias("fields"),
        string_array(header).alias("header"),
        string_array([dtypes.get(name) for name in header]).alias("kinds"),
    )
    parsed_df = text.withColumns(typed_cols).select(
        *_PLACE,
        when(all_not_null(_RAGGED), len(header) - size(ragged_fields))
        .otherwise(0)
        .alias(LACKING),
        when(any_of([all_not_null(_RAGGED), *error_conditions]), error_details).alias(
            "_suspect"
        ),
        *typed_cols,
    )
    day_exprs = (f"_days[{index}] AS {name}" for index, name in enumerate(day_cols))
    return parsed_df.selectExpr(
        *_NOTES, *(f"_{name} AS {name}" for name in fields), *day_exprs
    )


def _is_unparseable(field: Column, value: Column) -> Column:
    return value.isNull() & csv_text.has_value(field)


def _array_of(names: Iterable[str]) -> Column:
    return expr(f"array({', '.join(map(quoted, names))})")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the path, length and modification time of each file at ``path`` without reading its content."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", "modificationTime")
    )


def write_csv(rows: DataFrame, folder: str, *, gzip: bool = False) -> str:
    """Write rows in the publishers' CSV format to ``folder``, which must not exist yet, and return its path."""
    rows.write.options(**CSV_DIALECT, **(_GZIP if gzip else {})).csv(folder)
    return folder
