"""Restartable pipeline that builds and publishes the three extracts from ten landed CSV feeds."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from epiweave import __version__
from epiweave.concurrency import run_concurrently
from epiweave.filesystem import FileSystem
from epiweave.functions.columns import quoted
from epiweave.functions.measures import is_finite, lenient_sum
from epiweave.operators.groups import checksums
from epiweave.operators.joins import union_tables
from epiweave.parameters import DEFAULTS, Parameters
from epiweave.plans import county, respiratory, state
from epiweave.quality.parsing import find_landed_parse_errors, log_parse_errors
from epiweave.sinks.extract import Extract, ExtractLayout
from epiweave.sinks.table import StoredTable
from epiweave.sinks.versions import FixedPathOutput
from epiweave.sources.feeds import PUBLISHED_FEEDS, STATE_NAMES, Feed, FeedReader
from epiweave.sources.landing import (
    ParsedFeed,
    list_files,
    parse_landed_feeds,
    write_csv,
)
from epiweave.sources.states import us_state_names
from epiweave.sources.tables import apply_feed_schema, read_table
from epiweave.workspace import materialize, estimate_source_bytes

log = logging.getLogger(__name__)

# Tables above this size are exported with gzip, since uncompressed CSV is about ten times the stored size.
PLAIN_LANDING_BYTES = 1 << 20


@dataclass(frozen=True, eq=False)
class ExtractSpec:
    """An extract's folder name, input feeds, build function, layout, and geography and primary measure columns."""

    name: str
    feeds: Sequence[Feed]
    build: Callable[[FeedReader, Parameters], DataFrame]
    layout: ExtractLayout
    geography: str
    level: str

    def at(self, spark: SparkSession, output_dir: str) -> Extract:
        return Extract(spark, posixpath.join(output_dir, self.name), self.layout)

    def fingerprint(self, digests: Mapping[str, str], parameters: Parameters) -> str:
        input_digests = {feed.name: digests.get(feed.name) for feed in self.feeds}
        return f"epiweave {__version__}, {input_digests}, {parameters}"


STATE = ExtractSpec(
    "state",
    state.FEEDS,
    state.counted_extract,
    state.LAYOUT,
    "state_name",
    "ww_percentile",
)
COUNTY = ExtractSpec(
    "county",
    county.FEEDS,
    county.counted_extract,
    county.LAYOUT,
    "fips",
    "ww_percentile",
)
RESPIRATORY = ExtractSpec(
    "respiratory",
    respiratory.FEEDS,
    respiratory.extract_rows,
    respiratory.LAYOUT,
    "site",
    "net_combined",
)
PRODUCTS = (STATE, COUNTY, RESPIRATORY)


def refresh_extracts(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    parameters: Parameters = DEFAULTS,
    state_names: DataFrame | None = None,
) -> DataFrame:
    """Publish all three extracts, read them back, and return one summary row per extract.

    Nothing is published unless every feed has landed with its required columns. A feed is parsed only if its files
    have changed, and an extract already built from the same files and parameters is skipped, so a restart runs
    only the remaining work. Records with too few fields are padded with nulls and those with too many are dropped.
    Both cases and any unparseable values are recorded in the ``problems`` table, and a warning is logged.

    Args:
        landing_dir: Input directory with one folder per feed, named after it and containing CSV files with headers.
        output_dir: Destination for ``state/current``, ``county/current``, ``respiratory/current``, the ``problems``
            table, and one table per feed under ``parsed``.
        state_names: Lookup from state code to name. Defaults to the built-in lookup.
    """
    state_names_df = (
        us_state_names(spark)
        if state_names is None
        else apply_feed_schema(state_names, STATE_NAMES)
    )
    fs = FileSystem(spark, landing_dir)
    folders = {f.name: f"{landing_dir}/{f.name}" for f in PUBLISHED_FEEDS}
    listings = {
        name: list_files(spark, folder)
        for name, folder in folders.items()
        if fs.exists(folder)
    }
    digests = checksums({**listings, STATE_NAMES.name: state_names_df})
    parsed_feeds = _parse_changed_feeds(
        spark, landing_dir, f"{output_dir}/parsed", digests
    )
    tables = {STATE_NAMES: state_names_df} | {
        parsed_feed.feed: parsed_feed.rows() for parsed_feed in parsed_feeds
    }
    extracts = {spec: spec.at(spark, output_dir) for spec in PRODUCTS}
    pending = [
        s
        for s, extract in extracts.items()
        if extract.fingerprint() != s.fingerprint(digests, parameters)
    ]

    def publish(spec: ExtractSpec) -> None:
        inputs = {feed: tables[feed] for feed in spec.feeds}
        extract_df = spec.build(inputs.__getitem__, parameters)
        extracts[spec].publish(extract_df, spec.fingerprint(digests, parameters))

    def report_parse_errors() -> None:
        errors_table = StoredTable(spark, f"{output_dir}/problems")
        if errors_table.notes() != digests:
            errors_table.replace(find_landed_parse_errors(parsed_feeds), notes=digests)
        log_parse_errors(errors_table.read(), f"{output_dir}/problems")

    run_concurrently(
        spark, [*(partial(publish, spec) for spec in pending), report_parse_errors]
    )
    for spec, extract in extracts.items():
        log.info(
            "%s extract %s: %s",
            spec.name,
            "published" if spec in pending else "kept",
            extract.folder(),
        )
    return union_tables(
        _describe(spec, extract.read()) for spec, extract in extracts.items()
    )


def _parse_changed_feeds(
    spark: SparkSession, landing_dir: str, parsed_dir: str, digests: Mapping[str, str]
) -> list[ParsedFeed]:
    """Parse and store feeds whose files or package version have changed, then load every feed from storage."""
    tables = {
        feed: StoredTable(spark, f"{parsed_dir}/{feed.name}")
        for feed in PUBLISHED_FEEDS
    }
    metadata = {
        feed: {"epiweave": __version__, "files": digests.get(feed.name)}
        for feed in PUBLISHED_FEEDS
    }
    changed_feeds = [
        feed for feed, table in tables.items() if table.notes() != metadata[feed]
    ]
    newly_parsed = dict(
        zip(changed_feeds, parse_landed_feeds(spark, landing_dir, changed_feeds))
    )

    def refresh_and_load(feed: Feed) -> ParsedFeed:
        if feed in newly_parsed:
            tables[feed].replace(newly_parsed[feed].records, metadata[feed])
        return ParsedFeed(feed, tables[feed].read())

    return run_concurrently(
        spark, [partial(refresh_and_load, feed) for feed in PUBLISHED_FEEDS]
    )


def land_tables(spark: SparkSession, data_dir: str, landing_dir: str) -> None:
    """Export each stored feed to its landing folder as CSV, skipping exports that are already up to date."""
    tables = run_concurrently(
        spark, [partial(read_table, spark, data_dir, feed) for feed in PUBLISHED_FEEDS]
    )
    digests = checksums(
        {
            feed.name: list_files(spark, f"{data_dir}/{feed.name}.parquet")
            for feed in PUBLISHED_FEEDS
        }
    )

    def export_feed(name: str, df: DataFrame) -> None:
        output = FixedPathOutput(
            spark, f"{landing_dir}/history/{name}", location=f"{landing_dir}/{name}"
        )
        if output.latest().get("source") != digests[name]:
            with output.next_folder(source=digests[name]) as folder:
                write_csv(
                    df, folder, gzip=estimate_source_bytes(df) > PLAIN_LANDING_BYTES
                )

    run_concurrently(
        spark,
        [
            partial(export_feed, feed.name, df)
            for feed, df in zip(PUBLISHED_FEEDS, tables)
        ],
    )


def for_state_and_county(
    read: FeedReader,
    parameters: Parameters,
    transform: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the state and county extracts and union the results, tagged with ``extract_name``.

    ``transform`` receives an extract's rows with duplicate counts and the name of its geography column.
    """
    results = {
        spec.name: transform(spec.build(read, parameters), spec.geography)
        for spec in (STATE, COUNTY)
    }
    return union_tables(
        df.select(lit(name).alias("extract_name"), "*") for name, df in results.items()
    )


def publish_and_summarise(
    spark: SparkSession,
    read: FeedReader,
    output_dir: str,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Publish all three extracts from ``read`` and materialize a summary of the data at each fixed output path."""

    def publish(spec: ExtractSpec) -> DataFrame:
        extract = spec.at(spark, output_dir).publish(spec.build(read, parameters))
        published_df = extract.read()
        return published_df.agg(
            lit(spec.name).alias("extract_name"),
            lit(posixpath.relpath(extract.folder(), output_dir)).alias("location"),
            count("*").alias("row_count"),
            F.max(published_df.columns[0]).alias("last_date"),
            lenient_sum(when(is_finite(spec.level), col(spec.level))).alias(
                "level_sum"
            ),
        )

    return materialize(
        union_tables(
            run_concurrently(spark, [partial(publish, spec) for spec in PRODUCTS])
        ),
        "summary",
    )


def _describe(spec: ExtractSpec, published_df: DataFrame) -> DataFrame:
    date_col = published_df.columns[0]
    nulls_per_row = sum(
        col(quoted(name)).isNull().cast("int") for name in published_df.columns
    )
    return published_df.agg(
        lit(spec.name).alias("extract_name"),
        count("*").alias("row_count"),
        lit(len(published_df.columns)).alias("column_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        count_distinct(spec.geography).alias("geographies"),
        lenient_sum(nulls_per_row).alias("empty_fields"),
    )
