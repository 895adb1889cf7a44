"""Data quality audits of the raw feeds: files, keys, measures and jurisdiction names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

from epiweave.concurrency import spread
from epiweave.functions import csv_text
from epiweave.functions.columns import all_not_null
from epiweave.functions.dates import month_start
from epiweave.functions.geography import normalize_name
from epiweave.functions.measures import lenient_sum
from epiweave.operators.copies import COPIES, count_copies
from epiweave.operators.joins import null_safe_join, union_tables
from epiweave.operators.wide import pack_days
from epiweave.sources.feeds import (
    CASES_STATE,
    DEATHS,
    HOSPITAL_STATE,
    STATE_NAMES,
    WASTEWATER,
    Feed,
    FeedReader,
)
from epiweave.sources.pages import data_records, matches_header_width, with_header
from epiweave.workspace import materialize

# Maps each feed to its jurisdiction column and the corresponding column in the state lookup table.
JURISDICTION_COLUMNS = {
    HOSPITAL_STATE: ("state", "code"),
    CASES_STATE: ("state", "code"),
    DEATHS: ("jurisdiction_residence", "state_name"),
    WASTEWATER: ("reporting_jurisdiction", "state_name"),
}


def audit_files(files: DataFrame) -> DataFrame:
    """Return each download's status, valid and malformed record counts, and any earlier file it duplicates.

    File bodies are read once to build a small table of counts and SHA-256 digests, then compared by digest.
    """
    width_matches = transform(
        data_records(), lambda record: matches_header_width(csv_text.fields(record))
    )
    summaries = (
        with_header(spread(files))
        .withColumn("fits", width_matches)
        .select(
            "file_id",
            "feed",
            "status",
            size(array_remove("fits", False)).cast("bigint").alias("good_records"),
            size(array_remove("fits", True)).cast("bigint").alias("bad_records"),
            sha2("body", 256).alias("digest"),
        )
    )
    materialized_summaries = materialize(summaries, "file-summaries")
    originals = materialized_summaries.groupBy("feed", "digest").agg(
        F.min("file_id").alias("original")
    )
    is_duplicate = all_not_null("digest") & (col("original") < col("file_id"))
    return (
        null_safe_join(materialized_summaries, originals, ["feed", "digest"], "left")
        .withColumn("duplicate_of", when(is_duplicate, col("original")))
        .drop("digest", "original")
    )


def audit_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Return a single row counting a feed's exact duplicates, null-key rows and keys with conflicting values."""
    if feed.wide:
        df = pack_days(df, *(name for name in df.columns if name in feed.columns))
    key_counts = (
        count_copies(df)
        .groupBy(*feed.key)
        .agg(F.sum(COPIES).alias("rows"), count("*").alias("versions"))
    )
    has_complete_key = all_not_null(*feed.key)
    return key_counts.agg(
        lit(feed.name).alias("feed"),
        lenient_sum("rows").alias("row_count"),
        lenient_sum(col("rows") - col("versions")).alias("repeated_rows"),
        lenient_sum(when(~has_complete_key, col("rows"))).alias("null_key_rows"),
        count_if(has_complete_key & (col("versions") > 1)).alias("conflicting_keys"),
        (F.max(feed.date) if feed.date else lit(None).cast("date")).alias(
            "latest_date"
        ),
    )


def profile_measures(df: DataFrame, feed: Feed) -> DataFrame:
    """Compute monthly counts, min, max and mean for each numeric column of a dated feed in a single pass."""
    profiles = [
        struct(
            lit(feed.name).alias("feed"),
            lit(name).alias("measure"),
            col("month_start"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(col(name) < 0).alias("negative_count"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
            avg(name).alias("mean_value"),
        )
        for name, dtype in df.dtypes
        if dtype in ("bigint", "double")
    ]
    monthly = df.withColumn("month_start", month_start(feed.date)).groupBy(
        "month_start"
    )
    return monthly.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def unmatched_geographies(
    read_feed: FeedReader, feeds: Iterable[Feed] = tuple(JURISDICTION_COLUMNS)
) -> DataFrame:
    """Find codes and names missing from the state lookup and suggest matches that differ only in case or spaces."""
    jurisdictions = union_tables(
        _summarize_jurisdictions(read_feed(feed), feed) for feed in feeds
    )
    lookup = union_tables(
        read_feed(STATE_NAMES).select(
            lit(lookup_column).alias("kind"),
            col(lookup_column).alias("geography"),
            "state_name",
        )
        for lookup_column in ("code", "state_name")
    )
    suggestions = lookup.groupBy(
        "kind", normalize_name("geography").alias("loose")
    ).agg(F.min("state_name").alias("suggestion"))
    return (
        jurisdictions.join(lookup, ["kind", "geography"], "left_anti")
        .withColumn("loose", normalize_name("geography"))
        .join(suggestions, ["kind", "loose"], "left")
        .select(
            "feed", "geography", "row_count", "first_date", "last_date", "suggestion"
        )
    )


def _summarize_jurisdictions(df: DataFrame, feed: Feed) -> DataFrame:
    jurisdiction_column, lookup_column = JURISDICTION_COLUMNS[feed]
    return (
        df.groupBy(col(jurisdiction_column).alias("geography"))
        .agg(
            count("*").alias("row_count"),
            F.min(feed.date).alias("first_date"),
            F.max(feed.date).alias("last_date"),
        )
        .withColumns({"feed": lit(feed.name), "kind": lit(lookup_column)})
    )
