"""Change detection between two published versions of an extract."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    concat_ws,
    lit,
    struct,
    when,
)

from epiweave.functions.columns import all_not_null, is_not_true
from epiweave.functions.dates import DAYS_PER_WEEK
from epiweave.functions.windows import SeriesWindow
from epiweave.operators.copies import (
    COPIES,
    COPY_NUMBER,
    count_copies,
    measure_columns,
    number_copies,
)
from epiweave.operators.joins import union_tables
from epiweave.plans.county import KEYS
from epiweave.sources.feeds import (
    CASES_STATE,
    DEATHS,
    HOSPITAL_STATE,
    FeedReader,
    with_feed_filter,
    with_received_cutoff,
)
from epiweave.workspace import materialize

MEASURES = ("ww_pct_change", "ww_percentile")

# Smaller differences between means are floating-point error caused by summation order.
TOLERANCE = 0.000001


def _measure_changed(measure: str, separator: str = "_") -> Column:
    old, new = (F.col(f"{side}{separator}{measure}") for side in ("old", "new"))
    return ~old.eqNullSafe(new) & is_not_true(F.abs(old - new) <= TOLERANCE)


def diff_extracts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per date and county that was inserted or deleted, or whose wastewater means changed.

    Aggregating the union of both versions takes a single shuffle, which also deduplicates rows by key.
    """
    sides = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    value_cols = {
        f"{side}_{measure}": when(cond, F.col(measure))
        for measure in MEASURES
        for side, cond in sides.items()
    }
    change_type = (
        when(F.col("only_new"), "insert")
        .when(~F.col("in_new"), "delete")
        .when(
            _measure_changed("ww_pct_change") | _measure_changed("ww_percentile"),
            "update",
        )
    )
    return (
        union_tables(
            [
                old_df.withColumn("is_new", lit(False)),
                new_df.withColumn("is_new", lit(True)),
            ]
        )
        .groupBy(*KEYS)
        .agg(
            bool_and("is_new").alias("only_new"),
            bool_or("is_new").alias("in_new"),
            *(F.max(col).alias(name) for name, col in value_cols.items()),
        )
        .select(*KEYS, change_type.alias("change"), *value_cols)
        .filter(F.col("change").isNotNull())
    )


def make_asof_reader(reader: FeedReader, as_of: dt.date) -> FeedReader:
    """Return a point-in-time reader for the state extract's feeds. Feeds with no arrival timestamp lag by a week."""
    for feed in (HOSPITAL_STATE, DEATHS, CASES_STATE):
        reader = with_feed_filter(
            reader, feed, F.col(feed.date) < as_of - dt.timedelta(days=DAYS_PER_WEEK)
        )
    return with_received_cutoff(reader, as_of)


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes across all measures, for inputs with or without duplicate counts.

    Rows with the same ``keys`` are ordered by their measures and matched on ``occurrence``. Inserts and updates
    contain the new values and deletes contain the old values. Updates also list their ``changed_measures``.
    """
    measures = measure_columns(new_df)
    is_new = F.col("is_new")
    counted_dfs = (
        df if COPIES in df.columns else count_copies(df) for df in (old_df, new_df)
    )
    combined_df = union_tables(
        df.withColumn("is_new", lit(bool(side))) for side, df in enumerate(counted_dfs)
    )
    row_offset = coalesce(
        F.sum(COPIES).over(SeriesWindow([*keys, "is_new"], measures).earlier), lit(0)
    )
    changed_measures = concat_ws(
        ",", *(when(_measure_changed(measure, "."), measure) for measure in measures)
    )
    change_type = (
        when(~all_not_null("old"), "insert")
        .when(~all_not_null("new"), "delete")
        .when(changed_measures != "", "update")
    )
    return (
        number_copies(
            materialize(combined_df.withColumn("before", row_offset), "publications")
        )
        .groupBy(
            *keys,
            (F.col("before") + F.col(COPY_NUMBER)).cast("int").alias("occurrence"),
        )
        .agg(
            *(
                F.max(when(cond, struct(*measures))).alias(side)
                for side, cond in (("old", ~is_new), ("new", is_new))
            )
        )
        .withColumns({"change": change_type, "values": coalesce("new", "old")})
        .filter(all_not_null("change"))
        .withColumn(
            "changed_measures", when(F.col("change") == "update", changed_measures)
        )
        .select(*keys, "occurrence", "change", "changed_measures", "values.*")
    )
