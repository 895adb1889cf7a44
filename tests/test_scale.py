"""Tests for column pruning, predicate pushdown, shuffle counts and data skew handling."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    asc,
    col,
    input_file_name,
    length,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from epiweave import concurrency
from epiweave.catalog import JOBS
from epiweave.operators import copies, groups, ordering
from epiweave.plans import county, state, wastewater
from epiweave.quality.releases import release_findings
from epiweave.sinks.extract import Extract, ExtractLayout
from epiweave.sources.tables import table_reader
from epiweave.streaming.hospital import CountySignalJoin
from tests.support import no_spark_jobs, get_physical_plan

NUM_ROWS = 60_000


@pytest.fixture
def as_on_a_cluster(settings):
    """Scale Spark's size thresholds down, so that small tables are treated like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have the key ``hot``."""
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 3000).cast("string"))
    return spark.range(0, NUM_ROWS, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )


@pytest.fixture(scope="module")
def in_many_files(spark, odd_dir, tmp_path_factory) -> str:
    """Return a data directory in which each feed has one file per core, to simulate large feeds."""
    data_dir = tmp_path_factory.mktemp("many-files")
    for table_path in Path(odd_dir).glob("*.parquet"):
        (data_dir / table_path.name).mkdir()
        for part in range(spark.sparkContext.defaultParallelism):
            shutil.copy(table_path, data_dir / table_path.name / f"{part}.parquet")
    return str(data_dir)


def max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS
    return max(partition_sizes) / NUM_ROWS


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("cumulative_to_incident", 0),
        ("case_wave_peaks", 0),
        ("monotone_case_repair", 0),
        ("county_weekly_cases", 1),
        ("wastewater_state_national", 1),
        ("join_full_panel", 1),
        ("complete_calendar_fill", 2),
    ],
)
def test_number_of_shuffles(spark, in_many_files, name, shuffles):
    assert (
        get_physical_plan(JOBS[name](spark, in_many_files)).count("Exchange")
        == shuffles
    )


def test_single_wide_file_is_unpivoted_in_parallel(spark, odd_dir):
    daily_df = JOBS["cumulative_to_incident"](spark, odd_dir)
    assert daily_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("build", [state.extract_rows, county.extract_rows])
def test_extracts_prune_unused_columns_and_avoid_python_udfs(
    spark, odd_dir, settings, build
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_physical_plan(build(table_reader(spark, odd_dir)))
    for unwanted in (
        "note",
        "received_at",
        "new_deaths",
        "combined_key",
        "Python",
        "SortMergeJoin",
    ):
        assert unwanted not in plan
    assert all(
        "partial_" in line
        for line in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )


@pytest.mark.parametrize("extract, shuffles", [(state, 7), (county, 8)])
def test_extracts_are_planned_lazily_and_do_not_shuffle_duplicates(
    spark, in_many_files, extract, shuffles
):
    feed_dfs = {
        feed: table_reader(spark, in_many_files)(feed) for feed in extract.FEEDS
    }
    with no_spark_jobs(spark):
        plan = get_physical_plan(extract.counted_extract(feed_dfs.get))
    assert plan.count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize(
    "extract, geography", [(state, "state_name"), (county, "fips")]
)
def test_merge_and_validation_partitions_scale_with_feed_size(
    spark, odd_dir, in_many_files, monkeypatch, extract, geography
):
    monkeypatch.setattr(concurrency, "SOURCE_BYTES_PER_TASK", 1_000)
    partition_counts = []
    for data_dir in (odd_dir, in_many_files):
        plan = get_physical_plan(
            release_findings(
                extract.counted_extract(table_reader(spark, data_dir)), geography
            )
        )
        partition_counts.append(
            int(re.search(rf"hashpartitioning\({geography}#\d+, (\d+)\)", plan)[1])
        )
    assert (
        partition_counts[1]
        >= partition_counts[0] * spark.sparkContext.defaultParallelism
    )


def test_top_counties_does_not_rescan_source_feed(spark, odd_dir):
    assert not [
        file
        for file in JOBS["top_counties_by_admissions"](spark, odd_dir).inputFiles()
        if odd_dir in file
    ]


def test_filters_are_pushed_down(spark, odd_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    assert "GreaterThanOrEqual(date,2020-07-31)" in get_physical_plan(
        JOBS["state_hospital_daily"](spark, odd_dir)
    )
    for name in ("wastewater_county", "wastewater_state_national", "county_panel"):
        assert "LessThanOrEqual(percentile,100.0)" in get_physical_plan(
            JOBS[name](spark, odd_dir)
        )
    assert "EqualTo(posted,2023-08-09)" in get_physical_plan(
        JOBS["national_test_positivity"](spark, odd_dir)
    )
    assert "LessThanOrEqual(date_updated,2023-05-03)" in get_physical_plan(
        JOBS["county_admissions_legacy"](spark, odd_dir)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
class TestHotKeys:
    def test_expand_copies_spreads_hot_key_across_partitions(self, skewed):
        counted_df = copies.count_copies(skewed.select("key"))
        assert (
            max_partition_fraction(
                copies.expand_copies(counted_df, copies_per_piece=500)
            )
            < 0.1
        )

    def test_expand_copies_preserves_partitions_for_small_counts(self, skewed):
        counted_df = skewed.withColumns(
            {copies.COPIES: lit(2), "before": spark_partition_id()}
        )
        partitions = (
            copies.expand_copies(counted_df)
            .select("before", spark_partition_id().alias("after"))
            .toPandas()
        )
        assert len(partitions) == 2 * NUM_ROWS
        assert (partitions["before"] == partitions["after"]).all()

    def test_extract_spreads_hot_record_across_files(self, spark, tmp_path):
        counted_df = spark.range(20).withColumn(
            copies.COPIES, when(col("id") == 7, 300_000).otherwise(1)
        )
        published_df = (
            Extract(spark, str(tmp_path), ExtractLayout(["id"]))
            .publish(counted_df)
            .read()
        )
        rows_per_file = [
            count
            for _, count in published_df.groupBy(input_file_name()).count().collect()
        ]
        assert sum(rows_per_file) == 300_019
        assert max(rows_per_file) <= 30_010

    def test_sort_evenly_spreads_ties_across_partitions(self, skewed):
        sorted_df = ordering.sort_evenly(skewed, [asc("key")]).withColumn(
            "task", spark_partition_id()
        )
        assert sorted_df.toPandas()["task"].value_counts(normalize=True).max() < 0.1

    def test_group_max_with_ties_uses_skew_join(self, skewed):
        group_max_df = groups.keep_group_max(
            skewed.withColumn("rate", length("key")), "rate", by=["key"]
        )
        assert group_max_df.toArrow().num_rows == NUM_ROWS
        assert "skew=true" in get_physical_plan(group_max_df)

    def test_hot_site_uses_skew_join_when_crosswalk_is_too_large_to_broadcast(
        self, spark, skewed
    ):
        readings_df = skewed.selectExpr(
            "key AS key_plot_id", "string(NULL) AS county_fips", "payload"
        )
        crosswalk_df = spark.range(3000).selectExpr(
            "string(id) AS key_plot_id", "string(id) AS sup_fips"
        )
        imputed_df = wastewater.impute_county_codes(readings_df, crosswalk_df)
        assert imputed_df.toArrow().num_rows == NUM_ROWS
        assert "skew=true" in get_physical_plan(imputed_df)

    def test_signal_join_uses_skew_join_for_hot_county(self, spark, skewed):
        date_expr = "DATE '2023-05-06' AS date_end"
        readings_df = skewed.selectExpr(
            "key AS fips",
            date_expr,
            "string(payload) AS key_plot_id",
            "1.0 AS percentile",
        )
        reports_df = spark.range(3000).selectExpr(
            "if(id = 0, 'hot', string(id)) AS fips",
            date_expr,
            "date_end AS week_end_date",
            "id AS admissions_per_100k",
        )
        pairs_df = CountySignalJoin.pairs(reports_df, readings_df)
        assert pairs_df.toArrow().num_rows == NUM_ROWS
        assert "skew=true" in get_physical_plan(pairs_df)
