"""Tests that streaming jobs produce correct results despite out-of-order input and mid-batch failures."""

from __future__ import annotations

import datetime as dt
import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from epiweave.sinks.table import MAX_FOLDERS, Batch, StoredTable
from epiweave.sources.feeds import (
    FEED_FILES,
    HOSPITAL_COUNTY,
    HOSPITAL_STATE,
    RESPIRATORY,
    SITE_CROSSWALK,
    WASTEWATER,
)
from epiweave.sources.pages import filter_feed_pages, rejects
from epiweave.sources.tables import read_stream, read_table
from epiweave.streaming import jobs, jobs_sql
from epiweave.streaming.hospital import AdmissionAlerts, CountySignalJoin
from epiweave.streaming.means import CountySlidingMeans, StateMeans
from epiweave.streaming.respiratory import RespiratoryRates
from epiweave.streaming.sites import ReadingDeduplicator, SiteSessions, SiteStatus
from tests.compare import assert_matches_sql, assert_same_rows
from tests.support import (
    day,
    create_feed_df,
    create_feed_table,
    get_physical_plan,
    collect_sorted_rows,
    fail_at_commit,
    count_stored_rows,
)


@pytest.fixture
def shuffled(spark, odd_dir, tmp_path):
    """Return a function that splits a feed's randomly ordered rows into three files and streams them."""

    def create_stream(feed):
        table = pq.read_table(f"{odd_dir}/{feed.name}.parquet")
        folder = tmp_path / feed.name
        folder.mkdir()
        split_offsets = [
            int(fraction * table.num_rows) for fraction in (0, 0.7, 0.95, 1)
        ]
        for start, end in itertools.pairwise(split_offsets):
            pq.write_table(table[start:end], folder / f"{start}.parquet")
        return read_stream(spark, str(folder), feed, files_per_batch=1)

    return create_stream


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def resume(odd_dir):
    def assert_recovers_from_failure(
        job, stream_df, failing_table: str, expected_sql: str
    ) -> None:
        with fail_at_commit(failing_table, version=2), pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            job.catch_up(stream_df)
        assert_matches_sql(job.catch_up(stream_df), expected_sql, odd_dir)

    return assert_recovers_from_failure


def test_state_means(spark, odd_dir, output, shuffled, resume):
    job = StateMeans(spark, output)
    resume(job, shuffled(WASTEWATER), "means", jobs_sql.STREAM_WASTEWATER_STATE_MEANS)
    rejected_counts = dict(
        collect_sorted_rows(job.set_aside.read().groupBy("reason").count())
    )
    accepted_count = sum(
        row.readings for row in job.result().filter("is_national").collect()
    )
    assert rejected_counts.keys() == {"undated", "invalid_percentile", "late"}
    assert (
        accepted_count + sum(rejected_counts.values())
        == read_table(spark, odd_dir, WASTEWATER).count()
    )


def test_sliding_means(spark, odd_dir, output, shuffled, resume):
    job = CountySlidingMeans(spark, output, read_table(spark, odd_dir, SITE_CROSSWALK))
    resume(job, shuffled(WASTEWATER), "windows", jobs_sql.STREAM_COUNTY_SLIDING_MEANS)


def test_reading_deduplication(spark, output, shuffled, resume):
    resume(
        ReadingDeduplicator(spark, output),
        shuffled(WASTEWATER),
        "readings",
        jobs_sql.STREAM_DEDUP_READINGS,
    )


def test_site_status(spark, output, shuffled, resume):
    resume(
        SiteStatus(spark, output),
        shuffled(WASTEWATER),
        "status",
        jobs_sql.STREAM_SITE_STATUS,
    )


def test_running_stream_picks_up_new_files(spark, output, tmp_path):
    input_dir = tmp_path / "incoming"
    job = SiteStatus(spark, output)
    input_dir.mkdir()
    query = job.start(
        read_stream(spark, str(input_dir), WASTEWATER, files_per_batch=10),
        every="100 milliseconds",
    )
    try:
        for date, percentile in ((day("05-02"), 20.0), (day("05-01"), 10.0)):
            pq.write_table(
                create_feed_table(
                    WASTEWATER, [(date, "s", None, None, None, percentile)]
                ),
                tmp_path / "upload",
            )
            (tmp_path / "upload").rename(input_dir / f"{date}.parquet")
            # Call twice: the first call can return after a poll that listed the directory just before the upload.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [
        ("s", day("05-01"), day("05-02"), 20, day("05-01"), 10)
    ]


def test_backfill_resumes_after_failure(spark, odd_dir, output):
    with fail_at_commit("sessions", version=3), pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        jobs.stream_site_sessions(spark, odd_dir, output)
    assert_matches_sql(
        jobs.stream_site_sessions(spark, odd_dir, output),
        jobs_sql.STREAM_SITE_SESSIONS,
        odd_dir,
    )


def test_site_sessions(spark, output, shuffled, resume):
    resume(
        SiteSessions(spark, output),
        shuffled(WASTEWATER),
        "sessions",
        jobs_sql.STREAM_SITE_SESSIONS,
    )


def test_event_exactly_at_gap_boundary_extends_session(spark, output):
    start = dt.datetime(2023, 3, 8, 2, 30)
    gap = dt.timedelta(hours=192)
    timestamps = [start, start + gap, start + 2 * gap + dt.timedelta(microseconds=1)]
    job = SiteSessions(spark, output)
    uploads_df = create_feed_df(
        spark,
        WASTEWATER,
        [{"key_plot_id": "s", "received_at": ts} for ts in timestamps],
    )
    job.apply(job.prepare(uploads_df), Batch("test"))
    assert collect_sorted_rows(job.result(), "first_received", "readings") == [
        (timestamps[0], 2),
        (timestamps[2], 1),
    ]


def test_respiratory_rates(spark, odd_dir, output, shuffled, resume):
    job = RespiratoryRates(spark, output)
    resume(job, shuffled(FEED_FILES), "rates", jobs_sql.STREAM_RESPIRATORY_FILES)
    assert_same_rows(
        job.quarantine.read(),
        rejects(filter_feed_pages(read_table(spark, odd_dir, FEED_FILES), RESPIRATORY)),
    )


def test_admission_alerts(spark, output, shuffled, resume):
    resume(
        AdmissionAlerts(spark, output),
        shuffled(HOSPITAL_STATE),
        "alerts",
        jobs_sql.STREAM_ADMISSION_ALERTS,
    )


def test_signal_join(spark, output, shuffled, resume):
    combined_df = CountySignalJoin.both(shuffled(HOSPITAL_COUNTY), shuffled(WASTEWATER))
    resume(
        CountySignalJoin(spark, output),
        combined_df,
        "pairs",
        jobs_sql.STREAM_COUNTY_SIGNAL_JOIN,
    )


def upload(site: int, date: dt.date, received: dt.date | None = None) -> dict:
    received_at = dt.datetime.combine(received or date, dt.time())
    location_fields = {
        "key_plot_id": str(site),
        "reporting_jurisdiction": str(site),
        "county_fips": str(site),
    }
    return {
        "date_end": date,
        "percentile": 50.0 if received else 10.0,
        "received_at": received_at,
        **location_fields,
    }


HISTORY = [upload(site, day("01-01", 9 * n)) for site in range(40) for n in range(20)]
LATE_UPLOAD = [upload(7, day("01-10"), received=day("01-25"))]


# One reading updates two means: the state mean and the national mean.
@pytest.mark.parametrize(
    "kind, changed",
    [(StateMeans, 2), (SiteStatus, 1), (SiteSessions, 1), (ReadingDeduplicator, 1)],
)
def test_incremental_batch_writes_only_changed_rows(spark, output, kind, changed):
    job, row_counts = kind(spark, output), []
    for batch_id, rows in enumerate([HISTORY, LATE_UPLOAD]):
        job.apply(
            job.prepare(create_feed_df(spark, WASTEWATER, rows)),
            Batch("test", batch_id),
        )
        row_counts.append(count_stored_rows(output))
    assert row_counts[0] >= 40
    assert row_counts[1] == row_counts[0] + changed


def test_respiratory_page_writes_only_affected_rows(spark, output):
    job = RespiratoryRates(spark, output)
    header = "week_ending_date,site,surveillance_network,weekly_rate\n"
    # Synthetic pages: an initial load of 100 sites, then a higher rate for one site and a lower rate for another.
    for batch_id, rates in enumerate([dict.fromkeys(range(100), 5), {1: 9, 2: 3}]):
        body = header + "".join(
            f"2023-07-01,{site},net_flu,{rate}\n" for site, rate in rates.items()
        )
        pages_df = create_feed_df(
            spark, FEED_FILES, [(batch_id, "respiratory", None, body)]
        )
        job.apply(job.prepare(pages_df), Batch("test", batch_id))
    assert job.table.read().count() == 100
    assert collect_sorted_rows(
        job.table.read().filter("net_flu != 5"), "site", "net_flu"
    ) == [("1", 9)]
    assert count_stored_rows(output) == 102


def test_late_reading_join_scans_only_matching_date(
    spark, output, monkeypatch, settings
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    job = CountySignalJoin(spark, output)
    original_read_near = StoredTable.read_near
    captured_dfs = []

    def apply_batch(batch_id: int, reports: list[tuple], readings: list[dict]) -> int:
        df = job.both(
            create_feed_df(spark, HOSPITAL_COUNTY, reports),
            create_feed_df(spark, WASTEWATER, readings),
        )
        job.apply(job.prepare(df), Batch("test", batch_id))
        return count_stored_rows(output)

    def spy_read_near(table, df):
        captured_dfs.append(original_read_near(table, df))
        return captured_dfs[-1]

    initial_count = apply_batch(
        0,
        [
            (day("01-07", 7 * week), str(site))
            for site in range(40)
            for week in range(26)
        ],
        HISTORY,
    )
    monkeypatch.setattr(StoredTable, "read_near", spy_read_near)
    assert apply_batch(1, [], LATE_UPLOAD) == initial_count + 2
    reports_df, readings_df = captured_dfs
    assert (reports_df.count(), readings_df.inputFiles()) == (40, [])
    assert {Path(file).parent.name for file in reports_df.inputFiles()} == {
        "stored_month=2023-01-01"
    }
    assert "EqualTo(date_end,2023-01-10)" in get_physical_plan(reports_df)


def test_compaction_bounds_folder_count_without_rewriting_large_history(spark, output):
    table = StoredTable(
        spark, output, combine=lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    table.append(
        spark.range(50_000).select(xxhash64("id").alias("id"), col("id").alias("n"))
    )
    for batch_id in range(50):
        table.append(
            spark.range(1, numPartitions=1).withColumn("n", lit(1)),
            Batch("test", batch_id),
        )
        assert (
            len({Path(file).parent for file in table.read().inputFiles()})
            <= MAX_FOLDERS
        )
    assert collect_sorted_rows(table.read().filter("id = 0")) == [(0, 50)]
    assert count_stored_rows(output) < 50_100


def test_starting_stream_does_not_modify_spark_conf(
    spark, odd_dir, output, monkeypatch
):
    monkeypatch.setattr(
        type(spark.conf), "set", lambda *args: pytest.fail(f"Changed {args[1:]}")
    )
    assert jobs.stream_wastewater_state_means(spark, odd_dir, output).count() > 0
