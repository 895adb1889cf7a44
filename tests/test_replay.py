"""Rerunning a backfill must ingest exactly the rows added to its feed since the previous run."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from epiweave.operators.differences import diff_row_counts
from epiweave.sources.feeds import (
    FEED_FILES,
    HOSPITAL_COUNTY,
    HOSPITAL_STATE,
    WASTEWATER,
)
from epiweave.sources.replay import replay
from epiweave.streaming import jobs, jobs_sql
from tests.compare import assert_matches_sql
from tests.support import (
    day,
    create_feed_df,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    count_stored_rows,
)

SCHEMA = "date date, first bigint, second bigint"


def test_diff_row_counts_matches_counter_subtraction(spark):
    choice = random.Random(4).choice
    dates = [None, *(day("05-01", n) for n in range(20))]
    old_rows = [
        (choice(dates), choice([None, 1, 2]), choice([None, 1, 2])) for _ in range(300)
    ]
    new_rows = [*old_rows[5:], *old_rows[-3:], (None, 7, 7), (day("01-01"), None, None)]
    count_deltas = Counter(new_rows)
    count_deltas.subtract(old_rows)
    diff_df = diff_row_counts(
        create_df(spark, SCHEMA, old_rows), create_df(spark, SCHEMA, new_rows), "date"
    )
    assert {row[:-1]: row[-1] for row in collect_sorted_rows(diff_df)} == {
        row: delta for row, delta in count_deltas.items() if delta
    }


def test_diff_detects_value_moved_to_null_column(spark):
    old_row = (day("05-01"), 1, None)
    new_row = (day("05-01"), None, 1)
    diff_df = diff_row_counts(
        create_df(spark, SCHEMA, [old_row] * 2),
        create_df(spark, SCHEMA, [new_row] * 2),
        "date",
    )
    assert collect_sorted_rows(diff_df) == [(*old_row, -2), (*new_row, 2)]


def test_diff_of_equal_tables_avoids_shuffle(spark):
    rows = [(day("05-01"), 1, 2), (None, 3, 4)]
    diff_df = diff_row_counts(
        create_df(spark, SCHEMA, rows), create_df(spark, SCHEMA, rows[::-1]), "date"
    )
    assert "Exchange" not in get_physical_plan(diff_df)
    assert diff_df.collect() == []


@pytest.fixture(scope="module")
def earlier_dir(odd_dir, tmp_path_factory) -> str:
    """Write a snapshot with every third row of the replayed feeds, so many of the remaining rows arrive late."""
    snapshot_dir = tmp_path_factory.mktemp("earlier")
    replayed_feeds = [
        feed.name for feed in (WASTEWATER, HOSPITAL_STATE, HOSPITAL_COUNTY, FEED_FILES)
    ]
    for file in Path(odd_dir).glob("*.parquet"):
        table = pq.read_table(file)
        pq.write_table(
            table[::3] if file.stem in replayed_feeds else table,
            snapshot_dir / file.name,
        )
    return str(snapshot_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_wastewater_state_means,
        jobs.stream_respiratory_files,
        jobs.stream_admission_alerts,
        jobs.stream_county_signal_join,
    ],
)
def test_rerun_ingests_new_feed_rows(spark, earlier_dir, odd_dir, tmp_path, job):
    initial_rows = collect_sorted_rows(job(spark, earlier_dir, str(tmp_path)))
    rerun_df = job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(rerun_df, getattr(jobs_sql, job.__name__.upper()), odd_dir)
    assert collect_sorted_rows(rerun_df) != initial_rows


@pytest.fixture
def replay_days(spark, tmp_path):
    def run_replay(day_offsets: range) -> None:
        df = create_feed_df(
            spark, HOSPITAL_STATE, [(day("05-01", n), "NY") for n in day_offsets]
        )
        replay(df, HOSPITAL_STATE, "date", str(tmp_path))

    return run_replay


def test_replay_without_new_rows_writes_nothing(
    replay_days, tmp_path, caplog, new_shared_tables
):
    replay_days(range(6))
    files = set(tmp_path.rglob("*"))
    replay_days(range(6))
    assert "has lost" not in caplog.text
    replay_days(range(2, 6))
    assert "has lost 2 rows" in caplog.text
    assert (set(tmp_path.rglob("*")), new_shared_tables()) == (files, [])


def test_interrupted_replay_resumes_without_duplicates(replay_days, tmp_path):
    original_write = DataFrameWriter.parquet

    def fail_after_first_batch(
        writer: DataFrameWriter, path: str, mode: str | None = None
    ) -> None:
        original_write(writer, path, mode)
        if mode == "append":
            raise InterruptedError("stopped on purpose")

    replay_days(range(0))
    with mock.patch.object(
        DataFrameWriter, "parquet", fail_after_first_batch
    ), pytest.raises(InterruptedError):
        replay_days(range(12))
    assert 0 < count_stored_rows(tmp_path) < 12
    replay_days(range(12))
    dates = [
        date
        for file in tmp_path.rglob("*.parquet")
        for date in pq.read_table(file)["date"].to_pylist()
    ]
    assert sorted(dates) == [day("05-01", n) for n in range(12)]
