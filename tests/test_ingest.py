"""Test that ingestion produces the same tables regardless of batching, batch order, replays and interruptions."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest

from epiweave.ingest import jobs, jobs_sql
from epiweave.ingest.changes import diff_extracts, diff_rows
from epiweave.ingest.pages import PageLoader
from epiweave.ingest.postings import PostingHistory
from epiweave.ingest.wastewater import CurrentReadings
from epiweave.operators.copies import expand_copies
from epiweave.parameters import Parameters
from epiweave.sinks.table import StoredTable
from epiweave.sinks.versions import Versions
from epiweave.sources.feeds import FEED_FILES, LAB_TESTS, WASTEWATER
from epiweave.sources.pages import wastewater_records
from epiweave.sources.replay import cut_into_batches
from epiweave.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.support import (
    day,
    create_feed_df,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    fail_at_commit,
    count_stored_rows,
    write_feeds,
)


def test_pages_load_once_and_rejects_are_quarantined(spark, tmp_path):
    # Synthetic pages: a valid page with a short record, an error page, a null body, and a later valid page.
    bodies = [
        "percentile,date_end\n5,2023-07-01\n6\n",
        "<html>Busy</html>",
        None,
        "date_end\n2023-07-02\n",
    ]
    files_df = create_feed_df(
        spark,
        FEED_FILES,
        [(n, "wastewater", None, body) for n, body in enumerate(bodies)],
    )
    loader = PageLoader(spark, str(tmp_path), WASTEWATER, wastewater_records)
    loaded_df = loader.load(files_df.filter("file_id < 3")).load(files_df).rows.read()
    assert collect_sorted_rows(loaded_df, "file_id", "date_end", "percentile") == [
        (0, day("07-01"), 5),
        (3, day("07-02"), None),
    ]
    assert collect_sorted_rows(loader.quarantine.read()) == [
        (0, "wrong_field_count", 2, "6"),
        (1, "bad_header", None, None),
        (2, "empty", None, None),
    ]


@pytest.mark.parametrize(
    "order", [*itertools.permutations(range(3)), (2, 0, 2, 1)][1:], ids=str
)
def test_upsert_is_independent_of_batch_order(
    spark, odd_dir, tmp_path, monkeypatch, order
):
    readings_df = read_table(spark, odd_dir, WASTEWATER)
    batches = cut_into_batches(readings_df, "received_at")
    monkeypatch.setattr(
        jobs, "cut_into_batches", lambda *_: [batches[index] for index in order]
    )
    result_df = jobs.upsert_wastewater_readings(spark, odd_dir, str(tmp_path))
    assert_matches_sql(result_df, jobs_sql.UPSERT_WASTEWATER_READINGS, odd_dir)
    quarantined_df = expand_copies(
        CurrentReadings(spark, str(tmp_path)).quarantine.read()
    )
    assert (
        quarantined_df.count()
        == readings_df.filter("key_plot_id IS NULL OR date_end IS NULL").count()
    )


def make_reading(
    date: str, percentile: float, received_at: str, site: str = "a"
) -> tuple:
    return (
        day(date),
        site,
        None,
        None,
        None,
        percentile,
        None,
        None,
        dt.datetime.fromisoformat(f"2023-{received_at}"),
    )


@pytest.mark.parametrize(
    "job", [jobs.upsert_wastewater_readings, jobs.wastewater_county_incremental]
)
def test_rerun_ingests_new_revised_and_backdated_rows(spark, tmp_path, job):
    initial = [
        make_reading("07-01", 10, "07-02"),
        make_reading("07-02", 20, "07-03"),
        make_reading("08-01", 30, "08-02"),
    ]
    updates = [make_reading("08-05", 40, "08-06"), make_reading("07-01", 50, "08-07")]
    backdated = [make_reading("07-02", 60, "07-04"), make_reading("08-01", 70, "08-02")]
    readings = []
    rebuild_sql = getattr(jobs_sql, job.__name__.upper())
    for batch, fips in ((initial, "1"), (updates, "1"), (backdated, "1"), ([], "2")):
        readings += batch
        data_dir = write_feeds(
            tmp_path, wastewater=readings, site_crosswalk=[("a", fips)]
        )
        assert_matches_sql(
            job(spark, data_dir, f"{tmp_path}/output"), rebuild_sql, data_dir
        )


def test_upsert_writes_only_changed_readings(spark, tmp_path):
    current = CurrentReadings(spark, str(tmp_path))
    current.upsert(
        create_feed_df(
            spark,
            WASTEWATER,
            [make_reading("01-01", 10, "07-30", f"site {n}") for n in range(200)],
        )
    )
    revised = make_reading("01-01", 30, "08-09", "site 1")
    stale = make_reading("01-01", 50, "01-02", "site 2")
    current.upsert(create_feed_df(spark, WASTEWATER, [revised, revised, stale]))
    assert current.table.read().count() == 200
    assert collect_sorted_rows(
        current.table.read().filter("percentile != 10"), "key_plot_id", "percentile"
    ) == [("site 1", 30)]
    assert count_stored_rows(tmp_path / "readings") == 201


def test_only_months_with_revisions_are_merged_on_read(spark, tmp_path):
    current = CurrentReadings(spark, str(tmp_path))
    current.upsert(
        create_feed_df(
            spark,
            WASTEWATER,
            [make_reading("01-01", 10, "07-30"), make_reading("02-01", 20, "07-30")],
        )
    )
    assert "Exchange" not in get_physical_plan(current.table.read())
    current.upsert(
        create_feed_df(
            spark,
            WASTEWATER,
            [make_reading("01-01", 10, "07-30"), make_reading("02-01", 30, "07-31")],
        )
    )
    merge_inputs = []
    table = StoredTable(
        spark, f"{tmp_path}/readings", combine=lambda df: merge_inputs.append(df) or df
    )
    table.read()
    assert [collect_sorted_rows(df, "percentile") for df in merge_inputs] == [
        [(20,), (30,)]
    ]
    assert collect_sorted_rows(current.table.read(), "percentile") == [(10,), (30,)]


@pytest.mark.parametrize(
    "job", [jobs.upsert_wastewater_readings, jobs.merge_test_postings]
)
def test_rerun_on_unchanged_feed_writes_no_files(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    assert_matches_sql(
        job(spark, odd_dir, str(tmp_path), batches=2),
        getattr(jobs_sql, job.__name__.upper()),
        odd_dir,
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_restart_merges_only_uncommitted_postings(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "history")
    with fail_at_commit("history", version=3), pytest.raises(InterruptedError):
        jobs.merge_test_postings(spark, odd_dir, output_dir)
    jobs.merge_test_postings(spark, odd_dir, output_dir)
    assert Versions(spark, output_dir).latest()["version"] == 3


def test_backdated_and_corrected_postings_match_full_rebuild(spark, tmp_path):
    history = PostingHistory(spark, f"{tmp_path}/history")
    feed_rows = {}
    for batch in (
        {"05-17": 10, "05-31": 10, "06-07": 12},
        {"05-24": 11},
        {"05-10": 10},
        {"05-24": 10},
    ):
        rows = {
            posted: (day("05-06"), "National", day(posted), None, num_tested)
            for posted, num_tested in batch.items()
        }
        history.merge(create_feed_df(spark, LAB_TESTS, rows.values()))
        feed_rows |= rows
        assert_matches_sql(
            history.read(),
            jobs_sql.MERGE_TEST_POSTINGS,
            write_feeds(tmp_path, lab_tests=feed_rows.values()),
        )


def test_incremental_load_writes_only_affected_means(spark, tmp_path):
    history = [make_reading(str(day("01-01", n)), 10, "07-30") for n in range(200)]
    output_dir = tmp_path / "output"
    jobs.wastewater_county_incremental(
        spark,
        write_feeds(tmp_path, wastewater=history, site_crosswalk=[("a", "1")]),
        str(output_dir),
    )
    data_dir = write_feeds(
        tmp_path,
        wastewater=[*history, make_reading("01-01", 30, "08-09")],
        site_crosswalk=[("a", "1")],
    )
    means_df = jobs.wastewater_county_incremental(
        spark, data_dir, str(output_dir), Parameters(previous_load=day("08-08"))
    )
    assert collect_sorted_rows(means_df.filter("last_action != 'kept'")) == [
        (day("01-01"), "1", 2, None, 20, "updated")
    ]
    assert count_stored_rows(output_dir) == 201


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.upsert_wastewater_readings, "readings"),
        (jobs.wastewater_county_incremental, "output"),
        (jobs.merge_test_postings, "output"),
    ],
)
def test_restart_completes_interrupted_merge(spark, odd_dir, tmp_path, job, table):
    output_dir = str(tmp_path / "output")
    with fail_at_commit(table, version=2), pytest.raises(InterruptedError):
        job(spark, odd_dir, output_dir)
    job(spark, odd_dir, output_dir)
    assert_matches_sql(
        job(spark, odd_dir, output_dir),
        getattr(jobs_sql, job.__name__.upper()),
        odd_dir,
    )


def test_history_supports_point_in_time_queries(spark, tmp_path):
    history = PostingHistory(spark, str(tmp_path))
    for postings in ({"05-17": 10, "05-24": 10}, {"06-07": 12, "06-14": 10}):
        rows = [
            (day("05-13"), "National", day(posted), None, num_tested)
            for posted, num_tested in postings.items()
        ]
        history.merge(create_feed_df(spark, LAB_TESTS, rows))
    assert collect_sorted_rows(
        history.table.read(), "version", "valid_from", "valid_to", "number_tested"
    ) == [
        (1, day("05-17"), day("06-07"), 10),
        (2, day("06-07"), day("06-14"), 12),
        (3, day("06-14"), None, 10),
    ]
    as_of_versions = [
        collect_sorted_rows(history.known_on(day(d)), "version")
        for d in ("05-16", "06-06", "06-07", "12-31")
    ]
    assert as_of_versions == [[], [(1,)], [(2,)], [(3,)]]


def test_extract_diff_reports_inserts_updates_and_deletes(spark):
    def create_extract_df(*rows):
        schema_ddl = (
            "date date, fips string, ww_pct_change double, ww_percentile double"
        )
        return create_df(spark, schema_ddl, [(day("05-06"), *row) for row in rows])

    old_df = create_extract_df(
        ("gone", None, None),
        ("noise", 1, 1),
        ("noise", 1, 1),
        ("moved", 1, 1),
        ("filled", None, 1),
    )
    new_df = create_extract_df(
        ("added", None, None), ("noise", 1, 1 + 1e-9), ("moved", 1, 2), ("filled", 0, 1)
    )
    changes = dict(collect_sorted_rows(diff_extracts(old_df, new_df), "fips", "change"))
    assert changes == {
        "added": "insert",
        "gone": "delete",
        "moved": "update",
        "filled": "update",
    }


def test_rows_with_duplicate_keys_are_matched_by_occurrence(spark):
    old_rows = [
        (None, 1, 1.0),
        (None, 1, 1.0),
        (None, None, 5.0),
        ("same", 1, math.inf),
        ("noise", 1, 2.0),
        ("gone", 7, None),
    ]
    new_rows = [
        (None, 1, 1.0, 3),
        (None, 2, 5.0, 1),
        ("same", 1, math.inf, 1),
        ("noise", 1, 2 + 1e-9, 1),
    ]
    schema_ddl = "name string, beds bigint, rate double"
    changes_df = diff_rows(
        create_df(spark, schema_ddl, old_rows),
        create_df(spark, f"{schema_ddl}, copies bigint", new_rows),
        ["name"],
    )
    assert collect_sorted_rows(changes_df) == [
        ("gone", 1, "delete", None, 7, None),
        (None, 3, "update", "beds,rate", 1, 1.0),
        (None, 4, "insert", None, 2, 5.0),
    ]
