"""Optimizations for large feeds must not change the output rows."""

from __future__ import annotations

import random

import pytest

from epiweave.operators import copies, joins, series
from epiweave.plans import county, state
from epiweave.sinks import extract as sink
from epiweave.sources.tables import table_reader
from epiweave.workspace import estimate_source_bytes
from tests.compare import assert_same_rows
from tests.support import day, create_df, collect_sorted_rows, write_feeds


def treat_feeds_as_large(monkeypatch) -> None:
    monkeypatch.setattr(state, "SMALL_FEED_BYTES", 0)
    monkeypatch.setattr(copies, "SMALL_TABLE_BYTES", -1, raising=False)
    monkeypatch.setattr(copies, "CROWDED_ROWS", 8, raising=False)


@pytest.fixture
def daily_feeds(tmp_path) -> str:
    """Write ten weeks of feeds and return their directory.

    Includes gaps, duplicates, conflicting reports, an off-schedule weekly report and a state named "United States".
    """
    rng = random.Random(5)
    days = [day("03-05", offset) for offset in range(73)]
    hospital_rows = [
        (
            date,
            code,
            rng.choice([None, 5, 6]),
            4,
            3,
            2,
            1,
            0,
            rng.randrange(2),
            date.day,
        )
        for date in days
        for code in ("NY", "N2", "OH", "R1", "??")
        for _ in range(rng.choice([0, 1, 1, 1, 3]))
        if date != day("04-12")
    ]
    places = ("New York City", "Ohio", "Utah", "Region 1", None)
    readings = [
        (date, "a", place, None, 1.0, rng.choice([20.0, 40.0, 999.0]))
        for date in days
        for place in places
    ]
    return write_feeds(
        tmp_path,
        hospital_state=[*hospital_rows, *[hospital_rows[100]] * 20],
        wastewater=[*readings, (day("04-20"), "b", "United States", None, 1.0, 8.0)],
        deaths=[(day("03-30"), "weekly", "Ohio", 1, 1.0)] * 2,
        state_names=[
            ("NY", "New York", True),
            ("N2", "New York", False),
            ("OH", "Ohio", True),
            ("R1", "Region 1", False),
        ],
    )


def test_state_extract_merges_only_required_dates(spark, daily_feeds, monkeypatch):
    reader = table_reader(spark, daily_feeds)
    merge_inputs = []
    expected_df = state.extract_rows(reader)
    treat_feeds_as_large(monkeypatch)
    monkeypatch.setattr(
        state,
        "merge_feeds",
        lambda main, **kwargs: merge_inputs.append(main)
        or joins.merge_feeds(main, **kwargs),
    )
    assert_same_rows(state.extract_rows(reader), expected_df)
    non_saturday_dates = {
        date
        for (date,) in collect_sorted_rows(merge_inputs[0], "date")
        if date.isoweekday() != 6
    }
    assert non_saturday_dates == {day("03-30"), day("04-20"), day("05-16")}


@pytest.mark.parametrize("extract", [state, county])
def test_small_and_large_feed_plans_match_on_dirty_data(
    spark, odd_dir, monkeypatch, extract
):
    expected_df = extract.extract_rows(table_reader(spark, odd_dir))
    treat_feeds_as_large(monkeypatch)
    assert_same_rows(extract.extract_rows(table_reader(spark, odd_dir)), expected_df)


def test_counts_duplicates_only_for_skewed_keys(spark, monkeypatch):
    treat_feeds_as_large(monkeypatch)
    df = create_df(
        spark,
        "place string, v bigint",
        [("a", 1)] * 9 + [("a", 2)] + [("b", 1)] * 2 + [(None, 1)] * 10,
    )
    counted_df = copies.count_crowded_copies(df, "place")
    assert collect_sorted_rows(counted_df) == [
        ("a", 1, 9),
        ("a", 2, 1),
        ("b", 1, 1),
        ("b", 1, 1),
        (None, 1, 10),
    ]


def test_normalizes_negative_zero_for_skewed_and_unskewed_keys(spark, monkeypatch):
    treat_feeds_as_large(monkeypatch)
    df = create_df(spark, "place string, v double", [("a", -0.0)] * 9 + [("b", -0.0)])
    assert [
        str(v)
        for (v,) in collect_sorted_rows(copies.count_crowded_copies(df, "place"), "v")
    ] == ["0.0", "0.0"]


def test_find_missing_days_matches_set_difference(spark):
    rng = random.Random(1)
    keys = [
        (day("1969-09-01", offset), place)
        for offset in range(260)
        for place in ("a", "b", "c", None)
    ]
    left_keys = rng.choices(keys, k=1500)
    right_keys = rng.choices(keys, k=500)
    left_df, right_df = (
        create_df(spark, "date date, place string", rows)
        for rows in ([*left_keys, (None, "a")], right_keys)
    )
    missing_keys = collect_sorted_rows(
        series.find_missing_days(right_df, left_df, "place")
    )
    assert sorted(missing_keys, key=str) == sorted(
        set(left_keys) - set(right_keys), key=str
    )


def test_unique_key_merge_matches_general_merge(spark):
    keys = [
        (date, place)
        for date in (day("01-01"), day("1969-12-31"), None)
        for place in ("a", None)
    ]
    main_df = create_df(
        spark,
        "date date, place string, m bigint",
        [(*key, m) for key in keys[:3] for m in (1, 2)],
    )
    full_df = create_df(
        spark,
        "date date, place string, f bigint, copies bigint",
        [(*key, None, 2) for key in keys[2:5]],
    )
    left_df = create_df(
        spark,
        "date date, place string, l bigint",
        [(*key, n) for n, key in enumerate(keys[1:])],
    )
    merge_kwargs = {"full": [full_df], "left": [left_df], "keys": ["date", "place"]}
    assert collect_sorted_rows(
        joins.merge_feeds(main_df, one_per_key=True, **merge_kwargs)
    ) == collect_sorted_rows(joins.merge_feeds(main_df, **merge_kwargs))


def test_publish_coalesces_small_partitions_before_sorting(
    spark, tmp_path, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    original_sort = sink.sort_evenly
    partition_counts = []

    def sort_spy(df, order):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_sort(df, order)

    monkeypatch.setattr(sink, "sort_evenly", sort_spy)
    extract = sink.Extract(spark, str(tmp_path), sink.ExtractLayout(["id"]))
    extract.publish(spark.range(0, 1000, numPartitions=10 * cores))
    assert partition_counts == [2 * cores]
    assert collect_sorted_rows(extract.read()) == [(n,) for n in range(1000)]


def test_size_estimate_counts_repeated_source_once(spark, odd_dir):
    deaths_df, cases_df = (
        spark.read.parquet(f"{odd_dir}/{name}.parquet")
        for name in ("deaths", "cases_state")
    )
    assert estimate_source_bytes(
        joins.union_tables([deaths_df, cases_df, deaths_df])
    ) == estimate_source_bytes(deaths_df) + estimate_source_bytes(cases_df)
