"""Test the DataFrame operators against naive reference implementations that would not scale."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last, floor, row_number, when

from epiweave.functions.windows import SeriesWindow
from epiweave.operators import (
    copies,
    crosstab,
    graph,
    groups,
    joins,
    nearest,
    ordering,
    series,
    wide,
)
from tests.compare import assert_same_rows
from tests.support import day, create_df, collect_sorted_rows


def test_count_and_expand_copies_round_trip(spark):
    df = create_df(
        spark,
        "a string, b double",
        [("x", 1.0)] * 23 + [(None, None)] * 5 + [("y", 2.0)],
    )
    assert_same_rows(
        copies.expand_copies(copies.count_copies(df), copies_per_piece=5), df
    )


def test_windows_over_partially_expanded_duplicates_match_windows_over_all_rows(spark):
    value_counts = zip(range(9), [1, 9, 2, 3, 1, 4, 1, 1, 30])
    df = create_df(
        spark,
        "k string, n bigint",
        [("a", n) for n, count in value_counts for _ in range(count)],
    )
    separated_df = copies.separate_copies(copies.count_copies(df), reach=2)
    summed_df = separated_df.withColumn(
        "sum", SeriesWindow(["k"], ["n", copies.COPY_NUMBER]).rolling_sum("n", 3)
    )
    expected_df = df.withColumn("sum", SeriesWindow(["k"], ["n"]).rolling_sum("n", 3))
    assert_same_rows(
        copies.expand_copies(summed_df.drop(copies.COPY_NUMBER)), expected_df
    )


@pytest.mark.parametrize("cluster_by", [None, ["place"]])
def test_merge_feeds_matches_chained_joins(spark, cluster_by):
    rng = random.Random(3)
    keys = list(itertools.product([*range(20), None], ["a", "b", None]))
    feeds = [
        [
            (*key, rng.choice([1, 2, None]))
            for key in keys
            for _ in range(rng.choice([0, 0, 1, 3]))
        ]
        for _ in range(4)
    ]
    expected = Counter()
    for key in keys:
        values = [[row[2] for row in feed if row[:2] == key] for feed in feeds]
        if any(values[:3]):
            expected.update(
                (*key, *combination)
                for combination in itertools.product(*(v or [None] for v in values))
            )

    main_df, first_full_df, second_full_df, left_df = (
        create_df(spark, f"n bigint, place string, {c} bigint", f)
        for c, f in zip("mfgl", feeds)
    )
    merged_df = joins.merge_feeds(
        copies.count_copies(main_df),
        full=[copies.count_copies(first_full_df), second_full_df],
        left=[left_df],
        keys=["n", "place"],
        cluster_by=cluster_by,
    )
    assert Counter(collect_sorted_rows(copies.expand_copies(merged_df))) == expected


def test_national_total_does_not_collide_with_null_or_same_name_geographies(spark):
    df = create_df(
        spark,
        "week bigint, place string",
        [(1, None), (1, "United States"), (1, "Ohio")],
    )
    totals_df = groups.with_national_total(
        df, F.count("*"), period="week", geography="place"
    )
    assert [row[1:] for row in collect_sorted_rows(totals_df)] == [
        ("Ohio", False, 1),
        ("United States", False, 1),
        ("United States", True, 3),
        (None, False, 1),
    ]


def test_group_max_keeps_ties_and_null_keys(spark):
    df = create_df(
        spark,
        "k string, v bigint",
        [("a", 1), ("a", 2), ("a", 2), (None, 1), (None, 0)],
    )
    assert collect_sorted_rows(groups.keep_group_max(df, "v", by=["k"])) == [
        ("a", 2),
        ("a", 2),
        (None, 1),
    ]


@pytest.mark.parametrize("block_size", [1, 4, 50])
def test_blockwise_windows_match_full_series_windows(spark, block_size):
    rng = random.Random(block_size)
    rows = [
        (rng.choice(["a", None]), rng.randrange(200), rng.choice([*range(30), None]))
        for _ in range(300)
    ]
    df = create_df(spark, "k string, n bigint, v bigint", rows * 2)
    series_window = SeriesWindow(["k"], ["n", "v"])

    def add_window_columns(input_df, window):
        return input_df.withColumn("sum", window.rolling_sum("v", 4)).withColumn(
            "earlier", window.previous("sum", 3)
        )

    blockwise_df = series.derive_in_blocks(
        df,
        series_window,
        add_window_columns,
        reach=6,
        block=floor(col("n") / block_size),
    )
    assert_same_rows(blockwise_df, add_window_columns(df, series_window))


def test_complete_calendar_keeps_rows_after_end_date(spark):
    rows = [("a", day("01-01"), 1), ("a", day("01-03"), 3), ("b", day("01-06"), 6)]
    df = create_df(spark, "k string, date date, v bigint", rows)
    assert collect_sorted_rows(
        series.complete_calendar(df, SeriesWindow(["k"]), through=day("01-04"))
    ) == [
        ("a", day("01-01"), 1),
        ("a", day("01-02"), None),
        ("a", day("01-03"), 3),
        ("a", day("01-04"), None),
        ("b", day("01-06"), 6),
    ]


def test_day_columns_are_ordered_by_date_and_not_by_name():
    columns_by_date = wide.day_columns(
        ["FIPS", "1/10/21", "d_1_9_21", "2/30/21", "12/31/2020", "code3"]
    )
    assert list(columns_by_date.values()) == ["12/31/2020", "d_1_9_21", "1/10/21"]


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 3000, numPartitions=6).select(
        when(col("id") % 3 > 0, F.hash("id") % 50).alias("v")
    )
    order = [desc_nulls_last("v")]
    expected_df = df.select(
        row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), "v"
    )
    assert_same_rows(ordering.number_rows(df, order), expected_df)


@pytest.mark.parametrize("cap", [2, 3, 5, 9])
def test_newest_rows_applies_limit_and_counts_dropped_rows(spark, cap):
    sorted_rows = [
        (day("01-03"), 1),
        (day("01-03"), 2),
        (day("01-01"), 0),
        (day("01-01"), 5),
        (None, 3),
        (None, 4),
    ]
    df = create_df(spark, "date date, v bigint", reversed(sorted_rows))
    latest_df = ordering.newest_rows(df, cap, date="date", then=[asc("v")])
    assert collect_sorted_rows(latest_df) == [
        (n, *row, max(6 - cap, 0)) for n, row in enumerate(sorted_rows[:cap], start=1)
    ]


def test_too_many_categories_raises_instead_of_truncating(spark, settings):
    settings({"spark.sql.pivotMaxValues": "2"})
    with pytest.raises(ValueError, match="more than 2"):
        crosstab.discover_categories(create_df(spark, "c string", "abc"), "c")


def random_groups(seed: int) -> list[list[str]]:
    """Generate node groups: a long path of shuffled nodes, small overlapping groups and one empty group."""
    rng = random.Random(seed)
    nodes = rng.sample([f"{n:03d}" for n in range(400)], 400)
    path_edges = [nodes[n : n + 2] for n in range(99)]
    return (
        path_edges
        + [rng.sample(nodes[100:], rng.choice([1, 2, 2, 3])) for _ in range(150)]
        + [[]]
    )


def search(
    node_groups: list[list[str]], sources: set[str]
) -> dict[str, tuple[int, str]]:
    visited = {source: (0, source) for source in sources}
    for hops in itertools.count(1):
        frontier = sorted(
            (visited[a][1], b)
            for g in node_groups
            for a in g
            if a in visited
            for b in g
            if b not in visited
        )
        if not frontier:
            return visited
        for source, node in frontier:
            visited.setdefault(node, (hops, source))


def test_connected_components_match_bfs(spark):
    node_groups, expected = random_groups(1), {}
    for node in sorted({node for group in node_groups for node in group}):
        if node not in expected:
            expected.update(dict.fromkeys(search(node_groups, {node}), node))
    result_df = graph.connected_components(
        create_df(spark, "members array<string>", zip(node_groups)),
        memberships_per_block=20,
    )
    assert dict(collect_sorted_rows(result_df)) == expected


@pytest.mark.parametrize("sources, per_block", [(4, 10_000), (80, 150)])
def test_nearest_sources_match_bfs(spark, sources, per_block):
    node_groups = random_groups(2)
    source_nodes = {
        node_groups[0][0],
        *(f"{n:03d}" for n in random.Random(0).sample(range(400), sources)),
    }
    result_df = graph.nearest_sources(
        create_df(spark, "members array<string>", zip(node_groups)),
        create_df(spark, "node string", zip(source_nodes)),
        per_block,
    )
    assert {
        node: (hops, source) for node, hops, source in collect_sorted_rows(result_df)
    } == search(node_groups, source_nodes)


def test_long_path_converges_in_few_iterations_and_materializes_only_updates(
    spark, monkeypatch
):
    nodes = [f"{n:04d}" for n in random.Random(3).sample(range(1500), 1500)]
    original_materialize = graph.materialize
    materialized_counts = []

    def materialize_spy(df, purpose):
        materialized_df = original_materialize(df, purpose)
        materialized_counts.extend(
            [materialized_df.count()] if purpose == "reach" else []
        )
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges_df = create_df(
        spark, "members array<string>", zip(map(list, itertools.pairwise(nodes)))
    )
    result_df = graph.nearest_sources(
        edges_df,
        create_df(spark, "node string", [nodes[:1]]),
        memberships_per_block=500,
    )
    assert collect_sorted_rows(result_df, "hops", "node") == list(enumerate(nodes))
    assert len(materialized_counts) < 50
    assert sum(materialized_counts) < 3 * len(nodes)


def test_nearest_target_handles_clusters_poles_and_antimeridian(spark):
    rng = random.Random(5)

    def generate_point(point_id):
        lat, lon, spread = rng.choice(
            [(40, -100, 0.5), (0, 180, 3), (89, 0, 0.9), (0, 0, 85)]
        )
        lon = (
            rng.uniform(-180, 180)
            if lat == 89
            else (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
        )
        return point_id, lat + rng.uniform(-spread, spread), lon, rng.choice("aaab")

    def great_circle_km(a, b):
        lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:3], *b[1:3]))
        cosine = math.sin(lat_a) * math.sin(lat_b)
        cosine += math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b)
        return 6371 * math.acos(cosine)

    points, targets = [generate_point(n) for n in range(150)], [
        generate_point(n) for n in range(300)
    ]
    targets += [(n - 1000, *rest) for n, *rest in targets[:100]]
    expected = [
        (p[0], *min((great_circle_km(p, t), t[0]) for t in targets if t[3] == p[3]))
        for p in points
    ]
    result_df = nearest.nearest_target(
        create_df(
            spark,
            "id bigint, lat double, lon double, state string",
            [*points, (999, 0, 0, "no targets")],
        ),
        create_df(
            spark, "target bigint, lat double, lon double, state string", targets
        ),
        within="state",
        targets_per_cell=8,
    )
    assert collect_sorted_rows(result_df) == [
        (point, target, pytest.approx(km, abs=1e-4)) for point, km, target in expected
    ]
