from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from epiweave.llm import neighbours
from epiweave.llm.neighbours import build_index, nearest_neighbours, search_index
from epiweave.llm.projections import Cell, CollisionCounter
from tests.llm.corpus import with_clashing_columns
from tests.support import get_physical_plan, collect_sorted_rows


def create_vectors_df(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def generate_vectors(shape: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(18)
    noise = rng.standard_normal((count, 48))
    return {
        "sphere": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "clusters": rng.standard_normal((30, 48))[rng.integers(30, size=count)]
        + 0.3 * noise,
        "mixed lengths": noise * rng.lognormal(0, 1, (count, 1)),
    }[shape]


@pytest.mark.parametrize(
    ("shape", "per_cell"),
    [("sphere", 9000), ("sphere", 700), ("clusters", 700), ("mixed lengths", 700)],
)
def test_recall_against_brute_force(spark, shape, per_cell):
    points = generate_vectors(shape, 3000)
    vectors = create_vectors_df(spark, enumerate(points.tolist()))
    result = nearest_neighbours(
        vectors,
        vectors.filter("vec_id % 20 = 0"),
        vectors_per_cell=per_cell,
        queries_per_block=60,
    )
    actual = np.array(collect_sorted_rows(result)).reshape(150, 20, 4)
    scores = points[::20] @ points.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    ids = actual[:, :, 2].astype(int)
    assert (
        np.mean(
            [
                np.isin(retrieved, expected)
                for retrieved, expected in zip(ids, np.argsort(-scores)[:, :20])
            ]
        )
        >= 0.95
    )
    assert actual[:, :, 3] == pytest.approx(
        np.take_along_axis(scores, ids, axis=1), rel=1e-12
    )
    assert (actual[:, :, 1] == np.arange(1, 21)).all()
    assert (np.diff(actual[:, :, 3]) <= 0).all()
    assert not re.search("CartesianProduct|NestedLoop", get_physical_plan(result))


@pytest.mark.parametrize("shape", ["sphere", "clusters"])
def test_verifies_only_small_fraction_of_shard(shape):
    points = generate_vectors(shape, 8000)
    counter = CollisionCounter(Cell.of(np.arange(8000), points), 20, 0.05)
    scores = counter.verified(
        points[:16], np.eye(16, 8000, dtype=bool), np.full(16, -np.inf)
    )
    assert np.isfinite(scores).mean() < 0.2


def test_query_probes_few_cells_regardless_of_cluster_count(spark, monkeypatch):
    rng = np.random.default_rng(23)
    original_visit = neighbours._visit
    probe_dfs = []
    monkeypatch.setattr(
        neighbours,
        "_visit",
        lambda *args, **kwargs: probe_dfs.append(args[1])
        or original_visit(*args, **kwargs),
    )
    for num_clusters in (10, 40):
        points = np.repeat(rng.standard_normal((num_clusters, 48)), 400, axis=0)
        points += 0.2 * rng.standard_normal(points.shape)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        vectors = create_vectors_df(spark, enumerate(points.tolist()))
        actual_ids = np.array(
            collect_sorted_rows(
                nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
            )
        )[:, 2].reshape(-1, 20)
        expected_ids = np.argsort(-points[::100] @ points.T)[:, 1:21]
        assert (
            np.mean(
                [
                    np.isin(retrieved, expected)
                    for retrieved, expected in zip(actual_ids, expected_ids)
                ]
            )
            >= 0.95
        )
        assert sum(probe_df.count() for probe_df in probe_dfs[-2:]) <= 4 * len(
            actual_ids
        )


def test_saved_index_stores_each_vector_once_and_is_searchable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELLS_PER_LIST", 3)
    points = generate_vectors("mixed lengths", 1200)
    build_index(
        create_vectors_df(spark, enumerate(points.tolist())), vectors_per_cell=100
    ).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    cells = [Cell.from_bytes(arrays) for (arrays,) in index.select("arrays").collect()]
    assert sorted(np.concatenate([cell.ids for cell in cells])) == list(range(1200))
    assert max(len(cell.ids) for cell in cells) <= 100
    duplicate_queries = create_vectors_df(
        spark, [(-i, points[7].tolist()) for i in range(1, 41)]
    )
    result = search_index(index, duplicate_queries, k=1, queries_per_block=4)
    assert (
        collect_sorted_rows(result, "vec_id") == [((points @ points[7]).argmax(),)] * 40
    )


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (7, [3.0, 1.0]),
        (4, [3.0, 1.0]),
        (5, [-1.0, -2.0]),
        (6, [9.0]),
    ]
    vectors = with_clashing_columns(
        create_vectors_df(
            spark, [*rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, start=10)]
        )
    )
    result = nearest_neighbours(vectors, vectors.filter("vec_id = 0 OR vec_id >= 10"))
    assert collect_sorted_rows(result) == [
        (0, 1, 6, 9.0),
        (0, 2, 4, 5.0),
        (0, 3, 7, 5.0),
        (0, 4, 5, -5.0),
    ]


def test_ties_between_duplicate_vectors_break_by_smallest_id(spark):
    points = generate_vectors("sphere", 900)
    points[::3] = points[0]
    vectors = create_vectors_df(spark, enumerate(points.tolist()))
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0"), vectors_per_cell=200
    )
    assert collect_sorted_rows(result, "rank", "vec_id") == [
        (rank, 3 * rank) for rank in range(1, 21)
    ]


def test_empty_or_query_only_input_returns_no_rows(spark):
    for rows in ([], [(1, [1.0])]):
        assert (
            nearest_neighbours(
                create_vectors_df(spark, rows), create_vectors_df(spark, rows)
            ).collect()
            == []
        )
