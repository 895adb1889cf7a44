"""Approximate nearest neighbour search by inner product, over a reusable distributed index of sorted projections.

Vectors are range-partitioned by the nearest of a small sample of *landmarks*, which are ordered along their
projections. Each task splits its range into cells of bounded size; see :mod:`epiweave.llm.projections`. A query first
probes the cell with the best estimated score. Its k-th score there is a lower bound (``floor``) that sets the width of
its search windows elsewhere. It is then routed only to cells that overlap those windows, and the results are merged.

The more clustered the vectors are, the fewer cells are probed; uniform vectors require all of them. Only the small
cell summaries are replicated to every query block, and only the landmarks are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    asc,
    ceil,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from epiweave.llm.arrays import mix64
from epiweave.llm.columns import apply_per_group
from epiweave.llm.projections import (
    Cell,
    CollisionCounter,
    collision_threshold,
    partition_into_cells,
    to_padded_matrix,
    stable_norms,
    project,
    windows_reach,
)
from epiweave.operators.joins import null_safe_join, union_tables
from epiweave.operators.ordering import number_rows
from epiweave.workspace import materialize

VECTORS_PER_CELL = 8192
QUERIES_PER_BLOCK = 4096
CELLS_PER_LIST = 1024
LANDMARKS = 1024

_CELLS_PER_RANGE = 4
_QUERIES_AT_ONCE = 8
_CELL = """size long, longest double, mean array<double>, spread double, lows array<double>, highs array<double>,
    arrays binary"""


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    miss_chance: float = 0.05,
    vectors_per_cell: int = VECTORS_PER_CELL,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query, excluding those with the query's id.

    Both tables have a ``vec_id`` and an ``embedding`` of any length; no other column is read. The result is
    ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and ``score``, the exact inner product in
    double precision. A true neighbour is missed with a probability of at most about ``miss_chance``, and a clearly
    nearer one far less often.

    Rows are ignored if the id or vector is null, or the vector is zero or has a null or non-finite component.
    Queries are deduplicated, but a duplicate vector can be returned twice. Different queries with the same id
    are ranked separately. Shorter vectors are zero-padded. Empty input produces empty output.
    """
    index = build_index(vectors, vectors_per_cell)
    return search_index(
        index, queries, k, miss_chance=miss_chance, queries_per_block=queries_per_block
    )


def build_index(
    vectors: DataFrame, vectors_per_cell: int = VECTORS_PER_CELL
) -> DataFrame:
    """Build a materialized index of all valid vectors, with one row per ``cell``. It can be saved and reused."""
    vectors = _filter_valid_vectors(vectors)
    keyed = materialize(
        vectors.withColumn("landmark", _nearest_landmark(vectors)), "vectors"
    )
    ordered = number_rows(keyed, [asc("landmark"), asc("vec_id")])
    range_id = floor(
        (col("position") - 1) / (vectors_per_cell * _CELLS_PER_RANGE)
    ).alias("range")
    with_ranges = ordered.select(range_id, "vec_id", "embedding")
    cells = apply_per_group(
        with_ranges, ["range"], partial(_build_cells, vectors_per_cell), _CELL
    )
    return materialize(
        cells.withColumn("cell", monotonically_increasing_id()), "vector-index"
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    miss_chance: float = 0.05,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find the ``nearest_neighbours`` of the queries in a prebuilt index."""
    queries = _filter_valid_vectors(queries).distinct().toDF("query_id", "query")
    queries = materialize(
        queries.withColumn("number", monotonically_increasing_id()), "queries"
    )
    grid_shape = (
        math.ceil(index.count() / CELLS_PER_LIST) or 1,
        math.ceil(queries.count() / queries_per_block) or 1,
    )
    probe = partial(
        _visit, index, k=k, miss_chance=miss_chance, queries_per_block=queries_per_block
    )

    candidate_cells = _route_queries(
        index, queries, partial(_select_best_cells, k), *grid_shape
    )
    best_cell = max_by("cell", struct("promise", xxhash64("number", "cell")))
    initial_cells = candidate_cells.groupBy("number").agg(best_cell.alias("cell"))
    initial_results = materialize(
        probe(initial_cells, queries.withColumn("floor", lit(-math.inf))),
        "first-answers",
    )

    kth_score = when(F.count("*") == k, F.min("score")).alias("floor")
    lower_bounds = initial_results.groupBy("number").agg(
        kth_score, F.min("cell").alias("home")
    )
    queries = queries.join(lower_bounds, "number", "left").fillna(
        {"floor": -math.inf, "home": -1}
    )
    other_results = probe(
        _route_queries(
            index, queries, partial(_select_candidate_cells, miss_chance), *grid_shape
        ),
        queries,
    )

    rank = (
        row_number()
        .over(Window.partitionBy("number").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    return (
        union_tables([initial_results, other_results])
        .select("query_id", rank, "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, and both array_max and array_min skip nulls.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = get(sort_array("embedding"), 0).isNotNull()
    return rows.filter(
        col("vec_id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


def _nearest_landmark(vectors: DataFrame) -> Column:
    sample = vectors.orderBy(xxhash64("vec_id", "embedding")).limit(LANDMARKS).toArrow()
    if not len(sample):
        return lit(0)
    landmarks = to_padded_matrix(sample["embedding"])
    landmarks = (landmarks / stable_norms(landmarks)[:, None])[
        np.concatenate(list(partition_into_cells(landmarks, most=2)))
    ]

    @arrow_udf("long")
    def find_nearest(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _inner_products(to_padded_matrix(embeddings), landmarks).argmax(axis=1)
        )

    return find_nearest("embedding")


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T


def _build_cells(most: int, own_range: pa.Table) -> pa.Table:
    rows = own_range.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    vectors = to_padded_matrix(rows["embedding"])
    cells = (
        Cell.of(ids[members], vectors[members])
        for members in partition_into_cells(vectors, most)
    )
    return pa.Table.from_pylist(
        [{**cell.summary(), "arrays": cell.to_bytes()} for cell in cells]
    )


def _route_queries(
    index: DataFrame,
    queries: DataFrame,
    select_cells: Callable,
    lists: int,
    blocks: int,
) -> DataFrame:
    """Cogroup every query block with every list of cell summaries, and select the query-cell pairs to probe."""

    def hash_to_group(count: int, key: str) -> Column:
        return pmod(xxhash64(key), lit(count)).cast("int")

    def explode_groups(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def select_pairs(cells: pa.Table, block: pa.Table) -> pa.Table:
        query_idx, cell_idx, scores = (
            select_cells(cells, block)
            if len(cells) and len(block)
            else np.empty((3, 0), np.int64)
        )
        selected = {
            "number": block["number"].take(query_idx),
            "cell": cells["cell"].take(cell_idx),
        }
        return pa.table({**selected, "promise": scores.astype(np.float64)})

    summaries = index.drop("arrays").select(
        "*",
        hash_to_group(lists, "cell").alias("list"),
        explode_groups(blocks).alias("block"),
    )
    query_blocks = queries.select(
        "*",
        explode_groups(lists).alias("list"),
        hash_to_group(blocks, "number").alias("block"),
    )
    cogrouped = summaries.groupBy("list", "block").cogroup(
        query_blocks.groupBy("list", "block")
    )
    return cogrouped.applyInArrow(
        select_pairs, "number long, cell long, promise double"
    )


def _select_best_cells(
    k: int, cells: pa.Table, block: pa.Table
) -> tuple[np.ndarray, ...]:
    """Select each query's cell with the best estimated k-th score. Hash jitter spreads ties, e.g. among duplicates."""
    queries = to_padded_matrix(block["query"])
    sizes = cells["size"].to_numpy()
    margins = [
        NormalDist().inv_cdf(1 - k / max(size, k + 1)) for size in sizes
    ] * cells["spread"].to_numpy()
    estimates = _inner_products(queries, to_padded_matrix(cells["mean"])) + np.outer(
        stable_norms(queries), margins
    )
    jitter = mix64(
        mix64(block["number"].to_numpy().view(np.uint64))[:, None]
        + np.arange(len(cells), dtype="u8")
    )
    estimates = np.where(sizes > k, estimates * (1 + jitter * 2.0**-84), -np.inf)
    return np.arange(len(block)), estimates.argmax(axis=1), estimates.max(axis=1)


def _select_candidate_cells(
    miss_chance: float, cells: pa.Table, block: pa.Table
) -> tuple[np.ndarray, ...]:
    queries = to_padded_matrix(block["query"])
    lower_bounds = block["floor"].to_numpy()
    threshold = collision_threshold(miss_chance)
    overlaps = partial(
        windows_reach, project(queries), stable_norms(queries), lower_bounds, threshold
    )
    summaries = (
        cells["longest"].to_numpy(),
        to_padded_matrix(cells["lows"]),
        to_padded_matrix(cells["highs"]),
    )
    is_unprobed = cells["cell"].to_numpy()[:, None] != block["home"].to_numpy()
    cell_idx, query_idx = np.nonzero(
        np.array([*map(overlaps, *summaries)]) & is_unprobed
    )
    return query_idx, cell_idx, lower_bounds[query_idx]


def _visit(
    index: DataFrame,
    visits: DataFrame,
    queries: DataFrame,
    k: int,
    miss_chance: float,
    queries_per_block: int,
) -> DataFrame:
    """Probe each cell with the queries routed to it. Only hot cells are salted and replicated, to reduce skew."""
    visits = materialize(visits.select("number", "cell"), "visits")
    n_cells = index.count() or 1
    queries_per_salt = max(queries_per_block, 2 * visits.count() / n_cells)
    salt_counts = visits.groupBy("cell").agg(
        ceil(F.count("*") / queries_per_salt).alias("lanes")
    )
    salted_cells = index.join(salt_counts, "cell").withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    salted_probes = null_safe_join(visits, salt_counts, ["cell"]).withColumn(
        "lane", pmod(xxhash64("number"), "lanes")
    )
    combined = union_tables([salted_cells, salted_probes.join(queries, "number")])
    combined = combined.select(
        "cell", "lane", "arrays", "number", "query_id", "query", "floor"
    )
    # Set the partition count explicitly: AQE would size partitions by bytes, a poor proxy for compute cost here.
    n_partitions = max(
        math.ceil(n_cells / _CELLS_PER_RANGE),
        4 * index.sparkSession.sparkContext.defaultParallelism,
    )
    ordered = combined.repartition(n_partitions, "cell", "lane").sortWithinPartitions(
        "cell", "lane", col("arrays").isNull()
    )
    schema = "cell long, number long, query_id long, vec_id long, score double"
    return ordered.mapInArrow(partial(_search_cells, k, miss_chance), schema)


def _search_cells(
    k: int, miss_chance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search the cells in a partition. Each cell's row must immediately precede the rows of its queries."""
    counter = None
    for batch in batches:
        cell_rows = np.flatnonzero(
            batch["arrays"].is_valid().to_numpy(zero_copy_only=False)
        )
        for cell_row, end in pairwise([-1, *cell_rows, len(batch)]):
            if cell_row >= 0:
                counter = CollisionCounter(
                    Cell.from_bytes(batch["arrays"][cell_row].as_py()), k, miss_chance
                )
            if end > cell_row + 1:
                yield _search_cell(counter, batch[cell_row + 1 : end])


def _search_cell(counter: CollisionCounter, batch: pa.RecordBatch) -> pa.RecordBatch:
    query_arrays = (
        to_padded_matrix(batch["query"]),
        batch["query_id"].to_numpy(),
        batch["floor"].to_numpy(),
    )
    matches = []
    for start in range(0, len(batch), _QUERIES_AT_ONCE):
        query_idx, ids, scores = counter.best(
            *(column[start : start + _QUERIES_AT_ONCE] for column in query_arrays)
        )
        matches.append((start + query_idx, ids, scores))
    query_idx, ids, scores = map(np.concatenate, zip(*matches))
    results = batch.select(["cell", "number", "query_id"]).take(query_idx)
    return results.append_column("vec_id", pa.array(ids)).append_column(
        "score", pa.array(scores)
    )
