"""A national wastewater trend adjusted for sites joining and leaving the network.

The model is ``site-week mean = site effect + week level``, fitted by least squares. Each site's effect is
its mean residual, so site effects can be eliminated locally within each partition. This leaves one equation
per calendar week, regardless of the number of sites. The system is solved by matrix-free conjugate
gradients, where each matrix-vector product is one aggregation over the sites. The overlaps between
nearby weeks, a fixed number per week, form a preconditioner so that only a few iterations are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    inline,
    size,
    struct,
    unix_date,
)

from epiweave.functions.dates import week_ending
from epiweave.plans.wastewater import valid_readings
from epiweave.workspace import cached

# Weeks per block. The preconditioner couples each week with the weeks in its own block and the next.
PRECONDITIONER_BLOCK_SIZE = 64
TOLERANCE = 1e-10


def adjusted_trend(wastewater: DataFrame) -> DataFrame:
    """Return each week's number of ``sites``, their unadjusted mean and the level adjusted for site effects.

    Site effects average zero within each connected component of the site-week graph.
    """
    sites = (
        valid_readings(wastewater, "key_plot_id", "date_end")
        .groupBy("key_plot_id", unix_date(week_ending("date_end")).alias("week"))
        .agg(avg("percentile").alias("cell"))
        .groupBy("key_plot_id")
        .agg(
            collect_list(struct("week", "cell")).alias("cells"),
            avg("cell").alias("site_mean"),
        )
        .drop("key_plot_id")
    )
    with cached(sites):
        weekly_pdf = (
            _weekly_sums(sites)
            .toArrow()
            .to_pandas()
            .sort_values("week", ignore_index=True)
        )
        graph = _SiteWeekGraph(
            sites.select("cells.week"), weekly_pdf["week"].to_numpy()
        )
        sums = (
            weekly_pdf[name].to_numpy(float)
            for name in ("sites", "excess", "share", "shared_mean")
        )
        weekly_pdf["adjusted_level"] = _solve(graph, *sums) if len(weekly_pdf) else 0.0
    trend = wastewater.sparkSession.createDataFrame(pa.Table.from_pandas(weekly_pdf))
    return trend.select(
        date_from_unix_date("week").alias("week"),
        "sites",
        "raw_level",
        "adjusted_level",
    )


def _weekly_sums(sites: DataFrame) -> DataFrame:
    """Compute the right-hand side of each week's equation and the week's contribution to the mean site effect."""
    return (
        sites.select("site_mean", (1 / size("cells")).alias("share"), inline("cells"))
        .groupBy("week")
        .agg(
            count("*").alias("sites"),
            avg("cell").alias("raw_level"),
            F.sum(col("cell") - col("site_mean")).alias("excess"),
            F.sum("share").alias("share"),
            F.sum(col("share") * col("site_mean")).alias("shared_mean"),
        )
    )


class _SiteWeekGraph:
    """Aggregations over each site's list of weeks. Weeks are identified by their index in sorted order."""

    def __init__(self, sites: DataFrame, weeks: np.ndarray):
        self._sites, self._weeks = sites, weeks

    def _gather(
        self, map_fn: Callable, agg_fn: Callable[[str], Column] = F.sum
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate by key the (keys, values) that ``map_fn`` yields for each batch's week and site indices."""
        weeks = self._weeks

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (week_lists,) in (batch.columns for batch in batches):
                indices = (
                    weeks.searchsorted(week_lists.flatten().to_numpy()),
                    pc.list_parent_indices(week_lists).to_numpy(),
                )
                for keys, values in map_fn(*indices):
                    yield pa.record_batch(
                        {"key": keys.astype(np.int64), "value": values.astype(float)}
                    )

        table = (
            self._sites.mapInArrow(map_batches, "key long, value double")
            .groupBy("key")
            .agg(agg_fn("value"))
            .toArrow()
        )
        return table[0].to_numpy(), table[1].to_numpy()

    def site_means(self, levels: np.ndarray) -> np.ndarray:
        """Average ``levels`` per site, then sum those means over each week's sites."""

        def emit_partial_sums(week_idx: np.ndarray, site_idx: np.ndarray) -> Iterator:
            sums = np.bincount(
                week_idx,
                (np.bincount(site_idx, levels[week_idx]) / np.bincount(site_idx))[
                    site_idx
                ],
            )
            yield np.flatnonzero(sums), sums[sums != 0]

        return np.bincount(*self._gather(emit_partial_sums), minlength=len(levels))

    def nearby_overlaps(self) -> np.ndarray:
        """Count shared sites by (block, week, nearby week), weighting each site by 1 / its number of weeks."""

        def emit_overlaps(week_idx: np.ndarray, site_idx: np.ndarray) -> Iterator:
            order = np.argsort(week_idx)
            weeks_per_site = np.bincount(site_idx)
            week_idx = week_idx[order]
            site_idx = site_idx[order]
            for block_start in (
                np.unique(week_idx // PRECONDITIONER_BLOCK_SIZE)
                * PRECONDITIONER_BLOCK_SIZE
            ):
                window = slice(
                    *week_idx.searchsorted(
                        [block_start, block_start + 2 * PRECONDITIONER_BLOCK_SIZE]
                    )
                )
                active_sites, row_idx = np.unique(site_idx[window], return_inverse=True)
                incidence = np.zeros((len(active_sites), 2 * PRECONDITIONER_BLOCK_SIZE))
                incidence[row_idx, week_idx[window] - block_start] = 1
                product = (
                    (
                        incidence[:, :PRECONDITIONER_BLOCK_SIZE].T
                        / weeks_per_site[active_sites]
                    )
                    @ incidence
                ).ravel()
                yield block_start * 2 * PRECONDITIONER_BLOCK_SIZE + np.flatnonzero(
                    product
                ), product[product != 0]

        shape = (
            -(-len(self._weeks) // PRECONDITIONER_BLOCK_SIZE),
            PRECONDITIONER_BLOCK_SIZE,
            2 * PRECONDITIONER_BLOCK_SIZE,
        )
        return np.bincount(
            *self._gather(emit_overlaps), minlength=np.prod(shape)
        ).reshape(shape)

    def linked_sets(self, overlaps: np.ndarray) -> np.ndarray:
        """Label each week with the earliest week in its connected component, where shared sites connect weeks."""
        block_idx, row_idx, col_idx = overlaps.nonzero()
        components = _union_sets(
            np.arange(len(self._weeks)),
            block_idx * PRECONDITIONER_BLOCK_SIZE + row_idx,
            block_idx * PRECONDITIONER_BLOCK_SIZE + col_idx,
        )

        def emit_edges(week_idx: np.ndarray, site_idx: np.ndarray) -> Iterator:
            min_labels = np.minimum.reduceat(
                components[week_idx], np.flatnonzero(np.diff(site_idx, prepend=-1))
            )[site_idx]
            yield components[week_idx][components[week_idx] > min_labels], min_labels[
                components[week_idx] > min_labels
            ]

        while components.any() and len((edges := self._gather(emit_edges, F.min))[0]):
            components = _union_sets(components, edges[0], edges[1].astype(np.int64))
        return components


def _union_sets(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the sets of each (``src``, ``dst``) pair of weeks, using each set's earliest week as its root."""
    while (parents[src] != parents[dst]).any():
        np.minimum.at(
            parents,
            np.maximum(parents[src], parents[dst]),
            np.minimum(parents[src], parents[dst]),
        )
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents


def _preconditioner(
    site_counts: np.ndarray, overlaps: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a block-tridiagonal solver that approximates the system by ignoring overlaps between distant weeks."""
    padding = (0, len(overlaps) * PRECONDITIONER_BLOCK_SIZE - len(site_counts))
    # The solution is only determined up to a constant, so add a small ridge term to make the matrix invertible.
    diagonals = np.pad(
        site_counts * (1 + TOLERANCE / 100), padding, constant_values=1
    ).reshape(-1, PRECONDITIONER_BLOCK_SIZE)
    inverses, schur_update = [], 0
    for diagonal, (diag_block, upper_block) in zip(
        diagonals, (np.hsplit(block, 2) for block in overlaps)
    ):
        inverses.append(np.linalg.inv(np.diag(diagonal) - diag_block - schur_update))
        schur_update = upper_block.T @ inverses[-1] @ upper_block

    def solve(rhs: np.ndarray) -> np.ndarray:
        solution = np.pad(rhs, padding).reshape(-1, PRECONDITIONER_BLOCK_SIZE)
        upper_blocks = overlaps[:, :, PRECONDITIONER_BLOCK_SIZE:]
        for i in range(1, len(solution)):
            solution[i] += upper_blocks[i - 1].T @ (inverses[i - 1] @ solution[i - 1])
        next_block = np.zeros(PRECONDITIONER_BLOCK_SIZE)
        for i in reversed(range(len(solution))):
            next_block = solution[i] = inverses[i] @ (
                solution[i] + upper_blocks[i] @ next_block
            )
        return solution.ravel()[: len(site_counts)]

    return solve


def _solve(
    graph: _SiteWeekGraph,
    site_counts: np.ndarray,
    rhs: np.ndarray,
    week_weights: np.ndarray,
    weighted_site_means: np.ndarray,
) -> np.ndarray:
    overlaps = graph.nearby_overlaps()
    components = graph.linked_sets(overlaps)
    approx_solve = _preconditioner(site_counts, overlaps)

    def component_mean(
        values: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return (
            np.bincount(components, values)[components]
            / np.bincount(components, weights)[components]
        )

    def precondition(residual: np.ndarray) -> np.ndarray:
        estimate = approx_solve(residual - component_mean(residual))
        return estimate - component_mean(estimate)

    levels, residual = np.zeros(len(site_counts)), rhs
    direction = precond_residual = precondition(residual)
    while abs(precond_residual).max() > TOLERANCE * max(
        abs(weighted_site_means / week_weights).max(), abs(rhs / site_counts).max()
    ):
        matvec = site_counts * direction - graph.site_means(direction)
        rho = residual @ precond_residual
        step_size = rho / (direction @ matvec)
        levels, residual = levels + step_size * direction, residual - step_size * matvec
        precond_residual = precondition(residual)
        direction = precond_residual + (residual @ precond_residual) / rho * direction
    # Levels are only determined up to a constant per component. Choose it so that the site effects average 0.
    return levels + component_mean(
        weighted_site_means - week_weights * levels, week_weights
    )
