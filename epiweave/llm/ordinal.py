"""Sparse cumulative-link ordinal regression (McCullagh, 1980) over a distributed table of features.

All grades share one score and differ only in ordered thresholds: P(grade > g) = sigmoid(score - threshold[g]).
A lasso penalty keeps most weights at zero, so the model is fitted with a working-set method. Executors compute the
gradient for every feature, features whose gradient exceeds their penalty (KKT violations) are added to the working
set, and the driver refits on that set. Once no violations remain, the solution is optimal over all features.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from epiweave.llm.arrays import parent_indices, find_first_indices

_FIRST_INTAKE = 512
_STEPS = 600
_LEAST_GAP = 0.01


class OrdinalFit(NamedTuple):
    """A model fitted on the working set. ``slopes`` is the loss gradient with respect to each example's score."""

    features: pa.Table
    weights: np.ndarray
    allowance: float
    thresholds: np.ndarray
    slopes: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _occurrences(features: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the example index and the ``features`` row index of each feature occurrence."""
    examples = features["examples"]
    return pc.list_flatten(examples).to_numpy(), parent_indices(
        pc.list_value_length(examples).to_numpy()
    )


def fit_ordinal(
    features: DataFrame, grades: np.ndarray, lengths: np.ndarray
) -> OrdinalFit:
    """Maximise the penalised likelihood of the ``grades``, where score = sum of weights - allowance * length.

    Args:
        features: One row per ``feature``, with the indices of the ``examples`` containing it (one entry per
            occurrence), the ``sign`` constraint on its weight, and its ``lasso`` and ``ridge`` penalties.
    """
    working = features.limit(0).toArrow()
    max_new_features = _FIRST_INTAKE
    while True:
        fit = solve(working, grades, lengths)
        find_violations = partial(
            _gradients_at_zero, fit.slopes, working["feature"].to_numpy()
        )
        violations = features.mapInArrow(
            find_violations, features.withColumn("pull", lit(0.0)).schema
        )
        added = (
            violations.orderBy(desc("pull"), "feature")
            .limit(max_new_features)
            .toArrow()
            .drop_columns("pull")
        )
        if not len(added):
            return fit
        working = pa.concat_tables([working, added])
        max_new_features = 2 * max_new_features


def _gradients_at_zero(
    slopes: np.ndarray, working: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples, rows = _occurrences(batch)
        excess = (
            -batch["sign"].to_numpy() * np.bincount(rows, slopes[examples], len(batch))
            - batch["lasso"].to_numpy()
        )
        is_inactive = find_first_indices(batch["feature"], working) < 0
        yield batch.append_column("pull", pa.array(excess)).filter(
            is_inactive & (excess > 0)
        )


def solve(features: pa.Table, grades: np.ndarray, lengths: np.ndarray) -> OrdinalFit:
    """Fit the model on a small, in-memory set of features.

    Thresholds are parameterised as the first threshold plus successive gaps. This turns their ordering constraint
    into a lower bound, like the one on weight magnitudes. Both are enforced by clipping after each Adam step.
    """
    (examples, rows), (classes, labels) = _occurrences(features), np.unique(
        grades, return_inverse=True
    )
    signs, lasso, ridge = (
        features[name].to_numpy() for name in ("sign", "lasso", "ridge")
    )
    n_features = len(features)
    n_thresholds = len(classes) - 1
    lower_bounds = np.concatenate(
        [np.zeros(n_features + 1), [-np.inf], np.full(n_thresholds - 1, _LEAST_GAP)]
    )
    params = np.concatenate([np.zeros(n_features + 1), np.ones(n_thresholds)])
    magnitudes, length_penalty, gaps = np.split(params, [n_features, n_features + 1])
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(_STEPS):
        scores = (
            np.bincount(examples, (signs * magnitudes)[rows], len(labels))
            - length_penalty * lengths
        )
        edges = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        p_below = sigmoid(edges[labels] - scores)
        p_above = sigmoid(scores - edges[labels + 1])
        score_grad = p_above - p_below
        gap_term = (np.exp(-np.diff(edges)) / -np.expm1(-np.diff(edges)))[labels]
        magnitude_grad = (
            signs * np.bincount(rows, score_grad[examples], n_features)
            + lasso
            + ridge * magnitudes
        )
        threshold_grad = (
            np.bincount(labels, p_below + gap_term)[1:]
            - np.bincount(labels, p_above + gap_term)[:-1]
        )
        gradient = np.hstack(
            [
                magnitude_grad,
                -(score_grad * lengths).sum(),
                np.cumsum(threshold_grad[::-1])[::-1],
            ]
        )
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.05 * (gradient**2 - moment2)
        np.maximum(
            params - 0.3 * (1 - step / _STEPS) * moment1 / (np.sqrt(moment2) + 1e-8),
            lower_bounds,
            out=params,
        )
    return OrdinalFit(
        features,
        signs * magnitudes,
        float(length_penalty[0]),
        np.cumsum(gaps),
        score_grad,
    )
