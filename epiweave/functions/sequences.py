"""Arrow UDFs for recurrences that window functions cannot express, with each series stored as an array.

Arrays are passed to Python in Arrow batches and returned in small chunks. Array length is bounded by the date range.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SERIES_BATCH_SIZE = 128


def _smooth(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    level, smoothed = 0.0, []
    for value, weight in zip(values.tolist(), weights.tolist()):
        level = weight * level + (1 - weight) * value
        smoothed.append(level)
    return np.array(smoothed)


def _pool_adjacent_violators(values: np.ndarray) -> np.ndarray:
    if not (np.diff(values) < 0).any():
        return values.astype(float)
    block_sums, block_sizes = [], []
    for block_sum in values.tolist():
        block_size = 1
        while block_sums and block_sums[-1] * block_size > block_sum * block_sizes[-1]:
            block_sum += block_sums.pop()
            block_size += block_sizes.pop()
        block_sums.append(block_sum)
        block_sizes.append(block_size)
    return np.repeat(np.array(block_sums, dtype=float) / block_sizes, block_sizes)


def _transform_batch(
    transform: Callable[..., np.ndarray], batch: pa.StructArray
) -> Iterator[pa.Array]:
    """Apply ``transform`` to each series in a batch, yielding one result array per zero-copy slice."""
    for start in range(0, len(batch), _SERIES_BATCH_SIZE):
        chunk = zip(*batch.slice(start, _SERIES_BATCH_SIZE).flatten())
        results = [
            transform(
                *(array.values.to_numpy(zero_copy_only=False) for array in series)
            )
            for series in chunk
        ]
        yield pa.array(results, pa.list_(pa.float64()), from_pandas=True)


def _apply_series_udf(transform: Callable[..., np.ndarray], *arrays: Column) -> Column:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _transform_batch(transform, batch)

    return arrow_udf(apply, "array<double>")(
        struct(*(array.alias(f"_{i}") for i, array in enumerate(arrays)))
    )


def exponential_smoothing(values: Column, days: Column, daily_decay: float) -> Column:
    """Smooth values indexed by ascending day numbers, decaying past weights by a factor of ``daily_decay`` per day."""

    def smooth(series: np.ndarray, day_numbers: np.ndarray) -> np.ndarray:
        return _smooth(series, daily_decay ** np.diff(day_numbers, prepend=-np.inf))

    return _apply_series_udf(smooth, values, days)


def isotonic_fit(values: Column) -> Column:
    """Return the isotonic regression (non-decreasing least-squares fit) of ``values``."""
    return _apply_series_udf(_pool_adjacent_violators, values)
