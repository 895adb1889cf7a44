"""Concurrency and partition sizing helpers that keep all cores busy and limit task size on large inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from epiweave.workspace import estimate_source_bytes

T = TypeVar("T")

# Feeds take about ten bytes per row on disk, so this is a few hundred thousand rows per task.
SOURCE_BYTES_PER_TASK = 4 << 20
MOST_TASKS = 10_000

# Pass-through tasks do not buffer rows, so they can handle much larger inputs.
SOURCE_BYTES_PER_LIGHT_TASK = 64 << 20


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run actions in a thread pool so that short stages do not leave the cluster idle.

    All actions finish before the first failure is raised. They share the caller's scratch space.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def spread(rows: DataFrame) -> DataFrame:
    """Repartition for expensive per-row work when there are fewer input files than cores.

    Spark sizes scan tasks by bytes, which underestimates the work when one row explodes into hundreds.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_cores) if len(rows.inputFiles()) < num_cores else rows


def coalesce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce a cached DataFrame so that each task reads several partitions, without a shuffle.

    With small partitions sized for a sort, a lightweight step spends more time starting tasks than reading data.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        max(2 * num_cores, estimate_source_bytes(rows) // SOURCE_BYTES_PER_LIGHT_TASK)
    )


def repartition_by_input_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys``, scaling the partition count with the size of the source tables.

    Spark sizes these tasks by compressed shuffle bytes, but series with repeated labels are many times larger
    once sorted. The count is capped at ``MOST_TASKS`` or ``spark.sql.shuffle.partitions``, whichever is higher.
    """
    spark = rows.sparkSession
    num_tasks = estimate_source_bytes(rows) // SOURCE_BYTES_PER_TASK
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(
        min(
            num_tasks,
            max(MOST_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        ),
        *keys,
    )
