"""Working directories on storage shared by all executors."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A stage's name and the transform it applies to the previous stage's output.
Stage = tuple[str, Callable[[DataFrame], DataFrame]]

# Paths of the tables written in the innermost active scratch space, if any.
_ScratchPaths = list[tuple[SparkSession, str]]
_scratch: ContextVar[_ScratchPaths | None] = ContextVar("scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder, removed when the
    process ends. A cluster must name one, as its executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="epiweave-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, with ``purpose`` as its name prefix."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so that executor loss causes no recomputation.

    The table is deleted when the enclosing :func:`scratch_space` exits. Outside a scratch space, it is retained.
    """
    return _store(rows, purpose, _scratch.get())


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote within this context, even after a failure.

    Write or collect results before exiting. Job outputs and the tables of other runs and threads are never deleted.
    """
    scratch_paths: _ScratchPaths = []
    token = _scratch.set(scratch_paths)
    try:
        yield
    finally:
        _scratch.reset(token)
        for spark, table_dir in scratch_paths:
            try:
                path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(table_dir)
                path.getFileSystem(
                    spark._jsparkSession.sessionState().newHadoopConf()
                ).delete(path, True)
            except Py4JError:
                log.warning("The intermediate table %s could not be removed", table_dir)


def materialize_stages(rows: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Run the stages in order, materializing each output, and return the final materialized result.

    Once a stage's output is written, the previous output and the stage's own intermediate tables are deleted, so the
    shared directory holds data for only one stage at a time.
    """
    if not stages:
        return rows
    (name, transform), outer_paths = stages[-1], _scratch.get()
    with scratch_space():
        return _store(
            transform(materialize_stages(rows, stages[:-1])), name, outer_paths
        )


def _store(
    rows: DataFrame, purpose: str, scratch_paths: _ScratchPaths | None
) -> DataFrame:
    spark = rows.sparkSession
    table_dir = make_unique_path(spark, purpose)
    rows.write.parquet(table_dir)
    if scratch_paths is not None:
        scratch_paths.append((spark, table_dir))
    return spark.read.schema(rows.schema).parquet(table_dir)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on file sizes, without scanning any data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the distinct source tables of ``rows``, without scanning any data."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = {
        source.semanticHash(): int(source.stats().sizeInBytes()) for source in sources
    }
    return sum(size for size in sizes.values() if size < default_size)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit; lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
