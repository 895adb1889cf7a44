"""Tests that intermediate tables are kept while needed and that cleanup removes nothing else."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql.functions import col

from epiweave import cli
from epiweave.concurrency import run_concurrently
from epiweave.workspace import (
    make_unique_path,
    materialize,
    materialize_stages,
    scratch_space,
)
from tests.support import collect_sorted_rows


def test_scratch_space_removes_only_its_own_tables(spark, new_shared_tables):
    earlier_df = materialize(spark.range(1), "earlier")
    with scratch_space():
        outer_df = materialize(spark.range(2), "outer")
        with scratch_space():
            materialize(outer_df, "inner").write.parquet(
                make_unique_path(spark, "output")
            )
        assert new_shared_tables() == ["earlier", "outer", "output"]
        assert outer_df.count() == 2
    assert new_shared_tables() == ["earlier", "output"]
    assert earlier_df.count() == 1


def test_scratch_space_removes_intermediate_tables_on_failure(spark, new_shared_tables):
    with pytest.raises(InterruptedError), scratch_space():
        materialize(spark.range(1), "abandoned")
        raise InterruptedError
    materialize(spark.range(1), "later")
    assert new_shared_tables() == ["later"]


def test_scratch_space_propagates_to_concurrent_actions_but_not_unrelated_threads(
    spark, new_shared_tables
):
    with scratch_space(), ThreadPoolExecutor() as unrelated_pool:
        run_concurrently(
            spark,
            [partial(materialize, spark.range(1), name) for name in ("left", "right")],
        )
        unrelated_pool.submit(materialize, spark.range(1), "foreign").result()
    assert new_shared_tables() == ["foreign"]


def test_materialize_stages_retains_only_latest_stage_output(spark, new_shared_tables):
    table_snapshots = []

    def double_ids(df):
        table_snapshots.append(new_shared_tables())
        return materialize(df, "own").select((col("id") * 2).alias("id"))

    input_df = materialize(spark.range(3), "given")
    with scratch_space():
        result_df = materialize_stages(
            input_df, [(name, double_ids) for name in ("one", "two", "three")]
        )
        assert collect_sorted_rows(result_df) == [(0,), (8,), (16,)]
        assert [*table_snapshots, new_shared_tables()] == [
            ["given"],
            ["given", "one"],
            ["given", "two"],
            ["given", "three"],
        ]
    assert new_shared_tables() == ["given"]
    assert materialize_stages(input_df, []) is input_df


def test_cli_run_removes_intermediate_tables_and_keeps_saved_output(
    spark, odd_dir, tmp_path, new_shared_tables
):
    cli.main(["run", "sewershed_clusters", odd_dir, "--save", str(tmp_path / "saved")])
    assert new_shared_tables() == []
    assert spark.read.parquet(str(tmp_path / "saved")).count() > 0
