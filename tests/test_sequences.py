"""Tests that recurrences keep a bounded number of series in Python memory, regardless of input size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import count, spark_partition_id

from epiweave import concurrency
from epiweave.analytics import sites
from epiweave.functions import sequences
from epiweave.workspace import materialize


def test_large_batch_of_series_is_returned_in_chunks():
    batch = pa.StructArray.from_arrays(
        [pa.array([[n, 1.0] for n in range(1000)])], ["values"]
    )
    chunks = list(sequences._transform_batch(np.cumsum, batch))
    assert max(map(len, chunks)) < 200
    assert pa.concat_arrays(chunks).to_pylist() == [[n, n + 1] for n in range(1000)]


def test_smoothing_partition_count_scales_with_site_count(spark, monkeypatch):
    monkeypatch.setattr(concurrency, "SOURCE_BYTES_PER_TASK", 6_000)
    columns = (
        "string(id div 50) AS key_plot_id",
        "date_from_unix_date(int(id % 50)) AS date",
        "rand(1) AS percentile",
    )
    max_partition_sizes = []
    for num_rows in (10_000, 40_000):
        smoothed_df = sites.smoothed(
            materialize(spark.range(num_rows).selectExpr(*columns), "daily")
        )
        sizes = [
            size
            for _, size in smoothed_df.groupBy(spark_partition_id())
            .agg(count("smoothed"))
            .collect()
        ]
        assert sum(sizes) == num_rows
        max_partition_sizes.append(max(sizes))
    assert max_partition_sizes[1] < 2 * max_partition_sizes[0]
