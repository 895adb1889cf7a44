"""Cluster counties by the timing of their case waves."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    sqrt,
    transform,
    zip_with,
)

from epiweave.functions.columns import all_not_null
from epiweave.operators.wide import day_columns
from epiweave.workspace import materialize

CLUSTERS = 6


def monthly_curves(wide_df: DataFrame) -> DataFrame:
    """Compute each county's ``curve``: the share of its cases in each complete month of the table.

    Normalising makes large and small counties comparable. Negative increments are clipped to zero,
    and counties with a missing count or no cases are excluded.
    """
    month_start_cols = [
        name for day, name in day_columns(wide_df.columns).items() if day.day == 1
    ]
    if len(month_start_cols) < 2:
        raise ValueError("The case table does not cover a whole month")
    increments = [
        greatest(col(end) - col(start), lit(0))
        for start, end in zip(month_start_cols, month_start_cols[1:])
    ]
    return (
        wide_df.filter(all_not_null(*month_start_cols))
        .select(
            "uid", array(*increments).alias("rises"), sum(increments).alias("total")
        )
        .filter(col("total") > 0)
        .select(
            "uid", transform("rises", lambda cases: cases / col("total")).alias("curve")
        )
    )


def cluster_curves(
    curves: DataFrame, num_clusters: int = CLUSTERS, seed: int = 1
) -> DataFrame:
    """Assign each curve to a k-means cluster and compute its Euclidean distance from the centroid."""
    curves = materialize(curves, "curves")
    first_row = curves.first()
    if first_row is None:
        return curves.select(
            "uid", lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )
    vectors = curves.withColumn("features", array_to_vector(col("curve")))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=30, tol=1e-3, predictionCol="cluster_id"
    ).fit(vectors)
    assignments = model.transform(vectors)

    # The model's centroids lag its final assignments, so recompute them (one row per cluster).
    mean_curve = array(
        *(avg(col("curve")[month]) for month in range(len(first_row.curve)))
    )
    centroids = broadcast(
        assignments.groupBy("cluster_id").agg(mean_curve.alias("mean"))
    )
    squared_diffs = zip_with("curve", "mean", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster_id").select(
        "uid", "cluster_id", distance.alias("distance")
    )
