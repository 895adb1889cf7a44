"""Exact nearest-neighbour search by great-circle distance, without comparing all pairs.

Targets are indexed in a hierarchical grid. For each point, the search descends the levels and prunes
cells that cannot contain its nearest target, until the remaining cells are small enough to scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
)

from epiweave.functions.geography import great_circle_km
from epiweave.workspace import materialize

TARGETS_PER_CELL = 32

# Each level subdivides a cell into 4 x 4; cells at the finest level are under a centimetre wide.
_BITS_PER_LEVEL = 2
_LAST_LEVEL = 17
_GRID_DEGREES = 512
_AXES = ("x", "y", "z")

# Prevents floating-point error from pruning a cell that contains an equidistant target.
_DISTANCE_TOLERANCE = 1e-12


def nearest_target(
    points: DataFrame,
    targets: DataFrame,
    *,
    within: str,
    targets_per_cell: int = TARGETS_PER_CELL,
) -> DataFrame:
    """Return each point's nearest target with the same ``within`` value, and its ``distance_km``.

    Args:
        points: Rows with a unique ``id``, ``lat``, ``lon`` and ``within``. Points with no matching target
            are dropped.
        targets: Rows with ``target``, ``lat``, ``lon`` and ``within``. Ties go to the smallest ``target``.
    """
    locations = targets.groupBy(
        within, col("lat").alias("target_lat"), col("lon").alias("target_lon")
    )
    locations = materialize(locations.agg(F.min("target").alias("target")), "targets")
    candidates = points.select(
        "id", "lat", "lon", within, _cell(lit(0), "lat", "lon").alias("cell")
    )
    level = 0
    for next_level in _levels_to_visit(locations, within, targets_per_cell):
        candidates = _descend(
            candidates,
            _cell_bounding_boxes(locations, within, level, next_level),
            within,
        )
        level = next_level
    distance = great_circle_km(
        col("lat"), col("lon"), col("target_lat"), col("target_lon")
    )
    return (
        candidates.join(
            locations.withColumn("cell", _cell(lit(level))), [within, "cell"]
        )
        .groupBy("id")
        .agg(F.min(struct(distance.alias("distance_km"), "target")).alias("nearest"))
        .select("id", "nearest.target", "nearest.distance_km")
    )


def _cell(level: Column, lat: str = "target_lat", lon: str = "target_lon") -> Column:
    cells_per_degree = F.pow(lit(2), level * _BITS_PER_LEVEL) / _GRID_DEGREES
    return struct(*(floor((col(axis) + 180) * cells_per_degree) for axis in (lat, lon)))


def _unit_vector(lat: str, lon: str) -> dict[str, Column]:
    lat_rad, lon_rad = radians(lat), radians(lon)
    return dict(
        zip(
            _AXES,
            (cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)),
        )
    )


def _levels_to_visit(locations: DataFrame, within: str, targets_per_cell: int) -> range:
    """Return the levels from the finest with few cells per group to the first with no cell over ``targets_per_cell``."""
    level_stats = (
        locations.withColumn("level", explode(sequence(lit(0), lit(_LAST_LEVEL))))
        .groupBy("level", within, _cell(col("level")))
        .count()
        .groupBy("level", within)
        .agg(count("*").alias("cells"), F.max("count").alias("fullest"))
        .groupBy("level")
        .agg(F.max("cells").alias("cells"), F.max("fullest").alias("fullest"))
        .collect()
    )
    last_level = max(
        (row.level + 1 for row in level_stats if row.fullest > targets_per_cell),
        default=0,
    )
    first_level = max(
        (row.level for row in level_stats if row.cells <= targets_per_cell), default=0
    )
    return range(max(1, min(first_level, last_level)), last_level + 1)


def _cell_bounding_boxes(
    locations: DataFrame, within: str, level: int, next_level: int
) -> DataFrame:
    """Return the 3D bounding box of the targets in each child cell (``inner``) of each ``cell``."""
    vector = _unit_vector("target_lat", "target_lon")
    return locations.groupBy(
        within, _cell(lit(level)).alias("cell"), _cell(lit(next_level)).alias("inner")
    ).agg(
        *(F.min(value).alias(f"low_{axis}") for axis, value in vector.items()),
        *(F.max(value).alias(f"high_{axis}") for axis, value in vector.items()),
    )


def _descend(
    candidates: DataFrame, bounding_boxes: DataFrame, within: str
) -> DataFrame:
    """Descend into the child cells, pruning any whose minimum distance exceeds another's maximum distance."""
    axis_offsets = [
        (col(f"low_{axis}") - value, value - col(f"high_{axis}"))
        for axis, value in _unit_vector("lat", "lon").items()
    ]
    min_distance = sqrt(
        sum(greatest(below, above, lit(0.0)) ** 2 for below, above in axis_offsets)
    )
    max_distance = sqrt(sum(least(below, above) ** 2 for below, above in axis_offsets))
    return (
        candidates.join(bounding_boxes, [within, "cell"])
        .withColumn(
            "is_possible",
            min_distance
            <= F.min(max_distance).over(Window.partitionBy("id")) + _DISTANCE_TOLERANCE,
        )
        .filter("is_possible")
        .select("id", "lat", "lon", within, col("inner").alias("cell"))
    )
