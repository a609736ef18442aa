"""Exact nearest-neighbour join on the sphere, with no distance limit.

Cells containing query points are refined from coarse to fine. Each cell inherits its parent's
candidate sites and prunes those that cannot be nearest to any point inside it.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, struct, xxhash64

from wakeline.functions.geodesy import METRES_PER_DEGREE, grid_cell, haversine_m
from wakeline.operators.lookups import join_lookup
from wakeline.scratch import materialize

# (cell size in degrees, number of candidate hash buckets) per level. A site pruned within its
# bucket would also be pruned globally, so bucketing parallelizes coarse cells and stays exact.
_LEVELS = ((16.0, 32), (2.0, 4), (1 / 4, 1), (1 / 32, 1))
_CELL_KEYS = ["cell_row", "cell_col"]


def with_nearest(points: DataFrame, sites: DataFrame, site_id: str) -> DataFrame:
    """Add each point's nearest site id and ``distance_m``, or nulls if there are no sites.

    Both inputs must have ``latitude`` and ``longitude``. Ties are broken by the smallest id.
    """
    points = materialize(points)
    candidates = (
        sites.groupBy(
            col("latitude").alias("site_lat"), col("longitude").alias("site_lon")
        )
        .agg(F.min(site_id).alias(site_id))
        .withColumn("cell_row", _explode_all_cells(90))
        .withColumn("cell_col", _explode_all_cells(180))
    )
    cell_sizes = [size for size, _ in _LEVELS]
    for (parent_size, size), (_, n_buckets) in zip(
        itertools.pairwise([cell_sizes[0], *cell_sizes]), _LEVELS
    ):
        occupied_cells = points.select(*grid_cell(1 / size)).distinct()
        candidates = _prune_candidate_sites(
            _expand_to_child_cells(candidates, occupied_cells, parent_size / size),
            size,
            n_buckets,
            site_id,
        )

    distance = haversine_m("latitude", "longitude", "site_lat", "site_lon").alias(
        "distance_m"
    )
    nearest = (
        points.select("latitude", "longitude", *grid_cell(1 / cell_sizes[-1]))
        .distinct()
        .join(materialize(candidates), _CELL_KEYS)
        .groupBy("latitude", "longitude")
        .agg(F.min(struct(distance, site_id)).alias("best"))
    )
    return join_lookup(points, nearest, ["latitude", "longitude"], "left").select(
        *points.columns, f"best.{site_id}", "best.distance_m"
    )


def _explode_all_cells(max_degrees: int) -> Column:
    size = _LEVELS[0][0]
    return explode(
        sequence(
            lit(math.floor(-max_degrees / size)), lit(math.floor(max_degrees / size))
        )
    )


def _expand_to_child_cells(
    candidates: DataFrame, cells: DataFrame, size_ratio: float
) -> DataFrame:
    children = cells.select(
        struct(*_CELL_KEYS).alias("child"),
        *grid_cell(1 / size_ratio, "cell_row", "cell_col"),
    )
    inherited = children.join(candidates.hint("merge"), _CELL_KEYS)
    return inherited.withColumns(
        {name: col("child")[name] for name in _CELL_KEYS}
    ).drop("child")


def _prune_candidate_sites(
    candidates: DataFrame, size: float, n_buckets: int, site_id: str
) -> DataFrame:
    """Drop sites more than a diagonal further from the cell centre than their bucket's nearest."""
    centre = [(col(name) + 0.5) * size for name in _CELL_KEYS]
    diagonal_m = math.sqrt(2) * size * METRES_PER_DEGREE
    bucket_window = Window.partitionBy(
        *_CELL_KEYS, pmod(xxhash64(site_id), lit(n_buckets))
    )
    return (
        candidates.withColumn("to_centre", haversine_m(*centre, "site_lat", "site_lon"))
        .withColumn("bound", F.min("to_centre").over(bucket_window) + diagonal_m)
        .filter(col("to_centre") <= col("bound"))
        .drop("to_centre", "bound")
    )
