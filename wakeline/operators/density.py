"""Exact density-based clustering (DBSCAN) on the sphere, without an all-pairs join in dense areas.

Points are bucketed into cells small enough that any two points in a cell are neighbours. A cell
with enough points therefore contains only core points, however many there are. Only points in
sparse cells need a neighbour search, and clusters are built from cells instead of points.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, struct

from wakeline.functions.geodesy import haversine_m
from wakeline.operators.components import connected_components
from wakeline.operators.lookups import join_lookup
from wakeline.operators.proximity import (
    grid_position,
    containing_cell_key,
    join_within_distance,
)
from wakeline.scratch import materialize

MAX_DIRECT_PAIRS = 250_000

_POSITION_COLUMNS = ["latitude", "longitude"]
_CELL_PAIR_KEYS = ["cell_a", "cell_b"]
_SUBDIVISION = 4
_MAX_DEPTH = 16


def density_clusters(
    points: DataFrame,
    label: Column,
    radius_m: float,
    min_points: int,
    max_direct_pairs: int = MAX_DIRECT_PAIRS,
) -> DataFrame:
    """Add each point's ``role`` (core, border or noise) and its ``cluster``.

    A cluster takes the minimum ``label`` among its core points, and a border point takes the
    minimum cluster label within ``radius_m``. ``min_points`` includes the point itself.
    """
    cell_m = 0.999 * radius_m / math.sqrt(2)
    positions = materialize(
        points.groupBy(*_POSITION_COLUMNS)
        .agg(count("*").alias("weight"), F.min(label).alias("name"))
        .withColumn("cell", containing_cell_key(cell_m))
    )
    sparse_cells = (
        positions.groupBy("cell")
        .agg(F.sum("weight").alias("n"))
        .filter(col("n") < min_points)
    )
    sparse_points = join_lookup(positions, sparse_cells, ["cell"], "left_semi").select(
        *_POSITION_COLUMNS
    )
    neighbours = materialize(
        join_within_distance(
            sparse_points, positions.drop("name"), radius_m, 2 * radius_m
        )
    )
    non_core_points = (
        neighbours.groupBy("a.latitude", "a.longitude")
        .agg(F.sum("b.weight").alias("n"))
        .filter(col("n") < min_points)
    )
    core_points = materialize(
        positions.join(non_core_points, _POSITION_COLUMNS, "left_anti")
    )

    roots = connected_components(
        _find_connected_cells(core_points, radius_m, cell_m, max_direct_pairs)
    )
    core_with_roots = join_lookup(
        core_points, roots.toDF("cell", "root"), ["cell"], "left"
    ).withColumn("root", coalesce("root", "cell"))
    cluster_labels = core_with_roots.groupBy("root").agg(F.min("name").alias("cluster"))
    core_assignments = join_lookup(core_with_roots, cluster_labels, ["root"]).select(
        *_POSITION_COLUMNS, "cluster", lit("core").alias("role")
    )
    border_candidates = (
        neighbours.select("a", "b.latitude", "b.longitude")
        .join(core_assignments, _POSITION_COLUMNS)
        .select("a.*", "cluster", lit("border").alias("role"))
    )
    # Core points keep their assignment: they only match their own cluster, and "core" > "border".
    assignments = (
        core_assignments.unionByName(border_candidates)
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.max("role").alias("role"), F.min("cluster").alias("cluster"))
    )
    return join_lookup(points, assignments, _POSITION_COLUMNS, "left").select(
        *points.columns, coalesce("role", lit("noise")).alias("role"), "cluster"
    )


def _find_connected_cells(
    core_points: DataFrame, radius_m: float, cell_m: float, max_pairs: int
) -> DataFrame:
    """Return the cell pairs connected by at least one pair of neighbouring core points.

    One representative point per subcell (initially a whole cell) is often enough to accept or
    reject a pair. Unresolved pairs are compared point by point if small, and subdivided otherwise.
    """

    def assign_subcells(depth: int) -> DataFrame:
        return core_points.select(
            "cell",
            *_POSITION_COLUMNS,
            _subcell_key(cell_m, depth).alias("patch"),
            _subcell_key(cell_m, max(depth - 1, 0)).alias("parent"),
        )

    def summarize_subcells(depth: int) -> DataFrame:
        grouped = assign_subcells(depth).groupBy("cell", "parent", "patch")
        summary = grouped.agg(
            count("*").alias("n"), F.min(struct(*_POSITION_COLUMNS)).alias("sample")
        )
        return materialize(summary.select("cell", "parent", "patch", "n", "sample.*"))

    def expand_pairs(
        pairs: DataFrame, children: DataFrame, parent_col: str
    ) -> DataFrame:
        for side in "ab":
            members = children.select(
                col(parent_col).alias("owner"), struct("*").alias("member")
            )
            pairs = pairs.join(members, col(side).patch == col("owner"))
            pairs = pairs.withColumn(side, col("member")).drop("owner", "member")
        distance = haversine_m("a.latitude", "a.longitude", "b.latitude", "b.longitude")
        return pairs.withColumn("distance_m", distance)

    def get_connected_pairs(pairs: DataFrame) -> DataFrame:
        return (
            pairs.filter(col("distance_m") <= radius_m)
            .select(*_CELL_PAIR_KEYS)
            .distinct()
        )

    cells = summarize_subcells(0)
    is_ordered = col("a.cell") < col("b.cell")
    candidates = join_within_distance(
        cells, cells, 3 * radius_m, 3 * radius_m, where=is_ordered
    ).withColumns({"cell_a": col("a.cell"), "cell_b": col("b.cell")})
    edges = get_connected_pairs(candidates).limit(0)
    for depth in range(_MAX_DEPTH + 1):
        candidates = materialize(candidates)
        unresolved = candidates.join(
            get_connected_pairs(candidates), _CELL_PAIR_KEYS, "left_anti"
        )
        is_small = lit(depth == _MAX_DEPTH) | (
            col("a.n").cast("double") * col("b.n") <= max_pairs
        )
        point_pairs = expand_pairs(
            unresolved.filter(is_small), assign_subcells(depth), "patch"
        )
        edges = edges.union(get_connected_pairs(candidates)).union(
            get_connected_pairs(point_pairs)
        )
        if unresolved.filter(~is_small).isEmpty():
            break
        subcell_diagonal_m = radius_m / _SUBDIVISION ** (depth + 1)
        candidates = expand_pairs(
            unresolved.filter(~is_small), summarize_subcells(depth + 1), "parent"
        ).filter(col("distance_m") <= radius_m + 2 * subcell_diagonal_m)
    return edges


def _subcell_key(cell_m: float, depth: int) -> Column:
    band, cell_index = (
        floor(coord * _SUBDIVISION**depth) for coord in grid_position(cell_m)
    )
    return struct(band.alias("band"), cell_index.alias("place"))
