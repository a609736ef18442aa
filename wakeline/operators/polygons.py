"""Exact point-in-polygon joins between tables of any size.

Polygons are split into grid cells. Interior cells need no test, exterior cells are dropped, and
boundary cells keep only the edges that an eastward ray from the cell can intersect. The cells are
materialized as a table, which is broadcast if small enough and otherwise joined with a salt to
handle skewed cells.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    col,
    concat_ws,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    least,
    lit,
    octet_length,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from wakeline.operators.boxes import explode_grid_cells, explode_grid_rows, point_cell
from wakeline.operators.columns import with_columns_evaluated_once
from wakeline.operators.lookups import join_lookup, join_sized_lookup
from wakeline.operators.slices import repartition_across_cores
from wakeline.scratch import materialize

_ODD, _ON_RING = 1, 1 << 30
# Polygons with more vertices get a finer grid, so few points need testing, each against few edges.
_VERTICES_PER_ROW = 4
_LEAST_ROWS, _MOST_ROWS = 16, 256
_BYTES_PER_ITEM = 96


class PolygonIndex:
    """A spatial index of polygons, queried by points with ``latitude`` and ``longitude``.

    ``rings`` holds a closed exterior ring followed by any holes, as ``lon`` and ``lat`` in planar
    degrees. A polygon contains the points inside its exterior ring and outside its holes, by the
    even-odd rule, and the points on any ring. A polygon with a missing, unclosed or incomplete
    ring contains no points.
    """

    def __init__(self, polygons: DataFrame, keep: Sequence[str] = ()):
        self._cells = materialize(_split_into_cells(polygons, keep))
        n_edges = zeroifnull(array_size(flatten("edges")) + array_size("edges"))
        row_bytes = _BYTES_PER_ITEM * (1 + n_edges) + octet_length(concat_ws("", *keep))
        bytes_by_level = dict(
            self._cells.groupBy("level").agg(F.sum(row_bytes)).collect()
        )
        self._levels = sorted(bytes_by_level) or [0]
        self._n_bytes = sum(bytes_by_level.values())

    def locate(self, points: DataFrame) -> DataFrame:
        """Return one row per point and containing polygon, with the polygon's ``keep`` columns."""
        point_cells = points.withColumn(
            "cell", explode(array(*map(point_cell, self._levels)))
        )
        candidates = join_sized_lookup(
            point_cells, self._cells, self._n_bytes, ["cell"]
        )
        return candidates.filter(_is_inside_cell_polygon()).drop(
            "cell", "level", "edges"
        )

    def outside(self, points: DataFrame) -> DataFrame:
        """Return the points that are not contained in any polygon."""
        points = materialize(points)
        position_cols = ["latitude", "longitude"]
        inside = (
            self.locate(points.select(*position_cols).distinct())
            .select(*position_cols)
            .distinct()
        )
        return join_lookup(points, inside, position_cols, "left_anti").select(
            points.columns
        )


@functools.cache
def _is_inside_cell_polygon() -> Column:
    edges = col("edges")
    return edges.isNull() | _contains(edges, col("longitude"), col("latitude"))


def _contains(rings: Column, x: Column, y: Column) -> Column:
    """Test containment by eastward ray casting. Each edge must be oriented south to north."""

    def update_crossing_state(state: Column, edge: Column) -> Column:
        low, high = edge.low, edge.high
        cross_product = (high.lon - low.lon) * (y - low.lat) - (high.lat - low.lat) * (
            x - low.lon
        )
        in_lon_range = x.between(least(low.lon, high.lon), greatest(low.lon, high.lon))
        return (
            when((y < low.lat) | (y > high.lat), state)
            .when((cross_product > 0) & (y < high.lat), state.bitwiseXOR(_ODD))
            .when((cross_product == 0) & in_lon_range, state.bitwiseOR(_ON_RING))
            .otherwise(state)
        )

    def score_ring(ring: Column, ring_index: Column) -> Column:
        def negate_if_hole(state: Column) -> Column:
            return when((state == _ODD) & (ring_index > 0), -1).otherwise(state)

        return aggregate(ring, lit(0), update_crossing_state, negate_if_hole)

    # Inside the exterior ring scores 1, inside a hole -1, and lying on any ring dominates the sum.
    return (
        aggregate(
            transform(rings, score_ring),
            lit(0).cast("long"),
            lambda acc, score: acc + score,
        )
        > 0
    )


def _is_closed(ring: Column) -> Column:
    is_finite = forall(
        ring, lambda point: F.abs(point.lon) + F.abs(point.lat) < float("inf")
    )
    return is_finite & (try_element_at(ring, lit(1)) == try_element_at(ring, lit(-1)))


def _northward_edges(ring: Column) -> Column:
    def orient_edge(a: Column, b: Column) -> Column:
        return when(a.lat <= b.lat, struct(a.alias("low"), b.alias("high"))).otherwise(
            struct(b.alias("low"), a.alias("high"))
        )

    n_edges = size(ring) - 1
    return zip_with(F.slice(ring, 1, n_edges), F.slice(ring, 2, n_edges), orient_edge)


def _split_into_cells(polygons: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per polygon and overlapping cell; ``edges`` is null for interior cells."""
    vertices = flatten("rings")
    valid_polygons = polygons.filter((size("rings") > 0) & forall("rings", _is_closed))
    bounding_boxes = with_columns_evaluated_once(
        repartition_across_cores(valid_polygons),
        south=array_min(vertices.lat),
        north=array_max(vertices.lat),
        west=array_min(vertices.lon),
        east=array_max(vertices.lon),
        span=least(size(vertices) / _VERTICES_PER_ROW, lit(_MOST_ROWS)),
        edges=transform("rings", _northward_edges),
    )
    cell_size = col("cell_degrees")
    bottom = col("grid_row") * cell_size
    left = col("grid_col") * cell_size

    def overlaps_row(edge: Column) -> Column:
        return (edge.high.lat >= bottom) & (edge.low.lat <= bottom + cell_size)

    def is_not_west_of_cell(edge: Column) -> Column:
        return greatest(edge.low.lon, edge.high.lon) >= left

    def is_not_east_of_cell(edge: Column) -> Column:
        return least(edge.low.lon, edge.high.lon) <= left + cell_size

    grid_rows = explode_grid_rows(bounding_boxes, greatest("span", lit(_LEAST_ROWS)))
    grid_rows = with_columns_evaluated_once(
        grid_rows, edges=transform("edges", lambda ring: F.filter(ring, overlaps_row))
    )
    cells = with_columns_evaluated_once(
        explode_grid_cells(grid_rows),
        edges=transform("edges", lambda ring: F.filter(ring, is_not_west_of_cell)),
    )
    on_boundary = exists(flatten("edges"), is_not_east_of_cell)
    centre_inside = _contains(
        col("edges"), left + cell_size / 2, bottom + cell_size / 2
    )
    return cells.filter(on_boundary | centre_inside).select(
        *keep, "level", "cell", when(on_boundary, col("edges")).alias("edges")
    )
