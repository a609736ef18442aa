"""Exact distance joins on the sphere, using a grid of nearly square cells.

The grid has latitude bands of equal height, each divided into as many cells as fit around the
globe. Cells therefore keep their size up to the poles, and the antimeridian is an ordinary cell
boundary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    struct,
    when,
)

from wakeline.functions.geodesy import METRES_PER_DEGREE, haversine_m
from wakeline.operators.crowds import join_in_blocks

_TOLERANCE_FACTOR = 1 + 1e-6


def _cells_in_band(band: Column, cell_m: float) -> Column:
    height = cell_m / METRES_PER_DEGREE
    min_abs_lat = least(F.abs(band), F.abs(band + 1)) * height
    return greatest(ceil(cos(radians(min_abs_lat)) * (360 / height)), lit(1))


def grid_position(cell_m: float) -> tuple[Column, Column]:
    """Return a point's fractional band and in-band index, for cells at most ``cell_m`` per side."""
    band = col("latitude") / (cell_m / METRES_PER_DEGREE)
    n_cells = _cells_in_band(floor(band), cell_m)
    return band, pmod((col("longitude") + 180) / 360 * n_cells, n_cells)


def containing_cell_key(cell_m: float) -> Column:
    """Return the key of the cell containing ``latitude`` and ``longitude``."""
    return _encode_cell_key(*map(floor, grid_position(cell_m)))


def _encode_cell_key(band: Column, cell_index: Column) -> Column:
    return band * (1 << 32) + cell_index


def _explode_candidate_cells(
    probes: DataFrame, radius_m: Column, cell_m: float
) -> DataFrame:
    """Return one row per probe and ``grid_cell`` that its search radius may overlap."""
    lat = col("latitude")
    lon = col("longitude")
    n_cells = col("cells_in_band")
    radius_deg = radius_m * (_TOLERANCE_FACTOR / METRES_PER_DEGREE)
    half_width = when(
        F.abs(lat) + radius_deg < 90,
        degrees(asin(least(sin(radians(radius_deg)) / cos(radians(lat)), lit(1.0)))),
    ).otherwise(180.0)
    height = cell_m / METRES_PER_DEGREE
    bands = sequence(
        floor((lat - radius_deg) / height), floor((lat + radius_deg) / height)
    )
    first, last = (
        floor((lon + sign * col("half_width") + 180) / 360 * n_cells)
        for sign in (-1, 1)
    )
    return (
        probes.withColumn("half_width", half_width)
        .withColumn("band", explode(bands))
        .withColumn("cells_in_band", _cells_in_band(col("band"), cell_m))
        .withColumn("place", explode(sequence(first, least(last, first + n_cells - 1))))
        .select(
            *probes.columns,
            _encode_cell_key(col("band"), pmod("place", n_cells)).alias("grid_cell")
        )
    )


def join_within_distance(
    probes: DataFrame,
    points: DataFrame,
    radius_m: Column | float,
    cell_m: float,
    same: Sequence[str] = (),
    where: Column | bool = True,
) -> DataFrame:
    """Join each probe ``a`` to every point ``b`` within the probe's radius, adding ``distance_m``.

    ``a`` and ``b`` are structs of the input rows. ``same`` lists additional equi-join keys, and
    ``where`` is a pair filter evaluated before the distance. Performance is best with ``cell_m``
    close to the typical radius. Both inputs are evaluated more than once.
    """
    radius_m = lit(radius_m)

    def to_struct(df: DataFrame, name: str) -> Column:
        return struct(*(column for column in df.columns if column not in same)).alias(
            name
        )

    probe_cells = _explode_candidate_cells(probes, radius_m, cell_m).select(
        *same, "grid_cell", to_struct(probes, "a"), radius_m.alias("limit_m")
    )
    point_cells = points.select(
        *same, containing_cell_key(cell_m).alias("grid_cell"), to_struct(points, "b")
    )
    lat_distance_m = F.abs(col("a.latitude") - col("b.latitude")) * (
        METRES_PER_DEGREE / _TOLERANCE_FACTOR
    )
    distance = haversine_m("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    return (
        join_in_blocks(probe_cells, point_cells, ["grid_cell", *same])
        .filter(
            lit(where)
            & (lat_distance_m <= col("limit_m"))
            & (distance <= col("limit_m"))
        )
        .select(*same, "a", "b", distance.alias("distance_m"))
    )
