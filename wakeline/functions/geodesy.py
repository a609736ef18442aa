"""Distances, directions and grid cells on a spherical Earth. Angles are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    degrees,
    floor,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
KNOT_MS = 1852 / 3600

ColumnOrName = Column | str


def _to_columns(*angles: ColumnOrName) -> list[Column]:
    return [col(angle) if isinstance(angle, str) else angle for angle in angles]


def haversine_m(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres: null for null input, NaN for non-finite input."""
    lat1, lon1, lat2, lon2 = _to_columns(lat1, lon1, lat2, lon2)
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    clamped = greatest(least(haversine, lit(1.0)), lit(0.0))
    # Clamping discards null and NaN. This term propagates them and is zero for finite coordinates.
    null_nan_term = lat1 * 0 + lon1 * 0 + lat2 * 0 + lon2 * 0
    return asin(sqrt(clamped)) * (2 * EARTH_RADIUS_M) + null_nan_term


def wrap_degrees(angle: Column) -> Column:
    """Wrap an angle to ``[-180, 180)``. The input must be less than 360 degrees out of range."""
    return (
        when(angle >= 180, angle - 360).when(angle < -180, angle + 360).otherwise(angle)
    )


def signed_angle_diff(from_angle: ColumnOrName, to_angle: ColumnOrName) -> Column:
    """Return the shortest signed difference between two longitudes or two courses."""
    from_angle, to_angle = _to_columns(from_angle, to_angle)
    delta = to_angle - from_angle
    return (
        when(delta > 180, delta - 360).when(delta < -180, delta + 360).otherwise(delta)
    )


def flat_offset_m(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> tuple[Column, Column]:
    """Return the east and north offsets in metres from the first point to a nearby second point."""
    lat1, lat2 = _to_columns(lat1, lat2)
    east_m = signed_angle_diff(lon1, lon2) * cos(radians(lat1)) * METRES_PER_DEGREE
    return east_m, (lat2 - lat1) * METRES_PER_DEGREE


def apply_offset(
    lat: ColumnOrName, lon: ColumnOrName, east_m: Column, north_m: Column
) -> tuple[Column, Column]:
    """Apply a planar offset to a point, keeping it in range. Inverse of ``flat_offset_m``."""
    lat, lon = _to_columns(lat, lon)
    new_lat = greatest(least(lat + north_m / METRES_PER_DEGREE, lit(90.0)), lit(-90.0))
    new_lon = lon + east_m / (cos(radians(lat)) * METRES_PER_DEGREE)
    return new_lat, pmod(new_lon + 180, lit(360.0)) - 180


def unit_vector(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Return the Cartesian coordinates of a point on the unit sphere."""
    phi, lam = radians(lat), radians(lon)
    return cos(phi) * cos(lam), cos(phi) * sin(lam), sin(phi)


def vector_to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a Cartesian vector to latitude and longitude."""
    return degrees(atan2(z, hypot(x, y))), degrees(atan2(y, x))


def grid_cell(
    cells_per_degree: float,
    lat: ColumnOrName = "latitude",
    lon: ColumnOrName = "longitude",
) -> list[Column]:
    """Return the ``cell_row`` and ``cell_col`` of a point in a regular latitude/longitude grid."""
    lat, lon = _to_columns(lat, lon)
    return [
        floor(lat * cells_per_degree).cast("int").alias("cell_row"),
        floor(lon * cells_per_degree).cast("int").alias("cell_col"),
    ]
