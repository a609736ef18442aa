"""Batch bounding-box and time-range searches in one spatiotemporal join.

Requests are bucketed at a spatial and temporal resolution that suits their size. They are joined
first to the non-empty *tiles*, each covering an eighth of a degree for one day. A tile fully
contained in a request uses its pre-aggregated totals per vessel, and only tiles on a request's
boundary have their fixes filtered individually.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_diff,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from wakeline.functions.clock import utc_day
from wakeline.functions.geodesy import grid_cell
from wakeline.operators.boxes import (
    CELL_DEGREES,
    explode_grid_cells,
    explode_grid_rows,
    point_cell,
)
from wakeline.operators.crowds import join_in_blocks
from wakeline.schema import REPORT_ORDER
from wakeline.scratch import materialize

_TILE_COLUMNS = ["cell_row", "cell_col", "day"]
_TILE_LEVEL = 1
_TILE_DEGREES = CELL_DEGREES[_TILE_LEVEL]
# Lengths of the time slots used to bucket requests. The last one covers all dates.
_SLOT_DAYS = (1, 32, 1 << 30)
_MAX_SPAN = 4


def _time_slot(day: Column, slot_days: Column | int) -> Column:
    return floor((zeroifnull(unix_date(day)) + _SLOT_DAYS[-1] // 2) / slot_days)


def _bucket_requests(requests: DataFrame) -> DataFrame:
    """Explode requests by grid cell and time slot, splitting boxes that cross the antimeridian."""
    west, east, start, end = map(col, ("west", "east", "start_time", "end_time"))

    def build_lon_range(low: Column, high: Column) -> Column:
        return struct(low.alias("west"), high.alias("east"))

    split_ranges = array(
        build_lon_range(west, lit(180.0)), build_lon_range(lit(-180.0), east)
    )
    lon_ranges = when(west > east, split_ranges).otherwise(
        array(build_lon_range(west, east))
    )
    n_days = date_diff(utc_day(end), utc_day(start))
    candidate_lengths = [
        when(n_days <= _MAX_SPAN * length, length) for length in _SLOT_DAYS[:-1]
    ]
    slot_days = coalesce(*candidate_lengths, lit(_SLOT_DAYS[-1])).alias("slot_days")
    boxes = requests.filter(~(start >= end).eqNullSafe(True)).select(
        "area_id", "south", "north", start, end, slot_days, inline(lon_ranges)
    )
    slots = sequence(
        *(_time_slot(utc_day(bound), col("slot_days")) for bound in (start, end))
    )
    cells = explode_grid_cells(
        explode_grid_rows(boxes, _MAX_SPAN, finest_level=_TILE_LEVEL)
    )
    return cells.select(*boxes.columns, "cell", explode(slots).alias("slot"))


def _bucket_tiles(tiles: DataFrame) -> DataFrame:
    """Return one row per non-empty tile and resolution, with its grid cell and time slot."""
    buckets = [
        struct(
            point_cell(level).alias("cell"),
            lit(length).alias("slot_days"),
            _time_slot(col("day"), length).alias("slot"),
        )
        for level in range(_TILE_LEVEL, len(CELL_DEGREES))
        for length in _SLOT_DAYS
    ]
    corner = {
        "latitude": col("cell_row") * _TILE_DEGREES,
        "longitude": col("cell_col") * _TILE_DEGREES,
    }
    return tiles.withColumns(corner).select(*tiles.columns, inline(array(*buckets)))


def _is_within_bounds(above: str = "", below: str = "") -> Column:
    """Check position and timestamp columns against a request's bounds.

    ``above`` is the prefix of the columns compared with the lower bounds, and ``below`` the prefix
    of those compared with the upper bounds.
    """
    return (
        (col(f"{above}latitude") >= col("south"))
        & (col(f"{below}latitude") <= col("north"))
        & (col(f"{above}longitude") >= col("west"))
        & (col(f"{below}longitude") <= col("east"))
        & (col("start_time").isNull() | (col(f"{above}timestamp") >= col("start_time")))
        & (col("end_time").isNull() | (col(f"{below}timestamp") < col("end_time")))
    )


def _aggregate_visits(visits: DataFrame, *keys: str) -> DataFrame:
    return visits.groupBy(*keys, "mmsi").agg(
        F.sum("n_fixes").alias("n_fixes"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def search_areas(fixes: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarize each vessel's fixes within each request's bounding box and time range."""
    tiled_fixes = materialize(
        fixes.select("mmsi", "day", *REPORT_ORDER, *grid_cell(1 / _TILE_DEGREES))
    )
    tile_extents = tiled_fixes.groupBy(*_TILE_COLUMNS).agg(
        *(F.min(name).alias(f"least_{name}") for name in REPORT_ORDER),
        *(F.max(name).alias(f"most_{name}") for name in REPORT_ORDER),
    )
    bounds = ("south", "north", "west", "east", "start_time", "end_time")
    tile_matches = materialize(
        _bucket_tiles(tile_extents)
        .join(_bucket_requests(requests).hint("merge"), ["cell", "slot_days", "slot"])
        .filter(_is_within_bounds(above="most_", below="least_"))
        .select(
            *_TILE_COLUMNS,
            "area_id",
            *bounds,
            _is_within_bounds(above="least_", below="most_").alias("whole"),
        )
    )
    timestamp = col("timestamp")
    visits = tiled_fixes.withColumns(
        {"n_fixes": lit(1), "first_seen": timestamp, "last_seen": timestamp}
    )
    tile_totals = materialize(_aggregate_visits(visits, *_TILE_COLUMNS))
    interior_visits = join_in_blocks(
        tile_totals,
        tile_matches.filter("whole").select(*_TILE_COLUMNS, "area_id"),
        _TILE_COLUMNS,
    )
    boundary_visits = join_in_blocks(
        visits, tile_matches.filter("NOT whole"), _TILE_COLUMNS
    ).filter(_is_within_bounds())
    return _aggregate_visits(
        interior_visits.union(boundary_visits.select(interior_visits.columns)),
        "area_id",
    )
