"""Traffic density per H3 or grid cell, and traffic flows between cells."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wakeline.functions.geodesy import grid_cell
from wakeline.functions.h3 import h3_ancestor
from wakeline.operators.columns import with_columns_evaluated_once
from wakeline.operators.lookups import join_lookup
from wakeline.reports.broadcasts import with_h3_cell
from wakeline.tracks.fixes import with_next_leg, with_legs
from wakeline.tracks.lines import assign_tracks

_CELL_COLUMNS = ["cell_row", "cell_col"]
# HyperLogLog with 2**13 registers: at most 4 KiB per sketch and a standard error of about 1%.
_HLL_LG_CONFIG_K = 13


def build_heat_map(
    fixes: DataFrame, resolutions: Sequence[int] = (4, 6, 8)
) -> DataFrame:
    """Aggregate fix count, vessel count, vessel time and mean speed per H3 cell and resolution.

    Fixes are pre-aggregated by vessel, day and cell at the finest requested resolution, so only
    the aggregated rows are exploded across resolutions.
    """
    cells = with_h3_cell(fixes).withColumn(
        "cell", h3_ancestor(col("h3_res15"), max(resolutions))
    )
    per_vessel = (
        with_next_leg(cells)
        .groupBy("cell", "mmsi", "day")
        .agg(
            count("*").alias("n_fixes"),
            zeroifnull(F.sum("leg_ahead_s")).alias("seconds"),
            F.sum("sog").alias("sog_sum"),
            count("sog").alias("n_sog"),
        )
    )
    levels = [
        struct(
            lit(level).alias("resolution"),
            h3_ancestor(col("cell"), level).alias("cell"),
        )
        for level in resolutions
    ]
    return (
        per_vessel.withColumn("level", explode(array(*levels)))
        .groupBy("level.resolution", "level.cell")
        .agg(
            F.sum("n_fixes").alias("n_fixes"),
            count_distinct("mmsi").alias("n_vessels"),
            F.sum("seconds").alias("vessel_seconds"),
            try_divide(F.sum("sog_sum"), F.sum("n_sog")).alias("sog_mean"),
        )
    )


def compute_cell_flows(fixes: DataFrame, resolution: int = 6) -> DataFrame:
    """Aggregate legs that start and end in different H3 cells into a directed flow graph."""
    cells = with_h3_cell(fixes).withColumn(
        "cell", h3_ancestor(col("h3_res15"), resolution)
    )
    # Legs are at most 90 km long, which bounds the destination cells in each window partition.
    total_outflow = F.sum("n_moves").over(Window.partitionBy("from_cell"))
    return (
        with_legs(cells, previous=["cell"])
        .filter((col("prev_cell") != col("cell")) & col("is_leg"))
        .groupBy(col("prev_cell").alias("from_cell"), col("cell").alias("to_cell"))
        .agg(
            count("*").alias("n_moves"),
            count_distinct("mmsi").alias("n_vessels"),
            (F.sum("step_m") / F.sum("step_s")).alias("speed_ms"),
        )
        .withColumn("share", col("n_moves") / total_outflow)
    )


def rasterize_legs(legs: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return one row per leg and grid cell that its line segment intersects, including endpoints.

    Each segment is scanned west to east by grid column, so the cost is linear in the output size.
    """
    lon = col("longitude")
    prev_lon = col("prev_longitude")
    unwrapped_lon = when(lon - prev_lon > 180, lon - 360).when(
        lon - prev_lon < -180, lon + 360
    )

    def to_grid_coords(x: Column, y: Column) -> Column:
        return struct(
            (x * cells_per_degree).alias("x"), (y * cells_per_degree).alias("y")
        )

    endpoints = (
        to_grid_coords(prev_lon, col("prev_latitude")),
        to_grid_coords(unwrapped_lon.otherwise(lon), col("latitude")),
    )
    west = col("west_end")
    east = col("east_end")
    grid_col = col("column")

    def interpolate_y(x: Column) -> Column:
        interpolated = west.y + (x - west.x) * (east.y - west.y) / (east.x - west.x)
        return (
            when(x <= west.x, west.y).when(x >= east.x, east.y).otherwise(interpolated)
        )

    # A cell's east edge is exclusive, so a segment rising to a corner there stays in the lower row.
    exits_upward = (grid_col + 1 <= east.x) & (col("y_out") > col("y_in"))
    last_row = when(exits_upward, ceil("y_out") - 1).otherwise(floor("y_out"))
    wrap_offset = 180 * cells_per_degree
    return (
        with_columns_evaluated_once(
            legs, west_end=least(*endpoints), east_end=greatest(*endpoints)
        )
        .withColumn("column", explode(sequence(floor(west.x), floor(east.x))))
        .withColumns(
            {"y_in": interpolate_y(grid_col), "y_out": interpolate_y(grid_col + 1)}
        )
        .withColumn("row", explode(sequence(floor("y_in"), last_row)))
        .select(
            *legs.columns,
            col("row").cast("int").alias("cell_row"),
            (pmod(grid_col + wrap_offset, lit(2 * wrap_offset)) - wrap_offset)
            .cast("int")
            .alias("cell_col"),
        )
    )


def transit_counts(
    fixes: DataFrame, groups: DataFrame, cells_per_degree: int = 64
) -> DataFrame:
    """Count the distinct tracks and vessels that pass through each grid cell, by vessel group."""
    legs = assign_tracks(fixes).filter("is_leg")
    return (
        rasterize_legs(legs, cells_per_degree)
        .groupBy(*_CELL_COLUMNS, "mmsi")
        .agg(count_distinct("track_no").alias("n_tracks"))
        .transform(join_lookup, groups, ["mmsi"])
        .groupBy(*_CELL_COLUMNS, "vessel_group")
        .agg(F.sum("n_tracks").alias("n_tracks"), count("*").alias("n_vessels"))
    )


def build_daily_sketches(fixes: DataFrame, cells_per_degree: int = 8) -> DataFrame:
    """Compute the fix count and a mergeable HLL sketch of vessels per grid cell and day."""
    return fixes.groupBy(*grid_cell(cells_per_degree), "day").agg(
        count("*").alias("n_fixes"),
        hll_sketch_agg("mmsi", _HLL_LG_CONFIG_K).alias("vessels"),
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("n_fixes").alias("n_fixes"),
        hll_sketch_estimate(hll_union_agg("vessels")).alias("vessels_estimate"),
    ]


def estimate_vessels_in_date_range(
    sketches: DataFrame, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Estimate distinct vessels per cell by merging sketches over an inclusive date range."""
    in_range = sketches.filter(col("day").between(start, end))
    return in_range.groupBy(*_CELL_COLUMNS).agg(*_sketch_merge_aggregates())


def estimate_vessels_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vessels per cell and day, plus an ``all`` period covering every day."""
    periods = explode(array(col("day").cast("string"), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy(*_CELL_COLUMNS, "period")
        .agg(*_sketch_merge_aggregates())
    )
