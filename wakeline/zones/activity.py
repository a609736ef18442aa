"""Vessel activity classified by motion and zone, for voyage summaries and emission inventories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_from_unix_date,
    explode,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    transform,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from wakeline.functions.clock import seconds_between, utc_day
from wakeline.functions.geodesy import grid_cell, haversine_m
from wakeline.operators.lookups import join_lookup
from wakeline.operators.polygons import PolygonIndex
from wakeline.operators.slices import with_places
from wakeline.schema import REPORT_ORDER
from wakeline.scratch import materialize
from wakeline.tracks.fixes import is_stationary, with_legs

CELLS_PER_DEGREE = 8
FULL_SPEED_PERCENTILE = 95

_POSITION_COLUMNS = ("latitude", "longitude")
_FIX_KEY_COLUMNS = ["mmsi", "timestamp"]
_VOYAGE_COLUMNS = ["mmsi", "departure", "arrival", "from_zone", "to_zone", "draft"]


def summarize_voyages(
    voyages: DataFrame, fixes: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute each voyage's distances and its sailing, anchorage, stopped and unobserved time.

    The join key includes the day to limit skew, so even the fixes of a placeholder MMSI are
    spread over many tasks.
    """
    epoch_days = sequence(
        *(unix_date(utc_day(bound)) for bound in ("departure", "arrival"))
    )
    day = explode(transform(epoch_days, date_from_unix_date)).alias("day")
    is_voyage_leg = col("is_leg") & (col("timestamp") > col("departure"))
    passage_s = seconds_between("departure", "arrival")
    stationary = col("still")
    anchored = col("lies_in_zone")

    def sum_if(column: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(column))))

    endpoint_coords = [
        agg(axis, "timestamp") for agg in (min_by, max_by) for axis in _POSITION_COLUMNS
    ]
    return (
        _with_stationary_flags(fixes, zones, "anchorage")
        .drop("draft")
        .join(voyages.select(*_VOYAGE_COLUMNS, day), ["mmsi", "day"])
        .filter(col("timestamp").between(col("departure"), col("arrival")))
        .groupBy(*_VOYAGE_COLUMNS)
        .agg(
            haversine_m(*endpoint_coords).alias("direct_m"),
            sum_if("step_m", is_voyage_leg).alias("distance_m"),
            sum_if("step_s", is_voyage_leg & ~stationary).alias("sailing_s"),
            sum_if("step_s", is_voyage_leg & anchored).alias("anchorage_s"),
            sum_if("step_s", is_voyage_leg & stationary & ~anchored).alias("stopped_s"),
            (passage_s - sum_if("step_s", is_voyage_leg)).alias("unobserved_s"),
        )
    )


def compute_engine_activity(
    fixes: DataFrame, zones: DataFrame, vessel_groups: DataFrame
) -> DataFrame:
    """Sum time, distance and full-load seconds by day, grid cell, vessel group and operating mode.

    Each leg is attributed to its start point. Its mode is ``underway``, ``berth`` (stationary in
    a port) or ``idle`` (stationary elsewhere). Engine load follows the propeller law: the cube of
    the ratio of speed to full speed, the exact 95th percentile of the vessel's speeds under way.
    """
    mode = (
        when(col("lies_in_zone"), "berth")
        .when(col("still"), "idle")
        .otherwise("underway")
    )
    legs = _with_leg_start_values(
        _with_stationary_flags(fixes, zones, "port").filter("is_leg")
    ).select(
        utc_day("timestamp").alias("day"),
        *grid_cell(CELLS_PER_DEGREE),
        *("mmsi", "step_s", "step_m"),
        mode.alias("mode"),
        when(~col("still"), col("step_m") / col("step_s")).alias("speed"),
    )
    full_speeds = (
        with_places(legs.select("mmsi", "speed").dropna(), "mmsi", ["speed"])
        .filter(f"place = ({FULL_SPEED_PERCENTILE} * n_places + 99) div 100")
        .select("mmsi", col("speed").alias("full_speed"))
    )
    load_factor = least(zeroifnull(try_divide("speed", "full_speed")) ** 3, lit(1.0))
    return (
        join_lookup(legs, vessel_groups.join(full_speeds, "mmsi", "left"), ["mmsi"])
        .groupBy("day", "cell_row", "cell_col", "vessel_group", "mode")
        .agg(
            count_distinct("mmsi").alias("n_vessels"),
            F.sum("step_s").alias("duration_s"),
            F.sum("step_m").alias("distance_m"),
            F.sum(col("step_s") * load_factor).alias("full_load_s"),
        )
    )


def _with_leg_start_values(legs: DataFrame) -> DataFrame:
    return legs.withColumns({name: col(f"prev_{name}") for name in REPORT_ORDER})


def _with_stationary_flags(
    fixes: DataFrame, zones: DataFrame, zone_kind: str
) -> DataFrame:
    """Flag whether the leg ending at each fix is stationary (``still``).

    ``lies_in_zone`` flags the stationary legs that start in a zone of ``zone_kind``.
    """
    steps = materialize(
        with_legs(fixes, previous=["sog"]).withColumn("still", is_stationary())
    )
    start_points = steps.filter("still").select(
        *_FIX_KEY_COLUMNS,
        *(col(f"prev_{axis}").alias(axis) for axis in _POSITION_COLUMNS),
    )
    points_in_zone = PolygonIndex(zones.filter(col("kind") == zone_kind)).locate(
        start_points
    )
    zone_flags = points_in_zone.select(
        *_FIX_KEY_COLUMNS, lit(True).alias("lies_in_zone")
    ).distinct()
    return steps.join(zone_flags, _FIX_KEY_COLUMNS, "left").fillna(
        {"lies_in_zone": False}
    )
