"""Vessel activity metrics: stops, time per navigation status and daily spatial extent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    floor,
    greatest,
    inline,
    lag,
    lit,
    sqrt,
    struct,
    unix_seconds,
    when,
)

from wakeline.functions.clock import day_start_s, seconds_between
from wakeline.functions.geodesy import vector_to_lat_lon, unit_vector, wrap_degrees
from wakeline.operators.timeline import with_running_counts
from wakeline.scratch import checkpoint
from wakeline.tracks.fixes import is_stationary, with_legs

MIN_STOP_S = 1800
UNDEFINED_STATUS = 15


def find_stops(fixes: DataFrame, min_duration_s: int = MIN_STOP_S) -> DataFrame:
    """Return stops (runs of consecutive stationary legs), each located at its middle fix."""
    legs = with_legs(fixes, previous=["sog"]).withColumn("still", is_stationary())
    # Gaps and islands: the legs of a stop share the same running count of non-stationary steps
    # and have consecutive leg numbers.
    stationary_legs = checkpoint(
        with_running_counts(legs, "mmsi", run=~col("still"), leg_no=col("still"))
        .filter("still")
        .select(
            "mmsi",
            "run",
            "leg_no",
            "timestamp",
            "prev_timestamp",
            "prev_latitude",
            "prev_longitude",
        )
    )
    stops = (
        stationary_legs.groupBy("mmsi", "run")
        .agg(
            F.min("prev_timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            (count("*") + 1).alias("n_fixes"),
            (F.min("leg_no") + floor(count("*") / 2)).alias("leg_no"),
        )
        .withColumn("duration_s", seconds_between("start_time", "end_time"))
        .filter(col("duration_s") >= min_duration_s)
    )
    leg_starts = stationary_legs.select(
        "mmsi",
        "leg_no",
        col("prev_latitude").alias("latitude"),
        col("prev_longitude").alias("longitude"),
    )
    return leg_starts.join(stops, ["mmsi", "leg_no"]).select(
        "mmsi",
        "start_time",
        "end_time",
        "duration_s",
        "n_fixes",
        "latitude",
        "longitude",
    )


def time_by_status(fixes: DataFrame) -> DataFrame:
    """Sum seconds per vessel, day and navigation status, using each leg's starting status."""
    start_s = unix_seconds("prev_timestamp")
    end_s = unix_seconds("timestamp")
    split_s = greatest(start_s, day_start_s("day"))
    daily_durations = array(
        struct(date_sub("day", 1).alias("day"), (split_s - start_s).alias("seconds")),
        struct("day", (end_s - split_s).alias("seconds")),
    )
    status = coalesce("prev_status", lit(UNDEFINED_STATUS)).alias("status")
    daily_total_s = F.sum("duration_s").over(Window.partitionBy("mmsi", "day"))
    return (
        with_legs(fixes, previous=["status"])
        .filter("is_leg")
        .select("mmsi", status, inline(daily_durations))
        .filter(col("seconds") > 0)
        .groupBy("mmsi", "day", "status")
        .agg(F.sum("seconds").alias("duration_s"))
        .withColumn("share", col("duration_s") / daily_total_s)
    )


def compute_daily_extent(fixes: DataFrame) -> DataFrame:
    """Compute each vessel-day's bounding box and centroid, handling antimeridian crossings.

    The shortest arc containing all longitudes is the complement of the widest gap between them.
    """
    lon_window = Window.partitionBy("mmsi", "day").orderBy("lon")
    day_window = lon_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lon, prev_lon = col("lon"), col("behind")
    arc = when(col("previous").isNull(), prev_lon - lon).otherwise(
        360 - (lon - prev_lon)
    )
    mean_vector = [avg(axis) for axis in unit_vector("latitude", "longitude")]
    has_direction = sqrt(sum(axis * axis for axis in mean_vector)) >= 1e-9
    centre_lat, centre_lon = vector_to_lat_lon(*mean_vector)
    shortest_arc = F.min(struct(arc, lon, prev_lon))
    return (
        fixes.withColumn("lon", wrap_degrees(col("longitude")))
        .withColumn("previous", lag(lon).over(lon_window))
        .withColumn("behind", coalesce("previous", F.max(lon).over(day_window)))
        .groupBy("mmsi", "day")
        .agg(
            count("*").alias("n_fixes"),
            F.min("latitude").alias("south"),
            F.max("latitude").alias("north"),
            shortest_arc.lon.alias("west"),
            shortest_arc.behind.alias("east"),
            when(has_direction, centre_lat).alias("centre_lat"),
            when(has_direction, centre_lon).alias("centre_lon"),
        )
    )
