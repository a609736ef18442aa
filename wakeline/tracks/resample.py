"""Resample irregular fixes to a regular time grid, by interpolation or forward fill."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    first,
    least,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wakeline.functions.clock import HOUR_S, multiples_between, utc_day
from wakeline.functions.geodesy import signed_angle_diff, wrap_degrees
from wakeline.operators.timeline import with_lag_lead, with_day_overlap
from wakeline.tracks.fixes import with_legs

RESAMPLE_INTERVAL_S = 600
MAX_SNAPSHOT_AGE_S = 6 * HOUR_S


def resample(fixes: DataFrame, interval_s: int = RESAMPLE_INTERVAL_S) -> DataFrame:
    """Return each vessel's position at every sample time that falls on a fix or within a leg."""
    end_s = unix_seconds("timestamp")
    start_s = when(col("is_leg"), unix_seconds("prev_timestamp") + 1).otherwise(end_s)
    within_leg = col("tick_s") < end_s
    fraction = (col("tick_s") - unix_seconds("prev_timestamp")) / col("step_s")
    lat = col("prev_latitude") + fraction * (col("latitude") - col("prev_latitude"))
    lon = col("prev_longitude") + fraction * signed_angle_diff(
        "prev_longitude", "longitude"
    )
    return (
        with_legs(fixes)
        .withColumn("tick_s", explode(multiples_between(start_s, end_s, interval_s)))
        .select(
            "mmsi",
            timestamp_seconds("tick_s").alias("tick"),
            when(within_leg, lat).otherwise(col("latitude")).alias("latitude"),
            when(within_leg, wrap_degrees(lon))
            .otherwise(col("longitude"))
            .alias("longitude"),
            within_leg.alias("interpolated"),
        )
    )


def with_offset_positions(points: DataFrame, **offsets_s: int) -> DataFrame:
    """Add the vessel's resampled position at each time offset as ``<name>_lat`` and ``<name>_lon``.

    Offsets are in seconds. The columns are null if no point exists at that offset.
    """
    time_window = Window.partitionBy("mmsi", "day").orderBy("epoch_s")
    offset_columns = {
        f"{name}_{axis}": first(column).over(time_window.rangeBetween(offset, offset))
        for name, offset in offsets_s.items()
        for axis, column in (("lat", "latitude"), ("lon", "longitude"))
    }
    timestamped = points.withColumns(
        {
            "timestamp": col("tick"),
            "day": utc_day("tick"),
            "epoch_s": unix_seconds("tick"),
        }
    )
    return (
        with_day_overlap(
            timestamped, -min(0, *offsets_s.values()), max(0, *offsets_s.values())
        )
        .withColumns(offset_columns)
        .filter(~col("borrowed"))
        .select(*points.columns, *offset_columns)
    )


def build_snapshots(
    fixes: DataFrame, interval_s: int = HOUR_S, max_age_s: int = MAX_SNAPSHOT_AGE_S
) -> DataFrame:
    """Return each vessel's latest fix at every interval boundary, if less than ``max_age_s`` old.

    Each fix is exploded into the snapshot times it covers, so this as-of lookup needs no join.
    """
    fix_time_s = unix_seconds("timestamp")
    expires_s = least(fix_time_s + max_age_s, unix_seconds("next_timestamp"))
    return (
        with_lag_lead(fixes, "mmsi", following=["timestamp"], reach_s=max_age_s)
        .withColumn(
            "at_s", explode(multiples_between(fix_time_s, expires_s - 1, interval_s))
        )
        .select(
            timestamp_seconds("at_s").alias("snapshot_time"),
            "mmsi",
            col("timestamp").alias("fix_time"),
            *("latitude", "longitude", "sog", "cog", "status"),
            (col("at_s") - fix_time_s).alias("age_s"),
        )
    )
