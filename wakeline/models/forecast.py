"""Forecast vessel positions and arrival times from historical traffic.

Each model starts from a kinematic baseline and learns median corrections per group, backing off
from specific grouping keys to general ones. Medians are robust to the waits and detours that would
skew a mean, and training takes one aggregation per backoff level, regardless of data volume.

Both models train only on outcomes known before a cutoff time, and mark the other rows as ``test``.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    acos,
    atan2,
    coalesce,
    col,
    cos,
    count,
    date_from_unix_date,
    degrees,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    log2,
    nanvl,
    percentile_approx,
    radians,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    transform,
    try_divide,
    unix_date,
    unix_seconds,
    when,
    zeroifnull,
)

from wakeline.functions.clock import seconds_between, utc_day
from wakeline.functions.geodesy import (
    KNOT_MS,
    apply_offset,
    flat_offset_m,
    grid_cell,
    haversine_m,
)
from wakeline.operators.columns import with_columns_evaluated_once
from wakeline.operators.lookups import join_lookup
from wakeline.scratch import checkpoint
from wakeline.tracks.resample import RESAMPLE_INTERVAL_S, with_offset_positions

HORIZON_S = 1800
MIN_EXAMPLES = 5

_CELL_KEYS = ("cell_row", "cell_col")
_SPEED_BAND_M = 300
_NUM_SECTORS = 16
_MIN_SPEED_MS = 2.5
_MIN_BASELINE_ETA_S = 60


def _split(outcome_time: Column, cutoff: datetime.datetime) -> Column:
    return when(unix_seconds(outcome_time) < cutoff.timestamp(), "train").otherwise(
        "test"
    )


def _with_medians(
    df: DataFrame, backoff_levels: Sequence[Sequence[str]], **targets: Column
) -> DataFrame:
    """Add ``learned``: the target medians from the first backoff level with enough examples."""
    train_df = df.filter(col("split") == "train").withColumns(targets)
    train_df = train_df.dropna(subset=list(targets))
    medians = struct(
        *(percentile_approx(name, 0.5, 200).alias(name) for name in targets)
    )
    supported_medians = when(count("*") >= MIN_EXAMPLES, medians).alias("in_context")
    df = df.withColumn("learned", lit(None))
    for group_keys in backoff_levels:
        median_lookup = train_df.groupBy(*group_keys).agg(supported_medians).dropna()
        df = (
            join_lookup(df, median_lookup, group_keys, "left")
            .withColumn("learned", coalesce("learned", "in_context"))
            .drop("in_context")
        )
    return df


def forecast_positions(points: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """Predict the position 30 minutes after each resampled point from the preceding 10 minutes.

    The future displacement is expressed as along-track (``ahead``) and cross-track (``left``)
    multiples of the previous one. These are learned per grid cell and heading, which captures where
    shipping lanes bend and vessels slow down. The model backs off to speed band, and then to dead
    reckoning, when there are too few examples.
    """
    offset_points = with_offset_positions(
        points, past=-RESAMPLE_INTERVAL_S, actual=HORIZON_S
    ).dropna(subset="past_lat")
    prev_east, prev_north = flat_offset_m(
        "past_lat", "past_lon", "latitude", "longitude"
    )
    east, north = col("east"), col("north")
    speed_band = floor(hypot(east, north) / _SPEED_BAND_M)
    sector = floor(degrees(atan2(east, north)) * _NUM_SECTORS / 360)
    features_df = checkpoint(
        with_columns_evaluated_once(
            offset_points, east=prev_east, north=prev_north
        ).select(
            "*",
            _split(timestamp_seconds(unix_seconds("tick") + HORIZON_S), cutoff).alias(
                "split"
            ),
            speed_band.alias("speed_band"),
            when(speed_band > 0, sector).otherwise(_NUM_SECTORS).alias("sector"),
            *grid_cell(32),
        )
    )

    next_east, next_north = flat_offset_m(
        "latitude", "longitude", "actual_lat", "actual_lon"
    )
    squared_norm = east * east + north * north
    features_df = _with_medians(
        features_df,
        [(*_CELL_KEYS, "sector"), ("speed_band",)],
        ahead=try_divide(next_east * east + next_north * north, squared_norm),
        left=try_divide(next_north * east - next_east * north, squared_norm),
    )
    along_track = coalesce("learned.ahead", lit(HORIZON_S / RESAMPLE_INTERVAL_S))
    cross_track = zeroifnull("learned.left")
    displacement = (
        along_track * east - cross_track * north,
        along_track * north + cross_track * east,
    )
    lat, lon = apply_offset("latitude", "longitude", *displacement)
    passthrough_cols = (
        "mmsi",
        "tick",
        "split",
        "latitude",
        "longitude",
        "actual_lat",
        "actual_lon",
    )
    return features_df.select(
        *passthrough_cols, lat.alias("predicted_lat"), lon.alias("predicted_lon")
    )


def _get_voyage_fixes(
    fixes: DataFrame, voyages: DataFrame, zones: DataFrame
) -> DataFrame:
    """Join fixes strictly within a voyage to that voyage and its destination's reference point."""
    destinations = zones.select(col("zone_id").alias("to_zone"), "ref_lat", "ref_lon")
    epoch_days = sequence(
        unix_date(utc_day("departure")), unix_date(utc_day("arrival"))
    )
    voyage_days = voyages.join(destinations, "to_zone").withColumn(
        "day", explode(transform(epoch_days, date_from_unix_date))
    )
    is_during_voyage = (col("departure") < col("timestamp")) & (
        col("timestamp") < col("arrival")
    )
    return fixes.join(voyage_days, ["mmsi", "day"]).filter(is_during_voyage)


def forecast_arrivals(
    fixes: DataFrame, voyages: DataFrame, zones: DataFrame, cutoff: datetime.datetime
) -> DataFrame:
    """Predict the seconds remaining until arrival at each fix of a voyage.

    The baseline ETA assumes a direct route at the current speed. A correction factor is learned per
    destination and grid cell, which captures the typical route. The model backs off to distance,
    speed and course bands when there are too few examples.
    """
    position_cols = ("latitude", "longitude")
    port_cols = ("ref_lat", "ref_lon")
    remaining_m = nanvl(haversine_m(*position_cols, *port_cols), lit(0.0))
    speed_ms = col("sog") * KNOT_MS
    course_deviation = acos(
        cos(radians("cog") - atan2(*flat_offset_m(*position_cols, *port_cols)))
    )
    bands = {
        "distance_band": 1.5 * log2(1 + remaining_m / 1000),
        "speed_band": sqrt(2 * speed_ms),
        "course_band": 3 * sqrt(course_deviation),
        "under_way": (speed_ms >= _MIN_SPEED_MS).cast("int"),
    }
    features_df = checkpoint(
        _get_voyage_fixes(fixes, voyages, zones).select(
            "mmsi",
            "timestamp",
            "to_zone",
            _split(col("arrival"), cutoff).alias("split"),
            seconds_between("timestamp", "arrival").alias("remaining_s"),
            (remaining_m / greatest(speed_ms, lit(_MIN_SPEED_MS))).alias("straight_s"),
            *(
                coalesce(floor(expr), lit(-1)).alias(name)
                for name, expr in bands.items()
            ),
            *grid_cell(8),
        )
    )

    baseline_eta_s = col("straight_s") + _MIN_BASELINE_ETA_S
    has_training_data = not features_df.filter(col("split") == "train").isEmpty()
    backoff_levels = [
        ("to_zone", *_CELL_KEYS, "course_band", "under_way"),
        ("distance_band", "speed_band", "course_band"),
        ("under_way",),
    ]
    features_df = _with_medians(
        features_df, backoff_levels, factor=col("remaining_s") / baseline_eta_s
    )
    predicted_s = when(
        lit(has_training_data), baseline_eta_s * coalesce("learned.factor", lit(1.0))
    )
    passthrough_cols = ("mmsi", "timestamp", "to_zone", "split", "remaining_s")
    return features_df.select(*passthrough_cols, predicted_s.alias("predicted_s"))
