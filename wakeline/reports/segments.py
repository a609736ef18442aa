"""Segments: each broadcast paired with the same vessel's previous one in the same daily file.

Placeholder ids can cause heavy skew, so a vessel-day is never sorted as a whole. Segments are
built within ordered slices, and segments that cross a slice boundary from the slices' endpoints.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from wakeline.functions.clock import seconds_between
from wakeline.functions.geodesy import haversine_m
from wakeline.operators.columns import ascending
from wakeline.operators.slices import with_slices
from wakeline.schema import REPORT_ORDER
from wakeline.scratch import materialize

VESSEL_DAY_KEYS = ("mmsi", "date")
_LAG_COLUMNS = {"timestamp": "prev_ts", "latitude": "prev_lat", "longitude": "prev_lon"}


def _segment_metrics() -> dict[str, Column]:
    """Return segment distance and duration columns. Distance never spans a missing position."""
    missing_latitude = col("latitude").isNull() | col("prev_lat").isNull()
    distance = haversine_m("prev_lat", "prev_lon", "latitude", "longitude")
    duration = seconds_between("prev_ts", "timestamp").cast("double")
    return {
        "dist_m": when(missing_latitude, 0.0).otherwise(distance),
        "dt_s": when(col("prev_ts").isNull(), 0.0).otherwise(duration),
    }


def _segment_speed() -> Column:
    return when(col("dt_s") > 0, col("dist_m") / col("dt_s"))


def get_sliced_positions(broadcasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return times and positions with a ``slice`` column, which lake reads already include."""
    if "slice" in broadcasts.columns:
        return broadcasts
    columns = [*keys, *REPORT_ORDER]
    return with_slices(broadcasts.select(*columns), columns)


def _pair_within_slices(sliced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys, "slice").orderBy(*ascending(*REPORT_ORDER))
    lag_columns = {
        alias: lag(name).over(window) for name, alias in _LAG_COLUMNS.items()
    }
    return sliced_df.withColumns(
        {"seq": row_number().over(window).cast("long"), **lag_columns}
    )


def _pair_across_slices(
    paired_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per slice, pairing its first report with the previous slice's last report."""
    window = Window.partitionBy(*keys).orderBy("slice")
    lag_columns = {
        alias: lag(f"last_{name}").over(window) for name, alias in _LAG_COLUMNS.items()
    }
    return (
        paired_df.groupBy(*keys, "slice")
        .agg(
            count("*").alias("n_rows"),
            *(min_by(name, "seq").alias(name) for name in REPORT_ORDER),
            *(max_by(name, "seq").alias(f"last_{name}") for name in REPORT_ORDER),
            *extra_aggs,
        )
        .withColumns(
            {"n_before": F.sum("n_rows").over(window) - col("n_rows"), **lag_columns}
        )
    )


def to_segments(broadcasts: DataFrame) -> DataFrame:
    """Number each vessel-day's broadcasts and add the previous report, distance and time gap."""
    slice_columns = ["slice"] if "slice" in broadcasts.columns else []
    positions = materialize(
        broadcasts.select(*VESSEL_DAY_KEYS, *REPORT_ORDER, *slice_columns)
    )
    paired_df = _pair_within_slices(
        materialize(get_sliced_positions(positions, VESSEL_DAY_KEYS)), VESSEL_DAY_KEYS
    )
    boundaries = (
        _pair_across_slices(paired_df, VESSEL_DAY_KEYS)
        .filter(col("n_before") > 0)
        .select(
            *VESSEL_DAY_KEYS,
            "slice",
            struct("n_before", *_LAG_COLUMNS.values()).alias("seam"),
        )
    )
    lag_columns = {
        alias: when(col("seq") == 1, col("seam")[alias]).otherwise(col(alias))
        for alias in _LAG_COLUMNS.values()
    }
    # Safe to broadcast: at most one vessel-day per slice (its first) continues an earlier slice.
    return (
        paired_df.join(broadcast(boundaries), [*VESSEL_DAY_KEYS, "slice"], "left")
        .withColumns({**lag_columns, "seq": col("seq") + zeroifnull("seam.n_before")})
        .select(*VESSEL_DAY_KEYS, "seq", *REPORT_ORDER, *_LAG_COLUMNS.values())
        .withColumns(_segment_metrics())
    )


def aggregate_segments(sliced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the total ``distance_m`` and the maximum segment speed per vessel-day."""
    paired_df = _pair_within_slices(sliced_df, keys).withColumns(_segment_metrics())
    slice_aggs = [
        F.sum("dist_m").alias("inner_m"),
        F.max(_segment_speed()).alias("inner_speed"),
    ]
    return (
        _pair_across_slices(paired_df, keys, *slice_aggs)
        .withColumns(_segment_metrics())
        .groupBy(*keys)
        .agg(
            F.sum(col("inner_m") + coalesce("dist_m", lit(0.0))).alias("distance_m"),
            F.max(greatest("inner_speed", _segment_speed())).alias(
                "max_inter_msg_speed_ms"
            ),
        )
    )
