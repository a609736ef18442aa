"""Data quality checks for tracks: position outliers, shared IDs and sparse reception."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from wakeline.functions.clock import seconds_between
from wakeline.functions.geodesy import grid_cell, haversine_m
from wakeline.operators.quantiles import get_values_at_ranks
from wakeline.operators.timeline import with_lag_lead
from wakeline.schema import REPORT_ORDER
from wakeline.scratch import checkpoint
from wakeline.tracks.fixes import MAX_LEG_S, MAX_SPEED_MS, with_steps

MIN_JUMP_M = 5000
MIN_JUMPS = 5
MAX_STEPS_PER_JUMP = 5


def _speed_ms(start: str, end: str) -> Column:
    """Return the speed in m/s between the fixes with column prefixes ``start`` and ``end``."""
    distance_m = haversine_m(
        f"{start}latitude", f"{start}longitude", f"{end}latitude", f"{end}longitude"
    )
    return distance_m / seconds_between(f"{start}timestamp", f"{end}timestamp")


def find_spikes(fixes: DataFrame) -> DataFrame:
    """Return fixes implausibly far from both neighbours, where the neighbours are consistent."""
    return (
        with_lag_lead(fixes, "mmsi", REPORT_ORDER, REPORT_ORDER)
        .withColumns(
            {
                "speed_in_ms": _speed_ms("prev_", ""),
                "speed_out_ms": _speed_ms("", "next_"),
            }
        )
        .filter(
            (col("speed_in_ms") > MAX_SPEED_MS)
            & (col("speed_out_ms") > MAX_SPEED_MS)
            & (_speed_ms("prev_", "next_") <= MAX_SPEED_MS)
        )
        .select("mmsi", *REPORT_ORDER, "speed_in_ms", "speed_out_ms")
    )


def find_shared_ids(fixes: DataFrame) -> DataFrame:
    """Return vessel-days with enough implausible jumps to indicate that hulls share the ID."""
    step_m = col("step_m")
    is_jump = (step_m > MIN_JUMP_M) & (step_m > MAX_SPEED_MS * col("step_s"))
    n_jumps = col("n_jumps")
    return (
        with_steps(fixes)
        .groupBy("mmsi", "day")
        .agg(
            count("step_s").alias("n_steps"),
            count_if(is_jump).alias("n_jumps"),
            F.max(when(is_jump, step_m)).alias("longest_jump_m"),
        )
        .filter(
            (n_jumps >= MIN_JUMPS) & (n_jumps * MAX_STEPS_PER_JUMP >= col("n_steps"))
        )
    )


def reporting_intervals(fixes: DataFrame, cells_per_degree: int = 8) -> DataFrame:
    """Compute the exact median and 95th percentile of the time to the next fix, per grid cell."""
    cell_keys = ["cell_row", "cell_col"]
    steps = checkpoint(
        with_steps(fixes)
        .filter(col("step_s").isNotNull())
        .select(
            *grid_cell(cells_per_degree, "prev_latitude", "prev_longitude"),
            "mmsi",
            "step_s",
        )
    )
    counts = steps.groupBy(*cell_keys).agg(
        count("*").alias("n_steps"),
        count_distinct("mmsi").alias("n_vessels"),
        count_if(col("step_s") > MAX_LEG_S).alias("n_long"),
    )
    percentiles = get_values_at_ranks(
        steps,
        cell_keys,
        "step_s",
        median_s=lambda n: n / 2,
        p95_s=lambda n: 19 * n / 20,
    )
    return counts.join(percentiles, cell_keys).select(
        *cell_keys, "n_steps", "n_vessels", "median_s", "p95_s", "n_long"
    )
