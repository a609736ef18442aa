"""Score tracks by how much they deviate from the behaviour of other vessels in the same area.

For each grid cell and vessel group, the baseline is the distribution of time over speed bands and
course sectors. Each vessel has a total weight of one per cell, regardless of its reporting rate.
Scoring is leave-one-out, so a vessel's own behaviour never contributes to its baseline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    create_map,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    struct,
    when,
)

from wakeline.functions.geodesy import KNOT_MS, flat_offset_m, grid_cell
from wakeline.operators.lookups import join_lookup
from wakeline.scratch import materialize
from wakeline.tracks.lines import TRACK_KEYS, assign_tracks

_CELL_KEYS = ["cell_row", "cell_col"]
# Bin 0 means stationary. The others are speed bands that widen with speed, or 30-degree sectors.
_NUM_BINS = 13
# Pseudo-count, in vessels, of the prior used to smooth sparse observations.
_PRIOR_VESSELS = 2.0
# Route support contributed by a vessel of another group, and the floor for a cell with no others.
_OTHER_GROUP_WEIGHT = 0.25
_EMPTY_CELL_WEIGHT = 0.05
# Seconds of zero surprisal added to every track, so that a brief glitch cannot top the ranking.
_SMOOTHING_S = 1800


def _compute_time_per_bin(
    fixes: DataFrame, vessel_groups: DataFrame, cells_per_degree: int
) -> DataFrame:
    """Sum leg durations in seconds per track, cell, ``aspect`` (speed or course) and ``bin``."""
    speed_kn = col("step_m") / col("step_s") / KNOT_MS
    speed_band = least(floor(sqrt(2 * speed_kn)), lit(_NUM_BINS - 1))
    east, north = flat_offset_m(
        "prev_latitude", "prev_longitude", "latitude", "longitude"
    )
    course = degrees(atan2(east, north))
    sector = when(speed_band > 0, pmod(floor(course / 30), lit(12)) + 1).otherwise(0)
    bin_by_aspect = create_map(lit("speed"), speed_band, lit("course"), sector)
    bins = explode(bin_by_aspect).alias("aspect", "bin")
    return (
        assign_tracks(fixes)
        .filter("is_leg")
        .select(
            *TRACK_KEYS,
            "prev_timestamp",
            "timestamp",
            "step_s",
            *grid_cell(cells_per_degree),
            bins,
        )
        .groupBy(*TRACK_KEYS, *_CELL_KEYS, "aspect", "bin")
        .agg(
            F.sum("step_s").alias("seconds"),
            F.min("prev_timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
        )
        .transform(join_lookup, vessel_groups, ["mmsi"])
    )


def _compute_vessel_weights(time_per_bin: DataFrame) -> DataFrame:
    """Compute the weight (``vote``) of each bin: its share of a vessel's time per cell and aspect."""
    cell_seconds = F.sum("seconds").over(
        Window.partitionBy("mmsi", *_CELL_KEYS, "aspect")
    )
    return (
        time_per_bin.groupBy("mmsi", "vessel_group", *_CELL_KEYS, "aspect", "bin")
        .agg(F.sum("seconds").alias("seconds"))
        .withColumn("vote", col("seconds") / cell_seconds)
        .drop("seconds")
    )


def _aggregate_baselines(weights: DataFrame) -> DataFrame:
    """Sum the weights per bin and across bins, for each vessel group and for the whole fleet."""

    def sum_weights_by(*keys: str) -> Column:
        return F.sum("group_bin").over(Window.partitionBy(*_CELL_KEYS, "aspect", *keys))

    return (
        weights.groupBy("vessel_group", *_CELL_KEYS, "aspect", "bin")
        .agg(F.sum("vote").alias("group_bin"))
        .withColumn("fleet_total", sum_weights_by())
        .withColumns(
            {
                "group_total": sum_weights_by("vessel_group"),
                "fleet_bin": sum_weights_by("bin"),
            }
        )
    )


def _smoothed_probability(
    bin_weight_col: str, n_other_vessels: Column, prior: Column
) -> Column:
    """Return the leave-one-out probability of a bin, smoothed towards ``prior``."""
    other_vessels_weight = col(bin_weight_col) - col("vote")
    return (other_vessels_weight + _PRIOR_VESSELS * prior) / (
        n_other_vessels + _PRIOR_VESSELS
    )


def score_tracks(
    fixes: DataFrame, vessel_groups: DataFrame, cells_per_degree: int = 16
) -> DataFrame:
    """Return each track's speed, course and route surprisal, their sum and the top contributor.

    Surprisal is the time-weighted mean negative log probability: near 0 for behaviour shared by
    all vessels, and above 3 for behaviour with a probability below about 5%.
    """
    time_per_bin = materialize(
        _compute_time_per_bin(fixes, vessel_groups, cells_per_degree)
    )
    weights = _compute_vessel_weights(time_per_bin)
    n_group_peers = col("group_total") - 1
    n_fleet_peers = col("fleet_total") - 1
    fleet_prob = _smoothed_probability(
        "fleet_bin", n_fleet_peers, prior=lit(1 / _NUM_BINS)
    )
    group_prob = _smoothed_probability("group_bin", n_group_peers, prior=fleet_prob)
    route_support = (
        n_group_peers
        + _OTHER_GROUP_WEIGHT * (n_fleet_peers - n_group_peers)
        + _EMPTY_CELL_WEIGHT
    )
    join_keys = ["vessel_group", *_CELL_KEYS, "aspect", "bin"]
    bin_scores = join_lookup(weights, _aggregate_baselines(weights), join_keys).select(
        "mmsi",
        *join_keys,
        (-log(group_prob)).alias("manner"),
        log1p(1 / route_support).alias("place"),
    )

    def time_weighted_mean(surprisal_col: str, aspect: str) -> Column:
        seconds = when(col("aspect") == aspect, col("seconds"))
        return F.sum(seconds * col(surprisal_col)) / (F.sum(seconds) + _SMOOTHING_S)

    score_components = {
        "speed": time_weighted_mean("manner", "speed"),
        "course": time_weighted_mean("manner", "course"),
        "route": time_weighted_mean("place", "speed"),
    }
    component_structs = [
        struct(expr.alias("surprise"), lit(name).alias("cause"))
        for name, expr in score_components.items()
    ]
    return (
        time_per_bin.join(bin_scores, ["mmsi", *join_keys])
        .groupBy(*TRACK_KEYS, "vessel_group")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(
                expr.alias(f"{name}_surprise")
                for name, expr in score_components.items()
            ),
            sum(score_components.values()).alias("score"),
            greatest(*component_structs).cause.alias("main_cause"),
        )
    )
