"""Vessel proximity analysis: sustained encounters, close passes and contact tracing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    greatest,
    hypot,
    least,
    lit,
    radians,
    row_number,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from wakeline.functions.geodesy import METRES_PER_DEGREE, signed_angle_diff, haversine_m
from wakeline.operators.columns import with_columns_evaluated_once
from wakeline.operators.lookups import join_lookup
from wakeline.operators.polygons import PolygonIndex
from wakeline.operators.proximity import join_within_distance
from wakeline.scratch import checkpoint, materialize
from wakeline.tracks.resample import RESAMPLE_INTERVAL_S, with_offset_positions

ENCOUNTER_DISTANCE_M = 500
MIN_ENCOUNTER_TICKS = 3

CLOSE_PASS_DISTANCE_M = 300
MIN_MOVE_M = 1000
MIN_RELATIVE_MOVE_M = 600
MAX_START_DISTANCE_M = 20_000


def find_encounters(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Find vessel pairs that stay close for consecutive ticks outside ports and anchorages."""
    harbours = PolygonIndex(zones.filter(col("kind").isin("port", "anchorage")))
    at_sea = checkpoint(
        harbours.outside(points).select("tick", "mmsi", "latitude", "longitude")
    )
    is_ordered_pair = col("a.mmsi") < col("b.mmsi")
    nearby_pairs = join_within_distance(
        at_sea,
        at_sea,
        ENCOUNTER_DISTANCE_M,
        4 * ENCOUNTER_DISTANCE_M,
        ["tick"],
        is_ordered_pair,
    ).select(
        col("a.mmsi").alias("mmsi_a"),
        col("b.mmsi").alias("mmsi_b"),
        "tick",
        "distance_m",
    )
    # Gaps and islands: a pair has at most one row per tick, so tick - rank * interval is constant
    # across consecutive ticks.
    rank = row_number().over(Window.partitionBy("mmsi_a", "mmsi_b").orderBy("tick"))
    return (
        nearby_pairs.withColumn(
            "run", unix_seconds("tick") - rank.cast("long") * RESAMPLE_INTERVAL_S
        )
        .groupBy("mmsi_a", "mmsi_b", "run")
        .agg(
            F.min("tick").alias("start_time"),
            F.max("tick").alias("end_time"),
            count("*").cast("int").alias("n_ticks"),
            avg("distance_m").alias("mean_distance_m"),
        )
        .filter(col("n_ticks") >= MIN_ENCOUNTER_TICKS)
        .drop("run")
    )


def _search_radius_m() -> Column:
    """Return the maximum initial distance for a close pass with a slower vessel within one tick.

    The separation can shrink by at most the sum of both displacements. Displacement is
    deliberately overestimated. Near the poles, where the planar approximation is unreliable, the
    radius falls back to ``MAX_START_DISTANCE_M``.
    """
    max_lon_scale = cos(radians(greatest(F.abs("latitude") - 0.2, lit(0.0))))
    east = signed_angle_diff("longitude", "next_lon") * max_lon_scale
    displacement_m = hypot(east, col("next_lat") - col("latitude")) * METRES_PER_DEGREE
    radius = when(
        F.abs("latitude") < 85, 1.01 * (2 * displacement_m + CLOSE_PASS_DISTANCE_M)
    )
    return least(radius, lit(float(MAX_START_DISTANCE_M)))


def find_close_passes(points: DataFrame) -> DataFrame:
    """Find near misses of moving vessels by closest point of approach (CPA) between two ticks."""
    moving = checkpoint(
        with_offset_positions(points.drop("interpolated"), next=RESAMPLE_INTERVAL_S)
        .filter(
            haversine_m("latitude", "longitude", "next_lat", "next_lon") >= MIN_MOVE_M
        )
        .withColumn("radius_m", _search_radius_m())
    )
    a, b = col("a"), col("b")
    a_is_faster = struct(a.radius_m, a.mmsi) > struct(b.radius_m, b.mmsi)
    pairs = join_within_distance(
        moving, moving, col("radius_m"), MAX_START_DISTANCE_M / 2, ["tick"], a_is_faster
    )

    east_scale = cos(radians((a.latitude + b.latitude) / 2)) * METRES_PER_DEGREE
    x0 = signed_angle_diff(a.longitude, b.longitude) * east_scale
    y0 = (b.latitude - a.latitude) * METRES_PER_DEGREE
    x1 = signed_angle_diff(a.next_lon, b.next_lon) * east_scale
    y1 = (b.next_lat - a.next_lat) * METRES_PER_DEGREE
    x, y, dx, dy = map(col, ("x", "y", "dx", "dy"))
    unclamped_fraction = try_divide(-(x * dx + y * dy), dx * dx + dy * dy)
    cpa_fraction = least(greatest(unclamped_fraction, lit(0.0)), lit(1.0))
    return (
        with_columns_evaluated_once(pairs, x=x0, y=y0, dx=x1 - x0, dy=y1 - y0)
        .withColumn("closest_m", hypot(x + cpa_fraction * dx, y + cpa_fraction * dy))
        .filter(
            (col("closest_m") < CLOSE_PASS_DISTANCE_M)
            & (hypot(dx, dy) >= MIN_RELATIVE_MOVE_M)
        )
        .select(
            least(a.mmsi, b.mmsi).alias("mmsi_a"),
            greatest(a.mmsi, b.mmsi).alias("mmsi_b"),
            "tick",
            "closest_m",
            (hypot(dx, dy) / RESAMPLE_INTERVAL_S).alias("relative_speed_ms"),
        )
    )


def trace_contacts(encounters: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find the vessels reachable from the watchlist through time-ordered encounters.

    After ``k`` iterations, each vessel has its earliest contact time within ``k`` hops. The
    iteration that first reaches a vessel therefore gives its minimum ``hops``, and only vessels
    whose contact time just improved need to be in the next frontier.
    """
    edges = materialize(encounters.select("mmsi_a", "mmsi_b", "start_time"))
    contacts = edges.union(edges.select("mmsi_b", "mmsi_a", "start_time")).select(
        col("mmsi_a").alias("mmsi"),
        col("mmsi_b").alias("other"),
        unix_seconds("start_time").alias("met_s"),
    )
    min_epoch_s = lit(-(2**63))
    reached = checkpoint(
        watchlist.select("mmsi")
        .distinct()
        .withColumns({"hops": lit(0), "since_s": min_epoch_s, "improved": lit(True)})
    )
    hops = 0
    while not (frontier := reached.filter("improved")).isEmpty():
        hops += 1
        candidates = (
            join_lookup(contacts, frontier, ["mmsi"])
            .filter(col("met_s") >= col("since_s"))
            .select(col("other").alias("mmsi"), lit(hops).alias("hops"), "met_s")
        )
        current_s = F.min("since_s")
        candidate_s = F.min("met_s")
        reached = checkpoint(
            reached.unionByName(candidates, allowMissingColumns=True)
            .groupBy("mmsi")
            .agg(
                F.min("hops").alias("hops"),
                least(current_s, candidate_s).alias("since_s"),
                (current_s.isNull() | (candidate_s < current_s)).alias("improved"),
            )
        )
    first_contact = timestamp_seconds(when(col("hops") > 0, col("since_s")))
    return reached.select("mmsi", "hops", first_contact.alias("first_contact"))
