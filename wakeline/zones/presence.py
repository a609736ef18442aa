"""Vessel presence in zones: daily traffic, speed violations, zone crossings and reporting gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    some,
    struct,
    when,
)

from wakeline.operators.polygons import PolygonIndex
from wakeline.operators.timeline import with_lag_lead
from wakeline.schema import REPORT_ORDER
from wakeline.scratch import checkpoint
from wakeline.tracks.fixes import with_legs, with_steps

REPORTING_GAP_THRESHOLD_S = 7200


def filter_ports(zones: DataFrame) -> DataFrame:
    """Return the zones that are ports."""
    return zones.filter(col("kind") == "port")


def summarize_daily_traffic(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the fix count, vessel count and mean speed per zone and day.

    A fix is counted in every zone that contains it.
    """
    return (
        PolygonIndex(zones, keep=["zone_id", "kind"])
        .locate(fixes)
        .groupBy("zone_id", "day", "kind")
        .agg(
            count("*").alias("n_fixes"),
            count_distinct("mmsi").alias("n_vessels"),
            avg("sog").alias("sog_mean"),
        )
    )


def find_speed_violations(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize violations per zone and vessel: legs above the speed limit at both endpoints."""
    speed_zones = zones.filter(col("speed_limit_kn").isNotNull())
    zone_index = PolygonIndex(speed_zones, keep=["zone_id", "speed_limit_kn"])
    legs_ending_in_zone = zone_index.locate(
        with_legs(fixes, previous=["sog"]).filter("is_leg")
    ).select(
        *("mmsi", "step_m", "sog", "prev_sog", "prev_timestamp"),
        col("zone_id").alias("end_zone"),
        col("prev_latitude").alias("latitude"),
        col("prev_longitude").alias("longitude"),
    )
    speed_limit = col("speed_limit_kn")
    is_violation = (col("sog") > speed_limit) & (col("prev_sog") > speed_limit)
    return (
        zone_index.locate(legs_ending_in_zone)
        .filter(col("zone_id") == col("end_zone"))
        .groupBy("zone_id", "mmsi")
        .agg(
            count_if(is_violation).alias("n_breaches"),
            F.sum(when(is_violation, col("step_m"))).alias("breach_m"),
            F.sum("step_m").alias("distance_m"),
            F.max(when(is_violation, greatest("sog", "prev_sog"))).alias("sog_max"),
            F.min(when(is_violation, col("prev_timestamp"))).alias("first_breach"),
        )
        .filter(col("n_breaches") > 0)
    )


def find_zone_crossings(fixes: DataFrame, zone_index: PolygonIndex) -> DataFrame:
    """Emit an ``enter`` or ``exit`` event at each fix where a vessel's presence in a zone changes.

    A fix inside a zone generates a candidate entry at that fix and a candidate exit at the next.
    If the vessel stays inside, the exit and the next entry cancel out, so each fix needs only one
    point-in-polygon lookup.
    """
    fixes_with_next = with_lag_lead(fixes, "mmsi", following=REPORT_ORDER)

    def build_event(prefix: str, is_entry: bool) -> Column:
        fix_columns = [col(prefix + name).alias(name) for name in REPORT_ORDER]
        return struct(*fix_columns, lit(is_entry).alias("enters"))

    candidate_events = array(
        build_event("", is_entry=True), build_event("next_", is_entry=False)
    )
    return (
        zone_index.locate(fixes_with_next)
        .select("mmsi", "zone_id", inline(candidate_events))
        .filter(col("timestamp").isNotNull())
        .groupBy("mmsi", "zone_id", *REPORT_ORDER)
        .agg(count("*").alias("proposals"), some("enters").alias("enters"))
        .filter(col("proposals") == 1)
        .withColumn("event", when(col("enters"), "enter").otherwise("exit"))
        .select("mmsi", "zone_id", "timestamp", "event", "latitude", "longitude")
    )


def find_reporting_gaps(
    fixes: DataFrame, zones: DataFrame, threshold_s: int = REPORTING_GAP_THRESHOLD_S
) -> DataFrame:
    """Find gaps over ``threshold_s`` between a vessel's fixes and flag those starting in a port."""
    gaps = checkpoint(
        with_steps(fixes)
        .filter(col("step_s") > threshold_s)
        .select(
            "mmsi",
            col("prev_timestamp").alias("gap_start"),
            col("timestamp").alias("gap_end"),
            col("prev_latitude").alias("from_lat"),
            col("prev_longitude").alias("from_lon"),
            col("latitude").alias("to_lat"),
            col("longitude").alias("to_lon"),
            col("step_s").alias("gap_s"),
            col("step_m").alias("distance_m"),
        )
    )
    start_points = gaps.withColumnsRenamed(
        {"from_lat": "latitude", "from_lon": "longitude"}
    )
    gaps_in_port = (
        PolygonIndex(filter_ports(zones))
        .locate(start_points)
        .select("mmsi", "gap_start")
        .distinct()
    )
    return gaps.join(
        gaps_in_port.withColumn("in_port", lit(True)), ["mmsi", "gap_start"], "left"
    ).fillna({"in_port": False})
