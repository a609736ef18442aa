"""Match stops to their nearest port and cluster them to detect unmarked anchorages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from wakeline.operators.density import density_clusters
from wakeline.operators.nearest import with_nearest
from wakeline.operators.polygons import PolygonIndex
from wakeline.scratch import materialize
from wakeline.zones.presence import filter_ports


def with_nearest_port(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the nearest port's ``zone_id``, ``zone_name`` and ``distance_m``, by reference point."""
    ports = filter_ports(zones).withColumnsRenamed(
        {"ref_lat": "latitude", "ref_lon": "longitude"}
    )
    return (
        with_nearest(points, ports, "zone_id")
        .join(ports.select("zone_id", "zone_name"), "zone_id", "left")
        .select(*points.columns, "zone_id", "zone_name", "distance_m")
    )


def find_anchorages(
    stops: DataFrame, zones: DataFrame, radius_m: float = 1000, min_stops: int = 4
) -> DataFrame:
    """Cluster the stops outside ports by density; each cluster's ID is its minimum stop key."""
    offshore_stops = PolygonIndex(filter_ports(zones)).outside(stops)
    points = materialize(
        offshore_stops.select("mmsi", "start_time", "latitude", "longitude")
    )
    return density_clusters(
        points, struct("mmsi", "start_time"), radius_m, min_stops
    ).select(
        *points.columns,
        "role",
        col("cluster.mmsi").alias("cluster_mmsi"),
        col("cluster.start_time").alias("cluster_start"),
    )
