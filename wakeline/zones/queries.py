"""Named queries that join vessel tracks to zones and areas, reading from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.scratch import materialize, scratch_path, write_and_read
from wakeline.sources.tables import read_table
from wakeline.tracks.queries import read_fixes, stop_episodes
from wakeline.vessels.queries import read_groups
from wakeline.zones import activity, areas, places, ports, presence


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``sea_zones`` table."""
    return read_table(spark, tables_dir, "sea_zones")


def area_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find which vessels were in each ``area_lookups`` bounding box and time range, and when."""
    requests = read_table(spark, tables_dir, "area_lookups")
    return areas.search_areas(read_fixes(spark, tables_dir), requests)


def zone_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize daily traffic per zone."""
    return presence.summarize_daily_traffic(
        read_fixes(spark, tables_dir), read_zones(spark, tables_dir)
    )


def speed_zone_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find vessels that exceeded a zone's speed limit, with speeding and total distance in it."""
    return presence.find_speed_violations(
        read_fixes(spark, tables_dir), read_zones(spark, tables_dir)
    )


def signal_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find reporting gaps over two hours, with their start and end points and an in-port flag."""
    return presence.find_reporting_gaps(
        read_fixes(spark, tables_dir), read_zones(spark, tables_dir)
    )


def port_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each vessel's port calls, with the drafts that can indicate loading or unloading."""
    return ports.find_port_calls(
        read_fixes(spark, tables_dir), read_zones(spark, tables_dir)
    )


def port_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the origin-destination matrix of voyages, with minimum and median passage times."""
    return ports.route_matrix(ports.find_voyages(port_calls(spark, tables_dir)))


def voyage_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return every port-to-port voyage, with its distance and time by activity."""
    fixes = materialize(read_fixes(spark, tables_dir))
    zones = read_zones(spark, tables_dir)
    voyages = ports.find_voyages(ports.find_port_calls(fixes, zones))
    return write_and_read(
        activity.summarize_voyages(voyages, fixes, zones), scratch_path(spark, "log")
    )


def emission_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the activity table of a ship emission inventory by day, cell, vessel group and mode."""
    fixes = read_fixes(spark, tables_dir)
    zones = read_zones(spark, tables_dir)
    return activity.compute_engine_activity(
        fixes, zones, read_groups(spark, tables_dir)
    )


def port_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count arrivals, departures and peak concurrent vessels per port and day."""
    return ports.compute_occupancy(port_calls(spark, tables_dir))


def port_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each port's PageRank centrality in the voyage graph."""
    voyages = ports.find_voyages(port_calls(spark, tables_dir))
    return ports.rank_ports(voyages, read_zones(spark, tables_dir))


def nearest_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each stop's nearest port, to separate berthing and waiting from offshore loitering."""
    stops = stop_episodes(spark, tables_dir)
    return places.with_nearest_port(stops, read_zones(spark, tables_dir)).select(
        "mmsi", "start_time", "duration_s", "zone_id", "zone_name", "distance_m"
    )


def anchorage_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect anchorages and rendezvous locations as dense clusters of stops outside ports."""
    return places.find_anchorages(
        stop_episodes(spark, tables_dir), read_zones(spark, tables_dir)
    )
