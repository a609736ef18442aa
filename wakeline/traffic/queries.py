"""Named traffic queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.scratch import scratch_path, write_and_read
from wakeline.sources.tables import read_table
from wakeline.tracks.queries import read_fixes, resample_tracks
from wakeline.traffic import density, lanes, meetings, routes
from wakeline.vessels.queries import read_groups, read_index
from wakeline.vessels.search import search_index


def cell_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build traffic heat maps at H3 resolutions 4, 6 and 8."""
    return density.build_heat_map(read_fixes(spark, tables_dir))


def cell_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the directed graph of movements between resolution-6 H3 cells."""
    return density.compute_cell_flows(read_fixes(spark, tables_dir))


def transit_count_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count tracks through each grid cell by vessel group, independent of reporting rate."""
    return density.transit_counts(
        read_fixes(spark, tables_dir), read_groups(spark, tables_dir)
    )


def approx_vessels_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an HLL sketch per cell and day, then estimate distinct vessels from the sketches."""
    sketches = density.build_daily_sketches(
        read_fixes(spark, tables_dir)
    ).sortWithinPartitions("day")
    return density.estimate_vessels_by_period(
        write_and_read(sketches, scratch_path(spark, "sketches"))
    )


def vessel_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find vessel pairs that stayed within 500 metres at sea, e.g. during transfers or towing."""
    zones = read_table(spark, tables_dir, "sea_zones")
    return meetings.find_encounters(resample_tracks(spark, tables_dir), zones)


def close_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find moving vessels that passed within 300 metres of each other."""
    return meetings.find_close_passes(resample_tracks(spark, tables_dir))


def contact_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace contacts through successive encounters, starting from vessels looked up by MMSI."""
    mmsi_lookups = read_table(spark, tables_dir, "vessel_lookups").filter(
        col("search_field") == "mmsi"
    )
    watchlist = search_index(read_index(spark, tables_dir), mmsi_lookups)
    return meetings.trace_contacts(vessel_encounters(spark, tables_dir), watchlist)


def similar_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find vessel pairs whose footprints have a Jaccard similarity of at least 0.5."""
    return routes.similar_footprints(
        routes.compute_footprints(read_fixes(spark, tables_dir))
    )


def shipping_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the shipping lane network, with centre lines, widths and junctions."""
    return lanes.extract_lanes(read_fixes(spark, tables_dir))
