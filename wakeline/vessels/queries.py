"""Named vessel and fleet queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import day

from wakeline.reports.index import build_index
from wakeline.reports.queries import build_broadcasts
from wakeline.scratch import scratch_path
from wakeline.sources.tables import read_table
from wakeline.tracks.queries import read_fixes
from wakeline.vessels import fleet, identity, search
from wakeline.vessels.registry import VesselRegistry, get_vessel_groups


def read_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the group of every vessel in ``raw_reports``."""
    type_codes = read_table(spark, tables_dir, "type_codes")
    return get_vessel_groups(build_broadcasts(spark, tables_dir), type_codes)


def read_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the index of ``raw_reports`` as a lazy view, so unused columns are pruned."""
    return build_index(build_broadcasts(spark, tables_dir))


def vessel_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all days into a new registry in two half-month batches and return its contents."""
    type_codes = read_table(spark, tables_dir, "type_codes")
    registry = VesselRegistry(spark, scratch_path(spark, "registry"), type_codes)
    broadcasts = build_broadcasts(spark, tables_dir)
    is_first_half = day("date") <= 15
    for batch_filter in (is_first_half, ~is_first_half):
        registry.load(broadcasts.filter(batch_filter))
    return registry.read()


def identity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the validity periods of each vessel's name, IMO number and call sign."""
    return identity.identity_periods(build_broadcasts(spark, tables_dir))


def identifier_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each MMSI's station class and its valid and invalid IMO numbers."""
    return identity.validate_identifiers(build_broadcasts(spark, tables_dir))


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster MMSIs linked by shared IMO numbers or call signs."""
    return identity.link_identities(build_broadcasts(spark, tables_dir))


def vessel_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the vessel-days that match each row of ``vessel_lookups``."""
    lookups = read_table(spark, tables_dir, "vessel_lookups")
    return search.search_index(read_index(spark, tables_dir), lookups)


def watchlist_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the complete broadcasts of every vessel-day that matches a lookup."""
    broadcasts = build_broadcasts(spark, tables_dir)
    matches = vessel_search(spark, tables_dir)
    return search.export_matches(broadcasts, matches, scratch_path(spark, "watchlist"))


def vessel_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the index by vessel and month."""
    return fleet.summarize_by_month(read_index(spark, tables_dir))


def fleet_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize vessel count, distance and time underway by day and vessel group, with totals."""
    return fleet.summarize_activity(
        read_fixes(spark, tables_dir), read_groups(spark, tables_dir)
    )


def top_distance_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten vessels by distance travelled per day and vessel group."""
    return fleet.furthest_travelled(
        read_index(spark, tables_dir), read_groups(spark, tables_dir)
    )


def fleet_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count active, new, returning and churned vessels per day, with a rolling 7-day count."""
    return fleet.compute_turnover(read_index(spark, tables_dir))


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate quantiles of underway speed per day and vessel group."""
    return fleet.estimate_speed_quantiles(
        read_fixes(spark, tables_dir), read_groups(spark, tables_dir)
    )
