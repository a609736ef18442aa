"""Named queries for per-vessel track analysis, run against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.reports.queries import build_broadcasts
from wakeline.scratch import scratch_path
from wakeline.sources.geoparquet import publish_geoparquet
from wakeline.tracks import activity, faults
from wakeline.tracks.fixes import READING_COLUMNS, to_fixes, with_steps
from wakeline.tracks.lines import to_lines
from wakeline.tracks.resample import resample, build_snapshots
from wakeline.tracks.simplify import simplify
from wakeline.tracks.untangle import assign_hull_ids


def read_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``raw_reports`` and convert the reports to fixes."""
    return to_fixes(build_broadcasts(spark, tables_dir))


def clean_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one valid position per vessel and second, with the step from the previous fix."""
    steps = with_steps(read_fixes(spark, tables_dir))
    return steps.select(
        "mmsi", "timestamp", "day", *READING_COLUMNS, "step_s", "step_m", "is_leg"
    )


def position_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return isolated position outliers, which inflate distance and max speed in the index."""
    return faults.find_spikes(read_fixes(spark, tables_dir))


def shared_id_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return vessel-days with enough position jumps to indicate a shared or spoofed ID."""
    return faults.find_shared_ids(read_fixes(spark, tables_dir))


def split_shared_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the reports of each suspected shared ID into one track per hull."""
    return assign_hull_ids(
        build_broadcasts(spark, tables_dir), shared_id_suspects(spark, tables_dir)
    )


def reception_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return reporting intervals per 1/8-degree grid cell, to identify poor receiver coverage."""
    return faults.reporting_intervals(read_fixes(spark, tables_dir))


def track_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every track as a GeoParquet LineString, and read the files back."""
    lines = to_lines(read_fixes(spark, tables_dir))
    return publish_geoparquet(lines, scratch_path(spark, "tracks"), "LineString")


def simplify_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simplify each track, keeping the error at every reported position within 100 metres."""
    return simplify(read_fixes(spark, tables_dir))


def stop_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the time range and location of each stop lasting at least 30 minutes."""
    return activity.find_stops(read_fixes(spark, tables_dir))


def status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the time each vessel spent in each navigation status per day."""
    return activity.time_by_status(read_fixes(spark, tables_dir))


def wrap_safe_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vessel-day's centroid and bounding box, handling antimeridian crossings."""
    return activity.compute_daily_extent(read_fixes(spark, tables_dir))


def resample_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample every vessel's position at aligned ten-minute intervals."""
    return resample(read_fixes(spark, tables_dir))


def fleet_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return hourly snapshots of each vessel's latest position, if less than six hours old."""
    return build_snapshots(read_fixes(spark, tables_dir))
