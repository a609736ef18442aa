"""Named queries over the raw reports in a folder of tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.reports import quality
from wakeline.reports.broadcasts import (
    get_first_broadcasts_of_day,
    to_broadcasts,
    with_h3_cell,
)
from wakeline.reports.index import build_index
from wakeline.reports.segments import to_segments
from wakeline.schema import REPORT_ORDER
from wakeline.scratch import materialize, scratch_path, write_and_read
from wakeline.sources.lake import BROADCASTS, INDEX, Lake
from wakeline.sources.tables import read_reports, read_table


def build_broadcasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return typed reports that have a valid id, adding the file date and a UTC timestamp."""
    return to_broadcasts(read_reports(spark, tables_dir))


def broadcast_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the resolution-15 H3 cell of each broadcast."""
    return with_h3_cell(
        build_broadcasts(spark, tables_dir).select("mmsi", "date", *REPORT_ORDER)
    )


def write_geoparquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the broadcasts as sorted GeoParquet and read them back with their row positions."""
    lake = Lake(spark, scratch_path(spark, "lake"))
    lake.replace_days(BROADCASTS, build_broadcasts(spark, tables_dir))
    return lake.numbered(BROADCASTS).select(
        "date", "position", "mmsi", *REPORT_ORDER, "geometry"
    )


def track_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair each broadcast with the vessel-day's previous one, adding distance and elapsed time."""
    return to_segments(build_broadcasts(spark, tables_dir))


def daily_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the index, and read it back."""
    lake = Lake(spark, scratch_path(spark, "lake"))
    broadcasts = build_broadcasts(spark, tables_dir).drop(
        "base_date_time", "cog", "heading"
    )
    lake.replace_days(INDEX, build_index(materialize(broadcasts)))
    return lake.index()


def preview_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first ten broadcasts of 1 January 2025 in storage order."""
    return get_first_broadcasts_of_day(
        build_broadcasts(spark, tables_dir), datetime.date(2025, 1, 1), 10
    )


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count raw, valid and dropped rows and distinct vessels per source file."""
    return quality.count_by_file(read_reports(spark, tables_dir))


def rejected_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the rows with an invalid id, and count them by file and reason."""
    rejected_df = quality.find_rejected_records(
        read_table(spark, tables_dir, "raw_reports")
    )
    return quality.count_rejections(
        write_and_read(rejected_df, scratch_path(spark, "quarantine"))
    )


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile missing, unparseable and sentinel values per day and numeric column."""
    return quality.profile_columns(read_reports(spark, tables_dir))


def late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count reports by the lag in days between their event time and their file date."""
    return quality.filing_lags(build_broadcasts(spark, tables_dir))


def reissue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the vessel-days that merging ``reissued_reports`` would add, remove or change."""
    delivery = read_table(spark, tables_dir, "reissued_reports")
    return quality.compare_delivery(build_broadcasts(spark, tables_dir), delivery)


def approx_heavy_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return ids that account for roughly 1% or more of a daily file, with estimated counts."""
    return quality.find_heavy_hitters(build_broadcasts(spark, tables_dir))
