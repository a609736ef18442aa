"""Named queries that run the archive and lake jobs on a folder of tables.

Each query uses new data folders under the shared folder, so the input tables are never modified.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, exists, length

from wakeline import schema
from wakeline.plans import audit, convert, fetch, run
from wakeline.plans.load import load_delivery
from wakeline.reports.index import filter_broadcasts_by_index
from wakeline.scratch import scratch_path, write_and_read
from wakeline.sources.archives import describe_archives, find_archives, read_records
from wakeline.sources.folders import DataFolders, restore_files
from wakeline.sources.lake import FEED_DAY_KEYS, Lake
from wakeline.sources.publisher import TablePublisher
from wakeline.sources.tables import read_reports, read_table


def restore_feeds(spark: SparkSession, tables_dir: str) -> str:
    """Write the files in ``raw_archives`` to one data folder per feed."""
    files = read_table(spark, tables_dir, "raw_archives")
    return restore_files(files, scratch_path(spark, "feeds"))


def build_lake(spark: SparkSession, tables_dir: str) -> Lake:
    """Build a new lake with the broadcasts and index derived from ``raw_reports``."""
    lake = Lake(spark, scratch_path(spark, "lake"))
    load_delivery(lake, read_reports(spark, tables_dir))
    return lake


def _read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch.to_manifest(read_table(spark, tables_dir, "feed_runs"))


def _read_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    size = length("content").cast("long").alias("size_bytes")
    return read_table(spark, tables_dir, "raw_archives").select("path", size)


def _build_publisher(spark: SparkSession, tables_dir: str) -> TablePublisher:
    return TablePublisher(read_table(spark, tables_dir, "remote_archives"))


def archive_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the daily archives required for each feed's date range, with their URLs and paths."""
    return _read_manifest(spark, tables_dir).drop("force_fetch")


def list_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the convertible archives in every year folder, ordered by name."""
    return describe_archives(_read_listing(spark, tables_dir))


def pending_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the archives a fetch would download because they are missing or ``force_fetch`` is set."""
    return fetch.find_pending_downloads(
        _read_manifest(spark, tables_dir), _read_listing(spark, tables_dir)
    )


def stale_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each local archive matches the remote copy, is truncated or was republished."""
    local_files = read_table(spark, tables_dir, "raw_archives")
    manifest = _read_manifest(spark, tables_dir)
    publisher = _build_publisher(spark, tables_dir)
    return fetch.compare_with_publisher(manifest, local_files, publisher)


def fetch_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every feed's date range and return each day's outcome, file size and checksum."""
    feeds_dir = restore_feeds(spark, tables_dir)
    fetched = fetch.fetch_manifest(
        _read_manifest(spark, tables_dir),
        feeds_dir,
        _build_publisher(spark, tables_dir),
    )
    return fetch.with_checksums(fetched, feeds_dir)


def scan_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the text records of all readable archives, regardless of container or header format."""
    folders = DataFolders.at(restore_feeds(spark, tables_dir))
    return read_records(find_archives(spark, folders), folders)


def conversion_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each archive's validation outcome, any error, and its valid and dropped row counts."""
    return convert.validate_folders(spark, restore_feeds(spark, tables_dir)).status


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the gaps in each feed's date range that no valid archive covers."""
    status = conversion_status(spark, tables_dir)
    return audit.find_coverage_gaps(_read_manifest(spark, tables_dir), status)


def convert_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert 2024-12-31 and 2025-01-01 for each feed and return the stored broadcasts."""
    feeds_dir = restore_feeds(spark, tables_dir)
    convert.convert_dates(
        spark, datetime.date(2024, 12, 31), datetime.date(2025, 1, 1), feeds_dir
    )
    return Lake(spark, feeds_dir).broadcasts()


def convert_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert every feed's year folders, skipping invalid files, and return the stored index."""
    feeds_dir = restore_feeds(spark, tables_dir)
    convert.convert_folders(spark, feeds_dir)
    return Lake(spark, feeds_dir).index()


def convert_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each feed's date range from existing files; days without rows have null totals."""
    feeds_dir = restore_feeds(spark, tables_dir)
    days = convert.convert_manifest(_read_manifest(spark, tables_dir), feeds_dir)
    totals = audit.read_daily_totals(Lake(spark, feeds_dir), days.dropna(subset="path"))
    return days.join(totals.drop("n_indexed"), FEED_DAY_KEYS, "left")


def run_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch and convert every feed's date range and report each day's outcome."""
    feeds_dir = restore_feeds(spark, tables_dir)
    report = run.run_manifest(
        _read_manifest(spark, tables_dir),
        feeds_dir,
        _build_publisher(spark, tables_dir),
    )
    return report.drop("http_status", "error")


def forced_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert existing archives, then refetch every day and overwrite those with a valid download."""
    feeds_dir = restore_feeds(spark, tables_dir)
    convert.convert_folders(spark, feeds_dir)
    return run.refresh(
        _read_manifest(spark, tables_dir),
        feeds_dir,
        _build_publisher(spark, tables_dir),
    )


def backfill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert existing archives, backfill missing days from the publisher, and write a report."""
    feeds_dir = restore_feeds(spark, tables_dir)
    convert.convert_folders(spark, feeds_dir)
    manifest = _read_manifest(spark, tables_dir)
    publisher = _build_publisher(spark, tables_dir)
    report = run.backfill(manifest, feeds_dir, publisher, delete_downloads=True)
    return write_and_read(report, scratch_path(spark, "backfill-report"))


def overwrite_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the daily partitions covered by ``reissued_reports`` and return the updated index."""
    lake = build_lake(spark, tables_dir)
    load_delivery(lake, read_reports(spark, tables_dir, "reissued_reports"))
    stored_counts = (
        lake.broadcasts().groupBy("mmsi", "date").agg(count("*").alias("n_broadcasts"))
    )
    index_columns = (
        "vessel_names",
        "message_count",
        "first_timestamp",
        "last_timestamp",
        "distance_m",
    )
    return (
        lake.index()
        .select("mmsi", "date", *index_columns)
        .join(stored_counts, ["mmsi", "date"], "left")
    )


def read_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the broadcast and index tables, read each from its root, and summarize its days."""
    lake = build_lake(spark, tables_dir)
    return audit.summarize_lake_tables(lake.broadcasts(), lake.index())


def index_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the broadcasts for vessel-days where the index shows a tanker covering 50 km or more."""
    lake = build_lake(spark, tables_dir)
    is_tanker = exists("vessel_types", lambda code: code.between(80, 89))
    meets_min_distance = col("distance_m") >= 50_000
    matches = filter_broadcasts_by_index(
        lake.broadcasts(), lake.index(), is_tanker & meets_min_distance
    )
    return matches.select(*schema.TYPED_COLUMNS)
