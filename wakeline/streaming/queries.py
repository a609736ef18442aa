"""Named queries that replay a folder of tables through the streaming jobs, with restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_micros

from wakeline.scratch import scratch_path
from wakeline.sources.folders import restore_files
from wakeline.sources.tables import read_reports, read_table
from wakeline.streaming.alerts import SilenceAlerts, ZoneAlerts
from wakeline.streaming.ingest import ArchiveIngest
from wakeline.streaming.tables import (
    DistinctReports,
    HourlyTraffic,
    LatestPositions,
    LiveIndex,
)


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the archives in two batches split by arrival time, and list the daily partitions."""
    archives = read_table(spark, tables_dir, "raw_archives")
    root = scratch_path(spark, "feeds")
    arrival_us = unix_micros("modified_at")
    in_first_batch = (
        arrival_us <= archives.agg(percentile_approx(arrival_us, 0.5)).first()[0]
    )
    for batch_filter in (in_first_batch, ~in_first_batch):
        ingest = ArchiveIngest(
            spark, restore_files(archives.filter(batch_filter), root)
        )
        ingest.start().awaitTermination()
    return ingest.days()


def stream_daily_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the index incrementally from out-of-order reports and return its main columns."""
    job = LiveIndex(spark, scratch_path(spark, "live-index"))
    return job.replay(read_reports(spark, tables_dir)).select(
        *(
            "mmsi",
            "date",
            "vessel_names",
            "message_count",
            "first_timestamp",
            "last_timestamp",
        ),
        *(
            "centroid_lat",
            "centroid_lon",
            "distance_m",
            "max_inter_msg_speed_ms",
            "status_codes",
        ),
    )


def stream_latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vessel's last known position from the report stream."""
    job = LatestPositions(spark, scratch_path(spark, "latest-positions"))
    return job.replay(read_reports(spark, tables_dir))


def stream_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally count reports and vessels per hour and one-degree grid cell."""
    job = HourlyTraffic(spark, scratch_path(spark, "hourly-traffic"))
    return job.replay(read_reports(spark, tables_dir))


def stream_distinct_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate streamed reports that are repeated across receivers and adjacent files."""
    job = DistinctReports(spark, scratch_path(spark, "distinct-reports"))
    return job.replay(read_reports(spark, tables_dir))


def stream_zone_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect zone entry and exit events in the report stream."""
    zones = read_table(spark, tables_dir, "sea_zones")
    job = ZoneAlerts(spark, scratch_path(spark, "zone-alerts"), zones)
    return job.replay(read_reports(spark, tables_dir))


def stream_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return alerts for reporting gaps over two hours, closed if the vessel resumed reporting."""
    job = SilenceAlerts(spark, scratch_path(spark, "silence-alerts"))
    return job.replay(read_reports(spark, tables_dir))
