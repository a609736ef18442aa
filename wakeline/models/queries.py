"""Named queries that train a model on a directory of tables and apply it to every row."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.models import anomalies, behaviour, classify, forecast
from wakeline.reports.queries import build_broadcasts
from wakeline.scratch import checkpoint
from wakeline.sources.tables import read_table
from wakeline.tracks.queries import read_fixes, resample_tracks
from wakeline.vessels.queries import read_groups
from wakeline.zones.ports import find_port_calls, find_voyages
from wakeline.zones.queries import read_zones

TRAINING_CUTOFF = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)


def vessel_group_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the group for each vessel-day, to impute missing types and identify suspect ones."""
    fixes = read_fixes(spark, tables_dir)
    broadcasts = build_broadcasts(spark, tables_dir)
    return classify.predict_groups(
        fixes, broadcasts, read_table(spark, tables_dir, "type_codes")
    )


def status_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each fix's navigation status, including for transceivers that do not report one."""
    return classify.predict_status(
        read_fixes(spark, tables_dir), read_zones(spark, tables_dir)
    )


def position_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each vessel's position 30 minutes ahead, training on traffic before 2025."""
    return forecast.forecast_positions(
        resample_tracks(spark, tables_dir), TRAINING_CUTOFF
    )


def arrival_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the time to the destination port, training on voyages completed before 2025."""
    fixes = checkpoint(read_fixes(spark, tables_dir))
    zones = read_zones(spark, tables_dir)
    voyages = find_voyages(find_port_calls(fixes, zones))
    return forecast.forecast_arrivals(fixes, voyages, zones, TRAINING_CUTOFF)


def behaviour_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group vessel-days into six behaviour clusters, ordered from idle to in transit."""
    return behaviour.cluster_days(
        behaviour.compute_daily_features(read_fixes(spark, tables_dir))
    )


def track_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each track against the typical speed, course and routes for its area and group."""
    return anomalies.score_tracks(
        read_fixes(spark, tables_dir), read_groups(spark, tables_dir)
    )
