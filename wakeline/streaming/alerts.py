"""Alerts derived from consecutive fixes, recomputed when a late report falls between them."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lead, lit, unix_seconds
from pyspark.sql.types import StructType

from wakeline.functions.clock import utc_day
from wakeline.operators.lookups import join_lookup, build_pushdown_filter
from wakeline.operators.polygons import PolygonIndex
from wakeline.operators.timeline import with_lag_lead
from wakeline.scratch import checkpoint
from wakeline.sources.commits import AppendTable, KeyedTable
from wakeline.streaming.job import ReportJob
from wakeline.tracks.fixes import deduplicate_per_second, filter_usable_reports
from wakeline.zones.presence import REPORTING_GAP_THRESHOLD_S, find_zone_crossings

_VESSEL_DAY_KEYS = ["mmsi", "day"]


def _get_latest_per_vessel_day(activity: DataFrame) -> DataFrame:
    aggregations = [F.max(name).alias(name) for name in ("last_s", "batch")]
    return activity.groupBy(*_VESSEL_DAY_KEYS).agg(*aggregations)


class _FixAlerts(ReportJob):
    """Stores reports partitioned by day and recomputes alerts only for affected vessel-days.

    An alert at a fix depends on either the previous or the next fix. A batch can therefore affect
    only the vessel-days it contains and each vessel's adjacent day with fixes.
    """

    columns: str
    depends_on: int
    """-1 if an alert depends on the previous fix, 1 if on the next."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        activity_schema = StructType.fromDDL(
            "mmsi int, day date, last_s bigint, batch bigint"
        )
        alert_schema = StructType.fromDDL(f"{self.columns}, day date")
        report_schema = self.empty_batch.schema
        sort_keys = ["mmsi"]
        self.history = AppendTable(
            spark, f"{self.folder}/history", report_schema, "day", sort_keys
        )
        self.heard = AppendTable(
            spark,
            f"{self.folder}/heard",
            activity_schema,
            order=sort_keys,
            condense=_get_latest_per_vessel_day,
        )
        self.table = KeyedTable(
            spark, f"{self.folder}/table", alert_schema, _VESSEL_DAY_KEYS
        )

    def prepare(self, broadcasts: DataFrame) -> DataFrame:
        return filter_usable_reports(broadcasts)

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.history.append(version, batch)
        new_reports = self.history.read_latest().withColumns(
            {"last_s": unix_seconds("timestamp"), "batch": lit(version).cast("long")}
        )
        previous_clock_s = self.heard.latest_note().get("clock_s")
        clock_s = new_reports.agg(
            greatest(F.max("last_s"), lit(previous_clock_s))
        ).first()[0]
        self.heard.append(
            version,
            _get_latest_per_vessel_day(new_reports),
            {"before_s": previous_clock_s, "clock_s": clock_s},
        )
        self.revise(version)

    @abstractmethod
    def revise(self, version: int) -> None:
        """Upsert or retract alerts for a batch that has already been appended to the history."""

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def _in_question(
        self, version: int, also: Column | bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the affected vessel-days and the fixes needed to recompute their alerts."""
        vessel_window = Window.partitionBy("mmsi").orderBy("day")

        def include_adjacent_day(flag: Column, offset: int) -> Column:
            return flag | lead(flag, offset, False).over(vessel_window)

        affected_activity = self.heard.read().filter(
            (col("batch") == version) | lit(also)
        )
        vessels = checkpoint(affected_activity.select("mmsi").distinct())
        vessel_filter = build_pushdown_filter(vessels, "mmsi")
        activity = join_lookup(
            self.heard.read().filter(vessel_filter), vessels, ["mmsi"], "left_semi"
        )
        required_days = checkpoint(
            _get_latest_per_vessel_day(activity)
            .withColumn(
                "open",
                include_adjacent_day(col("batch") == version, self.depends_on)
                | lit(also),
            )
            .withColumn("needed", include_adjacent_day(col("open"), -self.depends_on))
            .filter("needed")
        )
        partition_dates = [
            row.day for row in required_days.select("day").distinct().collect()
        ]
        history = self.history.read(partition_dates).filter(vessel_filter)
        reports = join_lookup(history, required_days, _VESSEL_DAY_KEYS, "left_semi")
        return required_days.filter("open").select(
            *_VESSEL_DAY_KEYS
        ), deduplicate_per_second(reports)

    def _replace(
        self, version: int, affected_days: DataFrame, alerts: DataFrame
    ) -> None:
        self.table.upsert(
            version,
            alerts.join(affected_days, _VESSEL_DAY_KEYS, "left_semi"),
            cleared=affected_days,
        )


class ZoneAlerts(_FixAlerts):
    """Emits an event whenever a vessel enters or leaves a zone."""

    columns = """mmsi int, zone_id bigint, timestamp timestamp, event string,
        latitude double, longitude double"""
    depends_on = -1

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame):
        super().__init__(spark, folder)
        self.zones = PolygonIndex(zones, keep=["zone_id"])

    def revise(self, version: int) -> None:
        affected_days, fixes = self._in_question(version)
        events = find_zone_crossings(fixes, self.zones).withColumn(
            "day", utc_day("timestamp")
        )
        self._replace(version, affected_days, events)


class SilenceAlerts(_FixAlerts):
    """Emits an alert for each reporting gap over two hours and closes it when reporting resumes.

    The clock is the maximum event time across all vessels rather than processing time, so replays
    are deterministic.
    """

    columns = """mmsi int, last_heard timestamp, latitude double, longitude double,
        resumed_at timestamp"""
    depends_on = 1

    def revise(self, version: int) -> None:
        commit_metadata = self.heard.latest_note()
        previous_clock_s, clock_s = (
            lit(commit_metadata[name]).cast("long") for name in ("before_s", "clock_s")
        )
        is_newly_overdue = col("last_s").between(
            previous_clock_s - REPORTING_GAP_THRESHOLD_S,
            clock_s - REPORTING_GAP_THRESHOLD_S,
        )
        affected_days, fixes = self._in_question(version, also=is_newly_overdue)
        gap_end_s = coalesce(unix_seconds("next_timestamp"), clock_s)
        alerts = (
            with_lag_lead(fixes, "mmsi", following=["timestamp"])
            .filter(gap_end_s - unix_seconds("timestamp") > REPORTING_GAP_THRESHOLD_S)
            .withColumnsRenamed(
                {"timestamp": "last_heard", "next_timestamp": "resumed_at"}
            )
        )
        self._replace(version, affected_days, alerts)
