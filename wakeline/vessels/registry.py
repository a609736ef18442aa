"""Vessel registry: the latest known identity attributes and vessel group of each vessel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, when

from wakeline import schema
from wakeline.scratch import materialize
from wakeline.sources.commits import KeyedTable

IDENTITY_COLUMNS = (
    "vessel_name",
    "imo",
    "call_sign",
    "vessel_type",
    "length",
    "width",
    "transceiver",
)
UNKNOWN_GROUP = "unknown"


def latest_non_null(column: str) -> Column:
    """Aggregate to a struct of the latest non-null ``value`` of a column and its ``timestamp``.

    Null timestamps sort first and ties go to the greatest value. Taking the maximum of these
    structs again yields the latest value, so daily aggregates can be merged in any order.
    """
    timestamped_value = struct("timestamp", col(column).alias("value"))
    return F.max(when(col(column).isNotNull(), timestamped_value))


def _aggregate_count_and_last_seen(broadcasts: DataFrame, *columns: str) -> DataFrame:
    """Return the message count and latest timestamp for each combination of ``columns``.

    Unlike a maximum of structs, this pre-aggregation needs no sort, and it leaves only a few rows
    per vessel.
    """
    return broadcasts.groupBy(*columns).agg(
        F.max("timestamp").alias("timestamp"), count("*").alias("message_count")
    )


def get_latest_values(broadcasts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``mmsi`` with the latest non-null value of each of ``columns``."""
    latest_values = [latest_non_null(name).value.alias(name) for name in columns]
    return (
        _aggregate_count_and_last_seen(broadcasts, "mmsi", *columns)
        .groupBy("mmsi")
        .agg(*latest_values)
    )


def with_vessel_group(vessels: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Add the ``vessel_group`` of each ``vessel_type``; ``unknown`` if it is null or unmatched."""
    return vessels.join(type_codes, "vessel_type", "left").fillna(
        {"vessel_group": UNKNOWN_GROUP}
    )


def get_vessel_groups(broadcasts: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Return the same ``mmsi`` and ``vessel_group`` as the registry, without building all of it."""
    vessel_types = get_latest_values(broadcasts, ["vessel_type"])
    return with_vessel_group(vessel_types, type_codes).select("mmsi", "vessel_group")


def _aggregate_daily_identities(broadcasts: DataFrame) -> DataFrame:
    return (
        _aggregate_count_and_last_seen(broadcasts, "mmsi", "date", *IDENTITY_COLUMNS)
        .groupBy("mmsi", "date")
        .agg(
            *(latest_non_null(name).alias(name) for name in IDENTITY_COLUMNS),
            F.sum("message_count").alias("message_count"),
        )
    )


def _merge_daily_identities(
    daily_identities: DataFrame, type_codes: DataFrame
) -> DataFrame:
    vessels = daily_identities.groupBy("mmsi").agg(
        *(F.max(name).value.alias(name) for name in IDENTITY_COLUMNS),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("message_count").alias("message_count"),
    )
    return with_vessel_group(vessels, type_codes).select(
        "mmsi",
        *IDENTITY_COLUMNS,
        "vessel_group",
        "first_date",
        "last_date",
        "message_count",
    )


class VesselRegistry:
    """A persisted vessel table, keyed by ``mmsi`` and updated incrementally as days are loaded.

    A second table stores the aggregates for each vessel-day. This makes loads idempotent: a day
    can be reloaded or corrected without double counting.
    """

    def __init__(self, spark: SparkSession, base_dir: str, type_codes: DataFrame):
        self._type_codes = type_codes
        daily_identities = _aggregate_daily_identities(
            spark.createDataFrame([], schema.BROADCASTS)
        )
        vessels = _merge_daily_identities(daily_identities, type_codes)
        self._days = KeyedTable(
            spark, f"{base_dir}/days", daily_identities.schema, ["mmsi", "date"]
        )
        self._vessels = KeyedTable(
            spark, f"{base_dir}/vessels", vessels.schema, ["mmsi"]
        )

    def load(self, broadcasts: DataFrame) -> None:
        """Upsert from complete days of broadcasts. After a failure, retry the same load."""
        version = max(self._days.latest_version(), self._vessels.latest_version()) + 1
        incoming = materialize(_aggregate_daily_identities(broadcasts))
        existing = self._days.read()
        # Dates have low cardinality, so they are safe to broadcast.
        dates = broadcast(incoming.select("date").distinct())
        replaced = existing.join(dates, "date", "left_semi")
        affected_mmsis = (
            incoming.select("mmsi").union(replaced.select("mmsi")).distinct()
        )
        retained = existing.join(dates, "date", "left_anti").join(
            affected_mmsis, "mmsi", "left_semi"
        )
        merged = _merge_daily_identities(
            incoming.unionByName(retained), self._type_codes
        )
        self._vessels.upsert(version, merged, cleared=affected_mmsis)
        self._days.upsert(version, incoming, cleared=replaced)

    def read(self) -> DataFrame:
        """Return the registry, with one row per vessel."""
        return self._vessels.read()
