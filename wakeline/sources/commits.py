"""Versioned Parquet tables for jobs that may be interrupted and replayed.

Each commit writes a new folder, which becomes visible once a small manifest lists it. Nothing is
rewritten in place, so commits are atomic and replaying a version is a no-op. Tiered compaction
merges folders of similar age, limiting each date partition to a few dozen folders.
"""

import datetime
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from wakeline.scratch import require_shared_location
from wakeline.sources import storage

FAN_IN = 8

_LATEST_VERSION_FILE = "_latest.json"


class AppendTable:
    """A versioned, append-only table, optionally partitioned by a date column.

    Files are sorted by ``order``, so a filter on those columns skips most of their pages.
    ``condense`` is applied to the rows being merged during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        by_day: str | None = None,
        order: Sequence[str] = (),
        fan_in: int = FAN_IN,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.folder = require_shared_location(spark, folder)
        self.schema = schema
        self.by_day = by_day
        self.order = order
        self.fan_in = fan_in
        self.condense = condense

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        return self._state()["version"]

    def latest_note(self) -> dict:
        """Return the metadata committed with the latest version."""
        return self._state()["note"]

    def append(self, version: int, df: DataFrame, metadata: dict | None = None) -> None:
        """Commit rows as ``version``. Do nothing if it or a later version is already committed."""
        state = self._state()
        if version <= state["version"]:
            return
        added = self._write(version, df)
        tiers = state["tiers"]
        compaction_plan = {}
        for day, folder in added.items():
            compaction_plan[day] = self._carry(tiers.setdefault(day, []), folder)
        to_compact = [
            folder
            for _, folders in compaction_plan.values()
            if len(folders) > 1
            for folder in folders
        ]
        compacted = (
            self._write(version, self.condense(self._open(to_compact)))
            if to_compact
            else {}
        )
        for day, (tier, _) in compaction_plan.items():
            tier.append(compacted.get(day, added[day]))
        state = {
            "version": version,
            "note": metadata or {},
            "added": added,
            "tiers": tiers,
        }
        storage.write_json(f"{self.folder}/{_LATEST_VERSION_FILE}", state)

    def read(self, days: Sequence[datetime.date] | None = None) -> DataFrame:
        """Read all committed rows, or only the given date partitions."""
        tiers = self._state()["tiers"]
        selected_days = (
            tiers.keys() if days is None else tiers.keys() & set(map(str, days))
        )
        return self._open(
            folder for day in selected_days for tier in tiers[day] for folder in tier
        )

    def read_latest(self) -> DataFrame:
        """Read the rows added by the latest version."""
        return self._open(self._state()["added"].values())

    def latest_days(self) -> list[datetime.date]:
        """Return the partition dates written by the latest version."""
        return list(map(datetime.date.fromisoformat, self._state()["added"]))

    def _state(self) -> dict:
        initial_state = {"version": -1, "note": {}, "added": {}, "tiers": {}}
        return (
            storage.read_json(f"{self.folder}/{_LATEST_VERSION_FILE}") or initial_state
        )

    def _carry(
        self, tiers: list[list[str]], folder: str
    ) -> tuple[list[str], list[str]]:
        """Clear the leading full tiers and return the target tier and the folders to compact."""
        to_compact = [folder]
        for tier in tiers:
            if len(tier) < self.fan_in - 1:
                return tier, to_compact
            to_compact += tier
            tier.clear()
        tiers.append([])
        return tiers[-1], to_compact

    def _write(self, version: int, df: DataFrame) -> dict[str, str]:
        """Write rows to a new commit folder and return the relative path of each partition."""
        commit_dir = f"commit={version}-{uuid.uuid4().hex}"
        partition_columns = [self.by_day] if self.by_day else []
        df = df.select(*self.schema.names)
        if partition_columns:
            df = df.hint("rebalance", *partition_columns)
        if self.order:
            df = df.sortWithinPartitions(*partition_columns, *self.order)
        location = f"{self.folder}/{commit_dir}"
        df.write.partitionBy(*partition_columns).parquet(
            storage.to_spark_path(location), compression="zstd"
        )
        if not partition_columns:
            return {"all": commit_dir}
        partition_dirs = [
            child for child in storage.list_subfolders(location) if "=" in child
        ]
        return {
            child.partition("=")[2]: f"{commit_dir}/{child}" for child in partition_dirs
        }

    def _open(self, folders: Iterable[str]) -> DataFrame:
        locations = [
            storage.to_escaped_spark_path(f"{self.folder}/{folder}")
            for folder in folders
        ]
        if not locations:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", storage.to_spark_path(self.folder))
            .parquet(*locations)
            .select(*self.schema.names)
        )


class KeyedTable:
    """A merge-on-read table in which each version replaces all rows for the keys it contains.

    A version stores only its changes. Reads and compaction keep the latest version of each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        fan_in: int = FAN_IN,
    ):
        self.columns, self.keys = schema.names, list(keys)
        changelog_schema = StructType(
            [*schema, *StructType.fromDDL("version bigint, deleted boolean")]
        )
        self._changes = AppendTable(
            spark, folder, changelog_schema, fan_in=fan_in, condense=self._newest
        )

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        return self._changes.latest_version()

    def upsert(
        self, version: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert rows by key. Existing rows for ``cleared`` keys are deleted even if not replaced."""
        changes = df.select(*self.columns, lit(False).alias("deleted"))
        if cleared is not None:
            tombstones = cleared.select(*self.keys, lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.append(
            version, changes.withColumn("version", lit(version).cast("long"))
        )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return (
            self._newest(self._changes.read())
            .filter(~col("deleted"))
            .select(*self.columns)
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("version"))
        )
        return (
            changes.withColumn("age", version_rank).filter(col("age") == 1).drop("age")
        )
