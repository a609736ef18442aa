"""Live tables on the report stream: latest positions, distinct reports and running summaries."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    lit,
    some,
    struct,
    unix_seconds,
    xxhash64,
)

from wakeline import schema
from wakeline.functions.clock import HOUR_S, floor_time, utc_day
from wakeline.functions.geodesy import grid_cell
from wakeline.operators.lookups import join_lookup, build_pushdown_filter
from wakeline.reports.index import build_index
from wakeline.scratch import checkpoint, materialize
from wakeline.sources.commits import AppendTable, KeyedTable
from wakeline.sources.folders import run_tasks
from wakeline.streaming.job import ReportJob
from wakeline.tracks.fixes import (
    encode_sortable_readings,
    decode_sortable_readings,
    filter_usable_reports,
)


class LatestPositions(ReportJob):
    """Maintain the latest fix for each vessel. Spark's state store holds one row per vessel."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{self.folder}/table", self.empty_batch.schema, ["mmsi"]
        )

    def prepare(self, broadcasts: DataFrame) -> DataFrame:
        age = (-unix_seconds("timestamp")).alias("age")
        return (
            filter_usable_reports(broadcasts)
            .select(
                "mmsi",
                struct(age, *encode_sortable_readings(), "timestamp").alias("fix"),
            )
            .groupBy("mmsi")
            .agg(F.min("fix").alias("fix"))
            .select("mmsi", "fix.timestamp", *decode_sortable_readings(col("fix")))
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        if version > self.table.latest_version():
            self.table.upsert(version, batch)
        else:
            # A replayed batch must still be executed to keep Spark's state store up to date.
            run_tasks(batch)

    def read(self) -> DataFrame:
        return self.table.read()


class DistinctReports(ReportJob):
    """Deduplicate typed reports, regardless of how often or how late they are redelivered.

    The output table also serves as the deduplication state. Each batch is compared only with
    stored reports whose day, vessel and digest occur in that batch.
    """

    COLUMNS = tuple(
        name for name in schema.TYPED_COLUMNS if name not in ("date", "base_date_time")
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        table_schema = self.empty_batch.schema
        sort_columns = ["mmsi", "timestamp", "digest"]
        self.table = AppendTable(
            spark, f"{self.folder}/table", table_schema, "day", sort_columns
        )

    def prepare(self, broadcasts: DataFrame) -> DataFrame:
        fallback_day = date_from_unix_date(lit(0))
        return broadcasts.select(
            *self.COLUMNS,
            xxhash64(*self.COLUMNS).alias("digest"),
            coalesce(utc_day("timestamp"), fallback_day).alias("day"),
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        incoming = materialize(batch)
        days = [row.day for row in incoming.select("day").distinct().collect()]
        stored = self.table.read(days).filter(
            build_pushdown_filter(incoming, "mmsi")
            & build_pushdown_filter(incoming, "digest")
        )
        matches = join_lookup(
            stored, incoming.select("digest").distinct(), ["digest"], "left_semi"
        )
        new_reports = (
            incoming.withColumn("seen", lit(False))
            .unionByName(matches.withColumn("seen", lit(True)))
            .groupBy(*incoming.columns)
            .agg(some("seen").alias("seen"))
            .filter(~col("seen"))
        )
        self.table.append(version, new_reports)

    def read(self) -> DataFrame:
        return self.table.read().drop("digest", "day")


class IncrementalSummary(ReportJob):
    """Maintain a summary by recomputing the affected groups from stored rows after each batch.

    This keeps non-additive aggregates exact, such as distinct vessel counts or the length of a
    track that receives a late-arriving report.
    """

    keys: tuple[str, ...]
    """The grouping keys. Stored rows are sorted and looked up by the first key."""
    day_column: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        empty_history = self.condense(self.empty_batch)
        self.history = AppendTable(
            spark,
            f"{self.folder}/history",
            empty_history.schema,
            self.day_column,
            self.keys[:1],
        )
        self.table = KeyedTable(
            spark,
            f"{self.folder}/table",
            self.summarise(empty_history).schema,
            self.keys,
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a batch to the rows to store in the history table."""
        return batch

    @abstractmethod
    def summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate complete groups of history rows into summary rows."""

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.history.append(version, self.condense(batch))
        affected_keys = checkpoint(
            self.history.read_latest().select(*self.keys).distinct()
        )
        partition_rows = self.history.read(self.history.latest_days())
        candidate_rows = partition_rows.filter(
            build_pushdown_filter(affected_keys, self.keys[0])
        )
        affected_rows = join_lookup(
            candidate_rows, affected_keys, self.keys, "left_semi"
        )
        self.table.upsert(version, self.summarise(affected_rows))

    def read(self) -> DataFrame:
        return self.table.read()


class LiveIndex(IncrementalSummary):
    """Maintain the vessel-day index, with all its columns, over the reports received so far."""

    keys = ("mmsi", "date")
    day_column = "date"

    def prepare(self, broadcasts: DataFrame) -> DataFrame:
        return broadcasts.select(*schema.TYPED_COLUMNS).drop(
            "base_date_time", "cog", "heading"
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        return build_index(df)


class HourlyTraffic(IncrementalSummary):
    """Maintain report count, vessel count and max speed per event-time hour and one-degree cell."""

    keys = ("hour_start", "cell_row", "cell_col")
    day_column = "day"

    def prepare(self, broadcasts: DataFrame) -> DataFrame:
        hour = floor_time("timestamp", HOUR_S).alias("hour_start")
        return filter_usable_reports(broadcasts).select(
            "day", hour, *grid_cell(1), "mmsi", "sog"
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("day", *self.keys, "mmsi").agg(
            count("*").alias("n_reports"), F.max("sog").alias("sog_max")
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            F.sum("n_reports").alias("n_reports"),
            count_distinct("mmsi").alias("n_vessels"),
            F.max("sog_max").alias("sog_max"),
        )
