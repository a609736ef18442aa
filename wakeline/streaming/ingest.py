"""Incrementally ingest archives as they land in the raw folders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wakeline.operators.slices import repartition_across_cores
from wakeline.plans.convert import (
    CONVERTED,
    mark_superseded,
    relative_source_path,
    validate_archives,
)
from wakeline.scratch import checkpoint, materialize
from wakeline.sources.archives import select_archives
from wakeline.sources.commits import AppendTable
from wakeline.sources.folders import list_raw_files, map_files
from wakeline.sources.lake import FEED_DAY_KEYS, Lake
from wakeline.streaming.job import start_stream

_LEDGER_SCHEMA = """path string, feed string, date date, outcome string,
    n_raw bigint, n_clean bigint, n_dropped bigint, n_mmsi bigint, error string"""


class ArchiveIngest:
    """Keeps the lake of a data folder, or of ``<root>/*``, in sync with its raw folders.

    A ledger tracks processed files, and the lake's commit markers record each partition's source
    file. A new archive overwrites a partition only if it is valid and its path sorts later, so the
    result is independent of arrival order. Archives must land atomically, for example by rename.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.lake = Lake(spark, data_dir)
        self._state = f"{self.lake.folders.root}/_ingest"
        self._ledger = AppendTable(
            spark, f"{self._state}/ledger", StructType.fromDDL(_LEDGER_SCHEMA)
        )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Ingest unprocessed files, and keep polling if ``trigger_interval`` is set."""
        return start_stream(
            self._sweeps().writeStream, self.absorb, self._state, trigger_interval
        )

    def absorb(self, archives: DataFrame, version: int) -> None:
        """Validate the new archives in one listing and write those selected for their partition."""
        new_archives = materialize(
            archives.join(self._ledger.read(), "path", "left_anti")
        )
        if new_archives.isEmpty():
            return
        conversion = validate_archives(new_archives, self.lake.folders).against(
            self.lake
        )
        is_committed = (col("found") == "complete") & relative_source_path(
            "path"
        ).eqNullSafe(col("source"))
        selected_archives = conversion.winners.join(
            self.lake.receipts(conversion.winners), FEED_DAY_KEYS
        )
        conversion.store(self.lake, checkpoint(selected_archives.filter(~is_committed)))
        self._ledger.append(
            max(version, self._ledger.latest_version() + 1), conversion.status
        )

    def status(self) -> DataFrame:
        """Return the outcome of each processed file, as if all had arrived in a single batch."""
        converted_path = when(col("outcome") == CONVERTED, col("path"))
        return mark_superseded(
            self._ledger.read(),
            F.max(converted_path).over(Window.partitionBy(*FEED_DAY_KEYS)),
        )

    def days(self) -> DataFrame:
        """Return the source archive ``path`` and totals of each non-empty daily partition."""
        partitions = self.lake.receipts(self.lake.days()).filter("n_broadcasts > 0")
        path = concat("feed", lit("/"), "source").alias("path")
        return partitions.select(
            *FEED_DAY_KEYS, path, "n_broadcasts", "n_vessels", "distance_m"
        )

    def _sweeps(self) -> DataFrame:
        """Return a stream of archive names and sizes, listed by the executors on each trigger."""
        folders = self.lake.folders
        ticks = self.lake.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        feeds = map_files(
            ticks.select("value"), lambda _: zip(folders.feeds()), "feed string"
        )
        return select_archives(list_raw_files(repartition_across_cores(feeds), folders))
