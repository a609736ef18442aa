"""Base class and helpers for reading the report stream and starting or replaying jobs on it.

Reports can arrive days late and must not be dropped, so a watermark cannot bound Spark's state.
Jobs that need history store it in Parquet, partitioned by day and sorted by key, and read only
what a batch affects. Every table uses the batch ID as its commit version, so replays are
idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline import schema
from wakeline.reports.broadcasts import to_broadcasts
from wakeline.scratch import require_shared_location, scratch_scope
from wakeline.sources import storage

MAX_BATCH_BYTES = 64 << 30


def read_report_stream(
    spark: SparkSession, input_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream raw reports from the Parquet files that land in a folder."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.schema(schema.RAW_REPORTS).parquet(
        storage.to_escaped_spark_path(input_dir)
    )


def start_stream(
    writer: DataStreamWriter,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a stream, at an interval such as ``5 minutes`` or with ``availableNow``."""

    def process_batch_with_cleanup(batch: DataFrame, version: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, version)

    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    checkpoint_path = storage.to_spark_path(f"{folder}/checkpoint")
    return (
        triggered_writer.foreachBatch(process_batch_with_cleanup)
        .option("checkpointLocation", checkpoint_path)
        .start()
    )


class ReportJob(ABC):
    """Base class for jobs that maintain a table in a folder from a stream of raw reports."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = require_shared_location(spark, folder)
        self.empty_batch = self.prepare(spark.createDataFrame([], schema.BROADCASTS))

    @abstractmethod
    def prepare(self, broadcasts: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def absorb(self, batch: DataFrame, version: int) -> None:
        """Apply one prepared micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""

    def start(
        self, reports: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the job on a stream of raw reports, resuming from any existing checkpoint."""
        writer = self.prepare(to_broadcasts(reports)).writeStream.outputMode(
            self.output_mode
        )
        return start_stream(writer, self.absorb, self.folder, trigger_interval)

    def replay(self, reports: DataFrame, n_batches: int = 3) -> DataFrame:
        """Stream a static table through the job and return the job's output table.

        Rows arrive in several batches, out of event-time order. The job stops after each batch
        and resumes from its checkpoint, as it does when run by a scheduler.
        """
        input_dir = f"{self.folder}/inbox"
        storage.make_folder(input_dir)
        hash_bucket = pmod(xxhash64(*reports.columns), lit(n_batches))
        for batch_index in range(n_batches):
            reports.filter(hash_bucket == batch_index).write.parquet(
                storage.to_spark_path(input_dir), "append"
            )
            self.start(read_report_stream(self.spark, input_dir)).awaitTermination()
        return self.read()
