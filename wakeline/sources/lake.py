"""The data lake: the broadcasts and index Parquet tables, partitioned and overwritten by day.

    parquet/<table>/year=2025/day=2025-01-01/part-000000.parquet
                                             _receipt.json

A partition's rows are sorted across its part files, in file name order. Its commit marker
(``_receipt.json``) identifies the current generation of files, and readers open only those. A new
generation is written alongside the old one and committed by replacing the marker, so a reader
never mixes two generations.

Stale part files are then truncated to zero rows for tools that read the folders by glob. A
DataFrame created before the commit would lose those rows. If reads and overwrites can overlap,
the writing session should enable ``KEEP_REPLACED_SETTING``, which leaves stale files intact.
"""

import datetime
import itertools
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    replace,
    sort_array,
    struct,
    substring,
    substring_index,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructField, StructType

from wakeline import schema
from wakeline.functions.h3 import cell_array
from wakeline.functions.wkb import point_array
from wakeline.operators.columns import ascending
from wakeline.operators.lookups import join_lookup
from wakeline.operators.slices import repartition_across_cores, range_partition
from wakeline.scratch import (
    checkpoint,
    materialize,
    require_shared_location,
    scratch_scope,
)
from wakeline.sources import storage
from wakeline.sources.folders import (
    SINGLE_FEED,
    DataFolders,
    list_feeds,
    map_files,
    run_tasks,
)
from wakeline.sources.geoparquet import with_geo_metadata, write_batches

FEED_DAY_KEYS = ["feed", "date"]
COMMIT_MARKER_FILE = "_receipt.json"
MAX_FILE_ROWS = 8_000_000
KEEP_REPLACED_SETTING = "spark.wakeline.keepReplacedParts"

_STAGED_FILE_SCHEMA = """feed string, date date, task bigint, place bigint, location string,
    n_rows bigint, distance_m double"""
_COMMIT_MARKER_SCHEMA = """feed string, date date, found string, source string,
    n_broadcasts bigint, n_vessels bigint, distance_m double"""


@dataclass(frozen=True)
class Receipt:
    """Commit marker for one daily partition of a table."""

    source: str | None
    parts: int
    generation: int = 0
    describes: int | None = 0
    """For the index, the generation of broadcasts that it was built from."""
    writer: str | None = None
    n_rows: int | None = None
    distance_m: float | None = None

    @classmethod
    def read(cls, partition_dir: str) -> "Receipt | None":
        """Read a partition's commit marker, or return None if it was never committed."""
        content = storage.read_json(f"{partition_dir}/{COMMIT_MARKER_FILE}")
        return content and cls(**content)

    @property
    def file_names(self) -> list[str]:
        """The names of this generation's part files."""
        suffix = f".{self.generation}" if self.generation else ""
        return [
            f"part-{part_number:06d}{suffix}.parquet"
            for part_number in range(self.parts)
        ]


@dataclass(frozen=True)
class LakeTable:
    """Schema and storage layout of one of the lake's two tables."""

    name: str
    columns: StructType
    stored_as: pa.Schema
    order: tuple[str, ...]
    complete: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch

    def read_as(self) -> StructType:
        """Return the read schema. Spark has no unsigned types and reads uint64 as a decimal."""
        fields = [
            (
                StructField(field.name, DecimalType(20))
                if arrow_field.type == pa.uint64()
                else field
            )
            for field, arrow_field in zip(self.columns, self.stored_as)
        ]
        return StructType(fields)

    def day_path(self, feed: str, day: datetime.date) -> str:
        """Return a daily partition's path, relative to the root of the data folders."""
        return f"{feed}/parquet/{self.name}/year={day.year}/day={day.isoformat()}"


def _add_spatial_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Derive the geometry and H3 cell at write time to keep both out of the sort and shuffle."""
    coordinates = batch["latitude"], batch["longitude"]
    batch = batch.append_column("geometry", point_array(*coordinates))
    return batch.append_column("h3_res15", cell_array(*coordinates))


def _build_broadcast_storage_schema() -> pa.Schema:
    signed = to_arrow_schema(schema.BROADCASTS)
    unsigned = signed.set(
        signed.get_field_index("h3_res15"), pa.field("h3_res15", pa.uint64())
    )
    return with_geo_metadata(unsigned, "Point")


BROADCASTS = LakeTable(
    name="broadcasts",
    columns=schema.BROADCASTS,
    stored_as=_build_broadcast_storage_schema(),
    order=("mmsi", *schema.REPORT_ORDER),
    complete=_add_spatial_columns,
)
INDEX = LakeTable("index", schema.INDEX, to_arrow_schema(schema.INDEX), order=("mmsi",))


class Lake:
    """Reads and writes the lake of one data folder, or of all feeds under ``<root>/*``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folders = DataFolders.at(require_shared_location(spark, data_dir))

    def broadcasts(
        self, start: datetime.date | None = None, end: datetime.date | None = None
    ) -> DataFrame:
        """Read the 21 broadcast columns, pruning partitions outside ``start`` to ``end``."""
        return self._table(BROADCASTS, start, end)

    def index(
        self, start: datetime.date | None = None, end: datetime.date | None = None
    ) -> DataFrame:
        """Read the 28 index columns, pruning partitions outside ``start`` to ``end``."""
        return self._table(INDEX, start, end)

    def _table(
        self, tree: LakeTable, start: datetime.date | None, end: datetime.date | None
    ) -> DataFrame:
        date_filter = lit(True)
        if start is not None:
            date_filter &= col("date") >= start
        if end is not None:
            date_filter &= col("date") <= end
        df = self.scan(tree, self.days(tree).filter(date_filter)).filter(date_filter)
        return df.select(*["feed"] * self.folders.per_feed, *tree.columns.names)

    def scan(self, tree: LakeTable, days: DataFrame | None = None) -> DataFrame:
        """Read a table with added ``feed``, ``slice`` (part number) and ``row_index`` columns.

        If ``days`` is given, it must be distinct, and only those partitions are listed.
        """
        folders = self.folders

        def list_part_files(feed: str, day: datetime.date) -> Iterator[tuple]:
            partition_dir = folders.locate(tree.day_path(feed, day))
            if marker := Receipt.read(partition_dir):
                for file_name in marker.file_names:
                    yield (storage.to_spark_path(f"{partition_dir}/{file_name}"),)

        days = (
            self.days(tree)
            if days is None
            else self._with_feed(days).select(*FEED_DAY_KEYS)
        )
        # The driver needs every file path to plan a scan anyway, so collecting them adds no cost.
        listing = map_files(
            repartition_across_cores(days), list_part_files, "part string"
        )
        part_paths = [row.part for row in listing.collect()]
        if not part_paths:
            metadata_schema = StructType.fromDDL(
                "feed string, slice int, row_index bigint"
            )
            return self.spark.createDataFrame(
                [], StructType([*metadata_schema, *tree.columns])
            )
        reader = self.spark.read.schema(
            tree.read_as().add("year", "integer").add("day", "date")
        )
        # Disable globbing, and allow partition discovery even though each feed has its own root.
        reader.options(__globPaths__=False, ignoreInvalidPartitionPaths=True)
        df = reader.option("basePath", storage.to_spark_path(folders.root)).parquet(
            *part_paths
        )
        return self._as_rows(tree, df.withColumn("date", col("day")))

    def _as_rows(self, tree: LakeTable, df: DataFrame) -> DataFrame:
        feed = _extract_feed_from_uri() if self.folders.per_feed else lit(SINGLE_FEED)
        return df.select(
            feed.alias("feed"),
            substring("_metadata.file_name", len("part-") + 1, 6)
            .cast("int")
            .alias("slice"),
            "_metadata.row_index",
            *(col(field.name).cast(field.dataType) for field in tree.columns),
        )

    def numbered(self, tree: LakeTable) -> DataFrame:
        """Read a table with ``position``, the row number per partition, without sorting rows."""
        df = self.scan(tree)
        file_keys = [*FEED_DAY_KEYS, "slice"]
        running_count = F.sum("count").over(
            Window.partitionBy(*FEED_DAY_KEYS).orderBy("slice")
        )
        offsets = (
            df.groupBy(*file_keys)
            .count()
            .select(*file_keys, (running_count - col("count")).alias("start"))
        )
        position = col("start") + col("row_index") + 1
        return join_lookup(df, offsets, file_keys).select(
            "feed", position.alias("position"), *tree.columns.names
        )

    def replace_days(
        self, tree: LakeTable, df: DataFrame, days: DataFrame | None = None
    ) -> None:
        """Overwrite the daily partitions present in ``df``, leaving other partitions untouched.

        ``days`` can supply the ``source`` for each commit marker. A partition listed there with no
        rows in ``df`` is emptied. With a single data folder, neither input needs a ``feed`` column.
        """
        sort_keys = [*FEED_DAY_KEYS, *tree.order]
        input_columns = [
            name for name in tree.columns.names if name not in schema.SPATIAL_COLUMNS
        ]
        folders = self.folders
        writer_id = uuid.uuid4().hex
        keep_replaced = (
            self.spark.conf.get(KEEP_REPLACED_SETTING, "false").lower() == "true"
        )

        def commit(*partition_args: object) -> Iterator[tuple]:
            return _commit_partition(
                folders, tree, writer_id, keep_replaced, *partition_args
            )

        with scratch_scope(self.spark), storage.work_folder(
            folders.root
        ) as staging_dir:
            # Materialize first so that sampling for range partitioning does not recompute the input.
            materialized = materialize(
                self._with_feed(df).select("feed", *input_columns)
            )
            partitioned = range_partition(materialized, sort_keys)
            # Checkpoint so that executor loss cannot restage files once the commit has begun.
            staged_files = checkpoint(
                partitioned.sortWithinPartitions(*ascending(*sort_keys)).mapInArrow(
                    lambda batches: _write_staged_files(tree, staging_dir, batches),
                    _STAGED_FILE_SCHEMA,
                )
            )
            entries = staged_files.select(
                *FEED_DAY_KEYS,
                lit(None).cast("string").alias("source"),
                struct("task", "place", "location", "n_rows", "distance_m").alias(
                    "draft"
                ),
            )
            if days is not None:
                entries = entries.unionByName(
                    self._with_feed(days), allowMissingColumns=True
                )
            pending_commits = (
                entries.repartition(
                    self.spark.sparkContext.defaultParallelism, *FEED_DAY_KEYS
                )
                .groupBy(*FEED_DAY_KEYS)
                .agg(F.max("source"), sort_array(collect_list("draft")))
                .toDF(*FEED_DAY_KEYS, "source", "drafts")
            )
            run_tasks(map_files(pending_commits, commit, "day date"))

    def days(self, tree: LakeTable = BROADCASTS) -> DataFrame:
        """List the ``feed`` and ``date`` of every partition, committed or not, by folder name."""
        folders = self.folders

        def list_partitions(feed: str) -> Iterator[tuple]:
            table_dir = folders.locate(f"{feed}/parquet/{tree.name}")
            for year_dir in storage.list_subfolders(table_dir):
                for day_dir in storage.list_subfolders(f"{table_dir}/{year_dir}"):
                    yield feed, datetime.date.fromisoformat(
                        day_dir.removeprefix("day=")
                    )

        return map_files(
            list_feeds(self.spark, folders), list_partitions, "feed string, date date"
        )

    def receipts(self, days: DataFrame) -> DataFrame:
        """Return the status, ``source`` and totals per feed and date, reading only commit markers.

        The status column ``found`` is ``complete``, ``missing``, or ``index_missing`` if the index
        is absent or stale.
        """
        folders = self.folders

        def read_partition_status(feed: str, day: datetime.date) -> Iterator[tuple]:
            broadcasts_marker, index_marker = (
                Receipt.read(folders.locate(tree.day_path(feed, day)))
                for tree in (BROADCASTS, INDEX)
            )
            if broadcasts_marker is None:
                status = "missing", None, 0, 0, 0.0
            elif (
                index_marker is None
                or index_marker.describes != broadcasts_marker.generation
            ):
                status = (
                    "index_missing",
                    broadcasts_marker.source,
                    broadcasts_marker.n_rows,
                    0,
                    0.0,
                )
            else:
                status = (
                    "complete",
                    broadcasts_marker.source,
                    broadcasts_marker.n_rows,
                    index_marker.n_rows,
                    index_marker.distance_m,
                )
            yield feed, day, *status

        return map_files(
            repartition_across_cores(self._with_feed(days).select(*FEED_DAY_KEYS)),
            read_partition_status,
            _COMMIT_MARKER_SCHEMA,
        )

    def _with_feed(self, df: DataFrame) -> DataFrame:
        return df if self.folders.per_feed else df.withColumn("feed", lit(SINGLE_FEED))


def _extract_feed_from_uri() -> Column:
    """Extract the feed from a file URI like ``.../<feed>/parquet/<table>/<year>/<day>/<file>``."""
    encoded = substring_index(substring_index("_metadata.file_path", "/", -6), "/", 1)
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at feed and date boundaries, and key each slice by its output file."""
    row_offset = 0
    for batch in filter(len, batches):
        feeds, dates = batch["feed"], batch["date"]
        is_boundary = pc.or_(
            pc.not_equal(feeds[1:], feeds[:-1]), pc.not_equal(dates[1:], dates[:-1])
        )
        for start, end in itertools.pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
        ):
            file_key = (
                feeds[start].as_py(),
                dates[start].as_py(),
                row_offset // MAX_FILE_ROWS,
            )
            yield file_key, batch.slice(start, end - start)
        row_offset += len(batch)


def _write_staged_files(
    tree: LakeTable, staging_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def update_stats_and_enrich(
        batch: pa.RecordBatch, staged_file: dict
    ) -> pa.RecordBatch:
        staged_file["n_rows"] += len(batch)
        if "distance_m" in batch.column_names:
            staged_file["distance_m"] += pc.sum(
                batch["distance_m"], min_count=0
            ).as_py()
        return tree.complete(batch)

    partition_id = TaskContext.get().partitionId()
    slices_by_file = itertools.groupby(
        _split_batches_by_file(batches), key=lambda item: item[0]
    )
    for (feed, day, file_index), slices in slices_by_file:
        location = f"{staging_dir}/{uuid.uuid4().hex}"
        staged_file = {
            "feed": feed,
            "date": day,
            "task": partition_id,
            "place": file_index,
            "location": location,
        }
        staged_file |= {"n_rows": 0, "distance_m": 0.0}
        with storage.create_file(location) as stream:
            write_batches(
                stream,
                tree.stored_as,
                (update_stats_and_enrich(batch, staged_file) for _, batch in slices),
            )
        yield pa.RecordBatch.from_pylist([staged_file])


def _commit_partition(
    folders: DataFolders,
    tree: LakeTable,
    writer_id: str,
    keep_replaced: bool,
    feed: str,
    day: datetime.date,
    source: str | None,
    staged_files: list[dict],
) -> Iterator[tuple]:
    """Commit staged files as a partition's next generation. A retry resumes a partial commit."""
    partition_dir = folders.locate(tree.day_path(feed, day))
    marker = Receipt.read(partition_dir)
    if marker is None or marker.writer != writer_id:
        broadcasts_marker = Receipt.read(folders.locate(BROADCASTS.day_path(feed, day)))
        marker = Receipt(
            source=source,
            parts=len(staged_files),
            generation=marker.generation + 1 if marker else 0,
            describes=(
                broadcasts_marker.generation
                if broadcasts_marker and tree.name == INDEX.name
                else None
            ),
            writer=writer_id,
            n_rows=sum(staged_file["n_rows"] for staged_file in staged_files),
            distance_m=sum(
                (staged_file["distance_m"] for staged_file in staged_files), 0.0
            ),
        )
        storage.make_folder(partition_dir)
        for staged_file, file_name in zip(staged_files, marker.file_names):
            storage.move_file_idempotent(
                staged_file["location"], f"{partition_dir}/{file_name}"
            )
        storage.write_json(f"{partition_dir}/{COMMIT_MARKER_FILE}", asdict(marker))
    if not keep_replaced:
        _truncate_stale_parts(partition_dir, tree, marker)
    yield (day,)


def _truncate_stale_parts(partition_dir: str, tree: LakeTable, marker: Receipt) -> None:
    sink = pa.BufferOutputStream()
    current_files = set(marker.file_names)
    write_batches(sink, tree.stored_as, [])
    empty_parquet = sink.getvalue()
    for part in storage.list_children(partition_dir):
        is_stale = (
            part.base_name.startswith("part-") and part.base_name not in current_files
        )
        if is_stale and part.size != empty_parquet.size:
            with storage.atomic_file(f"{partition_dir}/{part.base_name}") as stream:
                stream.write(empty_parquet)
