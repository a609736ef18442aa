"""Data folder layout and per-file operations that run on the executors.

A data folder holds ``raw/<year>/`` and ``parquet/``. Every job takes either one such folder or
``<root>/*``, which means one folder per feed under a root, all handled by the same Spark plan.
"""

import os
import posixpath
import warnings
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.scratch import require_shared_location
from wakeline.sources import storage

SINGLE_FEED = "."


@dataclass(frozen=True)
class DataFolders:
    """Resolves the ``<feed>/...`` paths stored in tables. A single folder uses the feed ``.``."""

    root: str
    per_feed: bool

    @classmethod
    def at(cls, data_dir: str | os.PathLike) -> "DataFolders":
        """Parse a job's ``data_dir`` argument."""
        location = storage.to_absolute(data_dir)
        return cls(location.removesuffix("/*"), location.endswith("/*"))

    def feeds(self) -> list[str]:
        """Return the feed names from a single listing of the root."""
        return storage.list_subfolders(self.root) if self.per_feed else [SINGLE_FEED]

    def locate(self, path: str) -> str:
        """Resolve a relative path against the root, rejecting paths outside it."""
        normalized_path = posixpath.normpath(path)
        if normalized_path.split("/")[0] in ("", ".."):
            raise ValueError(f"{path!r} lies outside the data folder")
        return f"{self.root}/{normalized_path}"


def map_files(
    files: DataFrame, func: Callable[..., Iterable[tuple]], output_schema: str
) -> DataFrame:
    """Call ``func`` with each row's values on the executors and return the rows it yields.

    Intended for I/O-bound work on one row per file or folder, where Python overhead is negligible.
    A task can run more than once, so ``func`` must be idempotent.
    """
    spark_schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = [
                dict(zip(arrow_schema.names, values))
                for row in zip(*batch.columns)
                for values in func(*(value.as_py() for value in row))
            ]
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return files.mapInArrow(map_partition, spark_schema)


def list_feeds(spark: SparkSession, folders: DataFolders) -> DataFrame:
    """Return one row per ``feed``, so that their contents can be listed in parallel."""
    require_shared_location(spark, folders.root)
    return spark.createDataFrame(
        pa.table({"feed": pa.array(folders.feeds(), pa.string())})
    )


def list_raw_files(
    feeds: DataFrame, folders: DataFolders, year: int | None = None
) -> DataFrame:
    """List ``path`` and ``size_bytes`` of the files directly under one or all year folders.

    Spark's file sources are unsuitable here. They skip empty and hidden files, which must be
    reported or converted, and their glob patterns fail on folder names that contain a colon.
    """

    def list_feed_files(feed: str) -> Iterator[tuple[str, int]]:
        raw_dir = folders.locate(f"{feed}/raw")
        for year_dir in (
            storage.list_subfolders(raw_dir) if year is None else [f"{year:04d}"]
        ):
            for child in storage.list_children(f"{raw_dir}/{year_dir}"):
                if child.is_file:
                    yield f"{feed}/raw/{year_dir}/{child.base_name}", child.size

    return map_files(feeds, list_feed_files, "path string, size_bytes bigint")


def restore_files(files: DataFrame, root: str) -> str:
    """Write each row's ``content`` to its ``path`` under ``root`` and return ``<root>/*``.

    Paths with an empty, ``.`` or ``..`` component are skipped with a warning.
    """
    folders = DataFolders.at(require_shared_location(files.sparkSession, root))

    def write_or_reject(path: str, content: bytes) -> Iterator[tuple[str]]:
        if {"", ".", ".."} & set(path.split("/")):
            yield (path,)
        else:
            with storage.atomic_file(folders.locate(path)) as stream:
                stream.write(content)

    storage.make_folder(folders.root)
    rejected_df = map_files(
        files.select("path", "content"), write_or_reject, "path string"
    )
    n_rejected, example = rejected_df.agg(count("*"), F.min("path")).first()
    if n_rejected:
        warnings.warn(
            f"unsafe paths not restored: {n_rejected}, such as {example!r}",
            stacklevel=2,
        )
    return f"{folders.root}/*"


def run_tasks(df: DataFrame) -> None:
    """Evaluate a DataFrame for its side effects on storage, discarding the output."""
    df.write.format("noop").mode("append").save()
