"""Discover daily archives and extract them into a table of raw string records.

Neither ZIP nor zstd is splittable, so one task streams each archive, in bounded memory,
into a Parquet table in the shared folder. Everything after that single pass runs in parallel,
and validation and conversion are guaranteed to see the same bytes.
"""

import csv
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    split_part,
    substring_index,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.operators.lookups import join_lookup
from wakeline.schema import LEGACY_HEADERS, RECORD_COLUMNS
from wakeline.scratch import checkpoint, scratch_path
from wakeline.sources import storage
from wakeline.sources.folders import DataFolders, list_feeds, list_raw_files
from wakeline.sources.geoparquet import FAST_WRITE_OPTIONS, write_part

_ARCHIVE_PATH_PATTERN = r"\A[^/]+/raw/[0-9]{4}/[^/]*\.(zip|zst)\z"
# A parser block must fit the longest record. The next size up would overflow a 32-bit offset.
_BLOCK_SIZES = (4 << 20, 16 << 20, 64 << 20, 256 << 20, 1 << 30)
_ARCHIVE_BYTES_PER_TASK = 32 << 20
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_RECORD_SCHEMA = pa.schema(dict.fromkeys(["path", *RECORD_COLUMNS], pa.string()))
_VALIDATION_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["path", "fault", "error"], pa.string())
)


class ArchiveFault(Exception):
    """An archive cannot be converted. ``outcome`` is the error type and ``reason`` the message."""

    def __init__(self, outcome: str, reason: str):
        super().__init__(outcome, reason)
        self.outcome, self.reason = outcome, reason


class StorageFailure(Exception):
    """A storage read failed. The task must be retried; this does not imply a corrupt archive."""


class _BlockTooSmall(Exception):
    """A record exceeds the parser's block size. The archive may still be valid."""


class UnpackResult(NamedTuple):
    """Validation results and extracted records returned by ``unpack``."""

    verdicts: DataFrame
    """One row per archive: ``path``, plus ``fault`` and ``error``, both null if it is valid."""
    records: DataFrame
    """``path`` and the 17 string columns, including partial output from archives that failed."""


def extract_feed(path: Column | str) -> Column:
    """Extract the feed name from a path."""
    return substring_index(path, "/", 1)


def extract_file_name(path: Column | str) -> Column:
    """Extract the file name from a path."""
    return substring_index(path, "/", -1)


def select_archives(files: DataFrame) -> DataFrame:
    """Keep the ``.zip`` and ``.zst`` files directly under a ``<feed>/raw/<year>`` folder."""
    return files.filter(col("path").rlike(_ARCHIVE_PATH_PATTERN))


def find_archives(
    spark: SparkSession, folders: DataFolders, year: int | None = None
) -> DataFrame:
    """List the raw archives for one year, or for all years, without opening them."""
    return select_archives(list_raw_files(list_feeds(spark, folders), folders, year))


def describe_archives(files: DataFrame) -> DataFrame:
    """Return metadata for the listed archives, numbered by file name within each feed and year."""
    folder_window = Window.partitionBy("feed", "year").orderBy("file_name")
    return (
        select_archives(files)
        .select(
            "path",
            extract_feed("path").alias("feed"),
            split_part("path", lit("/"), lit(3)).try_cast("int").alias("year"),
            extract_file_name("path").alias("file_name"),
            "size_bytes",
        )
        .withColumn("position", row_number().over(folder_window))
    )


def unpack(archives: DataFrame, folders: DataFolders) -> UnpackResult:
    """Read each listed archive in full, detecting its format from its extension and CSV header."""
    spark = archives.sparkSession
    staging_path = scratch_path(spark, "records")
    storage.make_folder(staging_path)

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = [
            {"path": path} for batch in batches for path in batch["path"].to_pylist()
        ]
        # Write from Python to avoid sending every row to the JVM within this single task.
        write_part(
            staging_path,
            _RECORD_SCHEMA,
            _iter_record_batches(results, folders),
            FAST_WRITE_OPTIONS,
        )
        yield pa.RecordBatch.from_pylist(results, _VALIDATION_RESULT_SCHEMA)

    archives = checkpoint(archives.select("path", "size_bytes"))
    n_archives, total_bytes = archives.agg(
        count("*"), zeroifnull(F.sum("size_bytes"))
    ).first()
    n_tasks = max(
        spark.sparkContext.defaultParallelism, total_bytes // _ARCHIVE_BYTES_PER_TASK
    )
    repartitioned_df = archives.repartition(max(1, min(n_archives, n_tasks)))
    results = checkpoint(
        repartitioned_df.mapInArrow(
            unpack_partition, from_arrow_schema(_VALIDATION_RESULT_SCHEMA)
        )
    )
    reader = spark.read.schema(from_arrow_schema(_RECORD_SCHEMA))
    return UnpackResult(
        results, reader.parquet(storage.to_escaped_spark_path(staging_path))
    )


def read_records(archives: DataFrame, folders: DataFolders) -> DataFrame:
    """Read raw records from the listed archives, excluding all rows from any that failed."""
    validation_results, records = unpack(archives, folders)
    failed_archives = validation_results.filter(col("fault").isNotNull()).select("path")
    return join_lookup(records, failed_archives, ["path"], "left_anti")


def _iter_record_batches(
    validation_results: list[dict], folders: DataFolders
) -> Iterator[pa.RecordBatch]:
    """Yield each archive's record batches, updating its validation result in place on failure."""
    for result in validation_results:
        try:
            for batch in _read_archive(folders.locate(result["path"])):
                columns = [pa.repeat(result["path"], len(batch)), *batch.columns]
                yield pa.RecordBatch.from_arrays(columns, schema=_RECORD_SCHEMA)
        except ArchiveFault as fault:
            result.update(fault=fault.outcome, error=fault.reason)


def _read_archive(location: str) -> Iterator[pa.RecordBatch]:
    try:
        yield from _read_with_adaptive_block_size(location)
    except ArchiveFault as fault:
        if fault.outcome in ("bad_header", "bad_row"):
            # Archive corruption can surface as a CSV error, so read to the end to rule it out.
            with _open_csv(location) as stream:
                while stream.read(_BLOCK_SIZES[0]):
                    pass
        raise


def _read_with_adaptive_block_size(location: str) -> Iterator[pa.RecordBatch]:
    """Read an archive, retrying with larger blocks as needed and skipping rows already yielded."""
    n_yielded = 0
    for block_bytes in _BLOCK_SIZES:
        with suppress(_BlockTooSmall), _open_csv(location) as stream:
            n_read = 0
            for batch in _parse_csv(stream, block_bytes):
                if n_read + len(batch) > n_yielded:
                    yield batch[n_yielded - n_read :]
                    n_yielded = n_read + len(batch)
                n_read += len(batch)
            return
    raise ArchiveFault("too_large", "a record of over 1 GiB cannot be stored")


class _StoredFile(io.RawIOBase):
    """File wrapper that distinguishes storage read errors from decompression errors."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.seek = file.seek
        self.tell = file.tell
        self.seekable = file.seekable
        self.readable = file.readable

    def readinto(self, buffer: bytearray) -> int:
        if self._file.tell() >= self._file.size():
            return 0
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageFailure(str(error)) from error


@contextmanager
def _open_csv(location: str) -> Iterator[BinaryIO]:
    """Open the CSV in an archive: all frames of a zstd file, or the first CSV member of a ZIP."""
    with storage.open_file(location) as file:
        if file.size() == 0:
            raise ArchiveFault("bad_archive", "the file is empty")
        try:
            if location.endswith(".zst"):
                compressed_file = pa.PythonFile(_StoredFile(file), mode="r")
                yield io.BufferedReader(
                    pa.CompressedInputStream(compressed_file, "zstd")
                )
            elif location.endswith(".zip"):
                zip_file = zipfile.ZipFile(_StoredFile(file))
                csv_members = [
                    member
                    for member in zip_file.infolist()
                    if member.filename.endswith(".csv")
                ]
                if not csv_members:
                    raise ArchiveFault("no_csv", "no member's name ends in .csv")
                yield zip_file.open(csv_members[0])
            else:
                raise ArchiveFault(
                    "bad_archive", "the name ends in neither .zip nor .zst"
                )
        except _CORRUPTION_ERRORS as error:
            raise ArchiveFault(
                "bad_archive", str(error) or type(error).__name__
            ) from error


def _read_header(stream: BinaryIO) -> tuple[int, list[int]]:
    """Parse the header and return its field count and the index of each record column."""
    line = stream.readline()
    while line in (b"\n", b"\r\n"):
        line = stream.readline()
    csv.field_size_limit(max(len(line), csv.field_size_limit()))
    try:
        header = next(csv.reader([line.decode("utf-8-sig", errors="replace")]))
    except csv.Error as error:
        raise ArchiveFault("bad_header", str(error)) from error
    required_columns = (
        LEGACY_HEADERS.values() if LEGACY_HEADERS["mmsi"] in header else RECORD_COLUMNS
    )
    if missing := [name for name in required_columns if name not in header]:
        raise ArchiveFault("bad_header", f"missing columns: {', '.join(missing)}")
    try:
        line.decode()
    except UnicodeDecodeError as error:
        raise ArchiveFault("bad_row", "the header line is not UTF-8") from error
    return len(header), [header.index(name) for name in required_columns]


def _parse_csv(stream: BinaryIO, block_bytes: int) -> Iterator[pa.RecordBatch]:
    n_fields, column_indices = _read_header(stream)
    if not stream.peek(1):
        return
    fields = [str(index) for index in range(n_fields)]
    try:
        for batch in arrow_csv.open_csv(
            stream,
            arrow_csv.ReadOptions(
                column_names=fields, block_size=block_bytes, use_threads=False
            ),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(fields, pa.string()),
                strings_can_be_null=True,
                null_values=[""],
            ),
        ):
            yield batch.select(column_indices)
    except pa.ArrowInvalid as error:
        if str(error).startswith("straddling object"):
            raise _BlockTooSmall from error
        raise ArchiveFault("bad_row", str(error)) from error
