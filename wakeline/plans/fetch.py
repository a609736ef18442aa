"""Plan and run downloads of daily archives into the raw folders."""

import datetime
import hashlib
from collections.abc import Iterator
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    day,
    explode,
    format_string,
    length,
    lit,
    month,
    sequence,
    sha2,
    substring,
    unix_date,
    when,
)

from wakeline.operators.lookups import join_lookup
from wakeline.operators.slices import repartition_across_cores
from wakeline.scratch import checkpoint, require_shared_location
from wakeline.sources import storage
from wakeline.sources.folders import SINGLE_FEED, DataFolders, map_files
from wakeline.sources.publisher import Publisher, TablePublisher, WebPublisher

# Public base URL and file name formats. Archives are ZIP before FIRST_ZSTD_YEAR, zstd from then on.
DEFAULT_BASE_URL = "https://coast.noaa.gov/htdata/CMSP/AISDataHandler"
FIRST_ZSTD_YEAR = 2025
ZIP_NAME = "AIS_%04d_%02d_%02d.zip"
ZSTD_NAME = "ais-%04d-%02d-%02d.csv.zst"


def build_single_run(
    spark: SparkSession,
    start: datetime.date,
    end: datetime.date,
    base_url: str,
    force: bool,
) -> DataFrame:
    """Build the one-row ``runs`` table that ``to_manifest`` expects for a single-feed fetch."""
    run_config = {
        "feed": SINGLE_FEED,
        "base_url": base_url,
        "start_date": start,
        "end_date": end,
        "force_fetch": force,
    }
    return spark.range(1).select(
        *(lit(value).alias(name) for name, value in run_config.items())
    )


def to_manifest(runs: DataFrame) -> DataFrame:
    """Explode each feed's inclusive date range into one row per requested archive."""
    start_day = unix_date("start_date")
    end_day = unix_date("end_date")
    year = F.year("date")
    date_parts = year, month("date"), day("date")
    file_name = when(
        year < FIRST_ZSTD_YEAR, format_string(ZIP_NAME, *date_parts)
    ).otherwise(format_string(ZSTD_NAME, *date_parts))
    return (
        runs.withColumn(
            "epoch_day",
            explode(when(start_day <= end_day, sequence(start_day, end_day))),
        )
        .withColumn("date", date_from_unix_date("epoch_day"))
        .withColumns({"year": year, "file_name": file_name})
        .select(
            "feed",
            "date",
            "year",
            "file_name",
            concat_ws("/", "base_url", "year", "file_name").alias("url"),
            concat_ws("/", "feed", lit("raw"), "year", "file_name").alias("path"),
            "force_fetch",
        )
    )


def _fetch_reason() -> Column:
    return when(col("size_bytes").isNull(), "missing").when(
        col("force_fetch"), "forced"
    )


def find_pending_downloads(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the manifest entries that are missing from ``listing`` or have ``force_fetch`` set."""
    return (
        manifest.join(listing.select("path", "size_bytes"), "path", "left")
        .select("feed", "date", "url", "path", _fetch_reason().alias("reason"))
        .filter(col("reason").isNotNull())
    )


def fetch_manifest(
    manifest: DataFrame,
    data_dir: str,
    publisher: Publisher,
    into: DataFolders | None = None,
) -> DataFrame:
    """Download the manifest's missing or forced archives and return the status of every day.

    ``outcome`` is ``skipped``, ``downloaded`` or ``failed``. A failure preserves any existing file
    and does not affect other days. Writes are atomic, so a restart fetches only what is missing.
    Files are written to the raw folders of ``into`` if given, otherwise to those of ``data_dir``.
    """
    folders = DataFolders.at(require_shared_location(manifest.sparkSession, data_dir))

    def get_file_size(path: str) -> Iterator[tuple]:
        yield path, storage.file_size(folders.locate(path))

    paths = repartition_across_cores(manifest.select("path"))
    listing = checkpoint(
        map_files(paths, get_file_size, "path string, size_bytes bigint")
    )
    responses = checkpoint(
        publisher.download(find_pending_downloads(manifest, listing), into or folders)
    ).select(
        "path",
        "http_status",
        col("size_bytes").alias("new_bytes"),
        lit(True).alias("asked"),
    )
    outcome = (
        when(col("asked").isNull(), "skipped")
        .when(col("http_status") == HTTPStatus.OK.value, "downloaded")
        .otherwise("failed")
    )
    size = coalesce("new_bytes", "size_bytes").alias("size_bytes")
    return (
        manifest.join(listing, "path")
        .join(responses, "path", "left")
        .select("feed", "date", "path", outcome.alias("outcome"), "http_status", size)
    )


def fetch_dates(
    spark: SparkSession,
    start: datetime.date,
    end: datetime.date,
    data_dir: str,
    base_url: str = DEFAULT_BASE_URL,
    force: bool = False,
    publisher: Publisher | None = None,
) -> DataFrame:
    """Fetch an inclusive date range from ``<base_url>/<year>/`` into one data folder."""
    manifest = to_manifest(build_single_run(spark, start, end, base_url, force))
    return fetch_manifest(manifest, data_dir, publisher or WebPublisher())


def with_checksums(files: DataFrame, data_dir: str) -> DataFrame:
    """Add the ``sha256`` checksum of the file at each ``path``; null where ``size_bytes`` is null."""
    folders = DataFolders.at(data_dir)

    def compute_checksum(path: str) -> Iterator[tuple]:
        with storage.open_file(folders.locate(path)) as stream:
            yield path, hashlib.file_digest(stream, "sha256").hexdigest()

    existing_paths = repartition_across_cores(
        files.filter(col("size_bytes").isNotNull()).select("path")
    )
    checksums = map_files(
        existing_paths, compute_checksum, "path string, sha256 string"
    )
    return files.join(checksums, "path", "left").select(*files.columns, "sha256")


def compare_with_publisher(
    manifest: DataFrame, local_files: DataFrame, publisher: TablePublisher
) -> DataFrame:
    """Check whether each manifest archive in ``local_files`` still matches the publisher's copy.

    Only sizes and digests are joined. Where the local file is shorter, the remote content is read
    again to hash a prefix of the same length, which detects truncation.
    """

    def size_and_digest_columns(side: str) -> list[Column]:
        size = length("content").cast("long")
        digest = sha2("content", 256)
        return [size.alias(f"{side}_bytes"), digest.alias(f"{side}_digest")]

    remote_files = publisher.bodies()
    comparison = checkpoint(
        manifest.join(
            local_files.select("path", *size_and_digest_columns("local")), "path"
        ).join(
            remote_files.select("url", *size_and_digest_columns("remote")),
            "url",
            "left",
        )
    )
    shorter_files = comparison.filter("local_bytes < remote_bytes").select(
        "url", "path", "local_bytes"
    )
    prefix = substring("content", 1, col("local_bytes").cast("int"))
    prefix_digests = join_lookup(remote_files, shorter_files, ["url"]).select(
        "path", sha2(prefix, 256).alias("head")
    )
    state = (
        when(col("remote_bytes").isNull(), "unavailable")
        .when(col("local_digest") == col("remote_digest"), "same")
        .when(col("local_digest") == col("head"), "truncated")
        .otherwise("changed")
    )
    return comparison.join(prefix_digests, "path", "left").select(
        "feed", "date", "path", state.alias("state"), "local_bytes", "remote_bytes"
    )
