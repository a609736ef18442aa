"""Validate raw archives and convert the valid ones into the lake.

Date and feed are columns, not loop variables, so a single plan converts any number of archives.
"""

import datetime
import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    instr,
    length,
    lit,
    substring,
    when,
    zeroifnull,
)

from wakeline.functions.parsing import file_date
from wakeline.operators.lookups import join_lookup
from wakeline.plans.load import load_days, rebuild_index
from wakeline.reports.broadcasts import cast_records
from wakeline.reports.quality import count_records
from wakeline.scratch import checkpoint, require_shared_location, scratch_scope
from wakeline.sources import storage
from wakeline.sources.archives import (
    ArchiveFault,
    extract_feed,
    extract_file_name,
    find_archives,
    unpack,
)
from wakeline.sources.folders import SINGLE_FEED, DataFolders
from wakeline.sources.lake import BROADCASTS, FEED_DAY_KEYS, INDEX, Lake

CONVERTED, SUPERSEDED = "converted", "superseded"
_COUNT_COLUMNS = ("n_raw", "n_clean", "n_dropped", "n_mmsi")


@dataclass(frozen=True)
class Conversion:
    """Archives that have been read and validated, and are ready to be written to the lake."""

    status: DataFrame
    """One row per archive: its ``feed``, ``date``, ``outcome``, row counts and ``error``."""
    records: DataFrame

    @property
    def winners(self) -> DataFrame:
        """The ``path``, ``feed`` and ``date`` of the archive selected for each feed and day."""
        return _select_converted(self.status)

    def broadcasts(self, selected: DataFrame) -> DataFrame:
        """Return the typed broadcasts, including ``feed``, for a subset of ``winners``."""
        dated_records = join_lookup(
            self.records, selected.select("path", *FEED_DAY_KEYS), ["path"]
        )
        return cast_records(dated_records, keep=["feed"])

    def against(self, lake: Lake) -> "Conversion":
        """Mark archives as superseded if their day was already loaded from a path that sorts later."""
        receipts = lake.receipts(self.winners).filter(col("source").startswith("raw/"))
        stored_paths = receipts.select(
            *FEED_DAY_KEYS, concat_ws("/", "feed", "source").alias("holder")
        )
        status = mark_superseded(
            self.status.join(stored_paths, FEED_DAY_KEYS, "left"), col("holder")
        )
        return Conversion(checkpoint(status.select(self.status.columns)), self.records)

    def store(self, lake: Lake, selected: DataFrame | None = None) -> None:
        """Overwrite the broadcast and index partitions for ``selected`` (default: all ``winners``)."""
        selected = self.winners if selected is None else selected
        if not selected.isEmpty():
            load_days(lake, self.broadcasts(selected), get_archive_days(selected))


@dataclass(frozen=True)
class ConvertedDay:
    """One archive's output directories and its counts of records with and without a valid id."""

    broadcasts_dir: str
    index_dir: str
    n_kept: int
    n_dropped: int


def _select_converted(status: DataFrame) -> DataFrame:
    return status.filter(col("outcome") == CONVERTED).select("path", *FEED_DAY_KEYS)


def mark_superseded(status: DataFrame, other_path: Column) -> DataFrame:
    """Mark each converted archive as superseded if ``other_path`` sorts after its own path."""
    is_superseded = (col("outcome") == CONVERTED) & (other_path > col("path"))
    updates = dict.fromkeys(_COUNT_COLUMNS) | {
        "outcome": SUPERSEDED,
        "error": concat(lit("the day comes from "), other_path),
    }
    return status.withColumns(
        {
            name: when(is_superseded, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def relative_source_path(path_column: str) -> Column:
    """Return an archive's path relative to its data folder, as recorded in the lake's receipts."""
    return substring(path_column, instr(path_column, "/") + 1, length(path_column))


def with_feed_and_date(archives: DataFrame) -> DataFrame:
    """Add ``feed`` and ``date`` columns, parsed from ``path`` and its file name."""
    return archives.withColumns(
        {"feed": extract_feed("path"), "date": file_date(extract_file_name("path"))}
    )


def get_archive_days(archives: DataFrame) -> DataFrame:
    """Return the ``feed``, ``date`` and ``source`` of selected archives, as lake writes expect."""
    return archives.select(*FEED_DAY_KEYS, relative_source_path("path").alias("source"))


def validate_archives(archives: DataFrame, folders: DataFolders) -> Conversion:
    """Fully validate each archive's file name, container, header, records and timestamps.

    The outcome is the first failure in that order. Among the valid archives for a feed and day,
    the one whose path sorts last is ``converted`` and the others are ``superseded``.
    """
    unpack_results, records = unpack(archives, folders)
    is_undated = col("date").isNull()
    has_bad_times = col("n_bad_time") > 0
    fault = coalesce(
        when(is_undated, "bad_name"), "fault", when(has_bad_times, "bad_time")
    )
    selected_path = F.max(when(fault.isNull(), col("path"))).over(
        Window.partitionBy(*FEED_DAY_KEYS)
    )
    is_selected = col("path") == col("winner")
    error = coalesce(
        when(is_undated, "the file name holds no real day"),
        "error",
        when(
            has_bad_times,
            concat(lit("records with an unreadable time: "), "n_bad_time"),
        ),
        when(~is_selected, concat(lit("the day comes from "), "winner")),
    )
    status = (
        with_feed_and_date(unpack_results)
        .join(count_records(records, "path"), "path", "left")
        .withColumn("winner", selected_path)
        .select(
            "path",
            *FEED_DAY_KEYS,
            coalesce(fault, when(is_selected, CONVERTED), lit(SUPERSEDED)).alias(
                "outcome"
            ),
            *(
                when(is_selected, zeroifnull(name)).alias(name)
                for name in _COUNT_COLUMNS
            ),
            error.alias("error"),
        )
    )
    return Conversion(checkpoint(status), records)


def validate_folders(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> Conversion:
    """Validate the archives in the raw folder for one year, or for all years."""
    folders = DataFolders.at(data_dir)
    return validate_archives(find_archives(spark, folders, year), folders)


def convert_archives(
    archives: DataFrame, folders: DataFolders, lake: Lake, overrule: bool = False
) -> DataFrame:
    """Validate archives, load the selected ones into the lake, and return every archive's status.

    A day already loaded from a path that sorts later is only overwritten if ``overrule`` is set.
    """
    with scratch_scope(lake.spark):
        conversion = validate_archives(archives, folders)
        if not overrule:
            conversion = conversion.against(lake)
        conversion.store(lake)
        return checkpoint(conversion.status)


def convert_archive(
    spark: SparkSession, archive_path: str, data_dir: str
) -> ConvertedDay:
    """Convert a single daily archive from any location into a data folder's lake.

    Raises ``ArchiveFault`` without writing anything if the archive is invalid.
    """
    location = require_shared_location(spark, archive_path)
    size = storage.file_size(location)
    if size is None:
        raise FileNotFoundError(location)
    folder, name = posixpath.split(location)
    listing = spark.range(1).select(
        lit(f"{SINGLE_FEED}/{name}").alias("path"), lit(size).alias("size_bytes")
    )
    lake = Lake(spark, data_dir)
    source_folders = DataFolders(folder, per_feed=False)
    status = convert_archives(listing, source_folders, lake, overrule=True).first()
    if status.outcome != CONVERTED:
        raise ArchiveFault(status.outcome, f"{name}: {status.error}")
    return ConvertedDay(
        broadcasts_dir=lake.folders.locate(
            BROADCASTS.day_path(SINGLE_FEED, status.date)
        ),
        index_dir=lake.folders.locate(INDEX.day_path(SINGLE_FEED, status.date)),
        n_kept=status.n_clean,
        n_dropped=status.n_dropped,
    )


def convert_folders(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Convert the raw archives for one year, or for all years, and return their status.

    Invalid files are reported and produce no rows. A missing or empty folder is a no-op, and
    years can be converted in any order. Raw files are never deleted; a retention job can use the
    status to tell which ones have been loaded successfully.
    """
    lake = Lake(spark, data_dir)
    return convert_archives(
        find_archives(spark, lake.folders, year), lake.folders, lake
    )


def convert_dates(
    spark: SparkSession, start: datetime.date, end: datetime.date, data_dir: str
) -> DataFrame:
    """Convert the archives whose file date is in an inclusive range, without reading any others."""
    lake = Lake(spark, data_dir)
    archives = with_feed_and_date(find_archives(spark, lake.folders))
    return convert_archives(
        archives.filter(col("date").between(start, end)), lake.folders, lake
    )


def convert_manifest(manifest: DataFrame, data_dir: str) -> DataFrame:
    """Convert the existing archives for the days in a manifest, without downloading any.

    Returns each requested day with its source archive's ``path``, or null if none was converted.
    """
    lake = Lake(manifest.sparkSession, data_dir)
    archives = with_feed_and_date(find_archives(lake.spark, lake.folders))
    status = convert_archives(
        archives.join(manifest, FEED_DAY_KEYS, "left_semi"), lake.folders, lake
    )
    return manifest.select(*FEED_DAY_KEYS).join(
        _select_converted(status), FEED_DAY_KEYS, "left"
    )


def resume_conversion(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Resume an interrupted conversion and return each day's prior state in ``found``.

    Complete days are skipped. Days missing only their index are reindexed from the stored
    broadcasts, even if the archive no longer exists. Only the remaining days' archives are read.
    """
    lake = Lake(spark, data_dir)
    archives = checkpoint(
        with_feed_and_date(find_archives(spark, lake.folders, year)).dropna(
            subset="date"
        )
    )
    existing_days = (
        lake.days() if year is None else lake.days().filter(F.year("date") == year)
    )
    days = checkpoint(
        lake.receipts(archives.select(*FEED_DAY_KEYS).union(existing_days).distinct())
    )
    missing_days = days.filter(col("found") == "missing")
    unindexed_days = days.filter(col("found") == "index_missing").select(
        *FEED_DAY_KEYS, "source"
    )
    with scratch_scope(spark):
        conversion = validate_archives(
            archives.join(missing_days, FEED_DAY_KEYS, "left_semi"), lake.folders
        )
        new_days = get_archive_days(conversion.winners)
        lake.replace_days(
            BROADCASTS, conversion.broadcasts(conversion.winners), new_days
        )
        rebuild_index(lake, new_days.unionByName(unindexed_days))
    return days.select(*FEED_DAY_KEYS, "found")
