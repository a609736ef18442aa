"""End-to-end fetch and convert jobs: date range loads, refreshes and backfills.

Downloads that may be deleted are staged in a per-run work folder, and only the retained files are
moved out of it. As a result, nothing is ever deleted from the raw folders.
"""

import datetime
import posixpath
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    struct,
    substring_index,
    when,
)

from wakeline.operators.slices import repartition_across_cores
from wakeline.plans.audit import read_daily_totals, fill_nulls_with_zero
from wakeline.plans.convert import CONVERTED, convert_archives
from wakeline.plans.fetch import (
    DEFAULT_BASE_URL,
    fetch_manifest,
    build_single_run,
    to_manifest,
)
from wakeline.scratch import checkpoint
from wakeline.sources import storage
from wakeline.sources.folders import DataFolders, map_files, run_tasks
from wakeline.sources.lake import FEED_DAY_KEYS, Lake
from wakeline.sources.publisher import Publisher, WebPublisher

_TOTAL_COLUMNS = ("n_broadcasts", "n_vessels", "distance_m")


def run_manifest(
    manifest: DataFrame,
    data_dir: str,
    publisher: Publisher,
    delete_downloads: bool = False,
) -> DataFrame:
    """Fetch and convert the manifest's archives, and report each day's outcome and stored totals.

    ``http_status`` and ``error`` explain failures. ``delete_downloads`` does not affect outcomes:
    it deletes a download once its broadcasts and index are written, unless it replaces an existing
    file.
    """
    lake = Lake(manifest.sparkSession, data_dir)
    if delete_downloads:
        with storage.work_folder(lake.folders.root) as staging_dir:
            staging = DataFolders.at(staging_dir)
            fetched = fetch_manifest(manifest, data_dir, publisher, into=staging)
            downloads = _convert_fetched(
                fetched.filter("outcome = 'downloaded'"), staging, lake
            )
            _move_downloads(
                downloads,
                staging,
                lake,
                when(~_is_converted(), col("path")),
                if_taken=col("path"),
            )
        outcomes = downloads.union(
            _convert_fetched(
                fetched.filter("outcome != 'downloaded'"), lake.folders, lake
            )
        )
    else:
        outcomes = _convert_fetched(
            fetch_manifest(manifest, data_dir, publisher), lake.folders, lake
        )
    totals = [when(_is_converted(), col(name)).alias(name) for name in _TOTAL_COLUMNS]
    return _with_totals(outcomes, lake).select(
        *FEED_DAY_KEYS,
        "fetch_outcome",
        "convert_outcome",
        *totals,
        "http_status",
        "error",
    )


def run_dates(
    spark: SparkSession,
    start: datetime.date,
    end: datetime.date,
    data_dir: str,
    base_url: str = DEFAULT_BASE_URL,
    force: bool = False,
    delete_downloads: bool = False,
    publisher: Publisher | None = None,
) -> DataFrame:
    """Fetch and convert an inclusive date range into one data folder."""
    manifest = to_manifest(build_single_run(spark, start, end, base_url, force))
    return run_manifest(
        manifest, data_dir, publisher or WebPublisher(), delete_downloads
    )


def refresh(manifest: DataFrame, data_dir: str, publisher: Publisher) -> DataFrame:
    """Refetch every day in the manifest into an existing lake and report the action taken per day.

    A new file is validated before it overwrites a partition, so its ``action`` is ``written`` or
    ``rejected``; all other stored days are ``untouched``. Only written days are read back. Totals
    for the other days come from their receipts.
    """
    lake = Lake(manifest.sparkSession, data_dir)
    receipts = lake.receipts(lake.days()).filter("n_broadcasts > 0")
    previous_totals = checkpoint(
        receipts.select(*FEED_DAY_KEYS, struct(*_TOTAL_COLUMNS).alias("before"))
    )
    fetched = fetch_manifest(
        manifest.withColumn("force_fetch", lit(True)), data_dir, publisher
    )
    outcomes = _convert_fetched(
        fetched.filter("outcome = 'downloaded'"), lake.folders, lake
    )
    action = (
        when(_is_converted(), "written")
        .when(col("convert_outcome").isNotNull(), "rejected")
        .otherwise("untouched")
    )
    totals = {
        name: when(_is_converted(), col(name)).otherwise(col("before")[name])
        for name in _TOTAL_COLUMNS
    }
    report = (
        previous_totals.join(_with_totals(outcomes, lake), FEED_DAY_KEYS, "full")
        .withColumns(
            {"action": action, "n_before": col("before.n_broadcasts"), **totals}
        )
        .select(*FEED_DAY_KEYS, "action", "n_before", *_TOTAL_COLUMNS)
    )
    return fill_nulls_with_zero(report, ["n_before", *_TOTAL_COLUMNS])


def backfill(
    manifest: DataFrame,
    data_dir: str,
    publisher: Publisher,
    delete_downloads: bool = False,
) -> DataFrame:
    """Fetch and convert only the manifest days that have no broadcasts, and report their outcomes.

    Existing archives are never modified. Invalid downloads are moved to ``quarantine/<year>/``.
    Valid ones are deleted if ``delete_downloads`` is set, and otherwise moved to ``raw/<year>/``,
    or to ``backfill/<year>/`` on a name conflict. ``kept_bytes`` is the size of the retained file.
    """
    lake = Lake(manifest.sparkSession, data_dir)
    missing_days = lake.receipts(manifest).filter("n_broadcasts = 0")
    gaps = checkpoint(manifest.join(missing_days, FEED_DAY_KEYS, "left_semi"))
    is_retained = ~(_is_converted() & lit(delete_downloads))

    def build_target_path(folder_if_valid: str) -> Column:
        folder = when(_is_converted(), folder_if_valid).otherwise("quarantine")
        return when(
            is_retained,
            concat_ws("/", "feed", folder, substring_index("path", "/", -2)),
        )

    with storage.work_folder(lake.folders.root) as staging_dir:
        staging = DataFolders.at(staging_dir)
        outcomes = _convert_fetched(
            fetch_manifest(gaps, staging_dir, publisher), staging, lake
        )
        downloads = outcomes.filter("fetch_outcome = 'downloaded'")
        _move_downloads(
            downloads,
            staging,
            lake,
            build_target_path("raw"),
            if_taken=build_target_path("backfill"),
        )
    return _with_totals(outcomes, lake).select(
        *FEED_DAY_KEYS,
        "http_status",
        coalesce("convert_outcome", lit("unavailable")).alias("outcome"),
        "error",
        when(is_retained, col("size_bytes")).alias("kept_bytes"),
        "n_broadcasts",
        "n_vessels",
    )


def backfill_dates(
    spark: SparkSession,
    start: datetime.date,
    end: datetime.date,
    data_dir: str,
    base_url: str = DEFAULT_BASE_URL,
    delete_downloads: bool = False,
    publisher: Publisher | None = None,
) -> DataFrame:
    """Backfill the missing days in one data folder's lake over an inclusive date range."""
    manifest = to_manifest(build_single_run(spark, start, end, base_url, force=False))
    return backfill(manifest, data_dir, publisher or WebPublisher(), delete_downloads)


def _is_converted() -> Column:
    return col("convert_outcome").eqNullSafe(CONVERTED)


def _convert_fetched(fetched: DataFrame, folders: DataFolders, lake: Lake) -> DataFrame:
    """Convert the fetched files and add each day's ``convert_outcome`` and any ``error``."""
    fetch_failed = col("fetch_outcome") == "failed"
    fetched = fetched.withColumnRenamed("outcome", "fetch_outcome")
    status = convert_archives(
        fetched.filter(~fetch_failed), folders, lake, overrule=True
    )
    status_text = coalesce(concat(lit("status "), "http_status"), lit("no answer"))
    fetch_error = when(fetch_failed, concat(lit("the publisher gave "), status_text))
    outcomes = status.select("path", col("outcome").alias("convert_outcome"), "error")
    return fetched.join(outcomes, "path", "left").withColumn(
        "error", coalesce("error", fetch_error)
    )


def _with_totals(outcomes: DataFrame, lake: Lake) -> DataFrame:
    """Add daily totals, reading only the converted days back from the lake."""
    totals = read_daily_totals(
        lake, checkpoint(outcomes.filter(_is_converted()).select(*FEED_DAY_KEYS))
    )
    return fill_nulls_with_zero(
        outcomes.join(totals, FEED_DAY_KEYS, "left"), _TOTAL_COLUMNS
    )


def _move_downloads(
    downloads: DataFrame,
    staging: DataFolders,
    lake: Lake,
    target: Column,
    if_taken: Column,
) -> None:
    """Move each staged download to ``target``, or to ``if_taken`` if its raw path already exists.

    Downloads with a null destination are not moved.
    """
    folders = lake.folders

    def move_download(
        path: str, usual: str | None, other: str | None
    ) -> Iterator[tuple]:
        destination = (
            usual if storage.file_size(folders.locate(path)) is None else other
        )
        if destination and storage.file_size(staging.locate(path)) is not None:
            storage.make_folder(posixpath.dirname(folders.locate(destination)))
            storage.move_file(staging.locate(path), folders.locate(destination))
            yield (destination,)

    moves = downloads.select("path", target.alias("usual"), if_taken.alias("other"))
    run_tasks(map_files(repartition_across_cores(moves), move_download, "path string"))
