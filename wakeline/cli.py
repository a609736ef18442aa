"""Command-line interface. Run with ``python -m wakeline <command>`` or ``spark-submit``."""

import argparse
import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, exists

from wakeline.plans import audit, convert, fetch, run
from wakeline.scratch import require_shared_location, write_and_read
from wakeline.session import build_session
from wakeline.sources.folders import DataFolders
from wakeline.sources.lake import Lake
from wakeline.streaming.ingest import ArchiveIngest

_MAX_FAILURES_SHOWN = 50
# Report columns that hold the status of a date or file, and the values that are not failures.
_OUTCOME_COLUMNS = (
    "outcome",
    "fetch_outcome",
    "convert_outcome",
    "found",
    "consistent",
)
_NON_FAILURE_OUTCOMES = (
    "downloaded",
    "skipped",
    "converted",
    "complete",
    "index_missing",
    "missing",
    "true",
)

_OPTIONS = {
    "--start-date": {
        "type": datetime.date.fromisoformat,
        "required": True,
        "help": "first day",
    },
    "--end-date": {
        "type": datetime.date.fromisoformat,
        "required": True,
        "help": "last day",
    },
    "--base-url": {
        "default": fetch.DEFAULT_BASE_URL,
        "help": "the publisher's address",
    },
    "--force": {
        "action": "store_true",
        "help": "download files that are already there",
    },
    "--delete-raw": {
        "action": "store_true",
        "help": "delete new downloads once converted",
    },
    "--year": {
        "type": int,
        "help": "the raw year folder to read; all of them by default",
    },
    "--every": {"help": "keep watching at an interval, such as '10 minutes'"},
}
_DATE_RANGE_OPTIONS = ("--start-date", "--end-date", "--base-url")


def _fetch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Download a range of daily archives."""
    dates = args.start_date, args.end_date
    return fetch.fetch_dates(spark, *dates, args.data_dir, args.base_url, args.force)


def _convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert downloaded archives into the lake."""
    return convert.convert_folders(spark, args.data_dir, args.year)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Download a range of daily archives and convert them."""
    job_args = args.start_date, args.end_date, args.data_dir, args.base_url
    return run.run_dates(spark, *job_args, args.force, args.delete_raw)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Download and convert the days of a range that the lake lacks."""
    job_args = args.start_date, args.end_date, args.data_dir, args.base_url
    return run.backfill_dates(spark, *job_args, args.delete_raw)


def _resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Finish a conversion that stopped part way."""
    return convert.resume_conversion(spark, args.data_dir, args.year)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert the archives that have landed since the last time."""
    ingest = ArchiveIngest(spark, args.data_dir)
    ingest.start(args.every).awaitTermination()
    return ingest.status()


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check that the stored index agrees with the stored broadcasts."""
    lake = Lake(spark, args.data_dir)
    return audit.check_index(lake.broadcasts(), lake.index())


_COMMANDS: dict[str, tuple[Callable[..., DataFrame], Sequence[str]]] = {
    "fetch": (_fetch, [*_DATE_RANGE_OPTIONS, "--force"]),
    "convert": (_convert, ["--year"]),
    "run": (_run, [*_DATE_RANGE_OPTIONS, "--force", "--delete-raw"]),
    "backfill": (_backfill, [*_DATE_RANGE_OPTIONS, "--delete-raw"]),
    "resume": (_resume, ["--year"]),
    "ingest": (_ingest, ["--every"]),
    "audit": (_audit, []),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, write its full report, and print a summary."""
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Keep a lake of AIS reports."
    )
    parser.add_argument(
        "--data-dir", default="data", help="a data folder, or '<root>/*' for many"
    )
    parser.add_argument(
        "--report", help="a new folder for the report; by default in _reports/"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    job, _ = _COMMANDS[args.command]
    spark = SparkSession.getActiveSession() or build_session()
    name = f"{args.command}-{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S.%f}"
    default_report_dir = f"{DataFolders.at(args.data_dir).root}/_reports/{name}"
    report_dir = require_shared_location(spark, args.report or default_report_dir)
    _summarise(write_and_read(job(spark, args), report_dir))
    print(f"The whole report is in {report_dir}")


def _summarise(report_df: DataFrame) -> None:
    """Print row counts by outcome and the first failed rows."""
    outcome_cols = [name for name in _OUTCOME_COLUMNS if name in report_df.columns]
    for *values, count in (
        report_df.groupBy(*outcome_cols).count().orderBy(*outcome_cols).collect()
    ):
        print(
            f"{count:>8}",
            *(f"{name}={value}" for name, value in zip(outcome_cols, values)),
        )
    outcomes = array(*(col(name).cast("string") for name in outcome_cols))
    failures_df = report_df.filter(
        exists(outcomes, lambda outcome: ~outcome.isin(*_NON_FAILURE_OUTCOMES))
    )
    if not failures_df.isEmpty():
        failures_df.orderBy("date").show(_MAX_FAILURES_SHOWN, truncate=False)
