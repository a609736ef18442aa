"""Tests that the archive queries match a reference that reads and converts each file separately."""

import datetime
import itertools

import pyarrow.parquet as pq
import pytest

from tests.by_hand import Archive, read_archives, wkb_point
from tests.compare import assert_same_rows, run_sql
from wakeline import schema
from wakeline.functions.h3 import h3_cell
from wakeline.plans import queries
from wakeline.statements import render_statement
from wakeline.streaming.queries import incremental_ingest

EMPTY_TOTALS = {"n_broadcasts": 0, "n_vessels": 0, "distance_m": 0.0}


@pytest.fixture(scope="module")
def archives(tables_dir):
    return read_archives(
        pq.read_table(f"{tables_dir}/raw_archives.parquet").to_pylist()
    )


@pytest.fixture(scope="module")
def winners(archives):
    return {
        archive.day: archive for archive in archives if archive.outcome == "converted"
    }


@pytest.fixture(scope="module")
def wanted(tables_dir):
    rows = run_sql(tables_dir, render_statement("local_and_served")).to_pylist()
    return {(row["feed"], row["date"]): row for row in rows}


def with_partition_key(day: tuple, **values) -> dict:
    return {"feed": day[0], "date": day[1], **values}


def test_scan_returns_records_from_all_readable_files(spark, tables_dir, archives):
    expected = [
        {"path": archive.path, **record}
        for archive in archives
        for record in archive.records
    ]
    assert_same_rows(queries.scan_archives(spark, tables_dir), expected)


def test_conversion_status_reports_outcomes_and_counts(spark, tables_dir, archives):
    count_columns = ("n_raw", "n_clean", "n_dropped", "n_mmsi")
    expected = [
        {"path": archive.path}
        | with_partition_key(archive.day, outcome=archive.outcome)
        | {
            name: archive.counts[name] if archive.outcome == "converted" else None
            for name in count_columns
        }
        for archive in archives
    ]
    status_df = queries.conversion_status(spark, tables_dir)
    assert_same_rows(status_df.drop("error"), expected)
    assert all(
        bool(row.error) == (row.outcome != "converted") for row in status_df.collect()
    )


def test_coverage_gaps_group_consecutive_missing_days(
    spark, tables_dir, archives, winners, wanted
):
    days_with_file = {archive.day for archive in archives}
    covered_days = {
        day for day, archive in winners.items() if archive.counts["n_clean"]
    }
    runs = [
        list(run)
        for _, run in itertools.groupby(
            sorted(wanted), lambda day: (day[0], day in covered_days)
        )
    ]
    expected = [
        {
            "feed": run[0][0],
            "gap_start": run[0][1],
            "gap_end": run[-1][1],
            "n_days": len(run),
            "n_days_with_file": len(days_with_file.intersection(run)),
        }
        for run in runs
        if run[0] not in covered_days
    ]
    assert_same_rows(queries.coverage_gaps(spark, tables_dir), expected)


def test_convert_day_stores_broadcasts_from_source_archives(spark, tables_dir, winners):
    expected = [
        {"feed": feed, **row, "geometry": wkb_point(row)}
        for (feed, date), archive in winners.items()
        if date in (datetime.date(2024, 12, 31), datetime.date(2025, 1, 1))
        for row in archive.query("broadcasts")
    ]
    stored_df = queries.convert_day(spark, tables_dir)
    assert_same_rows(stored_df.drop("h3_res15"), expected)
    assert stored_df.filter(~stored_df.h3_res15.eqNullSafe(h3_cell())).isEmpty()


def test_bulk_conversion_matches_per_file_conversion(spark, tables_dir, winners):
    columns = [name for name in schema.INDEX.names if name != "h3_cell_count"]
    expected = [
        {"feed": archive.feed} | {name: row[name] for name in columns}
        for archive in winners.values()
        for row in archive.query("vessel_days")
    ]
    assert_same_rows(
        queries.convert_year(spark, tables_dir).drop("h3_cell_count"), expected
    )


def test_convert_range_converts_requested_days_with_local_archives(
    spark, tables_dir, winners, wanted
):
    expected = []
    for day in wanted:
        archive = winners.get(day)
        totals = (
            archive.totals()
            if archive and archive.counts["n_clean"]
            else dict.fromkeys(EMPTY_TOTALS)
        )
        expected.append(
            with_partition_key(day, path=archive and archive.path, **totals)
        )
    assert_same_rows(queries.convert_range(spark, tables_dir), expected)


def test_run_range_reports_fetch_and_convert_outcomes_per_day(
    spark, tables_dir, wanted
):
    expected = []
    for day, row in wanted.items():
        skip_fetch = row["local"] is not None and not row["force_fetch"]
        content = row["local"] if skip_fetch else row["served"]
        if content is None:
            fetch_outcome = "failed"
            convert_outcome = None
            totals = dict.fromkeys(EMPTY_TOTALS)
        else:
            archive = Archive(row["path"], content)
            fetch_outcome = "skipped" if skip_fetch else "downloaded"
            convert_outcome = archive.outcome
            totals = (
                archive.totals()
                if convert_outcome == "converted"
                else dict.fromkeys(EMPTY_TOTALS)
            )
        expected.append(
            with_partition_key(
                day,
                fetch_outcome=fetch_outcome,
                convert_outcome=convert_outcome,
                **totals,
            )
        )
    assert_same_rows(queries.run_range(spark, tables_dir), expected)


def test_refresh_overwrites_only_days_with_valid_new_archive(
    spark, tables_dir, winners, wanted
):
    downloads = {
        day: Archive(row["path"], row["served"])
        for day, row in wanted.items()
        if row["answer"] == 200
    }
    stored_totals = {
        day: archive.totals()
        for day, archive in winners.items()
        if archive.counts["n_clean"]
    }
    expected = []
    for day in stored_totals.keys() | downloads.keys():
        before = after = stored_totals.get(day, EMPTY_TOTALS)
        action = "rejected" if day in downloads else "untouched"
        if day in downloads and downloads[day].outcome == "converted":
            action, after = "written", downloads[day].totals()
        expected.append(
            with_partition_key(
                day, action=action, n_before=before["n_broadcasts"], **after
            )
        )
    assert_same_rows(queries.forced_refresh(spark, tables_dir), expected)


def test_backfill_requests_exactly_the_days_without_rows(
    spark, tables_dir, winners, wanted
):
    expected = []
    for day, row in wanted.items():
        if day in winners and winners[day].counts["n_clean"]:
            continue
        outcome, kept_bytes, totals = "unavailable", None, EMPTY_TOTALS
        if row["answer"] == 200:
            archive = Archive(row["path"], row["served"])
            outcome = archive.outcome
            kept_bytes = len(row["served"])
            if outcome == "converted":
                kept_bytes, totals = None, archive.totals()
        counts = {name: totals[name] for name in ("n_broadcasts", "n_vessels")}
        status_fields = {
            "http_status": row["answer"],
            "outcome": outcome,
            "kept_bytes": kept_bytes,
        }
        expected.append(with_partition_key(day, **status_fields, **counts))
    report_df = queries.backfill_gaps(spark, tables_dir)
    assert_same_rows(report_df.drop("error"), expected)
    assert all(
        bool(row.error) == (row.outcome != "converted") for row in report_df.collect()
    )


def test_incremental_ingest_matches_batch_conversion(spark, tables_dir, winners):
    expected = [
        with_partition_key(day, path=archive.path, **archive.totals())
        for day, archive in winners.items()
        if archive.counts["n_clean"]
    ]
    assert_same_rows(incremental_ingest(spark, tables_dir), expected)
