"""Tests for how the streaming jobs handle late data, crashes and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, lit, sequence

from tests.builders import (
    at,
    make_bbox_ring,
    create_broadcasts_df,
    csv_bytes,
    get_file_mtimes,
    report,
    create_reports_df,
    write_files,
    make_zone,
    create_zones_df,
    zstd_bytes,
)
from tests.compare import to_dicts
from wakeline.streaming.alerts import SilenceAlerts, ZoneAlerts
from wakeline.streaming.ingest import ArchiveIngest
from wakeline.streaming.job import ReportJob, read_report_stream
from wakeline.streaming.tables import (
    DistinctReports,
    HourlyTraffic,
    LatestPositions,
    LiveIndex,
)

DAY_S = 86400


def ingest_and_collect(
    job: ReportJob, reports: list[dict], *columns: str
) -> list[tuple]:
    """Append input reports, run the job to completion and return sorted rows of ``columns``."""
    input_dir = f"{job.folder}/inbox"
    create_reports_df(job.spark, reports).coalesce(1).write.mode("append").parquet(
        input_dir
    )
    job.start(read_report_stream(job.spark, input_dir)).awaitTermination()
    return sorted(tuple(row.values()) for row in to_dicts(job.read().select(*columns)))


def test_silence_alerts_are_opened_closed_split_and_retracted(spark, tmp_path):
    job = SilenceAlerts(spark, str(tmp_path))
    columns = ("mmsi", "last_heard", "resumed_at")
    assert ingest_and_collect(job, [report(1, -3600), report(2, 3600)], *columns) == []
    assert ingest_and_collect(job, [report(2, 3601)], *columns) == [
        (1, at(-3600), None)
    ]
    assert ingest_and_collect(
        job, [report(1, 7000), report(1, 5 * DAY_S)], *columns
    ) == [
        (1, at(-3600), at(7000)),
        (1, at(7000), at(5 * DAY_S)),
        (2, at(3601), None),
    ]
    assert ingest_and_collect(job, [report(1, 0), report(1, 2 * DAY_S)], *columns) == [
        (1, at(7000), at(2 * DAY_S)),
        (1, at(2 * DAY_S), at(5 * DAY_S)),
        (2, at(3601), None),
    ]


def test_late_report_corrects_subsequent_zone_events(spark, tmp_path):
    job = ZoneAlerts(
        spark,
        str(tmp_path),
        create_zones_df(
            spark, [make_zone(1, "reserve", make_bbox_ring(19, 9, 21, 11))]
        ),
    )
    in_zone_reports = [report(1, day * DAY_S) for day in (0, 2, 6, 8)]
    assert ingest_and_collect(job, in_zone_reports, "timestamp", "event") == [
        (at(0), "enter")
    ]
    assert ingest_and_collect(
        job, [report(1, 4 * DAY_S, lat=50)], "timestamp", "event"
    ) == [
        (at(0), "enter"),
        (at(4 * DAY_S), "exit"),
        (at(6 * DAY_S), "enter"),
    ]
    assert ingest_and_collect(job, [report(1, 4 * DAY_S)], "timestamp", "event") == [
        (at(0), "enter")
    ]


@pytest.mark.parametrize(
    ("kind", "columns", "expected"),
    [
        (
            LatestPositions,
            ("mmsi", "timestamp", "sog"),
            [(1, at(60), 3.0), (2, at(0), None)],
        ),
        (HourlyTraffic, ("n_reports", "n_vessels"), [(5, 2)]),
        (
            DistinctReports,
            ("mmsi", "timestamp"),
            [(1, at(0)), (1, at(60)), (1, at(60)), (2, at(0))],
        ),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, tmp_path, kind, columns, expected
):
    class CrashingJob(kind):
        def absorb(self, batch, version):
            super().absorb(batch, version)
            raise RuntimeError("stopped before the batch was marked as done")

    with pytest.raises(StreamingQueryException):
        ingest_and_collect(
            CrashingJob(spark, str(tmp_path)), [report(1, 60), report(2)]
        )
    new_reports = [report(1, 0), report(1, 60, sog=3), report("+2.0")]
    assert (
        ingest_and_collect(kind(spark, str(tmp_path)), new_reports, *columns)
        == expected
    )


def test_day_is_overwritten_only_by_valid_archive_whose_name_sorts_later(
    spark, tmp_path
):
    def ingest_archives(row_counts: dict[str, int]) -> list[tuple]:
        for name, n_rows in row_counts.items():
            content = zstd_bytes(csv_bytes([report(1)] * n_rows)) if n_rows else b""
            write_files(tmp_path / "raw/2025", {f"{name}.zst": content})
        ingest = ArchiveIngest(spark, str(tmp_path))
        ingest.start().awaitTermination()
        return sorted(ingest.days().select("path", "n_broadcasts").collect())

    ingest_archives({"2025-01-01 b": 1, "2025-01-02 b": 2})
    first_day_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path / "parquet").items()
        if "01-01" in path
    }
    assert ingest_archives(
        {"2025-01-01 a": 3, "2025-01-01 c": 0, "2025-01-02 c": 4}
    ) == [
        ("./raw/2025/2025-01-01 b.zst", 1),
        ("./raw/2025/2025-01-02 c.zst", 4),
    ]
    assert first_day_mtimes.items() <= get_file_mtimes(tmp_path / "parquet").items()
    outcomes = [
        row.outcome for row in ArchiveIngest(spark, str(tmp_path)).status().collect()
    ]
    assert sorted(outcomes) == [
        "bad_archive",
        "converted",
        "converted",
        "superseded",
        "superseded",
    ]


def test_ingests_batch_with_only_an_underscore_prefixed_archive(spark, tmp_path):
    ingest = ArchiveIngest(spark, f"{tmp_path}/*")
    ingest.start().awaitTermination()
    archive = zstd_bytes(csv_bytes([report(1)]))
    write_files(tmp_path, {"b:1/raw/2025/_ais-2025-01-02.csv.zst": archive})
    ingest.start().awaitTermination()
    assert ingest.lake.broadcasts().select("feed", "mmsi").collect() == [("b:1", 1)]


def test_ingest_replay_after_crash_does_not_rewrite_files(spark, tmp_path, monkeypatch):
    def crash(*args):
        raise RuntimeError("stopped after the lake was written")

    write_files(
        tmp_path, {"raw/2025/2025-01-01.zst": zstd_bytes(csv_bytes([report(1)]))}
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("wakeline.sources.commits.AppendTable.append", crash)
        ArchiveIngest(spark, str(tmp_path)).start().awaitTermination()
    mtimes_before = get_file_mtimes(tmp_path / "parquet")
    ingest = ArchiveIngest(spark, str(tmp_path))
    ingest.start().awaitTermination()
    assert mtimes_before and get_file_mtimes(tmp_path / "parquet") == mtimes_before
    assert [row.outcome for row in ingest.status().collect()] == ["converted"]


@pytest.mark.parametrize("kind", [LiveIndex, DistinctReports, SilenceAlerts])
def test_single_vessel_batch_avoids_full_history_scan(spark, tmp_path, rows_read, kind):
    job = kind(spark, str(tmp_path))
    vessel_df = create_broadcasts_df(spark, [report(7)])
    n_vessels = 60_000
    fleet_df = vessel_df.withColumn("mmsi", explode(sequence(lit(1), lit(n_vessels))))
    spark.conf.set("parquet.page.row.count.limit", "500")
    try:
        job.absorb(job.prepare(fleet_df), 0)
    finally:
        spark.conf.unset("parquet.page.row.count.limit")
    assert rows_read(lambda: job.absorb(job.prepare(vessel_df), 1)) < n_vessels / 10
    assert job.read().count() == (0 if kind is SilenceAlerts else n_vessels)
