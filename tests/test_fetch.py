"""Tests for downloading via the API and the CLI. No test accesses the network."""

import datetime
import io
import urllib.error
import urllib.request
from pathlib import Path

import pytest

from tests.builders import (
    csv_bytes,
    get_file_mtimes,
    report,
    write_files,
    zip_bytes,
    zstd_bytes,
)
from wakeline.cli import main
from wakeline.sources.publisher import WebPublisher


@pytest.fixture
def site(tmp_path_factory):
    """Create a publisher directory with archives for 2024-12-31 and 2025-01-01."""
    archives = {
        "2024/AIS_2024_12_31.zip": zip_bytes(csv_bytes([report(1)], legacy=True)),
        "2025/ais-2025-01-01.csv.zst": zstd_bytes(csv_bytes([report(1), report(2)])),
    }
    return Path(write_files(tmp_path_factory.mktemp("site"), archives))


@pytest.fixture
def command(spark, site, tmp_path, tmp_path_factory):
    """Return a CLI runner for 2024-12-31 to 2025-01-02. The last day has no published archive."""

    def run_command(*args: str) -> list:
        report_path = str(tmp_path_factory.mktemp("report") / "rows")
        source_args = [
            "--start-date",
            "2024-12-31",
            "--end-date",
            "2025-01-02",
            "--base-url",
            f"file://{site}",
        ]
        main(
            ["--data-dir", str(tmp_path), "--report", report_path, *args, *source_args]
        )
        return spark.read.parquet(report_path).orderBy("date").collect()

    return run_command


def test_fetch_skips_existing_files_unless_forced(command, tmp_path):
    assert [row.outcome for row in command("fetch")] == [
        "downloaded",
        "downloaded",
        "failed",
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    assert sorted(mtimes_before) == [
        "raw/2024/AIS_2024_12_31.zip",
        "raw/2025/ais-2025-01-01.csv.zst",
    ]
    assert [row.outcome for row in command("fetch")] == ["skipped", "skipped", "failed"]
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert [row.outcome for row in command("fetch", "--force")] == [
        "downloaded",
        "downloaded",
        "failed",
    ]


def read_archive_files(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*.z*")
    }


@pytest.mark.parametrize("delete", [False, True])
def test_delete_raw_preserves_outcomes_and_removes_only_converted_downloads(
    command, site, tmp_path, delete
):
    existing_files = {
        "raw/2025/ais-2025-01-01.csv.zst": zstd_bytes(csv_bytes([report(5)] * 3))
    }
    write_files(tmp_path, existing_files)
    write_files(site, {"2025/ais-2025-01-02.csv.zst": b"a made-up error page"})
    rows = command("run", *["--delete-raw"] * delete)
    assert [
        (row.fetch_outcome, row.convert_outcome, row.n_broadcasts) for row in rows
    ] == [
        ("downloaded", "converted", 1),
        ("skipped", "converted", 3),
        ("downloaded", "bad_archive", None),
    ]
    assert [row.error is None for row in rows] == [True, True, False]
    retained_paths = [*existing_files, "raw/2025/ais-2025-01-02.csv.zst"]
    converted_paths = [] if delete else ["raw/2024/AIS_2024_12_31.zip"]
    assert sorted(read_archive_files(tmp_path)) == converted_paths + retained_paths


def test_backfill_fetches_only_missing_days_and_preserves_existing_files(
    command, site, tmp_path
):
    existing_files = {"raw/2025/ais-2025-01-01.csv.zst": b"a made-up stump"}
    write_files(tmp_path, existing_files)
    write_files(site, {"2024/AIS_2024_12_31.zip": b"oops"})
    rows = command("backfill", "--delete-raw")
    assert [
        (row.outcome, row.kept_bytes, row.n_broadcasts, bool(row.error)) for row in rows
    ] == [
        ("bad_archive", 4, 0, True),
        ("converted", None, 2, False),
        ("unavailable", None, 0, True),
    ]
    assert read_archive_files(tmp_path) == existing_files | {
        "quarantine/2024/AIS_2024_12_31.zip": b"oops"
    }

    late_archive = zstd_bytes(csv_bytes([report(1)]))
    write_files(site, {"2025/ais-2025-01-02.csv.zst": late_archive})
    rerun_rows = command("backfill")
    assert [(row.date.day, row.kept_bytes) for row in rerun_rows] == [
        (31, 4),
        (2, len(late_archive)),
    ]
    assert (
        read_archive_files(tmp_path)["raw/2025/ais-2025-01-02.csv.zst"] == late_archive
    )


def test_fetch_prints_failure_on_last_of_500_days(spark, site, tmp_path, capsys):
    days = [datetime.date(2022, 1, 1) + datetime.timedelta(n) for n in range(500)]
    write_files(
        tmp_path, {f"raw/{day:%Y/AIS_%Y_%m_%d}.zip": b"here" for day in days[:-1]}
    )
    date_args = ["--start-date", str(days[0]), "--end-date", str(days[-1])]
    main(
        [
            "--data-dir",
            str(tmp_path),
            "fetch",
            *date_args,
            "--base-url",
            f"file://{site}",
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        "499 outcome=skipped" in stdout
        and "1 outcome=failed" in stdout
        and str(days[-1]) in stdout
    )
    (report_path,) = tmp_path.glob("_reports/*")
    assert spark.read.parquet(str(report_path)).count() == 500


class FakeResponse(io.BytesIO):
    """Fake HTTP response that declares a Content-Length of 4 regardless of the body size."""

    def __init__(self, body: bytes):
        super().__init__(body)
        self.headers = {"Content-Length": "4"}


@pytest.mark.parametrize(
    ("answers", "result", "stored"),
    [
        ([503, b"ha", b"full"], (200, 4), b"full"),
        ([b"ha", b"", b"hal"], (None, None), b"old"),
        ([404, b"full"], (404, None), b"old"),
    ],
)
def test_download_retries_and_leaves_no_partial_file(
    monkeypatch, tmp_path, answers, result, stored
):
    responses = iter(answers)

    def fake_urlopen(url: str, timeout: float) -> FakeResponse:
        if isinstance(response := next(responses), int):
            raise urllib.error.HTTPError(url, response, "refused", None, None)
        return FakeResponse(response)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    write_files(tmp_path, {"day.zip": b"old"})
    assert (
        WebPublisher().save(
            "https://archive.invalid/day.zip", str(tmp_path / "day.zip")
        )
        == result
    )
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [stored]
