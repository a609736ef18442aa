"""Tests for archive conversion: output files, errors, partition overwrites and resuming."""

import datetime
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, raise_error, when

from tests.builders import (
    csv_bytes,
    get_file_mtimes,
    create_df,
    report,
    create_reports_df,
    write_files,
    zip_bytes,
    zstd_bytes,
)
from tests.compare import assert_same_rows, run_sql
from tests.odd_rows import make_edge_case_archives
from wakeline import schema
from wakeline.plans import convert, fetch, run
from wakeline.plans.audit import check_index
from wakeline.plans.load import import_broadcasts, load_delivery
from wakeline.reports.broadcasts import to_broadcasts
from wakeline.scratch import get_shared_folder
from wakeline.sources import storage
from wakeline.sources.archives import ArchiveFault
from wakeline.sources.geoparquet import write_batches
from wakeline.sources.lake import BROADCASTS, KEEP_REPLACED_SETTING, Lake
from wakeline.sources.publisher import TablePublisher
from wakeline.sources.tables import SCHEMAS

DAY_S = 86400
TRIP_REPORTS = [
    report(mmsi, second, 10 + second / 1e5)
    for mmsi in (9, 3)
    for second in (600, 0, 300)
]


def test_convert_archive_writes_sorted_geoparquet_and_index(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "AIS_2025_01_02.zip": zip_bytes(
                csv_bytes([*TRIP_REPORTS, report(2**31)], legacy=True)
            )
        },
    )
    data_dir = tmp_path / "a [lake]"
    result = convert.convert_archive(spark, tmp_path / "AIS_2025_01_02.zip", data_dir)
    assert (result.n_kept, result.n_dropped) == (6, 1)
    folders = result.broadcasts_dir, result.index_dir
    broadcasts_file, index_file = (
        pq.ParquetFile(f"{folder}/part-000000.parquet") for folder in folders
    )

    table = broadcasts_file.read()
    assert table.column_names == schema.BROADCASTS.names
    assert table == table.sort_by([("mmsi", "ascending"), ("timestamp", "ascending")])
    assert table["timestamp"].type == pa.timestamp("us", "UTC")
    assert (table["h3_res15"].type, table["geometry"].type) == (
        pa.uint64(),
        pa.binary(),
    )
    assert json.loads(broadcasts_file.metadata.metadata[b"geo"]) == {
        "version": "1.0.0",
        "primary_column": "geometry",
        "columns": {"geometry": {"encoding": "WKB", "geometry_types": ["Point"]}},
    }
    assert index_file.read().column_names == schema.INDEX.names
    assert index_file.read(["mmsi", "message_count"]).to_pydict() == {
        "mmsi": [3, 9],
        "message_count": [3, 3],
    }
    assert {
        file.metadata.row_group(0).column(0).compression
        for file in (broadcasts_file, index_file)
    } == {"ZSTD"}
    assert Lake(spark, data_dir).broadcasts().count() == 6
    assert [child.name for child in data_dir.iterdir()] == ["parquet"]
    assert not list(Path(get_shared_folder(spark)).glob("_work-*"))
    assert (
        len(run_sql(None, f"FROM '{tmp_path}/*/parquet/broadcasts/**/*.parquet'")) == 6
    )


@pytest.mark.parametrize("name", ["ais-2025-01-02.csv.zst", "ais-2025-01-02.csv"])
def test_corrupt_archive_raises_and_writes_nothing(spark, tmp_path, name):
    write_files(tmp_path, {name: zstd_bytes(csv_bytes(TRIP_REPORTS))[:-9]})
    with pytest.raises(ArchiveFault, match="bad_archive"):
        convert.convert_archive(spark, tmp_path / name, tmp_path / "data")
    assert not (tmp_path / "data").exists()


def test_validation_classifies_each_error_type(spark, tmp_path):
    multi_block_csv = csv_bytes([report(1, vessel_name='"x",\n' * 400)] * 4000)
    cases = make_edge_case_archives() | {
        "2025-02-01.zst": (zstd_bytes(multi_block_csv), "converted"),
        "2025-02-02.zst": (zstd_bytes(multi_block_csv + b"1,2\n"), "bad_row"),
        "2025-02-03.zst": (
            zstd_bytes(csv_bytes([]) + b"1,2\n" + multi_block_csv)[:-1],
            "bad_archive",
        ),
    }
    write_files(
        tmp_path / "raw/2025", {name: content for name, (content, _) in cases.items()}
    )
    status_by_name = {
        Path(row.path).name: row
        for row in convert.validate_folders(spark, tmp_path).status.collect()
    }
    assert {name: row.outcome for name, row in status_by_name.items()} == {
        name: case[1] for name, case in cases.items()
    }
    assert status_by_name["2025-02-01.zst"].n_raw == 4000


def test_missing_year_converts_nothing(spark, tmp_path):
    write_files(
        tmp_path,
        {"raw/2025/ais-2025-01-02.csv.zst": zstd_bytes(csv_bytes(TRIP_REPORTS))},
    )
    assert convert.convert_folders(spark, tmp_path, 2024).isEmpty()
    lake = Lake(spark, tmp_path)
    assert lake.index().isEmpty() and lake.broadcasts().schema == schema.BROADCASTS


@pytest.mark.usefixtures("as_if_large")
def test_overwrite_shrinks_or_empties_only_affected_partitions(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    load_delivery(
        lake,
        create_reports_df(
            spark, [report(n, day * DAY_S) for n in range(50) for day in range(3)]
        ),
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        sum(
            "broadcasts/year=2025/day=2025-01-02/part" in name for name in mtimes_before
        )
        > 1
    )

    load_delivery(lake, create_reports_df(spark, [report(7), report("void", DAY_S)]))
    for table_df in (lake.broadcasts(), lake.index()):
        assert {
            row.date.day: row["count"]
            for row in table_df.groupBy("date").count().collect()
        } == {2: 1, 4: 50}
    mtimes_after = get_file_mtimes(tmp_path)
    assert all(
        mtimes_after[name] == mtime
        for name, mtime in mtimes_before.items()
        if "01-04" in name
    )

    for part_file in tmp_path.glob("parquet/broadcasts/*/day=2025-01-04/*.parquet"):
        part_file.write_bytes(b"a date range must not open this file")
    assert [
        row.mmsi for row in lake.broadcasts(end=datetime.date(2025, 1, 3)).collect()
    ] == [7]


def test_imports_broadcasts_from_another_layout(spark, tmp_path):
    broadcasts_df = to_broadcasts(create_reports_df(spark, TRIP_REPORTS))
    (tmp_path / "old/2025").mkdir(parents=True)
    pq.write_table(
        broadcasts_df.toArrow(), tmp_path / "old/2025/ais-2025-01-02.parquet"
    )
    lake = Lake(spark, tmp_path / "new")
    import_broadcasts(lake, tmp_path / "old")
    assert_same_rows(lake.broadcasts().drop(*schema.SPATIAL_COLUMNS), broadcasts_df)
    assert lake.index().count() == 2


def test_failed_write_preserves_existing_partition(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    lake.replace_days(BROADCASTS, to_broadcasts(create_reports_df(spark, TRIP_REPORTS)))
    mtimes_before = get_file_mtimes(tmp_path)
    failing_df = lake.broadcasts().withColumn(
        "imo", when(col("mmsi") == 9, raise_error("lost")).cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        lake.replace_days(BROADCASTS, failing_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.usefixtures("as_if_large")
def test_task_retries_after_write_do_not_duplicate_rows(spark, tmp_path, monkeypatch):
    def fail_first_attempt(func):
        def wrapper(*args):
            result = func(*args)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor is lost")
            return result

        return wrapper

    # Library functions are serialized with their tasks, so these patches reach the executors too.
    monkeypatch.setattr(storage, "move_file", fail_first_attempt(storage.move_file))
    monkeypatch.setattr(
        "wakeline.sources.lake.write_batches", fail_first_attempt(write_batches)
    )
    archive = zstd_bytes(csv_bytes(TRIP_REPORTS))
    write_files(
        tmp_path, {f"raw/2025/ais-2025-01-0{day}.csv.zst": archive for day in (1, 2)}
    )
    convert.convert_folders(spark, tmp_path)
    lake = Lake(spark, tmp_path)
    audit_rows = check_index(lake.broadcasts(), lake.index()).collect()
    assert [(row.n_broadcasts, row.consistent) for row in audit_rows] == [(6, True)] * 2


def test_resume_rebuilds_stale_index_and_converts_missing_days(spark, tmp_path):
    archive = zstd_bytes(csv_bytes(TRIP_REPORTS))
    write_files(
        tmp_path, {f"raw/2025/ais-2025-01-0{day}.csv.zst": archive for day in (1, 2)}
    )
    convert.convert_folders(spark, tmp_path, 2025)
    lake = Lake(spark, tmp_path)
    lake.replace_days(
        BROADCASTS, to_broadcasts(create_reports_df(spark, [report(3), report(4)]))
    )
    (tmp_path / "raw/2025/ais-2025-01-02.csv.zst").rename(
        tmp_path / "raw/2025/2025-01-03.zst"
    )
    audit_rows = sorted(check_index(lake.broadcasts(), lake.index()).collect())
    assert [tuple(row)[1:] for row in audit_rows] == [
        (6, 6, 0, 0, 0, True),
        (2, 6, 1, 1, 1, False),
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    state_by_day = {
        row.date.day: row.found
        for row in convert.resume_conversion(spark, tmp_path).collect()
    }
    assert state_by_day == {1: "complete", 2: "index_missing", 3: "missing"}
    assert_same_rows(
        check_index(lake.broadcasts(), lake.index()).select("n_indexed", "consistent"),
        [{"n_indexed": count, "consistent": True} for count in (6, 2, 6)],
    )
    rewritten_files = {
        name
        for name, mtime in get_file_mtimes(tmp_path).items()
        if mtimes_before.get(name, mtime) != mtime
    }
    assert all(
        name.startswith("parquet/index/year=2025/day=2025-01-02/")
        for name in rewritten_files
    )


def test_converts_records_and_headers_larger_than_block_size(spark, tmp_path):
    filler_reports = [report(n, vessel_name="x" * 1000) for n in range(6000)]
    oversized_report = report(6000, vessel_name="y" * (9 << 20))
    wide_header = ["z" * (5 << 20), *schema.RECORD_COLUMNS]
    archives = {
        "2025-01-01.zst": zstd_bytes(
            csv_bytes([*filler_reports, oversized_report, report(6001)])
        ),
        "2025-01-02.zip": zip_bytes(csv_bytes([oversized_report])),
        "2025-01-03.zst": zstd_bytes(csv_bytes(TRIP_REPORTS, columns=wide_header)),
    }
    write_files(tmp_path / "raw/2025", archives)
    status_df = convert.convert_folders(spark, tmp_path).orderBy("date")
    assert status_df.select("outcome", "n_raw", "n_mmsi").collect() == [
        ("converted", 6002, 6002),
        ("converted", 1, 1),
        ("converted", 6, 2),
    ]
    broadcasts_df = Lake(spark, tmp_path).broadcasts()
    assert broadcasts_df.agg(F.count("*"), F.max(length("vessel_name"))).first() == (
        6009,
        9 << 20,
    )


def test_reconverting_year_does_not_overwrite_partition_from_later_folder(
    spark, tmp_path
):
    superseded_archive = zstd_bytes(csv_bytes(TRIP_REPORTS[:1]))
    latest_archive = zstd_bytes(csv_bytes(TRIP_REPORTS))
    write_files(
        tmp_path,
        {
            "raw/2024/2024-12-31.zst": superseded_archive,
            "raw/2025/2024-12-31.zst": latest_archive,
        },
    )
    status_rows = [
        convert.convert_folders(spark, tmp_path, year).first()
        for year in (2024, 2025, 2024)
    ]
    assert [row.outcome for row in status_rows] == [
        "converted",
        "converted",
        "superseded",
    ]
    assert status_rows[2] in convert.validate_folders(spark, tmp_path).status.collect()
    assert Lake(spark, tmp_path).broadcasts().count() == len(TRIP_REPORTS)


@pytest.mark.usefixtures("as_if_large")
def test_interrupted_overwrite_keeps_old_partition_visible(
    spark, tmp_path, monkeypatch
):
    def write_partition(vessel_name):
        reports_df = create_reports_df(
            spark, [report(n, vessel_name=vessel_name) for n in range(40)]
        )
        lake.replace_days(BROADCASTS, to_broadcasts(reports_df))

    def fail_on_third_part(source, target, move_file=storage.move_file):
        if "part-000002" in target:
            raise ConnectionError("the job is stopped")
        move_file(source, target)

    lake = Lake(spark, tmp_path)
    write_partition("old")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(storage, "move_file", fail_on_third_part)
        write_partition("unfinished")
    assert lake.broadcasts().groupBy("vessel_name").count().collect() == [("old", 40)]
    write_partition("new")
    assert lake.broadcasts().groupBy("vessel_name").count().collect() == [("new", 40)]
    assert (
        len(run_sql(None, f"FROM '{tmp_path}/parquet/broadcasts/**/*.parquet'")) == 40
    )


@pytest.mark.xfail(
    reason="emptied parts read as no rows; see the known limits in the README"
)
def test_stale_reader_fails_after_overwrite_instead_of_losing_rows(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    trip_df = to_broadcasts(create_reports_df(spark, TRIP_REPORTS))
    lake.replace_days(BROADCASTS, trip_df)
    stale_df = lake.broadcasts()
    lake.replace_days(BROADCASTS, trip_df)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        stale_df.collect()
    assert lake.broadcasts().count() == len(TRIP_REPORTS)


def test_stale_reader_sees_old_snapshot_when_replaced_files_are_retained(
    spark, tmp_path, request
):
    spark.conf.set(KEEP_REPLACED_SETTING, "true")
    request.addfinalizer(lambda: spark.conf.unset(KEEP_REPLACED_SETTING))
    lake = Lake(spark, tmp_path)
    lake.replace_days(BROADCASTS, to_broadcasts(create_reports_df(spark, TRIP_REPORTS)))
    stale_df = lake.broadcasts()
    lake.replace_days(BROADCASTS, to_broadcasts(create_reports_df(spark, [report(7)])))
    assert sorted(row.mmsi for row in stale_df.collect()) == [3, 3, 3, 9, 9, 9]
    assert [row.mmsi for row in lake.broadcasts().collect()] == [7]


@pytest.mark.parametrize("job", [run.run_manifest, run.refresh])
def test_single_day_run_reads_only_its_partition_with_special_chars_in_feed_name(
    spark, tmp_path, job
):
    archive = zstd_bytes(csv_bytes(TRIP_REPORTS))
    day = datetime.date(2025, 1, 1)
    feeds_glob = f"{tmp_path}/*"
    for feed in ("a", "b:1 [x]"):
        write_files(
            tmp_path / feed, {f"raw/2025/2025-01-0{n}.zst": archive for n in (1, 2)}
        )
    convert.convert_folders(spark, feeds_glob)
    assert Lake(spark, feeds_glob).index().count() == 8
    for part_file in tmp_path.glob("*/parquet/*/*/*/*.parquet"):
        if not {"b:1 [x]", f"day={day}"} <= set(part_file.parts):
            part_file.write_bytes(
                b"a run for another day or feed must not open this file"
            )

    runs = [("b:1 [x]", "site", day, day, True)]
    manifest_df = fetch.to_manifest(create_df(spark, runs, SCHEMAS["feed_runs"]))
    remote_archives = [
        (
            "site/2025/ais-2025-01-01.csv.zst",
            200,
            zstd_bytes(csv_bytes(TRIP_REPORTS[:1])),
        )
    ]
    result_df = job(
        manifest_df,
        feeds_glob,
        TablePublisher(create_df(spark, remote_archives, SCHEMAS["remote_archives"])),
    )
    unchanged_counts = [(6, 2)] * 3 if job is run.refresh else []
    assert sorted(result_df.select("n_broadcasts", "n_vessels").collect()) == [
        (1, 1),
        *unchanged_counts,
    ]
