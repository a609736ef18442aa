"""Tests for shared scratch storage, path handling and commit-based tables."""

import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from tests.builders import create_df
from wakeline.scratch import (
    CHECKPOINT_SETTING,
    MOUNTS_SETTING,
    materialize,
    require_shared_location,
    scratch_path,
    scratch_scope,
    get_shared_folder,
)
from wakeline.sources import storage
from wakeline.sources.commits import AppendTable, KeyedTable
from wakeline.sources.folders import DataFolders, restore_files
from wakeline.sources.lake import Lake
from wakeline.streaming.tables import LatestPositions

KEY_VALUE_SCHEMA = "key int, value string"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cluster_rejects_node_local_paths():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "file:/disk/scratch/app"
    )
    session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "/disk/scratch"}, sparkContext=context
    )
    assert get_shared_folder(session) == "/disk/scratch/app"
    for factory in (lambda s: Lake(s, "data"), lambda s: LatestPositions(s, "/disk/a")):
        with pytest.raises(ValueError, match="local to each machine"):
            factory(session)
    assert Lake(session, "s3a://bucket/data").folders.root == "s3a://bucket/data"
    session.conf[MOUNTS_SETTING] = "/other, /disk"
    assert get_shared_folder(session) == "/disk/scratch/app"
    assert Lake(session, "/disk/a").folders.root == "/disk/a"


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
@pytest.mark.parametrize("named", ["/mnt/shared", "file:///mnt/shared/", None])
def test_cluster_treats_only_paths_under_checkpoint_dir_as_shared(master, named):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: "file:/mnt/shared/app"
    )
    session = SimpleNamespace(conf={CHECKPOINT_SETTING: named}, sparkContext=context)
    assert Lake(session, scratch_path(session, "lake")).folders.root.startswith(
        "/mnt/shared/app/"
    )
    assert require_shared_location(session, "/mnt/shared/lake") == "/mnt/shared/lake"
    for outside_path in ("/mnt", "/mnt/shared-not/lake", "/mnt/shared/../lake"):
        with pytest.raises(ValueError, match="local to each machine"):
            require_shared_location(session, outside_path)


@pytest.mark.parametrize("in_use", ["hdfs://host/scratch/app", None])
def test_rejects_local_path_when_checkpoint_dir_is_not_a_known_mount(in_use):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: in_use)
    session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "/scratch"}, sparkContext=context
    )
    with pytest.raises(ValueError, match="local to each machine"):
        require_shared_location(session, "/scratch/app/lake")


def test_scratch_scope_deletes_only_its_own_tables_from_store(
    spark, checkpoint_in_store
):
    store_dir = checkpoint_in_store()
    unscoped_df = materialize(spark.range(3))
    paths_before = set(store_dir.rglob("*"))
    with pytest.raises(InterruptedError), scratch_scope(spark):
        with scratch_scope(spark):
            assert materialize(spark.range(4)).count() == 4
        assert materialize(spark.range(5)).count() == 5
        assert len(list(store_dir.rglob("table-*"))) == 2
        raise InterruptedError
    assert set(store_dir.rglob("*")) == paths_before
    assert unscoped_df.count() == 3


def test_path_resolution():
    assert (
        storage.to_absolute("file:///a/b/")
        == storage.to_absolute("file:/a/b")
        == "/a/b"
    )
    assert DataFolders.at("s3a://bucket/feeds/*") == DataFolders(
        "s3a://bucket/feeds", per_feed=True
    )
    assert DataFolders.at("s3a://bucket/").locate("./raw/x y") == "s3a://bucket/raw/x y"
    with pytest.raises(ValueError, match="outside"):
        DataFolders.at("/data").locate("feed/../../etc")


@pytest.mark.parametrize("address", ["hdfs:/a/b", "hdfs:/a/b/", "hdfs:///a/b"])
def test_hdfs_uri_without_host_is_remote(address):
    assert storage.is_remote(address)
    assert storage.to_spark_path(address) == "hdfs:///a/b"
    assert not storage.is_remote(f"./{address}")


def test_restore_files_skips_paths_outside_root(spark, tmp_path):
    files_df = create_df(
        spark, [("a/b", b"1"), ("../escape", b"2")], "path string, content binary"
    )
    with pytest.warns(UserWarning, match="1, such as '../escape'"):
        restore_files(files_df, str(tmp_path / "root"))
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [
        tmp_path / "root/a/b"
    ]


def test_keyed_table_handles_replays_incomplete_commits_and_compaction(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"], fan_in=3
    )

    def upsert_and_collect(
        version: int, rows: list[tuple], deleted_keys: tuple = ()
    ) -> list[tuple]:
        table.upsert(
            version,
            create_df(spark, rows, KEY_VALUE_SCHEMA),
            create_df(spark, zip(deleted_keys), "key int"),
        )
        return sorted(table.read().collect())

    assert table.read().isEmpty()
    assert upsert_and_collect(0, [(1, "a"), (1, "b"), (2, "c"), (3, "d")]) == [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (3, "d"),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(storage, "write_json", lambda location, content: None)
        upsert_and_collect(1, [(3, "never finished")])
    assert upsert_and_collect(1, [(1, "e")], deleted_keys=(1, 2)) == [
        (1, "e"),
        (3, "d"),
    ]
    assert upsert_and_collect(1, [(1, "replayed")]) == [(1, "e"), (3, "d")]
    assert upsert_and_collect(2, [(4, "f")], deleted_keys=(3,)) == [(1, "e"), (4, "f")]
    assert upsert_and_collect(3, [(2, "g")]) == [(1, "e"), (2, "g"), (4, "f")]
    assert not any("commit=0" in path for path in table.read().inputFiles())


def test_append_table_compacts_commits_within_each_partition(spark, tmp_path):
    schema = StructType.fromDDL("key int, day date")
    days = [datetime.date(2025, 1, 1), datetime.date(2025, 1, 2)]
    table = AppendTable(spark, str(tmp_path), schema, "day", ["key"])
    for version in range(50):
        rows = [(version, day) for day in days[version % 2 :]]
        table.append(version, create_df(spark, rows, schema))
    assert sorted(row.key for row in table.read(days[:1]).collect()) == list(
        range(0, 50, 2)
    )
    assert sorted(row.key for row in table.read(days[1:]).collect()) == list(range(50))
    assert len(table.read(days[1:]).inputFiles()) == 8
    assert table.read_latest().collect() == [(49, days[1])]
