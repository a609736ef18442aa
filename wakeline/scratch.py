"""Scratch storage for intermediate results, in a shared folder that survives executor loss."""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MOUNTS_SETTING = "spark.wakeline.sharedMounts"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def require_shared_location(spark: SparkSession, location: str) -> str:
    """Validate that a location is accessible from every node and return its absolute form.

    On a cluster, a path without a scheme would resolve to a different disk on each node. It is
    rejected unless it is under the checkpoint folder, which Spark already requires to be
    shared, or under a network mount in the comma-separated ``MOUNTS_SETTING``.
    """
    location = storage.to_absolute(location)
    if _is_local_mode(spark) or storage.is_remote(location):
        return location
    if not any(
        f"{location}/".startswith(f"{root.rstrip('/')}/")
        for root in _get_shared_roots(spark)
    ):
        raise ValueError(
            f"{location} is local to each machine of the cluster: give an address such as"
            f" s3a://bucket/folder, or list a mount that they all share in {MOUNTS_SETTING}"
        )
    return location


def _get_shared_roots(spark: SparkSession) -> list[str]:
    """Return the configured shared mounts and the checkpoint root as resolved by Spark."""
    roots = [
        mount.strip()
        for mount in spark.conf.get(MOUNTS_SETTING, "").split(",")
        if mount
    ]
    if checkpoint_dir := spark.sparkContext.getCheckpointDir():
        roots.append(posixpath.dirname(storage.to_absolute(checkpoint_dir)))
    return roots


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    If the setting is absent, a session on one machine gets a temporary folder that goes when the
    process ends. A cluster must name one, since its machines do not see each other's disks.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or storage.to_absolute(
            configured_dir
        ) not in storage.to_absolute(current_dir):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="wakeline-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(storage.to_spark_path(temp_dir))
    return require_shared_location(spark, sc.getCheckpointDir())


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return (
        f"{_scope_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary folder that is deleted on exit.

    Results needed after the block must be stored elsewhere or passed through ``checkpoint``.
    """
    folder = f"{get_shared_folder(spark)}/_work-{uuid.uuid4().hex}"
    # Use Hadoop: Spark writes these tables, and PyArrow may lack a storage client or credentials.
    path = spark._jvm.org.apache.hadoop.fs.Path(storage.to_spark_path(folder))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    Downstream steps then reuse one evaluation, benefit from column pruning, and let Spark choose
    join strategies from the table's actual size.
    """
    return write_and_read(df, scratch_path(df.sparkSession, "table"))


def write_and_read(df: DataFrame, location: str) -> DataFrame:
    """Write a DataFrame as zstd Parquet and read it back. The location must not exist yet."""
    df.write.parquet(storage.to_spark_path(location), compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(
        storage.to_escaped_spark_path(location)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Evaluate a DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
