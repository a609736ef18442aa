"""Shared DataFrame helpers: row keys, materialization, and salted joins and ranks for skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from wakeline.scratch import scratch_path, write_and_read

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key(prefix: str = "") -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish texts that share an id or have a null id."""
    return xxhash64(f"{prefix}doc_id", coalesce(f"{prefix}text", lit(""))).alias(
        "row_key"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_and_read(df, path or scratch_path(spark, "stage"))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def materialize_with_origin(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with each row's partition id as ``origin``, for use as a salt.

    However skewed a key is, each (key, origin) group holds at most one partition's rows.
    Materializing keeps the salt stable when downstream tasks are retried.
    """
    return store(df.withColumn("origin", spark_partition_id()))


def salted_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join materialized rows to a lookup table with unique keys, salting by ``origin``."""
    return df.join(
        df.select(key, "origin").distinct().join(lookup_df, key), [key, "origin"]
    )


def salted_rank(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based row number per key as ``rank``, salting materialized rows by ``origin``."""
    rank_offset = F.sum("count").over(Window.partitionBy(key).orderBy("origin")) - col(
        "count"
    )
    offsets_df = (
        df.groupBy(key, "origin")
        .count()
        .select(key, "origin", rank_offset.alias("rank"))
    )
    local_rank = (
        row_number().over(Window.partitionBy(key, "origin").orderBy(*order_by)) - 1
    )
    return df.join(offsets_df, [key, "origin"]).withColumn(
        "rank", col("rank") + local_rank
    )
