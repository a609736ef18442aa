"""Helpers for partitioning rows evenly, including splitting a large ordered group into slices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from wakeline.operators.columns import ascending
from wakeline.scratch import materialize


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, for small but expensive rows such as file names."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows, ascending with nulls last, splitting even heavily duplicated keys."""
    return (
        df.withColumn("origin", spark_partition_id())
        .repartitionByRange(*ascending(*order_by, "origin"))
        .drop("origin")
    )


def with_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``slice``, the range partition id, which is non-decreasing in sort order.

    A typical group fits in one slice, while a large one spans as many as needed. Range boundaries
    are sampled, so the result must be checkpointed before it feeds two branches of a plan.
    """
    return range_partition(df, order_by).withColumn("slice", spark_partition_id())


def with_places(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``place``, the 1-based row number within each key, and ``n_places``, the key's row count.

    Rows are numbered within slices and offset by the slice counts, so no single task has to sort
    an entire hot key.
    """
    sliced = materialize(with_slices(materialize(df), [key, *order_by]))
    key_window = Window.partitionBy(key)
    counts = sliced.groupBy(key, "slice").count()
    offsets = counts.select(
        key,
        "slice",
        (F.sum("count").over(key_window.orderBy("slice")) - col("count")).alias(
            "place"
        ),
        F.sum("count").over(key_window).alias("n_places"),
    )
    slice_row_number = row_number().over(
        Window.partitionBy(key, "slice").orderBy(*ascending(*order_by))
    )
    numbered = sliced.join(offsets, [key, "slice"]).withColumn(
        "place", col("place") + slice_row_number
    )
    return numbered.drop("slice")
