"""A many-to-many equi-join that stays parallel when keys are skewed on both sides.

Adaptive query execution (AQE) measures skew in bytes read. Here the cost is the product of the two
row counts, so a key of a few megabytes can occupy one task for hours without being seen as skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from wakeline.scratch import materialize

BLOCK_ROWS = 2000

_BLOCKS_PER_TASK = 16
_MAX_TASKS = 100_000


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Inner join two DataFrames, splitting each hot key into bounded-size blocks on both sides.

    The number of tasks scales with the number of output pairs. Both inputs are evaluated more than
    once, so they should be cheap to recompute.
    """
    keys, block_pairs = list(keys), block_rows**2
    counts = _count_rows_per_side(left, right, keys)
    total_pairs, max_pairs = counts.agg(
        zeroifnull(F.sum("pairs")), zeroifnull(F.max("pairs"))
    ).first()
    if max_pairs > block_pairs:
        block_counts = [
            ceil(col(f"n_{side}") / block_rows).alias(side)
            for side in ("left", "right")
        ]
        hot_keys = materialize(
            counts.filter(col("pairs") > block_pairs).select(
                *keys, struct(*block_counts).alias("blocks")
            )
        )
        left = _salt_and_replicate(left, hot_keys, keys, own="left", other="right")
        right = _salt_and_replicate(right, hot_keys, keys, own="right", other="left")
        keys = [*keys, "left_block", "right_block"]
    if total_pairs > block_pairs:
        shuffle_partitions = int(
            left.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = max(
            shuffle_partitions,
            min(int(total_pairs / block_pairs / _BLOCKS_PER_TASK), _MAX_TASKS),
        )
        left = left.repartition(n_partitions, *keys)
        right = right.repartition(n_partitions, *keys)
    return left.join(right.hint("merge"), keys).drop("left_block", "right_block")


def _count_rows_per_side(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    return (
        left.select(*keys, lit(True).alias("is_left"))
        .unionByName(right.select(*keys, lit(False).alias("is_left")))
        .groupBy(*keys)
        .agg(
            count_if("is_left").alias("n_left"),
            count_if(~col("is_left")).alias("n_right"),
        )
        .withColumn("pairs", col("n_left").cast("double") * col("n_right"))
    )


def _salt_and_replicate(
    df: DataFrame, hot_keys: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Hash each row to one block on its own side and replicate it per block on the other side."""
    n_own, n_other = (coalesce(col("blocks")[side], lit(1)) for side in (own, other))
    return df.join(hot_keys, keys, "left").select(
        *df.columns,
        pmod(xxhash64(*df.columns), n_own).alias(f"{own}_block"),
        explode(sequence(lit(0), n_other - 1)).alias(f"{other}_block"),
    )
