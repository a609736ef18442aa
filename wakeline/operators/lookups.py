"""Join a large, possibly skewed table to a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    spark_partition_id,
    zeroifnull,
)

from wakeline.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 << 20
NUM_SALT_BUCKETS = 16
MAX_PUSHDOWN_VALUES = 256

_BYTES_PER_VALUE = 24


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup's estimated size is small, and a salted join otherwise.

    Salting spreads a hot key across partitions, which adaptive query execution (AQE) splits
    further. Without the salt, AQE would not split a join followed by a groupBy on the join keys.
    """
    lookup = checkpoint(lookup)
    return join_sized_lookup(rows, lookup, _estimate_size_bytes(lookup), keys, how)


def join_sized_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_bytes: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like ``join_lookup``, given a materialized lookup of known in-memory size."""
    if lookup_bytes < MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    salted = rows.withColumn("salt", spark_partition_id() % NUM_SALT_BUCKETS)
    replicated_lookup = lookup.withColumn(
        "salt", explode(lit(list(range(NUM_SALT_BUCKETS))))
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def build_pushdown_filter(lookup: DataFrame, column: str) -> Column:
    """Build an IN predicate to skip Parquet pages before a join; a no-op with too many values."""
    values = (
        lookup.select(column)
        .distinct()
        .limit(MAX_PUSHDOWN_VALUES + 1)
        .toArrow()[column]
    )
    if len(values) > MAX_PUSHDOWN_VALUES:
        return lit(True)
    return col(column).isin(values.to_pylist())


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size, assuming strings are the only variable-width columns."""
    string_lengths = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_bytes = sum(string_lengths, lit(_BYTES_PER_VALUE * len(df.columns)))
    return df.agg(zeroifnull(F.sum(row_bytes))).first()[0]
