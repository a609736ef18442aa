"""Build size-balanced shards by range partitioning hashed keys at sampled splitters.

Everything here is Spark SQL; no Python runs on the executors. The driver collects only samples
and aggregates, whose size depends on the number of shards and partitions.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wakeline.llm.frames import get_shuffle_partitions, store

RANGES_PER_SHARD = 100

_SAMPLES_PER_RANGE = 16
_SKEW_FACTOR = 2
_MEMBER_BITS = 24
_MEMBER_MASK = (1 << _MEMBER_BITS) - 1
_SAMPLING_RANGE = 1 << 40


def assign_shards(
    records: DataFrame,
    n_shards: int,
    size: Column,
    group_key: Column,
    member_key: Column,
    output_cols: Sequence[Column | str] = ("*",),
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Return each record's ``output_cols``, its ``shard`` and a contiguous, zero-based ``slot``.

    Records are ordered by a hash of ``group_key``, then of ``member_key``. Splitters from a
    size-weighted sample divide that order into ``ranges_per_shard`` ranges per shard, and ranges
    over twice the target size are resampled and split again. Consecutive ranges then form the
    shards, whose total ``size`` differs from the mean by at most twice the target range size or
    one record. A group stays in one shard unless it alone exceeds the range size limit.

    Every row gets a unique position, including duplicates. Null is treated as a regular key, a
    size that is null or below 1 counts as 1, and output columns named ``shard`` or ``slot`` are
    overwritten. Small inputs may leave some shards empty; empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed = store(_with_sort_keys(records, size, group_key, member_key, output_cols))
    n_ranges = max(
        n_shards * ranges_per_shard, get_shuffle_partitions(records.sparkSession)
    )
    splitters, range_stats = _choose_splitters(keyed, n_ranges)
    shards, slot_offsets = _assign_ranges_to_shards(
        range_stats, len(splitters) + 1, n_shards
    )

    index_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("key", "member")) - 1
    )
    sharded_record = (
        col("record")
        .withField("shard", _array_literal(shards)[col("range")].cast("int"))
        .withField("slot", _array_literal(slot_offsets)[col("range")] + col("within"))
    )
    return (
        keyed.withColumn("range", _find_range_index(splitters))
        .withColumn("within", index_in_range)
        .select(sharded_record.alias("record"))
        .select("record.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_sort_keys(
    records: DataFrame,
    size: Column,
    group_key: Column,
    member_key: Column,
    output_cols: Sequence[Column | str],
) -> DataFrame:
    """Add a sort ``key`` with the group hash in its high bits and the member hash in its low bits.

    Duplicate rows are salted with a per-partition row number so they can be split across ranges.
    """
    hashed = records.select(
        struct(*output_cols).alias("record"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        xxhash64(group_key).alias("group"),
        xxhash64(member_key).alias("member"),
        spark_partition_id().alias("origin"),
    )
    salt = row_number().over(
        Window.partitionBy("group", "member", "origin").orderBy("size")
    )
    low_bits = xxhash64("member", salt).bitwiseAND(_MEMBER_MASK)
    key = col("group").bitwiseAND(~_MEMBER_MASK).bitwiseOR(low_bits)
    return hashed.select("record", "size", "member", key.alias("key"))


def _choose_splitters(keyed: DataFrame, n_ranges: int) -> tuple[list[int], list[Row]]:
    """Start from one range and split until each is within the size limit or has a single key."""
    splitters: list[int] = []
    for iteration in count():
        bucketed = keyed.withColumn("range", _find_range_index(splitters))
        range_stats = _collect_range_stats(bucketed)
        target_size = sum(stats.size for stats in range_stats) / n_ranges
        oversized = {
            stats.range: stats
            for stats in range_stats
            if stats.size > _SKEW_FACTOR * target_size and stats.least < stats.greatest
        }
        if not oversized:
            return splitters, range_stats
        is_oversized = _array_literal(
            [int(range_id in oversized) for range_id in range(len(splitters) + 1)]
        )
        sample = _sample_by_size(
            bucketed.filter(is_oversized[col("range")] == 1), target_size, iteration
        )
        next_splitters = set(splitters)
        for range_id, range_sample in groupby(sample, lambda row: row.range):
            next_splitters |= _split_range(
                oversized[range_id], list(range_sample), target_size
            )
        splitters = sorted(next_splitters)


def _collect_range_stats(bucketed: DataFrame) -> list[Row]:
    range_stats = bucketed.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("n_records"),
        F.min("key").alias("least"),
        F.max("key").alias("greatest"),
    )
    return sorted(range_stats.collect())


def _sample_by_size(bucketed: DataFrame, target_size: float, seed: int) -> list[Row]:
    """Sample records with probability proportional to size, averaging 16 per ``target_size``."""
    interval = target_size / _SAMPLES_PER_RANGE
    uniform = (
        pmod(xxhash64("key", "member", lit(seed)), lit(_SAMPLING_RANGE))
        / _SAMPLING_RANGE
    )
    return sorted(
        bucketed.filter(uniform * interval < col("size"))
        .groupBy("range", "key")
        .agg(F.sum(greatest("size", lit(interval))).alias("weight"))
        .collect()
    )


def _split_range(stats: Row, sample: Sequence[Row], target_size: float) -> set[int]:
    """Return the sample's weighted quantiles, aligned to group boundaries in multi-group ranges."""
    cum_weights = list(accumulate(row.weight for row in sample))
    n_parts = round(stats.size / target_size)
    keys = [
        sample[bisect_left(cum_weights, cum_weights[-1] * n / n_parts)].key
        for n in range(1, n_parts)
    ]
    if stats.least >> _MEMBER_BITS == stats.greatest >> _MEMBER_BITS:
        return {max(key, stats.least + 1) for key in keys}
    return {max(key & ~_MEMBER_MASK, (stats.least | _MEMBER_MASK) + 1) for key in keys}


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], n_ranges: int, n_shards: int
) -> tuple[list[int], list[int]]:
    """Return the shard containing each range's midpoint, and the range's slot offset within it."""
    shards = [0] * n_ranges
    slot_offsets = [0] * n_ranges
    shard_counts = Counter()
    total_size = sum(stats.size for stats in range_stats)
    cum_size = 0
    for stats in range_stats:
        shard = (2 * cum_size + stats.size) * n_shards // (2 * total_size)
        shards[stats.range], slot_offsets[stats.range] = shard, shard_counts[shard]
        shard_counts[shard] += stats.n_records
        cum_size += stats.size
    return shards, slot_offsets


def _find_range_index(splitters: Sequence[int]) -> Column:
    """Count the splitters less than or equal to ``key`` using binary search."""
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    bounds = _array_literal(splitters)

    def advance(index: Column, step: Column) -> Column:
        return index + when(
            get(bounds, index + step - 1) <= col("key"), step
        ).otherwise(0)

    return aggregate(_array_literal(steps, "int"), lit(0), advance)


def _array_literal(values: Sequence[int], element_type: str = "long") -> Column:
    """Build an array literal from JSON to avoid one Py4J call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
