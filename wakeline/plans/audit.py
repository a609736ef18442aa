"""Summarize the lake and audit it for internal consistency and coverage of the manifest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    every,
    lit,
    row_number,
    some,
    struct,
    zeroifnull,
)

from wakeline.plans.convert import CONVERTED
from wakeline.reports.index import message_stats_aggregates
from wakeline.sources.lake import BROADCASTS, FEED_DAY_KEYS, INDEX, Lake

_MESSAGE_STATS_COLUMNS = ("message_count", "first_timestamp", "last_timestamp")


def read_daily_totals(lake: Lake, days: DataFrame) -> DataFrame:
    """Read broadcast, index row, message and distance totals for each given day that has data."""
    broadcasts = lake.scan(BROADCASTS, days)
    broadcast_totals = broadcasts.groupBy(*FEED_DAY_KEYS).agg(
        count("*").alias("n_broadcasts")
    )
    index_totals = (
        lake.scan(INDEX, days)
        .groupBy(*FEED_DAY_KEYS)
        .agg(
            count("*").alias("n_vessels"),
            F.sum("message_count").alias("n_indexed"),
            F.sum("distance_m").alias("distance_m"),
        )
    )
    totals = broadcast_totals.join(index_totals, FEED_DAY_KEYS, "full")
    return fill_nulls_with_zero(totals, totals.columns[len(FEED_DAY_KEYS) :])


def fill_nulls_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with 0. Unlike ``fillna``, this leaves NaN unchanged."""
    return df.withColumns({name: zeroifnull(name) for name in columns})


def summarize_lake_tables(broadcasts: DataFrame, index: DataFrame) -> DataFrame:
    """Summarize both tables per day. All metrics except the row count should match."""
    per_vessel = broadcasts.groupBy("mmsi", "date").agg(
        *message_stats_aggregates(), count_distinct("h3_res15").alias("h3_cell_count")
    )
    combined = per_vessel.withColumns(
        {"tree": lit(BROADCASTS.name), "n_rows": col("message_count")}
    ).unionByName(
        index.select(
            *per_vessel.columns, lit(INDEX.name).alias("tree"), lit(1).alias("n_rows")
        )
    )
    return combined.groupBy("tree", "date").agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("mmsi").alias("n_mmsi"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
        F.sum("h3_cell_count").alias("n_vessel_cells"),
    )


def check_index(broadcasts: DataFrame, index: DataFrame) -> DataFrame:
    """Reconcile the index with broadcasts, counting missing, orphaned and stale vessels per day."""
    day_keys = [name for name in FEED_DAY_KEYS if name in index.columns]
    broadcast_stats = broadcasts.groupBy("mmsi", *day_keys).agg(
        struct(*message_stats_aggregates()).alias("actual")
    )
    index_stats = index.select(
        "mmsi", *day_keys, struct(*_MESSAGE_STATS_COLUMNS).alias("claimed")
    )
    actual = col("actual")
    indexed = col("claimed")
    return (
        broadcast_stats.join(index_stats, ["mmsi", *day_keys], "full")
        .groupBy(*day_keys)
        .agg(
            zeroifnull(F.sum(actual.message_count)).alias("n_broadcasts"),
            zeroifnull(F.sum(indexed.message_count)).alias("n_indexed"),
            count_if(indexed.isNull()).alias("n_unindexed"),
            count_if(actual.isNull()).alias("n_orphaned"),
            count_if(actual != indexed).alias("n_stale"),
            every(actual.eqNullSafe(indexed)).alias("consistent"),
        )
    )


def find_coverage_gaps(manifest: DataFrame, status: DataFrame) -> DataFrame:
    """Find ranges of consecutive manifest days where no converted archive yields a broadcast."""
    has_clean_rows = (col("outcome") == CONVERTED) & (col("n_clean") > 0)
    days_with_files = status.groupBy(*FEED_DAY_KEYS).agg(
        some(has_clean_rows).alias("covered")
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    # This relies on each feed having at most one row per day.
    gap_key = date_sub(
        "date", row_number().over(Window.partitionBy("feed").orderBy("date"))
    )
    return (
        manifest.join(days_with_files, FEED_DAY_KEYS, "left")
        .filter(~col("covered").eqNullSafe(True))
        .withColumn("run", gap_key)
        .groupBy("feed", "run")
        .agg(
            F.min("date").alias("gap_start"),
            F.max("date").alias("gap_end"),
            count("*").cast("int").alias("n_days"),
            count("covered").cast("int").alias("n_days_with_file"),
        )
        .drop("run")
    )
