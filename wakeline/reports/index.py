"""Build and query the index: one summary row per vessel and day, for lookups without a full scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, try_divide

from wakeline import schema
from wakeline.functions.clock import seconds_between
from wakeline.operators.columns import collect_sorted_set
from wakeline.operators.lookups import join_lookup
from wakeline.reports.broadcasts import with_h3_cell
from wakeline.reports.segments import (
    VESSEL_DAY_KEYS,
    aggregate_segments,
    get_sliced_positions,
)
from wakeline.scratch import checkpoint

# Maps each array column of the index to the broadcast column whose distinct values it holds.
LIST_COLUMN_SOURCES = {
    "vessel_names": "vessel_name",
    "imos": "imo",
    "call_signs": "call_sign",
    "vessel_types": "vessel_type",
    "cargos": "cargo",
    "lengths": "length",
    "widths": "width",
    "drafts": "draft",
    "transceiver_classes": "transceiver",
    "status_codes": "status",
}


def message_stats_aggregates() -> list[Column]:
    """Return aggregate expressions for the message count and the first and last timestamps."""
    return [
        count("*").alias("message_count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    ]


def _aggregate_values(broadcasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the distinct values, counts, minimums, maximums and means for each vessel-day.

    A vessel's attributes repeat in every report. Pre-aggregating by them uses a plain hash
    aggregate and leaves only a few rows for the much slower set collection.
    """
    min_max_aliases = {
        "timestamp": ("first_timestamp", "last_timestamp"),
        "latitude": ("min_lat", "max_lat"),
        "longitude": ("min_lon", "max_lon"),
        "sog": ("sog_min", "sog_max"),
    }
    mean_aliases = {
        "latitude": "centroid_lat",
        "longitude": "centroid_lon",
        "sog": "sog_mean",
    }
    pre_aggregated = broadcasts.groupBy(*keys, *LIST_COLUMN_SOURCES.values()).agg(
        count("*").alias("message_count"),
        *(
            F.min(column).alias(min_name)
            for column, (min_name, _) in min_max_aliases.items()
        ),
        *(
            F.max(column).alias(max_name)
            for column, (_, max_name) in min_max_aliases.items()
        ),
        *(F.sum(column).alias(f"sum_{column}") for column in mean_aliases),
        *(count(column).alias(f"n_{column}") for column in mean_aliases),
    )
    return pre_aggregated.groupBy(*keys).agg(
        *(
            collect_sorted_set(column).alias(name)
            for name, column in LIST_COLUMN_SOURCES.items()
        ),
        F.sum("message_count").alias("message_count"),
        *(F.min(min_name).alias(min_name) for min_name, _ in min_max_aliases.values()),
        *(F.max(max_name).alias(max_name) for _, max_name in min_max_aliases.values()),
        *(
            try_divide(F.sum(f"sum_{column}"), F.sum(f"n_{column}")).alias(name)
            for column, name in mean_aliases.items()
        ),
    )


def build_index(broadcasts: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate broadcasts by vessel, file date and any ``extra_keys``.

    Three results are joined at the grain of the index: simple aggregates, which combine map-side
    before the shuffle; segment totals, which need ordered rows; and the exact distinct H3 cell
    count. Catalyst prunes either of the last two when a query selects none of its columns. If all
    three are needed, pass materialized rows to avoid recomputing the input.
    """
    keys = [*VESSEL_DAY_KEYS, *extra_keys]
    cell_counts = (
        with_h3_cell(broadcasts)
        .groupBy(*keys)
        .agg(count_distinct("h3_res15").alias("h3_cell_count"))
    )
    duration = seconds_between("first_timestamp", "last_timestamp").cast("double")
    return (
        _aggregate_values(broadcasts, keys)
        .join(
            aggregate_segments(get_sliced_positions(broadcasts, keys), keys),
            keys,
            "left",
        )
        .join(cell_counts, keys, "left")
        .withColumn("duration_s", duration)
        .select(*extra_keys, *schema.INDEX.names)
    )


def filter_broadcasts_by_index(
    broadcasts: DataFrame, index: DataFrame, condition: Column
) -> DataFrame:
    """Return all broadcasts for the vessel-days whose index row matches ``condition``.

    The lake is partitioned by ``date``, so days without a match are not read.
    """
    join_keys = [name for name in ("feed", *VESSEL_DAY_KEYS) if name in index.columns]
    matches = checkpoint(index.filter(condition).select(*join_keys))
    # Distinct dates are few enough to collect, and using them as literals enables partition pruning.
    days = [
        lit(str(row.date)).cast("date")
        for row in matches.select("date").distinct().collect()
    ]
    return join_lookup(
        broadcasts.filter(col("date").isin(days)), matches, join_keys, "left_semi"
    )
