"""Lag, lead and running totals over a key's full history, computed one day at a time.

A window partitioned only by key would send a hot key's history to a single task. These operators
require rows that are unique per key and whole-second ``timestamp`` and have a UTC ``day`` column.
Each key then has at most 86,400 rows per day, and only one row per day is exchanged between days.
Results stay partitioned by key and day, so later windows and aggregations on those need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    unix_seconds,
    when,
)

from wakeline.functions.clock import DAY_S, day_start_s


def daily_window(key: str) -> WindowSpec:
    """Return a window partitioned by key and day and ordered by timestamp."""
    return Window.partitionBy(key, "day").orderBy("timestamp")


def with_lag_lead(
    df: DataFrame,
    key: str,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    reach_s: int | None = None,
) -> DataFrame:
    """Add ``prev_<column>`` and ``next_<column>`` from the key's previous and next rows in time.

    Set ``reach_s`` (less than a day) if neighbours more than that many seconds away are not needed.
    Their values may then be null, and the plan runs in a single pass.
    """
    if reach_s is None:
        padded = _with_boundary_rows(df, key, previous, following)
    else:
        padded = with_day_overlap(
            df, reach_s if previous else 0, reach_s if following else 0
        )
    window = daily_window(key)
    lag_cols = {f"prev_{name}": lag(name).over(window) for name in previous}
    lead_cols = {f"next_{name}": lead(name).over(window) for name in following}
    return (
        padded.withColumns(lag_cols | lead_cols)
        .filter(~col("borrowed"))
        .drop("borrowed")
    )


def with_day_overlap(df: DataFrame, before_s: int, after_s: int) -> DataFrame:
    """Pad each day with copies of adjacent days' rows within the margins, flagged ``borrowed``."""
    if before_s + after_s > DAY_S:
        raise ValueError("the margins together must not exceed a day")
    second_of_day = unix_seconds("timestamp") - day_start_s("day")
    day_offsets = (
        when(second_of_day >= DAY_S - before_s, lit([0, 1]))
        .when(second_of_day < after_s, lit([0, -1]))
        .otherwise(lit([0]))
    )
    return (
        df.withColumn("shift", explode(day_offsets))
        .withColumns({"day": date_add("day", "shift"), "borrowed": col("shift") != 0})
        .drop("shift")
    )


def _with_boundary_rows(
    df: DataFrame, key: str, previous: Sequence[str], following: Sequence[str]
) -> DataFrame:
    """Pad each day with the key's last earlier row and first later row, regardless of the gap."""
    key_window = Window.partitionBy(key).orderBy("day")
    padded = df.withColumn("borrowed", lit(False))
    for names, agg_fn, offset_fn in (
        (previous, max_by, lead),
        (following, min_by, lag),
    ):
        if names:
            agg_exprs = [
                agg_fn(name, "timestamp").alias(name)
                for name in sorted({"timestamp", *names})
            ]
            boundary_rows = (
                df.groupBy(key, "day")
                .agg(*agg_exprs)
                .withColumns(
                    {"day": offset_fn("day").over(key_window), "borrowed": lit(True)}
                )
                .filter(col("day").isNotNull())
            )
            padded = padded.unionByName(boundary_rows, allowMissingColumns=True)
    return padded


def with_running_counts(df: DataFrame, key: str, **conditions: Column) -> DataFrame:
    """Add a per-key running count of rows matching each condition, including the current row.

    Counting the rows that start a run, such as a track, numbers those runs from 1.
    """
    flagged = df.withColumns(
        {
            name: when(condition, 1).otherwise(0)
            for name, condition in conditions.items()
        }
    )
    key_window = Window.partitionBy(key).orderBy("day")
    prior_counts = (
        flagged.groupBy(key, "day")
        .agg(*(F.sum(name).alias(name) for name in conditions))
        .select(
            key,
            "day",
            struct(
                *(
                    (F.sum(name).over(key_window) - col(name)).alias(name)
                    for name in conditions
                )
            ).alias("earlier_days"),
        )
    )
    running_window = daily_window(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        flagged.withColumns(
            {name: F.sum(name).over(running_window) for name in conditions}
        )
        .join(prior_counts, [key, "day"])
        .withColumns(
            {name: col(name) + col("earlier_days")[name] for name in conditions}
        )
        .drop("earlier_days")
    )
