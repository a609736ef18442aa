"""Data quality reports on records and values lost in conversion, and diffs between deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    greatest,
    inline,
    lit,
    struct,
    trim,
    when,
)

from wakeline import schema
from wakeline.functions.clock import utc_day
from wakeline.functions.parsing import (
    INTEGER_PATTERN,
    file_date,
    matches_pattern,
    parse_id,
    parse_time,
)
from wakeline.operators.columns import with_columns_evaluated_once
from wakeline.reports.broadcasts import (
    filter_valid_ids,
    to_broadcasts,
    cast_numeric_columns,
    with_file_date,
)


def count_records(records: DataFrame, file_column: str) -> DataFrame:
    """Count raw, valid and dropped records, distinct vessels and unparseable times per file."""
    has_valid_id = col("mmsi").isNotNull()
    raw_time = col("base_date_time")
    return (
        with_columns_evaluated_once(records, mmsi=parse_id(col("mmsi")))
        .groupBy(file_column)
        .agg(
            count("*").alias("n_raw"),
            count_if(has_valid_id).alias("n_clean"),
            count_if(~has_valid_id).alias("n_dropped"),
            count_distinct("mmsi").alias("n_mmsi"),
            count_if(
                has_valid_id & raw_time.isNotNull() & parse_time(raw_time).isNull()
            ).alias("n_bad_time"),
        )
    )


def count_by_file(reports: DataFrame) -> DataFrame:
    """Return the ``count_records`` metrics and the file date for each ``source_file``."""
    counts = count_records(reports, "source_file")
    date_col = file_date(col("source_file")).alias("date")
    return counts.select("source_file", date_col, *counts.columns[1:])


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that conversion drops for an invalid id, with a ``reason`` column."""
    raw_id = col("mmsi")
    reason = (
        when(raw_id.isNull() | (trim(raw_id) == ""), "missing")
        .when(matches_pattern(raw_id, INTEGER_PATTERN), "too_large")
        .when(matches_pattern(raw_id, r"-[0-9]+(?:\.[0-9]*)?"), "negative")
        .when(matches_pattern(raw_id, r"\+?[0-9]+\.[0-9]+"), "fractional")
        .otherwise("other")
    )
    return records.filter(parse_id(raw_id).isNull()).withColumn("reason", reason)


def count_rejections(rejected_df: DataFrame) -> DataFrame:
    """Count rows and distinct raw ids from ``find_rejected_records`` by file and reason."""
    return rejected_df.groupBy("source_file", "reason").agg(
        count("*").alias("n_rows"), count_distinct("mmsi").alias("n_values")
    )


def _profile_column(name: str) -> Column:
    raw_value = col(name)
    typed_value = col(f"typed_{name}")
    is_finite = F.abs(typed_value.cast("double")) < float("inf")
    is_sentinel = typed_value == schema.NOT_AVAILABLE_SENTINELS.get(name)
    valid_value = when(
        is_finite & ~is_sentinel.eqNullSafe(True), typed_value.cast("double")
    )
    return struct(
        lit(name).alias("column_name"),
        count("*").alias("n_rows"),
        (count("*") - count(raw_value)).alias("n_missing"),
        (count(raw_value) - count(typed_value)).alias("n_unreadable"),
        count_if(~is_finite).alias("n_not_finite"),
        count_if(is_sentinel).alias("n_not_available"),
        F.min(valid_value).alias("min_value"),
        F.max(valid_value).alias("max_value"),
    )


def profile_columns(reports: DataFrame) -> DataFrame:
    """Profile missing, unparseable, non-finite and sentinel values per day and numeric column."""
    typed_columns = cast_numeric_columns()
    valid_df = filter_valid_ids(with_file_date(reports).filter(col("date").isNotNull()))
    return (
        with_columns_evaluated_once(
            valid_df, **{f"typed_{name}": expr for name, expr in typed_columns.items()}
        )
        .groupBy("date")
        .agg(array(*map(_profile_column, typed_columns)).alias("profiles"))
        .select("date", inline("profiles"))
    )


def filing_lags(broadcasts: DataFrame) -> DataFrame:
    """Count reports by the lag in days between their event time and their file date."""
    report_window = Window.partitionBy("timestamp", "mmsi")
    return (
        broadcasts.groupBy("timestamp", "mmsi", "date")
        .agg(count("timestamp").alias("n"))
        .filter(col("n") > 0)
        .withColumn("elsewhere", count("*").over(report_window) > 1)
        .groupBy("date", date_diff("date", utc_day("timestamp")).alias("lag_days"))
        .agg(
            F.sum("n").alias("n_reports"),
            count_distinct("mmsi").alias("n_vessels"),
            F.sum(when(col("elsewhere"), col("n")).otherwise(0)).alias(
                "n_also_elsewhere"
            ),
        )
    )


def get_delivered_days(reports: DataFrame) -> DataFrame:
    """Return the distinct file dates in a delivery, including files with no valid rows."""
    files = reports.select("source_file").distinct()
    return (
        with_file_date(files).filter(col("date").isNotNull()).select("date").distinct()
    )


def compare_delivery(stored_df: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the vessel-days that a raw report delivery would add, remove or change."""
    # The number of distinct dates is small, so they are safe to broadcast.
    old_df = stored_df.join(
        broadcast(get_delivered_days(delivery)), "date", "left_semi"
    )
    combined_df = old_df.select(
        *schema.TYPED_COLUMNS, lit(False).alias("is_new")
    ).unionByName(to_broadcasts(delivery).withColumn("is_new", lit(True)))
    n_old, n_new = col("n_old"), col("n_new")
    change_type = (
        when(n_old == 0, "added").when(n_new == 0, "removed").otherwise("changed")
    )
    return (
        combined_df.groupBy(*schema.TYPED_COLUMNS)
        .agg(count_if(~col("is_new")).alias("n_old"), count_if("is_new").alias("n_new"))
        .groupBy("mmsi", "date")
        .agg(
            F.sum(n_old).alias("n_old"),
            F.sum(n_new).alias("n_new"),
            F.sum(greatest(n_new - n_old, lit(0))).alias("rows_added"),
            F.sum(greatest(n_old - n_new, lit(0))).alias("rows_removed"),
        )
        .filter(col("rows_added") + col("rows_removed") > 0)
        .select(
            "mmsi",
            "date",
            change_type.alias("change"),
            n_old,
            n_new,
            "rows_added",
            "rows_removed",
        )
    )


def find_heavy_hitters(broadcasts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find ids that send at least ``min_share`` of a day's broadcasts, using one sketch per day.

    The frequent-items sketch has an error below ``min_share / 8``. A threshold of
    ``0.75 * min_share`` therefore returns every id above ``min_share`` and none below half of it.
    """
    k = int(2 / min_share)
    max_items_tracked = int(24 / min_share)
    top_k = call_function("approx_top_k", col("mmsi"), lit(k), lit(max_items_tracked))
    return (
        broadcasts.groupBy("date")
        .agg(count("*").alias("n_day"), top_k.alias("top"))
        .select("date", "n_day", inline("top").alias("mmsi", "messages_estimate"))
        .filter(col("messages_estimate") >= 0.75 * min_share * col("n_day"))
        .select("date", "mmsi", "n_day", "messages_estimate")
    )
