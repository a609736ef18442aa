"""Fleet statistics computed from the index and from fixes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_diff,
    date_from_unix_date,
    date_sub,
    explode,
    flatten,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    sort_array,
    trunc,
    unix_date,
    when,
)

from wakeline.operators.lookups import join_lookup
from wakeline.scratch import checkpoint
from wakeline.tracks.fixes import MAX_SPEED_MS, STATIONARY_THRESHOLD_KN, with_legs

ALL = "all"
WEEK_DAYS = 7


def summarize_by_month(index: DataFrame) -> DataFrame:
    """Roll the index up to one row per vessel and calendar month."""
    month_window = Window.partitionBy("mmsi", "month")
    # Gaps and islands: date minus row number is constant across consecutive dates.
    streak_id = date_sub("date", row_number().over(month_window.orderBy("date")))
    names = sort_array(array_distinct(flatten(collect_list("vessel_names"))))
    return (
        index.withColumn("month", trunc("date", "month"))
        .withColumn("run", streak_id)
        .withColumn(
            "streak", count("*").over(Window.partitionBy("mmsi", "month", "run"))
        )
        .groupBy("mmsi", "month")
        .agg(
            count("*").cast("int").alias("active_days"),
            F.max("streak").cast("int").alias("longest_streak"),
            F.sum("message_count").alias("message_count"),
            F.sum("distance_m").alias("distance_m"),
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
            F.min("min_lat").alias("min_lat"),
            F.max("max_lat").alias("max_lat"),
            F.min("min_lon").alias("min_lon"),
            F.max("max_lon").alias("max_lon"),
            F.max("sog_max").alias("sog_max"),
            names.alias("vessel_names"),
        )
    )


def summarize_activity(fixes: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate vessels, fixes, distance and time underway by day and group, with cube totals."""
    is_leg = col("is_leg")
    is_underway = is_leg & (col("sog") >= STATIONARY_THRESHOLD_KN)
    vessel_days = (
        with_legs(fixes)
        .groupBy("mmsi", "day")
        .agg(
            count("*").alias("n_fixes"),
            F.sum(when(is_leg, col("step_m")).otherwise(0.0)).alias("distance_m"),
            F.sum(when(is_underway, col("step_s")).otherwise(0)).alias("underway_s"),
        )
    )
    return (
        vessel_days.join(groups, "mmsi")
        .withColumn("period", col("day").cast("string"))
        .cube("period", "vessel_group")
        .agg(
            count_distinct("mmsi").alias("n_vessels"),
            *(
                F.sum(name).alias(name)
                for name in ("n_fixes", "distance_m", "underway_s")
            ),
        )
        .fillna(ALL)
    )


def furthest_travelled(
    index: DataFrame, groups: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top vessels by distance per day and group, excluding implausible vessel-days."""
    distance = col("distance_m")
    has_plausible_speed = col("max_inter_msg_speed_ms") <= MAX_SPEED_MS
    rank_window = Window.partitionBy("date", "vessel_group").orderBy(
        F.round(distance).desc(), "mmsi"
    )
    # Spark applies the top-N limit within each task before the shuffle, so large groups are cheap.
    return (
        index.filter(has_plausible_speed & (distance > 0) & (distance < float("inf")))
        .join(groups, "mmsi")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("date", "vessel_group", "place", "mmsi", "distance_m", "message_count")
    )


def compute_turnover(index: DataFrame) -> DataFrame:
    """Count active, new, returning, churned and 7-day active vessels per calendar day."""
    vessel_window = Window.partitionBy("mmsi").orderBy("date")
    days_to_next = date_diff(lead("date").over(vessel_window), "date")
    days_since_prev = col("since")
    days_covered = col("until")
    day_offset = col("ahead")
    # Each active day is carried forward until the vessel's next active day, for at most a week.
    gap_counts = (
        index.select(
            "date",
            date_diff("date", lag("date").over(vessel_window)).alias("since"),
            least(days_to_next, lit(WEEK_DAYS)).alias("until"),
        )
        .groupBy("date", "since", "until")
        .count()
    )
    metric_conditions = {
        "n_active": day_offset == 0,
        "n_new": (day_offset == 0) & days_since_prev.isNull(),
        "n_returned": (day_offset == 0) & (days_since_prev > 1),
        "n_gone": day_offset == 1,
        "n_active_7d": lit(True),
    }
    gap_counts = checkpoint(gap_counts)
    daily_counts = (
        gap_counts.withColumn("ahead", explode(sequence(lit(0), days_covered - 1)))
        .groupBy(date_add("date", day_offset).alias("date"))
        .agg(
            *(
                F.sum(when(cond, col("count"))).alias(name)
                for name, cond in metric_conditions.items()
            )
        )
    )
    epoch_days = sequence(unix_date(F.min("date")), unix_date(F.max("date")))
    calendar = gap_counts.select(explode(epoch_days).alias("epoch_day")).select(
        date_from_unix_date("epoch_day").alias("date")
    )
    return calendar.join(daily_counts, "date", "left").fillna(0)


def estimate_speed_quantiles(
    fixes: DataFrame, groups: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of underway speed per day and group."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "sog", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    return (
        join_lookup(
            fixes.filter(col("sog") >= STATIONARY_THRESHOLD_KN), groups, ["mmsi"]
        )
        .groupBy("day", "vessel_group")
        .agg(
            count("*").alias("n_fixes"),
            *(estimates[i].alias(f"sog_p{p}") for i, p in enumerate(percentiles)),
        )
    )
