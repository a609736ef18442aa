"""Detect port calls and derive voyages, port occupancy and port rankings from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_date,
    unix_seconds,
    when,
)

from wakeline.functions.clock import DAY_S, day_start_s, seconds_between, utc_day
from wakeline.operators.pagerank import pagerank
from wakeline.operators.polygons import PolygonIndex
from wakeline.operators.quantiles import get_values_at_ranks
from wakeline.operators.timeline import with_lag_lead
from wakeline.scratch import checkpoint, materialize
from wakeline.zones.presence import filter_ports

MAX_CALL_GAP_S = 21_600
MIN_CALL_DURATION_S = 1200
MAX_VOYAGE_DURATION_S = 259_200

_ROUTE_COLUMNS = ["from_zone", "to_zone"]


def _call_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial calls or single fixes into one call."""

    def arrival_if_not_null(draft_column: str) -> Column:
        return when(col(draft_column).isNotNull(), col("arrival"))

    return [
        F.min("arrival").alias("arrival"),
        F.max("departure").alias("departure"),
        F.min("zone_id").alias("zone_id"),
        F.sum("n_fixes").alias("n_fixes"),
        min_by("draft_in", arrival_if_not_null("draft_in")).alias("draft_in"),
        max_by("draft_out", arrival_if_not_null("draft_out")).alias("draft_out"),
        min_by("prev_timestamp", "arrival").alias("prev_timestamp"),
    ]


def _merge_adjacent_calls(partial_calls: DataFrame, *partition_keys: str) -> DataFrame:
    """Merge consecutive partial calls in the same port that have no other fix between them."""
    window = Window.partitionBy(*partition_keys).orderBy("arrival")
    is_same_call = (
        (lag("zone_id").over(window) == col("zone_id"))
        & (lag("departure").over(window) == col("prev_timestamp"))
        & (seconds_between("prev_timestamp", "arrival") <= MAX_CALL_GAP_S)
    )
    return (
        partial_calls.withColumn("starts", ~is_same_call.eqNullSafe(True))
        .withColumn("call_no", count_if("starts").over(window))
        .groupBy(*partition_keys, "call_no")
        .agg(*_call_merge_aggregates())
    )


def find_port_calls(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Sessionize each vessel's fixes into port calls, with the first and last draft of each.

    In-port fixes are first merged within each day. Only a day's first and last partial call can
    belong to a longer call, so the cross-day window gets at most two rows per vessel-day.
    """
    fixes_with_prev = with_lag_lead(
        fixes, "mmsi", previous=["timestamp"], reach_s=MAX_CALL_GAP_S
    )
    single_fix_calls = (
        PolygonIndex(filter_ports(zones), keep=["zone_id"])
        .locate(fixes_with_prev)
        .groupBy("mmsi", "day", "timestamp", "prev_timestamp", "draft")
        .agg(F.min("zone_id").alias("zone_id"))
        .withColumns(
            {
                "arrival": col("timestamp"),
                "departure": col("timestamp"),
                "n_fixes": lit(1),
                "draft_in": col("draft"),
                "draft_out": col("draft"),
            }
        )
    )
    last_call_no = F.max("call_no").over(Window.partitionBy("mmsi", "day"))
    is_interior_call = (col("call_no") > 1) & (col("call_no") < last_call_no)
    daily_calls = _merge_adjacent_calls(single_fix_calls, "mmsi", "day").withColumn(
        "lone_day", when(is_interior_call, col("day"))
    )
    return (
        _merge_adjacent_calls(daily_calls, "mmsi", "lone_day")
        .withColumn("duration_s", seconds_between("arrival", "departure"))
        .filter(col("duration_s") >= MIN_CALL_DURATION_S)
        .select(
            "mmsi",
            "arrival",
            "departure",
            "zone_id",
            "duration_s",
            "n_fixes",
            "draft_in",
            "draft_out",
        )
    )


def find_voyages(calls: DataFrame) -> DataFrame:
    """Find voyages of up to three days between a vessel's consecutive calls at different ports."""
    # Calls last at least twenty minutes and never overlap, so a vessel's window partition has at
    # most 72 rows per day.
    window = Window.partitionBy("mmsi").orderBy("arrival")
    return (
        calls.select(
            "mmsi",
            col("zone_id").alias("from_zone"),
            lead("zone_id").over(window).alias("to_zone"),
            "departure",
            lead("arrival").over(window).alias("arrival"),
            col("draft_out").alias("draft"),
        )
        .withColumn("passage_s", seconds_between("departure", "arrival"))
        .filter(
            (col("from_zone") != col("to_zone"))
            & (col("passage_s") <= MAX_VOYAGE_DURATION_S)
        )
    )


def route_matrix(voyages: DataFrame) -> DataFrame:
    """Compute voyage and vessel counts and the minimum and exact median passage time per route."""
    voyages = checkpoint(voyages)
    route_stats = voyages.groupBy(*_ROUTE_COLUMNS).agg(
        count("*").alias("n_voyages"),
        count_distinct("mmsi").alias("n_vessels"),
        F.min("passage_s").alias("fastest_s"),
    )
    median_bounds = get_values_at_ranks(
        voyages,
        _ROUTE_COLUMNS,
        "passage_s",
        lower=lambda n: n / 2,
        upper=lambda n: (n + 1) / 2,
    )
    median = ((col("lower") + col("upper")) / 2).alias("median_s")
    return route_stats.join(median_bounds, _ROUTE_COLUMNS).select(
        *route_stats.columns, median
    )


def compute_occupancy(calls: DataFrame) -> DataFrame:
    """Compute arrivals, departures, peak occupancy and vessel-seconds per port and day.

    Calls are split at day boundaries and their start and end events are pre-aggregated per second,
    so the running sum covers at most 86,401 rows per day, even for the busiest port.
    """
    arrival_s = unix_seconds("arrival")
    departure_s = unix_seconds("departure")
    epoch_days = sequence(
        unix_date(utc_day("arrival")), unix_date(utc_day("departure"))
    )
    day_start = day_start_s("day")
    day_end = day_start_s("day") + DAY_S
    start_s = greatest(arrival_s, day_start)

    def build_event(
        time_s: Column,
        delta: int,
        is_arrival: Column,
        is_departure: Column,
        duration_s: Column,
    ) -> Column:
        fields = {
            "second": time_s,
            "change": lit(delta),
            "n_arrivals": is_arrival.cast("int"),
            "n_departures": is_departure.cast("int"),
            "vessel_seconds": duration_s.cast("long"),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    start_event = build_event(
        start_s,
        1,
        arrival_s >= day_start,
        lit(False),
        least(departure_s, day_end) - start_s,
    )
    end_event = build_event(
        least(departure_s + 1, day_end), -1, lit(False), departure_s < day_end, lit(0)
    )
    sum_columns = ("n_arrivals", "n_departures", "vessel_seconds")
    occupancy = F.sum("change").over(
        Window.partitionBy("zone_id", "day").orderBy("second")
    )
    return (
        calls.withColumn("epoch_day", explode(epoch_days))
        .withColumn("day", date_from_unix_date("epoch_day"))
        .select("zone_id", "day", inline(array(start_event, end_event)))
        .groupBy("zone_id", "day", "second")
        .agg(*(F.sum(name).alias(name) for name in ("change", *sum_columns)))
        .withColumn("present", occupancy)
        .groupBy("zone_id", "day")
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("present").alias("peak_vessels"),
        )
        .select(
            "zone_id",
            "day",
            "n_arrivals",
            "n_departures",
            "peak_vessels",
            "vessel_seconds",
        )
    )


def rank_ports(voyages: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each port's inbound and outbound voyage counts and PageRank in the voyage graph."""
    edges = materialize(
        voyages.groupBy(*_ROUTE_COLUMNS).count().toDF("src", "dst", "weight")
    )
    ranked = pagerank(filter_ports(zones).select(col("zone_id").alias("node")), edges)
    for endpoint, total_column in (("dst", "voyages_in"), ("src", "voyages_out")):
        totals = edges.groupBy(col(endpoint).alias("node")).agg(
            F.sum("weight").alias(total_column)
        )
        ranked = ranked.join(totals, "node", "left").fillna({total_column: 0})
    return ranked.select(
        col("node").alias("zone_id"), "voyages_in", "voyages_out", "score"
    )
