"""Build fixes: one valid position per vessel and second, the input to all track analysis.

A *step* connects two consecutive fixes of a vessel and may cross day boundaries. A *leg* is a step
within the duration and speed limits for real movement. Both are stored on the fix where they end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, when

from wakeline.functions.clock import seconds_between, utc_day
from wakeline.functions.geodesy import haversine_m
from wakeline.operators.columns import with_columns_evaluated_once
from wakeline.operators.timeline import with_lag_lead
from wakeline.schema import NOT_AVAILABLE_SENTINELS, REPORT_ORDER

MAX_LEG_S = 1800
MAX_SPEED_MS = 50
STATIONARY_THRESHOLD_KN = 0.5

# The readings of a fix, in the order used to break ties between reports in the same second.
READING_COLUMNS = ("latitude", "longitude", "sog", "cog", "status", "draft")


def filter_usable_reports(broadcasts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep broadcasts with a timestamp and a valid position, and set invalid readings to null."""
    lat, lon, sog, cog, draft = map(
        col, ("latitude", "longitude", "sog", "cog", "draft")
    )
    has_valid_position = (
        lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    )
    return (
        with_columns_evaluated_once(
            broadcasts, **{name: col(name) for name in REPORT_ORDER}
        )
        .filter(col("timestamp").isNotNull() & has_valid_position)
        .select(
            "mmsi",
            "timestamp",
            utc_day("timestamp").alias("day"),
            lat,
            lon,
            when((sog >= 0) & (sog < NOT_AVAILABLE_SENTINELS["sog"]), sog).alias("sog"),
            when((cog >= 0) & (cog < NOT_AVAILABLE_SENTINELS["cog"]), cog).alias("cog"),
            "status",
            when((draft > 0) & (draft < float("inf")), draft).alias("draft"),
            *keep,
        )
    )


def encode_sortable_readings() -> list[Column]:
    """Encode readings as doubles with NaN for null, so that a struct of them sorts nulls last."""
    return [coalesce(name, lit(float("nan"))).alias(name) for name in READING_COLUMNS]


def decode_sortable_readings(struct: Column) -> list[Column]:
    """Restore the original types and nulls from a struct of ``encode_sortable_readings``."""
    return [
        nanvl(struct[name], lit(None))
        .cast("int" if name == "status" else "double")
        .alias(name)
        for name in READING_COLUMNS
    ]


def deduplicate_per_second(reports: DataFrame) -> DataFrame:
    """Keep the report whose readings sort first for each vessel and second.

    Partial aggregation removes duplicates before the shuffle.
    """
    return (
        reports.select(
            "timestamp", "mmsi", F.struct(*encode_sortable_readings()).alias("readings")
        )
        .groupBy("timestamp", "mmsi")
        .agg(F.min("readings").alias("readings"))
        .select(
            "mmsi",
            "timestamp",
            utc_day("timestamp").alias("day"),
            *decode_sortable_readings(col("readings")),
        )
    )


def to_fixes(broadcasts: DataFrame) -> DataFrame:
    """Reduce broadcasts to fixes: ``mmsi``, ``timestamp``, its UTC ``day`` and the readings."""
    return deduplicate_per_second(filter_usable_reports(broadcasts))


def with_steps(
    fixes: DataFrame,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    reach_s: int | None = None,
) -> DataFrame:
    """Add ``step_s``, ``step_m`` and ``is_leg`` for the step ending at each fix.

    The previous fix's timestamp, position and any columns in ``previous`` are added as
    ``prev_<column>``. Columns in ``following`` are added from the next fix as ``next_<column>``.
    """
    lagged = with_lag_lead(
        fixes, "mmsi", [*REPORT_ORDER, *previous], following, reach_s
    )
    step = {
        "step_s": seconds_between("prev_timestamp", "timestamp"),
        "step_m": haversine_m(
            "prev_latitude", "prev_longitude", "latitude", "longitude"
        ),
    }
    return lagged.withColumns(step).withColumn(
        "is_leg", is_leg(col("step_s"), col("step_m"))
    )


def with_legs(
    fixes: DataFrame, previous: Sequence[str] = (), following: Sequence[str] = ()
) -> DataFrame:
    """Add step columns more cheaply than ``with_steps``; steps too long to be legs may be null."""
    return with_steps(fixes, previous, following, reach_s=MAX_LEG_S)


def with_next_leg(fixes: DataFrame) -> DataFrame:
    """Apply ``with_legs`` and add ``leg_ahead_s``, the duration of the outgoing leg, if any."""
    step_s = seconds_between("timestamp", "next_timestamp")
    step_m = haversine_m("latitude", "longitude", "next_latitude", "next_longitude")
    legs = with_legs(fixes, following=REPORT_ORDER)
    return legs.withColumn("leg_ahead_s", when(is_leg(step_s, step_m), step_s))


def is_stationary() -> Column:
    """Return whether a step is a leg with near-zero speed at both ends. Requires ``prev_sog``."""
    slow = (col("sog") < STATIONARY_THRESHOLD_KN) & (
        col("prev_sog") < STATIONARY_THRESHOLD_KN
    )
    return coalesce(col("is_leg") & slow, lit(False))


def is_leg(step_s: Column, step_m: Column) -> Column:
    """Return whether a step is within the leg duration and speed limits; false for a null step."""
    return coalesce(
        (step_s <= MAX_LEG_S) & (step_m <= MAX_SPEED_MS * step_s), lit(False)
    )
