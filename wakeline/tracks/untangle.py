"""Split the reports of an ID shared by multiple hulls into one track per hull.

Matching combines two signals: a hull's static attributes (``particulars``) and its motion.

1. Reports are grouped into *tracklets* (the ``strand`` column). Reports with identical attributes
   whose motion is consistent with a single hull form one tracklet, regardless of reporting gaps.
   Reports with missing, cloned or corrupted attributes are chained by dead reckoning.
2. Tracklets are merged into hulls. A fragment of a few reports merges into the tracklet it lies on.
   A tracklet that starts where another has just ended, e.g. after a name change, continues it.

Reports are never grouped by ID alone, which avoids skew when thousands of hulls share a placeholder.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    count_if,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    radians,
    row_number,
    sequence,
    sin,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from wakeline.functions.clock import seconds_between
from wakeline.functions.geodesy import KNOT_MS, flat_offset_m
from wakeline.functions.parsing import fold_text
from wakeline.operators.columns import ascending, with_columns_evaluated_once
from wakeline.operators.components import connected_components
from wakeline.operators.lookups import join_lookup
from wakeline.operators.proximity import containing_cell_key, join_within_distance
from wakeline.schema import REPORT_ORDER
from wakeline.scratch import checkpoint, materialize
from wakeline.tracks.fixes import MAX_LEG_S, filter_usable_reports, with_legs
from wakeline.vessels.identity import TEXT_FIELDS

MIN_TRACKLET_LENGTH = 5

_SIGHTING_BUCKET_S = 60
_SIGHTING_CELL_M = 100
_MIN_LEG_SHARE = 0.8
# Link short gaps first, to avoid comparing high-frequency reports across a 30-minute window.
_GAP_THRESHOLDS_S = (120, MAX_LEG_S)
_POSITION_ERROR_M = 300
_ATTRIBUTE_MISMATCH_PENALTY_M = 2000
_DRIFT_MS = 0.5
_DEFAULT_SPEED_MS = 12.0
_MOTION_COLUMNS = ("sighting", "mmsi", *REPORT_ORDER, "east_ms", "north_ms", "speed_ms")


def assign_hull_ids(broadcasts: DataFrame, shared_ids: DataFrame) -> DataFrame:
    """Return the distinct usable reports for the given MMSIs, each with an inferred ``hull_id``."""
    ids = shared_ids.select("mmsi").distinct()
    reports = materialize(_get_reports_for_ids(broadcasts, ids))
    sightings = materialize(_with_tracklets(materialize(_to_sightings(reports))))
    hulls = connected_components(_link_tracklets(sightings)).toDF("strand", "hull_id")
    hull_assignments = sightings.join(hulls, "strand", "left").select(
        "sighting", coalesce("hull_id", "strand").alias("hull_id")
    )
    return reports.join(hull_assignments, "sighting").select(
        "mmsi", "hull_id", *REPORT_ORDER, "sog", "cog", *TEXT_FIELDS
    )


def _get_reports_for_ids(broadcasts: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the reports for ``ids``, with a ``sighting`` hash of attributes, minute and cell."""
    usable = filter_usable_reports(
        join_lookup(broadcasts, ids, ["mmsi"], "left_semi"), keep=TEXT_FIELDS
    )
    minute = floor(unix_seconds("timestamp") / _SIGHTING_BUCKET_S)
    return (
        usable.drop("status", "draft")
        .withColumns({name: fold_text(col(name)) for name in TEXT_FIELDS})
        .distinct()
        .withColumn("particulars", xxhash64("mmsi", *TEXT_FIELDS))
        .withColumn(
            "sighting",
            xxhash64("particulars", minute, containing_cell_key(_SIGHTING_CELL_M)),
        )
    )


def _to_sightings(reports: DataFrame) -> DataFrame:
    """Keep the first report per sighting to bound join fan-out, and add velocity columns."""
    speed = col("sog") * KNOT_MS
    course = radians("cog")
    return _first_row_per_group(
        reports, "sighting", *REPORT_ORDER, "sog", "cog"
    ).withColumns(
        {
            "east_ms": speed * sin(course),
            "north_ms": speed * cos(course),
            "speed_ms": coalesce(speed, lit(_DEFAULT_SPEED_MS)),
        }
    )


def _with_tracklets(sightings: DataFrame) -> DataFrame:
    """Add the tracklet ID as ``strand``.

    This is the attribute hash if its motion is consistent with one hull, otherwise the chain ID.
    """
    identified = sightings.filter(coalesce(*TEXT_FIELDS).isNotNull())
    deduplicated = _first_row_per_group(
        identified, ["timestamp", "particulars"], "sighting"
    )
    n_legs = count_if("is_leg")
    n_sightings = count("*")
    is_single_hull = (n_sightings >= MIN_TRACKLET_LENGTH) & (
        n_legs >= _MIN_LEG_SHARE * n_sightings
    )
    single_hulls = (
        with_legs(deduplicated.withColumn("mmsi", col("particulars")))
        .groupBy(col("mmsi").alias("particulars"))
        .agg(is_single_hull.alias("moves_as_one"))
        .filter("moves_as_one")
        .select("particulars", col("particulars").alias("strand"))
    )
    labelled = materialize(
        join_lookup(sightings, single_hulls, ["particulars"], "left")
    )
    unassigned = labelled.filter(col("strand").isNull()).select(
        "particulars", *_MOTION_COLUMNS
    )
    chains = connected_components(_chain_sightings(unassigned)).toDF(
        "sighting", "chain"
    )
    tracklet_id = coalesce("strand", "chain", "sighting")
    return labelled.join(chains, "sighting", "left").withColumn("strand", tracklet_id)


def _chain_sightings(sightings: DataFrame) -> DataFrame:
    """Return edges that link sightings with identical attributes into non-branching chains."""
    edges = sightings.select(
        col("sighting").alias("tail"), col("sighting").alias("head")
    ).limit(0)
    for max_gap_s in _GAP_THRESHOLDS_S:
        tails, heads = (
            sightings.join(
                edges.select(col(end).alias("sighting")), "sighting", "left_anti"
            )
            for end in ("tail", "head")
        )
        pairs = _find_candidate_pairs(tails, heads, max_gap_s, "particulars").filter(
            col("gap_s") > 0
        )
        matched = _select_lowest_cost_pairs(
            "b.sighting", _select_lowest_cost_pairs("a.sighting", pairs)
        )
        edges = materialize(edges.union(matched.select("a.sighting", "b.sighting")))
    return edges


def _link_tracklets(sightings: DataFrame) -> DataFrame:
    """Return pairs of tracklets that belong to the same hull.

    Each tracklet links to at most one target, so it cannot merge unrelated nearby tracklets.
    """
    sort_key = struct("timestamp", "sighting")
    tracklets = sightings.groupBy("strand").agg(
        (count("*") < MIN_TRACKLET_LENGTH).alias("is_scrap"),
        F.min(sort_key).sighting.alias("first_sighting"),
        F.max(sort_key).sighting.alias("last_sighting"),
    )
    enriched = checkpoint(
        join_lookup(
            sightings.select("strand", *_MOTION_COLUMNS, *TEXT_FIELDS),
            tracklets,
            ["strand"],
        )
    )
    starts = enriched.filter(col("sighting") == col("first_sighting"))
    targets = enriched.filter(~col("is_scrap"))
    cost = col("cost") + when(_has_matching_attribute(), 0).otherwise(
        _ATTRIBUTE_MISMATCH_PENALTY_M
    )
    pairs = _find_candidate_pairs(starts, targets, MAX_LEG_S, "mmsi").withColumn(
        "cost", cost
    )
    is_successor = (col("b.sighting") == col("b.last_sighting")) & (col("gap_s") < 0)
    matched = checkpoint(
        _select_lowest_cost_pairs(
            "a.strand", pairs.filter(col("a.is_scrap") | is_successor)
        )
    )
    successors = _select_lowest_cost_pairs(
        "b.strand", matched.filter(~col("a.is_scrap"))
    )
    return matched.filter("a.is_scrap").union(successors).select("a.strand", "b.strand")


def _has_matching_attribute() -> Column:
    """Return whether any attribute of sightings ``a`` and ``b`` matches exactly or by prefix."""
    a, b = col("a"), col("b")
    return greatest(
        *(
            a[name].startswith(b[name]) | b[name].startswith(a[name])
            for name in TEXT_FIELDS
        )
    )


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, max_gap_s: int, join_key: str
) -> DataFrame:
    """Pair sightings ``a`` and ``b`` within ``max_gap_s`` that may be one hull, with a ``cost``."""
    time_bucket = floor(unix_seconds("timestamp") / max_gap_s)
    search_radius_m = (
        _POSITION_ERROR_M + (1.5 * col("speed_ms") + 4 * _DRIFT_MS) * max_gap_s
    )
    pairs = join_within_distance(
        left.withColumn("slot", explode(sequence(time_bucket - 1, time_bucket + 1))),
        right.withColumn("slot", time_bucket),
        search_radius_m,
        cell_m=_DEFAULT_SPEED_MS * max_gap_s,
        same=[join_key, "slot"],
    )
    a, b = col("a"), col("b")
    gap = seconds_between(a.timestamp, b.timestamp)
    offsets = zip(
        flat_offset_m(a.latitude, a.longitude, b.latitude, b.longitude),
        ("east_ms", "north_ms"),
    )
    residuals = [
        offset - gap * coalesce((a[axis] + b[axis]) / 2, a[axis], b[axis], lit(0.0))
        for offset, axis in offsets
    ]
    abs_gap_s = F.abs("gap_s")
    error_m = col("miss_m")
    tolerance_m = (
        _POSITION_ERROR_M + (greatest(a.speed_ms, b.speed_ms) + _DRIFT_MS) * abs_gap_s
    )
    return (
        with_columns_evaluated_once(pairs, gap_s=gap, miss_m=hypot(*residuals))
        .filter((abs_gap_s <= max_gap_s) & (error_m <= tolerance_m))
        .select("a", "b", "gap_s", (error_m + 2 * _DRIFT_MS * abs_gap_s).alias("cost"))
    )


def _select_lowest_cost_pairs(group_key: str, pairs: DataFrame) -> DataFrame:
    return _first_row_per_group(pairs, group_key, "cost", "a.sighting", "b.sighting")


def _first_row_per_group(
    df: DataFrame, group_keys: str | list[str], *order_by: str
) -> DataFrame:
    """Return the first row per group. Spark applies the limit in each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(group_keys).orderBy(*ascending(*order_by))
    )
    return df.withColumn("rank", rank).filter(col("rank") == 1).drop("rank")
