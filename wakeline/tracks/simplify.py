"""Simplify tracks to the fixes needed to interpolate the vessel's position at every report time."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)

from wakeline.functions.geodesy import EARTH_RADIUS_M, signed_angle_diff, haversine_m
from wakeline.scratch import materialize
from wakeline.tracks.lines import TRACK_KEYS, assign_tracks

FIXES_PER_CHUNK = 50_000

_MAX_PASSES_BEFORE_BISECT = 8


def simplify(
    fixes: DataFrame, tolerance_m: float = 100, stretch_fixes: int = FIXES_PER_CHUNK
) -> DataFrame:
    """Return, per track, the times of the fixes needed to interpolate within ``tolerance_m``.

    Uses Douglas-Peucker with a time-synchronized distance, which preserves stops and speed changes
    as well as turns. For spans longer than ``stretch_fixes``, the maximum-error fix is found with
    a distributed aggregation. Shorter spans are simplified within a single task.
    """
    fix = struct(
        "fix_no", unix_seconds("timestamp").alias("second"), "latitude", "longitude"
    )
    points = materialize(
        assign_tracks(fixes, fix_no=lit(True)).select(*TRACK_KEYS, fix.alias("fix"))
    )
    tracks = materialize(
        points.groupBy(*TRACK_KEYS).agg(
            F.min("fix").alias("first"), F.max("fix").alias("last")
        )
    )
    short, linear = _split_long_spans(tracks, points, tolerance_m, stretch_fixes)

    simplify_udf = arrow_udf(
        lambda paths: _simplify_paths(paths, tolerance_m), "array<bigint>"
    )
    simplified = (
        _join_span_fixes(short, points, stretch_fixes)
        .groupBy(*TRACK_KEYS, "first", "last")
        .agg(simplify_udf(sort_array(collect_list("fix"))).alias("kept"))
    )
    retained_times = sort_array(array_distinct(flatten(collect_list("kept"))))
    return (
        simplified.unionByName(
            linear.withColumn("kept", array("first.second", "last.second"))
        )
        .groupBy(*TRACK_KEYS)
        .agg((F.sum(_n_steps()) + 1).alias("n_fixes"), retained_times.alias("kept"))
        .select(
            *TRACK_KEYS,
            "n_fixes",
            size("kept").cast("long").alias("n_kept"),
            transform("kept", timestamp_seconds).alias("kept_times"),
        )
    )


def _n_steps() -> Column:
    return col("last.fix_no") - col("first.fix_no")


def _join_span_fixes(
    spans: DataFrame, points: DataFrame, stretch_fixes: int
) -> DataFrame:
    """Join each span to every ``fix`` from ``first`` to ``last``, using a binned range join."""
    first, fix, last = (col(f"{name}.fix_no") for name in ("first", "fix", "last"))
    chunk_ids = sequence(floor(first / stretch_fixes), floor(last / stretch_fixes))
    return (
        points.withColumn("stretch", floor(fix / stretch_fixes))
        .join(spans.withColumn("stretch", explode(chunk_ids)), [*TRACK_KEYS, "stretch"])
        .filter(fix.between(first, last))
    )


def _split_long_spans(
    tracks: DataFrame, points: DataFrame, tolerance_m: float, stretch_fixes: int
) -> tuple[DataFrame, DataFrame]:
    """Split tracks at maximum-error fixes into short spans and long spans already within tolerance.

    On a back-and-forth route the maximum-error fix is always near an endpoint, so a span that has
    not halved after eight splits is also bisected. This bounds the number of passes and adds at
    most one extra fix for every eight.
    """
    is_long = _n_steps() > stretch_fixes
    exceeds_tolerance = col("worst.error_m") > tolerance_m
    short = tracks.filter(~is_long)
    linear = tracks.limit(0)
    spans = tracks.filter(is_long)
    for pass_no in itertools.cycle(range(1, _MAX_PASSES_BEFORE_BISECT + 1)):
        if spans.isEmpty():
            return short, linear
        if pass_no == 1:
            spans = spans.withColumn("half", _n_steps() / 2)
        span_errors = materialize(_with_max_error_fix(spans, points, stretch_fixes))
        should_bisect = (_n_steps() > col("half")) & lit(
            pass_no == _MAX_PASSES_BEFORE_BISECT
        )
        split_points = array(
            "first", "worst.fix", when(should_bisect, col("middle")), "last"
        )
        subspans = (
            span_errors.filter(exceeds_tolerance)
            .withColumn("cuts", sort_array(array_distinct(array_compact(split_points))))
            .selectExpr(
                *TRACK_KEYS,
                "half",
                "cuts",
                "posexplode(slice(cuts, 2, 3)) AS (at, last)",
            )
            .selectExpr(*TRACK_KEYS, "cuts[at] AS first", "last", "half")
        )
        linear = linear.union(
            span_errors.filter(~exceeds_tolerance).select(tracks.columns)
        )
        short = short.union(subspans.filter(~is_long).drop("half"))
        spans = subspans.filter(is_long)


def _with_max_error_fix(
    spans: DataFrame, points: DataFrame, stretch_fixes: int
) -> DataFrame:
    """Add each span's ``middle`` fix and maximum-error fix (``worst``, the earliest if tied)."""
    first, fix, last = map(col, ("first", "fix", "last"))
    fraction = (fix.second - first.second) / (last.second - first.second)
    error = haversine_m(
        first.latitude + fraction * (last.latitude - first.latitude),
        first.longitude + fraction * signed_angle_diff(first.longitude, last.longitude),
        fix.latitude,
        fix.longitude,
    )
    max_error = F.max(
        struct(error.alias("error_m"), (-fix.fix_no).alias("earliness"), fix)
    )
    middle = F.max(when(fix.fix_no <= first.fix_no + _n_steps() / 2, fix))
    span_fixes = _join_span_fixes(spans, points, stretch_fixes)
    return span_fixes.groupBy(*spans.columns).agg(
        max_error.alias("worst"), middle.alias("middle")
    )


def _simplify_paths(paths: pa.Array, tolerance_m: float) -> pa.Array:
    """Simplify a batch of paths. Each vectorized pass splits all spans exceeding the tolerance."""
    points = paths.flatten()
    bounds = paths.offsets.to_numpy() - paths.offsets[0].as_py()
    epoch_s = points.field("second").to_numpy()
    lat, lon = (
        np.radians(points.field(name).to_numpy()) for name in ("latitude", "longitude")
    )
    keep_mask = np.zeros(len(points), bool)
    first, last = bounds[:-1], bounds[1:] - 1
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        counts = last - first - 1
        span = np.repeat(np.arange(len(counts)), counts)
        starts = np.cumsum(counts) - counts
        interior = np.arange(len(span)) - starts[span] + first[span] + 1
        error = _interpolation_errors_m(
            epoch_s, lat, lon, first[span], interior, last[span]
        )
        max_err = np.maximum.reduceat(error, starts)
        pivot = np.minimum.reduceat(
            np.where(error == max_err[span], interior, len(points)), starts
        )
        split = max_err > tolerance_m
        keep_mask[pivot[split]] = True
        first = np.append(first[split], pivot[split])
        last = np.append(pivot[split], last[split])
    offsets = np.append(0, np.cumsum(keep_mask))[bounds]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), epoch_s[keep_mask])


def _interpolation_errors_m(
    epoch_s: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    a: np.ndarray,
    i: np.ndarray,
    b: np.ndarray,
) -> np.ndarray:
    """Return the distance of points ``i`` from their time-interpolated positions on ``a``-``b``."""
    fraction = (epoch_s[i] - epoch_s[a]) / (epoch_s[b] - epoch_s[a])
    delta_lon = lon[b] - lon[a]
    delta_lon -= 2 * np.pi * np.sign(delta_lon) * (np.abs(delta_lon) > np.pi)
    interp_lat = lat[a] + fraction * (lat[b] - lat[a])
    interp_lon = lon[a] + fraction * delta_lon
    lon_term = (
        np.cos(interp_lat) * np.cos(lat[i]) * np.sin((interp_lon - lon[i]) / 2) ** 2
    )
    haversine = np.sin((interp_lat - lat[i]) / 2) ** 2 + lon_term
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
