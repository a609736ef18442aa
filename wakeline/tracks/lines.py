"""Build tracks: sequences of consecutive legs that may span days and daily files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    when,
)

from wakeline.functions.wkb import pack_vertices, wkb_line_string
from wakeline.operators.timeline import with_running_counts
from wakeline.schema import REPORT_ORDER
from wakeline.tracks.fixes import with_next_leg

TRACK_KEYS = ["mmsi", "track_no"]


def assign_tracks(fixes: DataFrame, **extra_counts: Column) -> DataFrame:
    """Return the fixes on a leg, with step columns and a ``track_no`` starting at 1 per vessel."""
    leg_fixes = with_next_leg(fixes).filter(
        col("is_leg") | col("leg_ahead_s").isNotNull()
    )
    numbered = with_running_counts(
        leg_fixes, "mmsi", track_no=~col("is_leg"), **extra_counts
    )
    return numbered.withColumn("track_no", col("track_no").cast("int"))


def to_lines(fixes: DataFrame) -> DataFrame:
    """Return one row per track, with its time range, length and WKB LineString.

    Vertices are sorted and packed per day, so a whole long track is only ever held as bytes.
    """
    path = sort_array(collect_list(struct(*REPORT_ORDER)))
    daily_segments = (
        assign_tracks(fixes)
        .groupBy("mmsi", "day", "track_no")
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            count("*").alias("n_fixes"),
            F.sum(when(col("is_leg"), col("step_m"))).alias("distance_m"),
            pack_vertices(path).alias("vertices"),
        )
    )
    vertices = expr("listagg(vertices) WITHIN GROUP (ORDER BY day)")
    return (
        daily_segments.groupBy(*TRACK_KEYS)
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_fixes").alias("n_fixes"),
            F.sum("distance_m").alias("distance_m"),
            vertices.alias("geometry"),
        )
        .withColumn("geometry", wkb_line_string(col("geometry")))
    )
