"""Extract the shipping lane network from vessel tracks.

1. Sample underway legs at even spacing to remove reporting rate bias.
2. Select the busiest cell in each neighbourhood as a *waypoint* and assign nearby cells to it.
3. Connect two waypoints with a *link* if enough vessels cross between their cells. The mean
   crossing position lies on the centre line, and its standard deviation gives the width.
4. Prune shortcuts and spurs, then merge the links into lanes between junctions and dead ends.

From step 2 onward, table sizes are bounded by sea area rather than traffic volume.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    every,
    explode,
    greatest,
    hypot,
    lag,
    least,
    lit,
    median,
    min_by,
    pmod,
    sequence,
    some,
    stddev_pop,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from wakeline.functions.geodesy import (
    signed_angle_diff,
    vector_to_lat_lon,
    apply_offset,
    flat_offset_m,
    haversine_m,
    unit_vector,
    wrap_degrees,
)
from wakeline.functions.wkb import pack_vertices, wkb_line_string
from wakeline.operators.columns import with_columns_evaluated_once
from wakeline.operators.components import connected_components
from wakeline.operators.lookups import join_lookup
from wakeline.operators.proximity import containing_cell_key, join_within_distance
from wakeline.operators.timeline import daily_window
from wakeline.scratch import checkpoint, materialize
from wakeline.tracks.fixes import with_legs

MIN_SPEED_MS = 2.5

_CELLS_PER_SPACING = 4
_PATH_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "node": pa.int64(),
            "degree": pa.int64(),
            "latitude": pa.float64(),
            "longitude": pa.float64(),
        }
    )
)


def extract_lanes(
    fixes: DataFrame, spacing_m: float = 4000, min_vessels: int = 3
) -> DataFrame:
    """Return one row per lane with its end nodes, length, width, traffic and WKB centre line.

    A node where three or more lanes meet is a ``junction`` and has the same id in each lane.
    The width is four standard deviations, which covers about 95% of transits. Lanes less than
    ``spacing_m`` apart are merged.
    """
    samples = checkpoint(sample_legs(fixes, spacing_m / _CELLS_PER_SPACING))
    assigned_samples = join_lookup(
        samples, assign_cells_to_waypoints(samples, spacing_m), ["cell"]
    )
    links = materialize(_compute_link_stats(assigned_samples, min_vessels))
    return _merge_links_into_lanes(_remove_spurs(checkpoint(_remove_shortcuts(links))))


def sample_legs(fixes: DataFrame, cell_size_m: float) -> DataFrame:
    """Sample points along underway legs, including endpoints; ``run`` increments at each break."""
    is_underway = col("is_leg") & (col("step_m") >= MIN_SPEED_MS * col("step_s"))
    n_segments = ceil(col("step_m") / cell_size_m)
    fraction = col("piece") / n_segments
    lat = col("prev_latitude") + fraction * (col("latitude") - col("prev_latitude"))
    lon = wrap_degrees(
        col("prev_longitude")
        + fraction * signed_angle_diff("prev_longitude", "longitude")
    )
    exploded_legs = (
        with_legs(fixes)
        .withColumn("run", count_if(~is_underway).over(daily_window("mmsi")))
        .filter(is_underway)
        .withColumn("piece", explode(sequence(lit(0), n_segments)))
    )
    return with_columns_evaluated_once(
        exploded_legs, latitude=lat, longitude=lon
    ).select(
        *("mmsi", "day", "run", "timestamp", "piece", "latitude", "longitude"),
        containing_cell_key(cell_size_m).alias("cell"),
    )


def assign_cells_to_waypoints(samples: DataFrame, spacing_m: float) -> DataFrame:
    """Map each sampled ``cell`` to its nearest ``waypoint``, a struct of node id and position.

    Uses non-maximum suppression: in each iteration, unassigned cells with more traffic than all
    their unassigned neighbours become waypoints and cover the surrounding cells. This repeats
    until every cell is covered.
    """
    lat, lon = vector_to_lat_lon(*map(avg, unit_vector("latitude", "longitude")))
    tiebreaker = pmod(xxhash64("cell"), lit(1 << 24)) / (1 << 24)
    cells = checkpoint(
        samples.groupBy("cell").agg(
            (count_distinct("mmsi") + tiebreaker).alias("traffic"),
            lat.alias("latitude"),
            lon.alias("longitude"),
        )
    )
    neighbours = materialize(
        join_within_distance(cells, cells, spacing_m, spacing_m).select(
            col("a.cell").alias("centre"),
            "b.cell",
            (col("a.traffic") >= col("b.traffic")).alias("busier"),
            struct(col("a.cell").alias("node"), "a.latitude", "a.longitude").alias(
                "waypoint"
            ),
            "distance_m",
        )
    )
    candidates = neighbours.limit(0)
    unassigned = neighbours
    while not unassigned.isEmpty():
        maxima = (
            unassigned.groupBy("centre")
            .agg(every("busier").alias("wins"))
            .filter("wins")
        )
        new_candidates = materialize(neighbours.join(maxima, "centre", "left_semi"))
        covered = new_candidates.select("cell").distinct()
        unassigned = unassigned.join(covered, "cell", "left_anti")
        unassigned = materialize(
            unassigned.join(covered.toDF("centre"), "centre", "left_anti")
        )
        candidates = candidates.unionByName(new_candidates)
    nearest_waypoint = min_by("waypoint", struct("distance_m", "centre"))
    return candidates.groupBy("cell").agg(nearest_waypoint.alias("waypoint"))


def _compute_link_stats(samples: DataFrame, min_vessels: int) -> DataFrame:
    """Compute traffic, width and centre line point (``gate``) per waypoint pair ``a``, ``b``."""
    run_window = Window.partitionBy("mmsi", "day", "run").orderBy("timestamp", "piece")
    transits = (
        samples.withColumn("came_from", lag("waypoint").over(run_window))
        .filter(col("came_from.node") != col("waypoint.node"))
        .withColumns(
            {
                "a": least("came_from", "waypoint"),
                "b": greatest("came_from", "waypoint"),
            }
        )
    )
    east, north = flat_offset_m("a.latitude", "a.longitude", "latitude", "longitude")
    axis_east, axis_north = flat_offset_m(
        "a.latitude", "a.longitude", "b.latitude", "b.longitude"
    )
    length = hypot(axis_east, axis_north)
    cross_track_offset = (north * axis_east - east * axis_north) / (length * length)
    mean_offset = col("left")
    centre_point = apply_offset(
        "a.latitude",
        "a.longitude",
        axis_east / 2 - mean_offset * axis_north,
        axis_north / 2 + mean_offset * axis_east,
    )
    return (
        transits.groupBy("a", "b")
        .agg(
            count("*").alias("n_transits"),
            count_distinct("mmsi").alias("n_vessels"),
            avg(cross_track_offset).alias("left"),
            stddev_pop(cross_track_offset).alias("spread"),
        )
        .filter(col("n_vessels") >= min_vessels)
        .select(
            xxhash64("a.node", "b.node").alias("link"),
            *("a", "b", "n_transits", "n_vessels"),
            (4 * col("spread") * length).alias("width_m"),
            struct(
                centre_point[0].alias("latitude"), centre_point[1].alias("longitude")
            ).alias("gate"),
        )
    )


def _remove_shortcuts(links: DataFrame) -> DataFrame:
    """Drop the least used link of every triangle, as it only represents corner-cutting traffic."""

    def select_edges(src: str, dst: str) -> DataFrame:
        usage = struct("n_transits", "link").alias(src + dst)
        return links.select(col("a.node").alias(src), col("b.node").alias(dst), usage)

    triangles = (
        select_edges("x", "y")
        .join(select_edges("y", "z"), "y")
        .join(select_edges("x", "z"), ["x", "z"])
    )
    shortcuts = triangles.select(least("xy", "yz", "xz").link.alias("link"))
    return links.join(shortcuts, "link", "left_anti")


def _explode_link_endpoints(links: DataFrame) -> DataFrame:
    """Return a row per link ``end``, with the node's ``degree`` and lowest link id, ``sibling``."""
    node_window = Window.partitionBy("end.node")
    return links.withColumn("end", explode(array("a", "b"))).withColumns(
        {
            "degree": count("*").over(node_window),
            "sibling": F.min("link").over(node_window),
        }
    )


def _remove_spurs(links: DataFrame) -> DataFrame:
    """Drop single-link dead ends, which would create spurious junctions."""
    is_spur = some(col("degree") == 1) & ~some(col("degree") == 2)
    spurs = (
        _explode_link_endpoints(links)
        .groupBy("link")
        .agg(is_spur.alias("is_spur"))
        .filter("is_spur")
    )
    return links.join(spurs, "link", "left_anti")


def _merge_links_into_lanes(links: DataFrame) -> DataFrame:
    endpoints = checkpoint(_explode_link_endpoints(links))
    lanes = connected_components(
        endpoints.filter(col("degree") == 2).select("link", "sibling")
    )
    half_length = haversine_m(
        "end.latitude", "end.longitude", "gate.latitude", "gate.longitude"
    )
    half_edge = struct(
        "link", "end.node", "degree", "end.latitude", "end.longitude", "gate"
    )
    trace_udf = arrow_udf(_trace_lane_batch, from_arrow_type(_PATH_ARROW_TYPE))
    return (
        endpoints.join(lanes.toDF("link", "lane_id"), "link", "left")
        .groupBy(coalesce("lane_id", "link").alias("lane_id"))
        .agg(
            trace_udf(collect_list(half_edge)).alias("path"),
            F.sum(half_length).alias("length_m"),
            *(
                median(name).alias(name)
                for name in ("width_m", "n_transits", "n_vessels")
            ),
        )
        .select(
            "lane_id",
            *_endpoint_columns("from", element_at("path", 1)),
            *_endpoint_columns("to", element_at("path", -1)),
            "length_m",
            "width_m",
            *(col(name).cast("long") for name in ("n_transits", "n_vessels")),
            wkb_line_string(pack_vertices(col("path"))).alias("geometry"),
        )
    )


def _endpoint_columns(prefix: str, end: Column) -> list[Column]:
    kind = (
        when(end.degree > 2, "junction").when(end.degree == 1, "end").otherwise("loop")
    )
    values = {"node": end.node, "kind": kind, "lat": end.latitude, "lon": end.longitude}
    return [value.alias(f"{prefix}_{name}") for name, value in values.items()]


def _trace_lane_batch(lanes: pa.Array) -> pa.Array:
    return pa.array(
        [_trace_lane(half_edges) for half_edges in lanes.to_pylist()], _PATH_ARROW_TYPE
    )


def _trace_lane(half_edges: list[dict]) -> list[dict]:
    """Return a lane's vertices in order: start node, each link's ``gate`` point, then end node."""
    edges_by_node, edges_by_link = {}, {}
    for edge in sorted(half_edges, key=lambda edge: edge["link"]):
        edges_by_node.setdefault(edge["node"], []).append(edge)
        edges_by_link.setdefault(edge["link"], []).append(edge)
    current = min(half_edges, key=lambda edge: (edge["degree"] == 2, edge["node"]))
    path = [current]
    while edges_by_link:
        link = next(
            edge["link"]
            for edge in edges_by_node[current["node"]]
            if edge["link"] in edges_by_link
        )
        current = next(
            edge for edge in edges_by_link.pop(link) if edge["node"] != current["node"]
        )
        path.append(current | current["gate"])
    return [*path, current]
