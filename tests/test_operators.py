"""Tests for generic operators against brute-force results, including large-data code paths."""

import itertools
import math
import random
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    spark_partition_id,
    when,
)

from tests.builders import (
    at,
    make_bbox_ring,
    create_df,
    make_ring,
    make_zone,
    create_zones_df,
)
from tests.by_hand import distance_m, exact_pagerank, find_connected_components
from tests.compare import assert_same_rows
from wakeline.operators.components import connected_components
from wakeline.operators.crowds import join_in_blocks
from wakeline.operators.density import density_clusters
from wakeline.operators.lookups import join_lookup
from wakeline.operators.nearest import with_nearest
from wakeline.operators.pagerank import pagerank
from wakeline.operators.polygons import PolygonIndex
from wakeline.operators.proximity import join_within_distance
from wakeline.operators.slices import with_places, with_slices
from wakeline.operators.timeline import with_lag_lead, with_running_counts
from wakeline.scratch import materialize

pytestmark = pytest.mark.usefixtures("as_if_large")

POINTS_SCHEMA = "id bigint, latitude double, longitude double"


def make_random_points(seed: int, count: int, spread: float) -> list[tuple]:
    """Generate (id, lat, lon) points around the antimeridian, both poles and (0, 0)."""
    rng, points = random.Random(seed), []
    for point_id in range(count):
        lat, lon = rng.choice([(45, 180), (0, 0), (90, None), (-90, None)])
        lat += rng.gauss(0, spread)
        lon = rng.uniform(-180, 180) if lon is None else lon + rng.gauss(0, spread)
        points.append(
            (
                point_id,
                math.copysign(90 - abs(90 - abs(lat)), lat),
                (lon + 180) % 360 - 180,
            )
        )
    return points


def compute_pairwise_distances(
    left_points: list[tuple], right_points: list[tuple]
) -> np.ndarray:
    a = np.array(left_points)
    b = np.array(right_points)
    return distance_m(a[:, 1:2], a[:, 2:3], b[:, 1], b[:, 2])


def test_day_partitioned_windows_match_single_window_per_key(spark):
    rng = random.Random(1)
    key_offsets = {
        (
            rng.randrange(3),
            86400 * rng.randrange(20) + rng.choice([-900, -1, 0, 900, 40000]),
        )
        for _ in range(90)
    }
    df = create_df(
        spark,
        [(key, at(s), at(s).date(), s) for key, s in key_offsets],
        "key int, timestamp timestamp, day date, s int",
    )
    key_window = Window.partitionBy("key").orderBy("timestamp")
    expected_df = df.withColumns(
        {"prev_s": lag("s").over(key_window), "next_s": lead("s").over(key_window)}
    )
    assert_same_rows(with_lag_lead(df, "key", ["s"], ["s"]), expected_df)

    in_range_cols = {
        name: when(F.abs(col(name) - col("s")) <= 900, col(name))
        for name in ("prev_s", "next_s")
    }
    bounded_df = with_lag_lead(df, "key", ["s"], ["s"], reach_s=900)
    assert_same_rows(
        bounded_df.withColumns(in_range_cols), expected_df.withColumns(in_range_cols)
    )

    is_even = col("s") % 2 == 0
    counts_df = with_running_counts(df, "key", n=is_even).select(*df.columns, "n")
    assert_same_rows(counts_df, df.withColumn("n", count_if(is_even).over(key_window)))


def test_slices_split_skewed_key_and_preserve_order(spark):
    df = spark.range(0, 40_000, numPartitions=40).select(
        greatest(col("id") % 100, lit(60)).alias("key")
    )
    slice_stats_df = (
        with_slices(df, ["key"])
        .groupBy("slice")
        .agg(F.count("*"), F.min("key"), F.max("key"))
    )
    _, sizes, min_keys, max_keys = zip(*sorted(slice_stats_df.collect()))
    assert max(sizes) < 10_000
    assert all(
        max_key <= next_min_key for max_key, next_min_key in zip(max_keys, min_keys[1:])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_distributes_skewed_keys_and_matches_plain_join(spark, how):
    df = spark.range(0, 3200, numPartitions=32).select(
        least(col("id") % 10, lit(2)).alias("key"), "id"
    )
    lookup_df = create_df(
        spark, [(1, "rare"), (2, "common"), (3, "unused")], "key bigint, name string"
    )
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_block_join_distributes_skewed_key_and_matches_plain_join(spark):
    left_df = spark.range(300).select(
        greatest(col("id"), lit(280)).alias("key"), col("id").alias("x")
    )
    right_df = left_df.withColumnRenamed("x", "y").filter("y > 100")
    joined_df = join_in_blocks(left_df, right_df, ["key"], block_rows=20)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    ("spread", "reach_m", "cell_m"),
    [(0.01, 500, 2000), (0.2, 20_000, 5000), (20, 9e6, 3e6)],
)
def test_join_within_distance_finds_all_pairs(spark, spread, reach_m, cell_m):
    points = make_random_points(2, 300, spread)
    points_df = create_df(spark, points, POINTS_SCHEMA)
    pairs = (
        join_within_distance(points_df, points_df, reach_m, cell_m)
        .select("a.id", "b.id")
        .collect()
    )
    assert (
        sorted(map(list, pairs))
        == np.argwhere(compute_pairwise_distances(points, points) <= reach_m).tolist()
    )


def test_finds_nearest_site_at_any_distance(spark):
    points = make_random_points(3, 150, 0.05) + [
        (150 + n, lat, lon) for n, lat, lon in make_random_points(4, 150, 30)
    ]
    sites = make_random_points(5, 200, 0.1)
    sites += [(200 + n, lat, lon) for n, lat, lon in sites]
    distances = compute_pairwise_distances(points, sites)
    expected = [
        {"id": n, "site": int(row.argmin()), "distance_m": row.min()}
        for n, row in enumerate(distances)
    ]
    points_df = create_df(spark, points, POINTS_SCHEMA)
    sites_df = create_df(spark, sites, POINTS_SCHEMA).withColumnRenamed("id", "site")
    assert_same_rows(
        with_nearest(points_df, sites_df, "site").drop("latitude", "longitude"),
        expected,
    )
    assert {
        row.site for row in with_nearest(points_df, sites_df.limit(0), "site").collect()
    } == {None}


def polygon_contains(rings: list[list[dict]], lon: float, lat: float) -> bool:
    inside_ring = []
    x = Fraction(lon)
    y = Fraction(lat)
    for ring in rings:
        crossings = 0
        for a, b in itertools.pairwise(ring):
            if min(a["lat"], b["lat"]) <= lat <= max(a["lat"], b["lat"]):
                x1, y1, x2, y2 = map(Fraction, (a["lon"], a["lat"], b["lon"], b["lat"]))
                if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(
                    x1, x2
                ) <= x <= max(x1, x2):
                    return True
                crossings += (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (
                    y2 - y1
                )
        inside_ring.append(crossings % 2 == 1)
    return inside_ring[0] and not any(inside_ring[1:])


def test_polygon_lookups_match_exact_arithmetic(spark):
    rng = random.Random(6)
    scales = (1 / 256, 1 / 8, 1, 8)

    def sample_grid_point(scale: float) -> tuple[float, float]:
        return rng.randint(-8, 8) * scale, rng.randint(-8, 8) * scale

    polygons = [
        [make_ring(*(sample_grid_point(scale) for _ in range(n))) for n in (7, 3, 4)]
        for scale in scales * 2
    ]
    star_vertices = [
        (math.cos(n / 100) * (5 + n % 2), math.sin(n / 100) * (5 + n % 2))
        for n in range(628)
    ]
    polygons += [
        [make_ring(*star_vertices)],
        [make_bbox_ring(-180, -90, 180, 90), make_bbox_ring(-48, -48, 48, 48)],
    ]
    points = [(n, *sample_grid_point(scale)) for n, scale in enumerate(scales * 120)]
    expected = [
        (point_id, zone_id)
        for point_id, lat, lon in points
        for zone_id, rings in enumerate(polygons)
        if polygon_contains(rings, lon, lat)
    ]

    index = PolygonIndex(
        create_zones_df(
            spark,
            [
                make_zone(zone_id, "region", *rings)
                for zone_id, rings in enumerate(polygons)
            ],
        ),
        ["zone_id"],
    )
    points_df = create_df(spark, points, POINTS_SCHEMA)
    assert sorted(index.locate(points_df).select("id", "zone_id").collect()) == expected
    outside_ids = sorted(row.id for row in index.outside(points_df).collect())
    assert (
        outside_ids
        == sorted(set(range(len(points))) - {point_id for point_id, _ in expected})
        != []
    )


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = random.Random(7)
    edges = (
        [(n, n + 1) for n in range(-20, 20)]
        + [(999, n) for n in range(500, 600)]
        + [(77, 77)]
    )
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    components_df = connected_components(
        create_df(spark, edges, "a int, b int"), edges_per_merge=3
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    )


def test_density_clusters_match_brute_force_dbscan(spark):
    rng = random.Random(8)
    # Three collinear dense groups: the first gap is just within the radius, the second just beyond.
    dense_coords = [
        (20 + lat_offset + rng.uniform(0, 0.0002), 30)
        for lat_offset in (0, 0.00913, 0.01835)
        for _ in range(25)
    ]
    coords = (
        [point[1:] for point in make_random_points(9, 240, 0.025)]
        + dense_coords
        + [(5, 5)] * 4
        + [(6, 6)] * 3
    )
    points = [(n, *coord) for n, coord in enumerate(coords)]
    is_neighbour = compute_pairwise_distances(points, points) <= 1000
    is_core = is_neighbour.sum(axis=1) >= 4
    labels = find_connected_components(
        np.argwhere(is_neighbour & is_core & is_core[:, None]).tolist()
    )
    expected = []
    for n in range(len(points)):
        label = min(
            (
                labels[neighbour]
                for neighbour in np.flatnonzero(is_neighbour[n] & is_core)
            ),
            default=None,
        )
        role = "core" if is_core[n] else "noise" if label is None else "border"
        expected.append({"id": n, "role": role, "cluster": label})
    assert labels[240] == labels[265] != labels[290]

    clusters_df = density_clusters(
        create_df(spark, points, POINTS_SCHEMA),
        col("id"),
        1000,
        4,
        max_direct_pairs=200,
    )
    assert_same_rows(clusters_df.select("id", "role", "cluster"), expected)


@pytest.mark.parametrize(("large", "tolerance"), [(False, 1e-10), (True, 1e-4)])
def test_pagerank_matches_exact_solution(spark, request, large, tolerance):
    if large:
        request.getfixturevalue("as_if_large")
    rng, nodes = random.Random(10), list(range(25))
    edges = [
        (rng.randrange(12), rng.randrange(22), rng.randint(1, 9)) for _ in range(30)
    ]
    edges_df = create_df(spark, edges, "src bigint, dst bigint, weight bigint")
    scores_df = pagerank(spark.range(25).toDF("node"), edges_df, tolerance=tolerance)
    scores = [row.score for row in sorted(scores_df.collect())]
    assert scores == pytest.approx(exact_pagerank(nodes, edges), abs=10 * tolerance)


def test_pagerank_converges_on_closed_cycles_in_few_passes(spark, monkeypatch):
    edges = [
        (0, 1, 5),
        (1, 0, 5),
        (2, 0, 1),
        (3, 4, 2),
        (4, 5, 2),
        (5, 3, 2),
        (6, 3, 1),
        (6, 7, 3),
    ]
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr("wakeline.operators.pagerank.materialize", materialize_spy)
    edges_df = create_df(spark, edges, "src bigint, dst bigint, weight bigint")
    scores = [
        row.score
        for row in sorted(pagerank(spark.range(9).toDF("node"), edges_df).collect())
    ]
    assert scores == pytest.approx(exact_pagerank(list(range(9)), edges), abs=1e-10)
    assert materialize_spy.call_count <= 3


def test_pagerank_converges_on_hub_linked_to_long_chain(spark):
    edges = [(node, node + 1, 1) for node in range(20)] + [
        (node, 0, 1) for node in range(21, 200)
    ]
    edges_df = create_df(spark, edges, "src bigint, dst bigint, weight bigint")
    scores_df = pagerank(spark.range(200).toDF("node"), edges_df, tolerance=1e-4)
    scores = [row.score for row in sorted(scores_df.collect())]
    assert scores == pytest.approx(exact_pagerank(list(range(200)), edges), abs=1e-4)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbering_splits_skewed_key_across_tasks(spark):
    df = spark.range(4000).selectExpr("IF(id % 4 = 0, id, -1) AS key", "-id AS value")
    numbered_df = with_places(df, "key", ["value"]).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    skewed_rows = sorted(
        (row for row in numbered_df.collect() if row.key < 0), key=lambda row: row.value
    )
    assert [(row.place, row.n_places) for row in skewed_rows] == [
        (n + 1, 3000) for n in range(3000)
    ]
    assert len({row.task for row in skewed_rows}) > 2
