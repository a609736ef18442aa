"""Tests for H3 traffic maps, approximate aggregates, port ranks, contacts and shipping lanes."""

import datetime
import random
import struct

import numpy as np
import pytest

from tests.builders import at, create_fixes_df, create_df, report
from tests.by_hand import distance_m, exact_pagerank
from tests.compare import to_dicts, assert_same_rows, run_sql
from wakeline.functions.h3 import lat_lon_to_cell_ids
from wakeline.operators.slices import with_places
from wakeline.scratch import materialize
from wakeline.statements import render_statement
from wakeline.tracks.queries import read_fixes
from wakeline.traffic import density, queries, routes
from wakeline.traffic.lanes import assign_cells_to_waypoints, extract_lanes, sample_legs
from wakeline.traffic.meetings import trace_contacts
from wakeline.vessels.queries import approx_speed_quantiles
from wakeline.zones.queries import port_rank


@pytest.fixture(scope="module")
def cells(tables_dir):
    """Return each fix's parent H3 cell at three resolutions, with the next fix's cell and step."""
    steps = run_sql(tables_dir, render_statement("linked_fixes"))
    res15_cells = lat_lon_to_cell_ids(
        steps["latitude"].to_numpy(), steps["longitude"].to_numpy()
    )
    parent_cells_sql = """
        SELECT *, lead({'cell': cell, 'is_leg': is_leg, 's': step_s, 'm': step_m})
                      OVER (PARTITION BY resolution, mmsi ORDER BY timestamp) AS next
        FROM (
            SELECT *, (finest - ((15::BIGINT - resolution) << 52))
                      | ((1::BIGINT << 45 - 3 * resolution) - 1) AS cell
            FROM steps, (VALUES (4), (6), (8)) AS levels(resolution)
        )"""
    return run_sql(
        None, parent_cells_sql, steps=steps.append_column("finest", [res15_cells])
    )


def test_cell_density_matches_reference_sql(spark, tables_dir, cells):
    reference_sql = """
        SELECT resolution, cell, count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels,
               sum(if(next.is_leg, next.s, 0))::BIGINT AS vessel_seconds, avg(sog) AS sog_mean
        FROM cells GROUP BY ALL"""
    assert_same_rows(
        queries.cell_density(spark, tables_dir),
        run_sql(None, reference_sql, cells=cells),
    )


def test_cell_flows_match_reference_sql(spark, tables_dir, cells):
    reference_sql = """
        SELECT cell AS from_cell, next.cell AS to_cell, count(*) AS n_moves,
               count(DISTINCT mmsi) AS n_vessels, sum(next.m) / sum(next.s) AS speed_ms,
               n_moves / sum(n_moves) OVER (PARTITION BY from_cell) AS share
        FROM cells WHERE resolution = 6 AND next.is_leg AND cell <> next.cell GROUP BY 1, 2"""
    assert_same_rows(
        queries.cell_flows(spark, tables_dir), run_sql(None, reference_sql, cells=cells)
    )


def test_sketches_estimate_distinct_vessels_for_days_and_ranges(spark, tables_dir):
    reference_sql = f"""
        SELECT floor(latitude * 8), floor(longitude * 8), coalesce(day::VARCHAR, 'all'),
               count(*), count(DISTINCT mmsi)
        FROM ({render_statement("fixes")}) GROUP BY 1, 2, ROLLUP (day) ORDER BY 1, 2, 3"""
    expected = [
        tuple(row.values()) for row in run_sql(tables_dir, reference_sql).to_pylist()
    ]
    actual = sorted(queries.approx_vessels_per_cell(spark, tables_dir).collect())
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=0.05
    )

    day = datetime.date(2025, 1, 2)
    sketches_df = density.build_daily_sketches(read_fixes(spark, tables_dir))
    range_estimates = sorted(
        density.estimate_vessels_in_date_range(sketches_df, day, day).collect()
    )
    assert range_estimates == [
        row[:2] + row[3:] for row in actual if row.period == str(day)
    ]


def test_speed_quantile_rank_error_is_within_half_a_percent(spark, tables_dir):
    reference_sql = f"""
        SELECT day, vessel_group, list(sog) AS speeds
        FROM ({render_statement("fixes")}) JOIN ({render_statement("registry")}) USING (mmsi)
        WHERE sog >= 0.5 GROUP BY ALL ORDER BY ALL"""
    actual = to_dicts(
        approx_speed_quantiles(spark, tables_dir).orderBy("day", "vessel_group")
    )
    for row, group in zip(
        actual, run_sql(tables_dir, reference_sql).to_pylist(), strict=True
    ):
        assert row["n_fixes"] == len(group["speeds"])
        for percentile in (50, 90, 99):
            low, high = np.percentile(
                group["speeds"],
                [percentile - 0.5, percentile + 0.5],
                method="inverted_cdf",
            )
            assert low <= row[f"sog_p{percentile}"] <= high


def test_port_rank_matches_exact_pagerank(spark, tables_dir):
    ports = run_sql(tables_dir, "FROM sea_zones WHERE kind = 'port'")[
        "zone_id"
    ].to_pylist()
    edges = [
        tuple(row.values())[:3]
        for row in run_sql(tables_dir, render_statement("route_matrix")).to_pylist()
    ]
    expected = [
        {
            "zone_id": port,
            "voyages_in": sum(n for _, to_zone, n in edges if to_zone == port),
            "voyages_out": sum(n for from_zone, _, n in edges if from_zone == port),
            "score": score,
        }
        for port, score in zip(ports, exact_pagerank(ports, edges))
    ]
    assert_same_rows(port_rank(spark, tables_dir), expected)


def test_trace_contacts_respects_time_order_and_finds_earlier_contact_via_longer_path(
    spark,
):
    encounters = [
        (1, 2, 10),
        (2, 3, 10),
        (1, 3, 50),
        (3, 4, 20),
        (4, 5, 19),
        (0, 4, 30),
    ]
    encounters_df = create_df(
        spark,
        [(a, b, at(s)) for a, b, s in encounters],
        "mmsi_a int, mmsi_b int, start_time timestamp",
    )
    contacts = to_dicts(
        trace_contacts(encounters_df, create_df(spark, [(1,), (1,)], "mmsi int"))
    )
    assert {row["mmsi"]: (row["hops"], row["first_contact"]) for row in contacts} == {
        1: (0, None),
        2: (1, at(10)),
        3: (1, at(10)),
        4: (3, at(20)),
        0: (4, at(30)),
    }


def test_three_lanes_meet_in_one_junction_on_the_antimeridian(spark):
    rng = random.Random(3)
    hub = np.array([5.0, 180.0])
    endpoints = [hub + offset for offset in ([0.5, 0.1], [-0.3, 0.4], [-0.2, -0.5])]
    trips = [[*rng.sample(endpoints, 2)] for _ in range(40)] + [[hub + [0.4, -0.4]] * 2]
    reports = []
    for mmsi, (start, end) in enumerate(trips):
        path = np.vstack(
            [np.linspace(start, hub, 20, endpoint=False), np.linspace(hub, end, 21)]
        )
        path += [rng.gauss(0, 250 / 111_195), rng.gauss(0, 250 / 111_195)]
        reports += [
            report(mmsi, 400 * step, lat, (lon + 180) % 360 - 180)
            for step, (lat, lon) in enumerate(path)
        ]

    lanes = to_dicts(extract_lanes(create_fixes_df(spark, reports)))
    assert [sorted([lane["from_kind"], lane["to_kind"]]) for lane in lanes] == [
        ["end", "junction"]
    ] * 3
    junction_sides = [
        (lane, "from" if lane["from_kind"] == "junction" else "to") for lane in lanes
    ]
    ((_, *junction),) = {
        (lane[f"{side}_node"], lane[f"{side}_lat"], lane[f"{side}_lon"])
        for lane, side in junction_sides
    }
    assert distance_m(*junction, *hub) < 1500
    centrelines = np.vstack([np.linspace(hub, endpoint, 500) for endpoint in endpoints])
    for lane in lanes:
        assert 50_000 < lane["length_m"] < 62_000 and 600 < lane["width_m"] < 1400
        vertices = list(struct.iter_unpack("<dd", lane["geometry"][9:]))
        assert all(
            distance_m(lat, lon, *centrelines.T).min() < 300
            for lon, lat in vertices[1:-1]
        )


def test_every_lane_sample_is_assigned_a_waypoint(spark, large_tables_dir):
    samples_df = materialize(sample_legs(read_fixes(spark, large_tables_dir), 1000))
    assert samples_df.join(
        assign_cells_to_waypoints(samples_df, 4000), "cell", "left_anti"
    ).isEmpty()


def test_oversized_footprint_is_pruned_before_ranking(spark, monkeypatch):
    def with_places_spy(cells_df, *order_by):
        ranked_mmsis.update(row.mmsi for row in cells_df.collect())
        return with_places(cells_df, *order_by)

    ranked_mmsis = set()
    footprint_sizes = {0: 500, 1: 15, 2: 30}
    rows = [
        (mmsi, 0, col) for mmsi, size in footprint_sizes.items() for col in range(size)
    ]
    monkeypatch.setattr(routes, "with_places", with_places_spy)
    pairs_df = routes.similar_footprints(
        create_df(spark, rows, "mmsi int, cell_row int, cell_col int")
    )
    assert pairs_df.collect() == [(1, 2, 15, 30, 15, 0.5)] and ranked_mmsis == {1, 2}
