"""Tests for named queries on small synthetic tables with hand-computed expected results."""

import datetime
import math

import pyarrow.parquet as pq
import pytest

from tests.builders import at, make_bbox_ring, create_df, report, make_zone
from tests.compare import to_dicts
from wakeline.models import queries as models
from wakeline.reports import queries as reports
from wakeline.sources.tables import SCHEMAS
from wakeline.tracks import queries as tracks
from wakeline.traffic import queries as traffic
from wakeline.vessels import queries as vessels
from wakeline.zones import queries as zones

DAY_S = 86400
METRES_PER_DEGREE = 6_371_000 * math.pi / 180
ZONES = [
    make_zone(1, "port", make_bbox_ring(19.99, 9.99, 20.01, 10.01)),
    make_zone(2, "port", make_bbox_ring(19.98, 9.98, 20.02, 10.02)),
    make_zone(3, "port", make_bbox_ring(19.99, 10.29, 20.01, 10.31)),
    make_zone(4, "anchorage", make_bbox_ring(19.9, 10.09, 20.1, 10.11)),
    make_zone(5, "anchorage", make_bbox_ring(19.8, 10.08, 20.2, 10.12)),
]


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a helper that queries raw reports and returns sorted, optionally projected rows."""

    def run_query(query, raw_reports, *columns):
        tables = {
            "raw_reports": raw_reports,
            "sea_zones": ZONES,
            "type_codes": [(70, "cargo")],
        }
        for name, rows in tables.items():
            table = create_df(spark, rows, SCHEMAS[name]).toArrow()
            pq.write_table(table, tmp_path / f"{name}.parquet")
        result_df = query(spark, str(tmp_path)).select(*columns or "*")
        return sorted(tuple(row.values()) for row in to_dicts(result_df))

    return run_query


def january(day):
    return datetime.date(2025, 1, day)


def test_port_call_spans_midnight_and_ends_on_exit_or_signal_gap(answer):
    overnight_call = [
        report(1, -600),
        report(1, 0, draft=5),
        report(1, 300, draft=7),
        report(1, 600),
    ]
    short_visit = [report(1, 700, lat=11), report(1, 800), report(1, 1999)]
    call_after_gap = [report(1, 23_600), report(1, 45_200)]
    assert answer(zones.port_calls, overnight_call + short_visit + call_after_gap) == [
        (1, at(-600), at(600), 1, 1200, 4, 5.0, 7.0),
        (1, at(23_600), at(45_200), 1, 21_600, 2, None, None),
    ]


def test_port_calls_ending_and_starting_at_midnight_overlap_on_new_day(answer):
    fixes = [report(1, -1500), report(1, 0), report(2, 0), report(2, 2000)]
    assert answer(zones.port_occupancy, fixes) == [
        (1, january(1), 1, 0, 1, 1500),
        (1, january(2), 1, 2, 2, 2000),
    ]


def test_stop_uses_earlier_middle_fix_and_ends_on_null_speed(answer):
    speeds = [3, 0, 0.4, 0, 0, None, 0, 0, 0, 0.5]
    fixes = [
        report(1, 600 * n - 1500, 10 + n / 1024, sog=sog)
        for n, sog in enumerate(speeds)
    ]
    assert answer(tracks.stop_episodes, fixes) == [
        (1, at(-900), at(900), 1800, 4, 10 + 2 / 1024, 20)
    ]


def test_detects_close_pass_between_reports(answer):
    paths_by_mmsi = {1: (0, 20, 20.02), 2: (0.001, 20.02, 20), 3: (0.004, 20, 20.02)}
    fixes = [
        report(mmsi, 600 * n, lat, lon)
        for mmsi, (lat, *lons) in paths_by_mmsi.items()
        for n, lon in enumerate(lons)
    ]
    assert answer(traffic.close_passes, fixes) == [
        (
            1,
            2,
            at(0),
            pytest.approx(0.001 * METRES_PER_DEGREE),
            pytest.approx(0.04 * METRES_PER_DEGREE / 600),
        )
    ]


def test_track_is_counted_once_per_crossed_cell(answer):
    path = [(0, 0.5), (600, 2.5), (1200, 0.5), (9000, 2.5), (9600, 3.5)]
    fixes = [
        report(1, second, 0.5 / 64, col / 64, vessel_type=70) for second, col in path
    ]
    assert answer(traffic.transit_count_grid, fixes) == [
        (0, col, "cargo", n_tracks, 1) for col, n_tracks in enumerate([1, 1, 2, 1])
    ]


def test_fleet_turnover_includes_days_without_reports(answer):
    vessel_days = [(1, 0), (2, 0), (1, 1), (1, 3), (3, 3)]
    assert answer(
        vessels.fleet_turnover, [report(mmsi, day * DAY_S) for mmsi, day in vessel_days]
    ) == [
        (january(2), 2, 2, 0, 0, 2),
        (january(3), 1, 0, 0, 1, 2),
        (january(4), 0, 0, 0, 1, 2),
        (january(5), 2, 1, 1, 0, 3),
    ]


def test_extent_wraps_across_antimeridian(answer):
    fixes = [report(1, 0, -5, 179), report(1, 60, 5, -177)]
    assert answer(tracks.wrap_safe_extent, fixes) == [
        (1, january(2), 2, -5, 5, 179, -177, pytest.approx(0), pytest.approx(-179))
    ]


def test_voyage_duration_is_split_into_four_categories(answer):
    path = [
        (-2400, 0, 0),
        (-1200, 0, 0),
        (-200, 1, 9),
        (100, 1, 0),
        (800, 1, 0),
        (5000, 2, 0),
    ]
    path += [(5500, 2, 0), (6400, 3, 9), (7600, 3, 0)]
    fixes = [
        report(0, second, 10 + n / 10, sog=sog, draft=4 + n) for second, n, sog in path
    ]
    distances = [pytest.approx(degrees * METRES_PER_DEGREE) for degrees in (0.3, 0.2)]
    assert answer(zones.voyage_log, fixes * 2) == [
        (0, at(-1200), at(6400), 1, 3, 4.0, *distances, 2200, 700, 500, 4200)
    ]


def test_engine_load_is_cube_of_speed_ratio(answer):
    path = [
        (0, 10, 0),
        (600, 10, 0),
        (1200, 10.04, 9),
        (1800, 10.06, 0),
        (2100, 10.06, 0),
    ]
    fixes = [report(1, second, lat, sog=sog) for second, lat, sog in path]
    group_key = january(2), 80, 160, "unknown"
    assert answer(zones.emission_activity, fixes) == [
        (*group_key, "berth", 1, 600, 0, 0),
        (*group_key, "idle", 1, 300, 0, 0),
        (
            *group_key,
            "underway",
            1,
            1200,
            pytest.approx(0.06 * METRES_PER_DEGREE),
            pytest.approx(600 + 600 / 8),
        ),
    ]


def test_only_mmsi_with_high_daily_share_is_a_heavy_hitter(answer):
    rows = [report(mmsi) for mmsi in [*range(1, 281), *["0", "+0.0"] * 10]]
    assert answer(reports.approx_heavy_senders, rows) == [(january(2), 0, 300, 20)]


def test_only_mmsi_with_position_jumps_is_split_into_hulls(answer):
    shared_id_reports = [report(7, 60 * n, 10 + n % 2, sog=0, cog=0) for n in range(20)]
    normal_reports = [report(8, 60 * n) for n in range(20)]
    rows = answer(
        tracks.split_shared_ids,
        shared_id_reports + normal_reports,
        "mmsi",
        "latitude",
        "hull_id",
    )
    assert [row[:2] for row in rows] == [(7, 10)] * 10 + [(7, 11)] * 10
    assert len(set(rows)) == len({row[2] for row in rows}) == 2


def make_trip_reports(mmsi, step_s=600):
    return [
        report(mmsi, step_s * n, 9.55 + 0.03 * n, 20.03 + n / 1000) for n in range(30)
    ]


def test_single_busy_route_produces_one_lane(answer):
    fixes = [fix for mmsi in range(5) for fix in make_trip_reports(mmsi)]
    lanes = answer(
        traffic.shipping_lanes, fixes, "from_kind", "to_kind", "n_vessels", "length_m"
    )
    assert lanes == [
        ("end", "end", 5, pytest.approx(0.87 * METRES_PER_DEGREE, abs=8000))
    ]


def test_speed_outlier_has_highest_anomaly_score(answer):
    fixes = [
        fix for mmsi in range(20) for fix in make_trip_reports(mmsi)
    ] + make_trip_reports(20, step_s=200)
    rows_by_score = answer(models.track_anomalies, fixes, "score", "mmsi", "main_cause")
    assert rows_by_score[-1][1:] == (20, "speed")
