"""Tests for track lines, track simplification and separating vessels that share an MMSI."""

import collections
import itertools
import math
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.builders import create_broadcasts_df, report
from tests.by_hand import distance_m
from tests.compare import to_dicts, assert_same_rows, run_sql
from wakeline.reports.queries import build_broadcasts
from wakeline.scratch import checkpoint
from wakeline.statements import render_statement
from wakeline.tracks import queries
from wakeline.tracks.simplify import simplify
from wakeline.tracks.untangle import assign_hull_ids


@pytest.fixture(scope="module")
def tracks(tables_dir):
    fixes = run_sql(
        tables_dir, f"{render_statement('track_fixes')} ORDER BY mmsi, timestamp"
    ).to_pylist()
    return {
        key: list(group)
        for key, group in itertools.groupby(
            fixes, lambda fix: (fix["mmsi"], fix["track_no"])
        )
    }


def test_track_lines_contain_all_fixes_in_order(spark, tables_dir, tracks):
    expected = [
        {
            "mmsi": mmsi,
            "track_no": track_no,
            "start_time": fixes[0]["timestamp"],
            "end_time": fixes[-1]["timestamp"],
            "n_fixes": len(fixes),
            "distance_m": sum(fix["step_m"] for fix in fixes[1:]),
            "geometry": struct.pack("<BII", 1, 2, len(fixes))
            + b"".join(
                struct.pack("<dd", fix["longitude"], fix["latitude"]) for fix in fixes
            ),
        }
        for (mmsi, track_no), fixes in tracks.items()
    ]
    lines_df = queries.track_lines(spark, tables_dir)
    assert_same_rows(lines_df, expected)
    assert dict(lines_df.dtypes)["track_no"] == "int"
    assert all(
        b'"LineString"' in pq.read_metadata(path).metadata[b"geo"]
        for path in lines_df.inputFiles()
    )


def compute_interpolation_errors_m(
    fixes: list[dict], first: int, last: int
) -> np.ndarray:
    span = fixes[first : last + 1]
    seconds = np.array(
        [(fix["timestamp"] - span[0]["timestamp"]).total_seconds() for fix in span]
    )
    lat, lon = (
        np.array([fix[name] for fix in span]) for name in ("latitude", "longitude")
    )
    fraction = seconds / seconds[-1]
    delta_lon = (lon[-1] - lon[0] + 180) % 360 - 180
    return distance_m(
        lat, lon, lat[0] + fraction * (lat[-1] - lat[0]), lon[0] + fraction * delta_lon
    )


def count_min_vertices_by_splitting(fixes: list[dict], first: int, last: int) -> int:
    errors = compute_interpolation_errors_m(fixes, first, last)
    if errors.max() <= 100:
        return 2
    split_index = first + errors.argmax()
    return (
        count_min_vertices_by_splitting(fixes, first, split_index)
        + count_min_vertices_by_splitting(fixes, split_index, last)
        - 1
    )


@pytest.mark.parametrize("stretch_fixes", [None, 200])
def test_simplified_tracks_stay_within_tolerance_with_few_vertices(
    spark, tables_dir, tracks, stretch_fixes
):
    if stretch_fixes:
        rows = to_dicts(
            simplify(queries.read_fixes(spark, tables_dir), stretch_fixes=stretch_fixes)
        )
    else:
        rows = to_dicts(queries.simplify_tracks(spark, tables_dir))
    assert sorted((row["mmsi"], row["track_no"]) for row in rows) == sorted(tracks)
    for row in rows:
        fixes = tracks[row["mmsi"], row["track_no"]]
        index_by_time = {fix["timestamp"]: index for index, fix in enumerate(fixes)}
        kept_indices = [
            index_by_time[time.replace(tzinfo=None)] for time in row["kept_times"]
        ]
        assert kept_indices == sorted({0, *kept_indices, len(fixes) - 1})
        assert (row["n_fixes"], row["n_kept"]) == (len(fixes), len(kept_indices))
        assert all(
            compute_interpolation_errors_m(fixes, *span).max() <= 100
            for span in itertools.pairwise(kept_indices)
        )
    baseline_count = sum(
        count_min_vertices_by_splitting(fixes, 0, len(fixes) - 1)
        for fixes in tracks.values()
    )
    assert sum(row["n_kept"] for row in rows) <= 1.05 * baseline_count


def test_long_moored_track_simplifies_to_endpoints(spark):
    moored_df = spark.range(120_000).selectExpr(
        "1 AS mmsi",
        "timestamp_seconds(60 * id) AS timestamp",
        "date_from_unix_date(int(id div 1440)) AS day",
        "10 + sin(id) / 1e5 AS latitude",
        "20D AS longitude",
    )
    assert simplify(moored_df).select("n_fixes", "n_kept").collect() == [(120_000, 2)]


def make_hull_reports(
    hull_id: int,
    start: tuple[float, float],
    course: float,
    steps: range,
    **static_fields: str,
) -> list[dict]:
    """Build reports for MMSI 0 at ten knots, with the true hull ID in each timestamp's seconds."""
    lat_rate, lon_rate = (
        f(math.radians(course)) * 5.144 / 111_195 for f in (math.cos, math.sin)
    )
    seconds = [300 * step + hull_id for step in steps]
    return [
        report(
            0,
            s,
            start[0] + lat_rate * s,
            start[1] + lon_rate * s,
            sog=10,
            cog=course,
            **static_fields,
        )
        for s in seconds
    ]


def test_separates_hulls_with_crossing_tracks_and_duplicate_changed_or_corrupt_names(
    spark,
):
    reports = [
        *make_hull_reports(1, (1.0, 1.2), 0, range(30)),
        *make_hull_reports(2, (1.2, 1.0), 90, range(30)),
        *make_hull_reports(3, (2.0, 1.0), 45, range(30), vessel_name="FACTORY"),
        *make_hull_reports(4, (3.0, 1.0), 45, range(30), vessel_name="FACTORY"),
        *make_hull_reports(5, (1.0, 1.201), 0, range(15), vessel_name="OLD"),
        *make_hull_reports(5, (1.0, 1.201), 0, range(15, 16), vessel_name="OLD@@"),
        *make_hull_reports(5, (1.0, 1.201), 0, range(16, 30), vessel_name="NEW"),
        *make_hull_reports(5, (1.0, 1.201), 0, range(900, 910), vessel_name="new "),
    ]
    broadcasts_df = create_broadcasts_df(spark, reports * 2)
    rows = to_dicts(assign_hull_ids(broadcasts_df, broadcasts_df))
    assert len(rows) == len(reports)
    matches = {(row["timestamp"].second, row["hull_id"]) for row in rows}
    assert len(matches) == len({hull_id for _, hull_id in matches}) == 5


def test_checkpoints_only_best_pair_per_tracklet(spark, monkeypatch):
    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        if "cost" in df.columns:
            pair_counts.append(checkpointed_df.count())
        return checkpointed_df

    host_reports = [report(0, 60 * n, sog=0, vessel_name="HOST") for n in range(30)]
    pair_counts = []
    broadcasts_df = create_broadcasts_df(
        spark, [*host_reports, report(0, 901, vessel_name="HO")]
    )
    monkeypatch.setattr("wakeline.tracks.untangle.checkpoint", checkpoint_spy)
    assert (
        assign_hull_ids(broadcasts_df, broadcasts_df)
        .select("hull_id")
        .distinct()
        .count()
        == 1
    )
    assert pair_counts == [1]


def test_recovers_vessels_merged_under_one_mmsi(spark, plain_tables_dir):
    suspects_df = queries.shared_id_suspects(spark, plain_tables_dir)
    ground_truth = (
        build_broadcasts(spark, plain_tables_dir)
        .join(suspects_df, "mmsi", "left_anti")
        .toArrow()
    )
    merged_df = spark.createDataFrame(ground_truth).withColumn("mmsi", lit(0))
    join_sql = "SELECT honest.mmsi, hull_id FROM honest JOIN hulls USING (timestamp, latitude, longitude)"
    pairs = run_sql(
        None,
        join_sql,
        honest=ground_truth,
        hulls=assign_hull_ids(merged_df, merged_df).toArrow(),
    )
    counts = collections.Counter(zip(*pairs.to_pydict().values()))
    for key_index in (0, 1):
        max_counts = {pair[key_index]: n for pair, n in reversed(counts.most_common())}
        assert sum(max_counts.values()) >= 0.95 * len(pairs)
