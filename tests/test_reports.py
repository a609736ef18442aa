"""Tests for broadcasts, segments and the index, including behaviour that SQL cannot express."""

import math

import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import create_broadcasts_df, report, create_reports_df
from tests.by_hand import wkb_point
from tests.compare import to_dicts, assert_same_rows, run_sql
from wakeline import schema
from wakeline.plans.queries import read_lake
from wakeline.reports import queries
from wakeline.reports.broadcasts import normalize_headers, with_geometry, with_h3_cell
from wakeline.reports.index import build_index
from wakeline.reports.quality import find_heavy_hitters
from wakeline.statements import render_statement

METRES_PER_DEGREE = 111_194.9266

# Each case pairs one vessel's (second, latitude, longitude) reports with its expected index values.
WORKED_EXAMPLES = {
    "equator": (
        [(0, 0, 0), (3600, 0, 1)],
        {
            "distance_m": METRES_PER_DEGREE,
            "max_inter_msg_speed_ms": METRES_PER_DEGREE / 3600,
        },
    ),
    "antimeridian": (
        [(0, 0, 179.5), (9, 0, -179.5)],
        {"distance_m": METRES_PER_DEGREE, "centroid_lon": 0, "duration_s": 9},
    ),
    "one report": (
        [(0, 5, 5)],
        {
            "distance_m": 0,
            "duration_s": 0,
            "max_inter_msg_speed_ms": None,
            "h3_cell_count": 1,
        },
    ),
    "still": (
        [(0, 5, 5), (1800, 5, 5)],
        {"distance_m": 0, "message_count": 2, "h3_cell_count": 1},
    ),
    "same second": (
        [(0, 0, 1), (0, 0, 0)],
        {"distance_m": METRES_PER_DEGREE, "max_inter_msg_speed_ms": None},
    ),
    "no latitude": (
        [(0, 0, 0), (1, None, 1), (2, 0, 2)],
        {"distance_m": 0, "max_inter_msg_speed_ms": 0},
    ),
    "no longitude": (
        [(0, 0, 0), (1, 0, None), (2, 0, 2)],
        {"max_inter_msg_speed_ms": None, "h3_cell_count": 2},
    ),
    "not a number": (
        [(0, "NaN", 0), (1, 0, 0)],
        {"distance_m": math.nan, "min_lat": 0, "max_lat": math.nan},
    ),
}


def test_index_rows_match_worked_examples(spark):
    reports = [
        report(mmsi, *fix)
        for mmsi, (fixes, _) in enumerate(WORKED_EXAMPLES.values())
        for fix in fixes
    ]
    index_rows = to_dicts(
        build_index(create_broadcasts_df(spark, reports)).orderBy("mmsi")
    )
    for row, (case, (_, expected)) in zip(
        index_rows, WORKED_EXAMPLES.items(), strict=True
    ):
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, nan_ok=True
        ), case


def test_index_arrays_are_sorted_distinct_and_non_null(spark):
    reports = [
        report(1, vessel_name=name, draft=draft)
        for name, draft in [("B", "NaN"), ("A", 2), ("B", "NaN")]
    ]
    row = build_index(create_broadcasts_df(spark, reports)).first()
    assert (row.vessel_names, row.imos) == (["A", "B"], [])
    assert row.drafts == pytest.approx([2, math.nan], nan_ok=True)


def test_normalized_headers_and_spatial_columns_match_schema(spark):
    reports_df = create_reports_df(spark, [report(1)])
    assert (
        normalize_headers(reports_df.withColumnsRenamed(schema.LEGACY_HEADERS)).columns
        == reports_df.columns
    )
    assert (
        with_h3_cell(with_geometry(create_broadcasts_df(spark, [report(1)]))).schema
        == schema.BROADCASTS
    )


@pytest.mark.usefixtures("as_if_large")
def test_slicing_vessel_days_preserves_all_segments(spark, tables_dir):
    assert_same_rows(
        queries.track_segments(spark, tables_dir),
        run_sql(tables_dir, render_statement("segments")),
    )

    index_df = queries.daily_index(spark, tables_dir)
    expected = run_sql(tables_dir, render_statement("vessel_days"))
    assert index_df.schema == schema.INDEX
    assert_same_rows(index_df.select(*expected.column_names), expected)
    cells = queries.broadcast_cells(spark, tables_dir).toArrow()
    count_sql = "SELECT mmsi, date, count(DISTINCT h3_res15) AS h3_cell_count FROM cells GROUP BY ALL"
    assert_same_rows(
        index_df.select("mmsi", "date", "h3_cell_count"),
        run_sql(None, count_sql, cells=cells),
    )


@pytest.mark.usefixtures("as_if_large")
def test_write_geoparquet_sorts_broadcasts_and_adds_geometry(spark, tables_dir):
    position_sql = "row_number() OVER (PARTITION BY date ORDER BY mmsi, timestamp, latitude, longitude)"
    columns = f"date, {position_sql} AS position, mmsi, timestamp, latitude, longitude"
    expected = run_sql(
        tables_dir, f"SELECT {columns} FROM ({render_statement('broadcasts')})"
    ).to_pylist()
    for row in expected:
        row["geometry"] = wkb_point(row)
    assert_same_rows(queries.write_geoparquet(spark, tables_dir), expected)


def test_daily_stats_match_between_broadcasts_and_index(spark, tables_dir):
    stats_df = read_lake(spark, tables_dir)
    broadcast_stats_df, index_stats_df = (
        stats_df.filter(col("tree") == dataset).drop("tree")
        for dataset in ("broadcasts", "index")
    )
    assert_same_rows(
        broadcast_stats_df.withColumn("n_rows", col("n_mmsi")), index_stats_df
    )
    daily_stats_sql = f"""
        SELECT date, count(*) AS n_rows, count(DISTINCT mmsi) AS n_mmsi,
               min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
        FROM ({render_statement("broadcasts")}) GROUP BY date"""
    assert_same_rows(
        broadcast_stats_df.drop("n_vessel_cells"), run_sql(tables_dir, daily_stats_sql)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    bucket = col("id") % 1000
    mmsi = (
        when(bucket < 300, 0)
        .when(bucket < 310, 1)
        .when(bucket < 314, 2)
        .otherwise(col("id") + 3)
    )
    broadcasts_df = spark.range(200_000).select(
        mmsi.cast("int").alias("mmsi"), lit("2025-01-01").cast("date").alias("date")
    )
    estimates = {
        row.mmsi: row.messages_estimate
        for row in find_heavy_hitters(broadcasts_df).collect()
    }
    assert estimates == pytest.approx({0: 60_000, 1: 2000}, abs=500)
