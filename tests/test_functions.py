"""Tests for column expressions against known reference values."""

import math
import struct

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import create_df
from tests.compare import to_dicts, assert_same_rows
from tests.odd_rows import (
    FILE_NAME_CASES,
    ID_PARSING_CASES,
    NUMBER_PARSING_CASES,
    TIMESTAMP_PARSING_CASES,
)
from wakeline.functions import geodesy, h3, parsing, wkb

PENTAGON_BASE_CELLS = (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)


@pytest.mark.parametrize(
    ("reader", "answers"),
    [
        (parsing.parse_id, ID_PARSING_CASES),
        (
            parsing.parse_measure,
            {text: measure for text, (measure, _) in NUMBER_PARSING_CASES.items()},
        ),
        (
            parsing.parse_code,
            {text: code for text, (_, code) in NUMBER_PARSING_CASES.items()},
        ),
        (parsing.parse_time, TIMESTAMP_PARSING_CASES),
        (parsing.file_date, FILE_NAME_CASES),
        (parsing.fold_text, {" aß é ": "Aß é", "\ta": "\tA", "  ": None, None: None}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_parsers_return_documented_values(spark, reader, answers):
    text_df = create_df(spark, [(text,) for text in answers], "text string")
    expected = [{"text": text, "value": value} for text, value in answers.items()]
    assert_same_rows(text_df.withColumn("value", reader(col("text"))), expected)


def test_haversine_distances(spark):
    cases = {
        (0, 0, 0, 1): 111_194.93,
        (60, 10, 60, 11): 55_596.93,
        (0, 179.5, 0, -179.5): 111_194.93,
        (30, 0, -30, 180): math.pi * 6_371_000,
        (91, 181, 89, 1): 0,
        (math.inf, 0, 0, 0): math.nan,
        (0, math.nan, 0, 0): math.nan,
        (0, None, 0, 0): None,
    }
    distances_df = create_df(
        spark, cases, "a double, b double, c double, d double"
    ).select(geodesy.haversine_m(*"abcd"))
    assert [row[0] for row in distances_df.collect()] == pytest.approx(
        list(cases.values()), abs=0.01, nan_ok=True
    )


def test_apply_offset_inverts_flat_offset_across_antimeridian(spark):
    pair_df = create_df(
        spark, [(50, 179.9, 50.1, -179.8)], "a double, b double, c double, d double"
    )
    destination = pair_df.select(
        *geodesy.apply_offset("a", "b", *geodesy.flat_offset_m(*"abcd"))
    ).first()
    assert tuple(destination) == pytest.approx((50.1, -179.8))


@pytest.mark.parametrize(
    ("lat", "lon", "cell"),
    [
        (37.3615593, -122.0553238, 0x85283473FFFFFFF),
        (37.3615593, -122.0553238, 0x87283472BFFFFFF),
        (37.775938728915946, -122.41795063018799, 0x8928308280FFFFF),
        (40.689167, -74.044444, 0x8A2A1072B59FFFF),
        (37.8199, -122.4783, 0x8D283087022A93F),
        (52.516262, 13.377704, 0x881F1D4887FFFFF),
        (55.71290588, 37.79506683, 0x8F11AA6A38826F6),
        (0, 0, 0x8F754E64992D6D8),
        (20, 123, 0x824B9FFFFFFFFFF),
        (90, 0, 0x85032623FFFFFFF),
        (-90, 0, 0x85F29383FFFFFFF),
        (-122.0553238, 37.3615593, 0x85E35E73FFFFFFF),
    ],
)
def test_known_h3_cells(lat, lon, cell):
    assert h3.lat_lon_to_cell_ids(
        np.array([lat]), np.array([lon]), resolution=cell >> 52 & 15
    ) == [cell]


@pytest.mark.parametrize("resolution", [0, 1, 2])
def test_h3_cells_tile_the_globe_evenly(resolution):
    indices = np.arange(600_000) + 0.5
    lat = np.degrees(np.arcsin(2 * indices / len(indices) - 1))
    lon = indices * 137.50776405 % 360
    cells, counts = np.unique(
        h3.lat_lon_to_cell_ids(lat, lon, resolution), return_counts=True
    )
    assert len(cells) == 2 + 120 * 7**resolution
    assert counts.max() < 3 * counts.min()
    for cell in cells[np.isin(cells >> 45 & 127, PENTAGON_BASE_CELLS)]:
        assert not f"{cell & (1 << 45) - 1:o}".startswith("1")


def test_h3_column_and_ancestors(spark):
    positions = [
        (37.3615593, -122.0553238),
        (91, 181),
        (89, 1),
        (None, 1),
        (1, math.nan),
        (math.inf, 1),
    ]
    cells_df = create_df(spark, positions, "latitude double, longitude double").select(
        h3.h3_cell().alias("cell")
    )
    rows = cells_df.select(
        "cell", h3.h3_ancestor(col("cell"), 5).alias("parent")
    ).collect()
    assert f"{rows[0].cell:x}".startswith("8f") and rows[0].parent == 0x85283473FFFFFFF
    assert rows[1] == rows[2]
    assert [row.cell for row in rows[3:]] == [None] * 3


def test_wkb_points_and_line_strings(spark):
    positions_df = create_df(
        spark,
        [(91, -1.5), (math.nan, 2), (None, 2)],
        "latitude double, longitude double",
    )
    assert [
        row["point"]
        for row in to_dicts(positions_df.select(wkb.wkb_point().alias("point")))
    ] == [
        struct.pack("<BIdd", 1, 1, -1.5, 91),
        struct.pack("<BIdd", 1, 1, 2, math.nan),
        None,
    ]
    paths = [
        [{"latitude": -n, "longitude": n} for n in range(count)] for count in (2, 300)
    ]
    lines_df = create_df(
        spark,
        [(path,) for path in paths],
        "path array<struct<latitude: double, longitude: double>>",
    )
    assert [
        row[0]
        for row in lines_df.select(
            wkb.wkb_line_string(wkb.pack_vertices(col("path")))
        ).collect()
    ] == [
        struct.pack("<BII", 1, 2, len(path))
        + b"".join(struct.pack("<dd", n, -n) for n in range(len(path)))
        for path in paths
    ]
