"""Edge-case rows for the sample tables. All data, including the corrupt text, is synthetic."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    at,
    make_bbox_ring,
    csv_bytes,
    report,
    make_ring,
    zip_bytes,
    make_zone,
    zstd_bytes,
)
from wakeline import schema
from wakeline.sources.tables import SCHEMAS

ID_PARSING_CASES = {
    "0": 0,
    "007": 7,
    "+7": 7,
    " 7 ": 7,
    "7.": 7,
    "7.000": 7,
    "0" * 30 + "7": 7,
    "2147483647": 2147483647,
    **dict.fromkeys(
        ["2147483648", "9" * 40, "-7", "-0", "-7.", "7.5", ".0", "", " ", None]
    ),
    **dict.fromkeys(["1e3", "0x1F", "1_000", "X7", "٧", "7\n", "\t7", "+ 7"]),
}
# Maps each input string to its expected parsed values: (float measure, integer code).
NUMBER_PARSING_CASES = {
    "70": (70.0, 70),
    " +70.0 ": (70.0, 70),
    "12.5": (12.5, 13),
    "-12.5": (-12.5, -13),
    "0.49999999999999994": (0.49999999999999994, 0),
    ".5": (0.5, 1),
    "5.": (5.0, 5),
    "1.5E+2": (150.0, 150),
    "2147483647.4": (2147483647.4, 2147483647),
    "2147483647.5": (2147483647.5, None),
    "-2147483648": (-2147483648.0, -2147483648),
    "INF": (float("inf"), None),
    "-Infinity": (float("-inf"), None),
    **dict.fromkeys(["NaN", "nan", "-nAn"], (float("nan"), None)),
    **dict.fromkeys(
        ["7.1d", "9f", "0x1p3", "42,5", "1e", ".", "1_0", "\t1", "1\n"], (None, None)
    ),
    **dict.fromkeys(["n/a", "infinit", "", " ", None], (None, None)),
}
TIMESTAMP_PARSING_CASES = {
    "2025-01-02T03:04:05": datetime.datetime(2025, 1, 2, 3, 4, 5),
    " 2025-1-2 3:4:5 ": datetime.datetime(2025, 1, 2, 3, 4, 5),
    "2024-03-10 02:30:00": datetime.datetime(2024, 3, 10, 2, 30),
    "2024-02-29 23:59:59": datetime.datetime(2024, 2, 29, 23, 59, 59),
    "1969-12-31 23:55:00": datetime.datetime(1969, 12, 31, 23, 55),
    "1970-01-01 00:05:00": datetime.datetime(1970, 1, 1, 0, 5),
    "1582-10-10 12:00:00": datetime.datetime(1582, 10, 10, 12),
    **dict.fromkeys(
        ["2025-02-29 00:00:00", "2025-01-02 24:00:00", "2025-01-02 00:00:60"]
    ),
    **dict.fromkeys(
        ["2025-01-02", "2025-01-02  03:04:05", "2025-01-02 03:04:05.1", "25-1-2 3:4:5"]
    ),
    **dict.fromkeys(
        ["2025-01-02t03:04:05", "2025-01-02T03:04:05Z", "0000-01-01 00:00:00", "", None]
    ),
}
FILE_NAME_CASES = {
    "AIS_2024_12_30.zip": datetime.date(2024, 12, 30),
    "ais-2025-01-12.csv.zst": datetime.date(2025, 1, 12),
    "ais-2025-01-03_AIS_2024_12_26.csv.zst": datetime.date(2024, 12, 26),
    "2025-01-2024_12_27": datetime.date(2024, 12, 27),
    "x 12025-01-041 2025-01-05": datetime.date(2025, 1, 4),
    **dict.fromkeys(
        [
            "AIS_2024_02_30 2025-01-01.zip",
            "AIS_0000_01_01.zip",
            "2025-1-1",
            "2025_01-01",
            "",
        ]
    ),
}

# South-west corners of small test grids covering the antimeridian, the North Pole and (0, 0).
_FLEET_ORIGINS = ((-30.0, 179.9375), (89.875, 10.0), (-0.0625, -0.0625))
_GRID_STEP_DEGREES = 1 / 128


def _make_dirty_reports() -> list[dict]:
    numeric_columns = (*schema.MEASURE_COLUMNS, *schema.CODE_COLUMNS)
    return [
        *(report(text) for text in ID_PARSING_CASES),
        *(
            report(11, offset_s, **dict.fromkeys(numeric_columns, text))
            for offset_s, text in enumerate(NUMBER_PARSING_CASES)
        ),
        *(report(12, base_date_time=text, sog=0) for text in TIMESTAMP_PARSING_CASES),
        *(report(13, source_file=name) for name in FILE_NAME_CASES),
        *[report(14, 60, "NaN", 5)] * 2,
        *[report(15, lat=None, lon=None, base_date_time=None)] * 40,
        report(16, 0, 0, 90),
        report(16, 9, 0, -90),
    ]


def _make_grid_reports(rng: random.Random) -> list[dict]:
    """Generate random-walk vessel reports on a coarse space-time grid so that ties are common."""
    reports = []
    for mmsi in range(100, 136):
        south, west = _FLEET_ORIGINS[mmsi % len(_FLEET_ORIGINS)]
        offset_s, row, col = (
            rng.randrange(-30, 0) * 600,
            rng.randrange(17),
            rng.randrange(17),
        )
        max_step = 0
        for _ in range(70):
            offset_s += rng.choices(
                [0, 300, 600, 1800, 7200, 21600, 172800], [2, 9, 30, 5, 1, 0.5, 0.2]
            )[0]
            max_step = rng.choice([0, 0, 1, 4]) if rng.random() < 0.2 else max_step
            row, col = (
                min(16, max(0, coord + rng.randint(-max_step, max_step)))
                for coord in (row, col)
            )
            lon = west + col * _GRID_STEP_DEGREES
            lon -= 360 if lon > 180 or (lon == 180 and rng.random() < 0.5) else 0
            fields = {
                "sog": rng.choice(
                    [0, 0.4, 0, 0.2, 0, 0.5]
                    if max_step == 0
                    else [3, 8, 8.5, 12, 102.3, None]
                ),
                "cog": rng.choice([0, 90, 360, None]),
                "status": rng.choice([0, 1, 5, 15, -3, None]),
                "draft": rng.choice([0, 4, 5, "inf", None]),
                "vessel_type": rng.choice([70, 80, 7000, None]),
                "vessel_name": rng.choice(
                    ["odd one", " ODD ONE", "ødd", "\U0001f6a2", "Ａ", " ", None]
                ),
                "call_sign": f"k{(mmsi + rng.randrange(2)) // 3}",
                "imo": rng.choice(
                    ["IMO0000000", "imo1234568", f" imo{1000007 + mmsi // 9 * 12}"]
                ),
            }
            reports.append(
                report(mmsi, offset_s, south + row * _GRID_STEP_DEGREES, lon, **fields)
            )
    return reports


def _make_zones() -> list[dict]:
    zones = []
    for south, west in _FLEET_ORIGINS:

        def make_square(
            low: int, high: int, south: float = south, west: float = west
        ) -> list[dict]:
            return make_bbox_ring(
                *(
                    origin + step * _GRID_STEP_DEGREES
                    for step in (low, high)
                    for origin in (west, south)
                )
            )

        triangle = make_ring(
            (west, south + 0.125),
            (west + 0.0625, south + 0.0625),
            (west + 0.0625, south + 0.125),
        )
        zone_fields = {"ref_lat": south, "ref_lon": west, "speed_limit_kn": 8.0}
        shapes = [
            ("port", [make_square(0, 5)]),
            ("port", [make_square(3, 7)[::-1]]),
            ("anchorage", [triangle]),
            ("reserve", [make_square(0, 8), make_square(1, 5), make_square(3, 12)]),
            ("port", [make_square(0, 8)[:-1]]),
            ("port", [make_square(0, 8), None]),
            ("port", [make_square(0, 8), make_ring((west, south), (None, south))]),
            ("port", []),
        ]
        zones += [
            make_zone(len(zones) + n, kind, *rings, **zone_fields)
            for n, (kind, rings) in enumerate(shapes)
        ]
    return zones


def _make_lookups() -> list[dict]:
    searches = [
        ("mmsi", " +0100.0"),
        ("mmsi", "101"),
        ("mmsi", "7.5"),
        ("vessel_name", "Odd One "),
    ]
    searches += [
        ("vessel_name", "ØDD"),
        ("vessel_name", " "),
        ("imo", None),
        ("flag", "K40"),
        ("imo", "K40"),
    ]
    return [
        {"lookup_id": lookup_id, "search_field": field, "search_text": text}
        for lookup_id, (field, text) in enumerate(searches)
    ]


def _make_area_requests() -> list[dict]:
    bboxes = [
        (-90, 90, -180, 180),
        (-1e9, 1e9, 0.01, 0),
        (-30, -29.9375, 180, -180),
        (1, -1, -1, 1),
    ]
    bboxes += [
        (-30, -29, 179.96875, -179.96875),
        (90, 90, -400, 400),
        (0, 0.03125, 0, 0.03125),
    ]
    periods = [
        (None, None),
        (at(0), None),
        (at(-600), at(3600)),
        (at(0), at(0)),
        (at(-(10**7)), at(600)),
    ]
    columns = ("area_id", "south", "north", "west", "east", "start_time", "end_time")
    requests = [(*bbox, *period) for bbox in bboxes for period in periods]
    return [
        dict(zip(columns, (area_id, *request)))
        for area_id, request in enumerate(requests)
    ]


def make_edge_case_archives() -> dict[str, tuple[bytes, str]]:
    """Return a mapping of file name to (content, expected validation outcome)."""
    vessel_names = ['A, "B"\\', "NA", "two\nlines", " ", "Ø"]
    rows = [
        report(21 + n % 2, n * 60, 10 + n / 100, vessel_name=name)
        for n, name in enumerate(vessel_names)
    ]
    rows += [rows[0], report("bad id", base_date_time="never")]
    standard_csv = csv_bytes(rows)
    legacy_csv = csv_bytes(rows, legacy=True)
    header = standard_csv[: standard_csv.index(b"\n") + 1]
    reordered_csv = csv_bytes(
        rows, True, ["extra", *reversed(schema.RECORD_COLUMNS)], "\r\n"
    )
    uncompressed_zip = zip_bytes(standard_csv, compression=0)
    members = {"a.txt": b"", "B.CSV": b"x", "z/c.csv": standard_csv, "d.csv": b"x"}
    return {
        "AIS_2025_01_01.zip": (zip_bytes(legacy_csv), "superseded"),
        "ais-2025-01-01.csv.zst": (
            zstd_bytes(standard_csv[:200], b"", standard_csv[200:]),
            "converted",
        ),
        "z 2025-01-01 (1).zst": (zstd_bytes(standard_csv)[:-3], "bad_archive"),
        "ais-2025-01-02.csv.zst": (
            zstd_bytes(b"\r\n" + reordered_csv + b"\r\n\r\n"),
            "converted",
        ),
        "[a]+%20 2025-01-03.zip": (zip_bytes(members), "converted"),
        "ais-2025-01-04.csv.zst": (zstd_bytes(header.rstrip()), "converted"),
        "_2025-01-05.zst": (
            zstd_bytes(b"\xef\xbb\xbf" + legacy_csv.rstrip()),
            "converted",
        ),
        "2025-01-06.zst": (zstd_bytes(header + b"\n\n"), "converted"),
        "2025-01-07.zst": (
            zstd_bytes(header + b'5,""' + b',""' * 15 + b"\n" + b"," * 16),
            "converted",
        ),
        "2025-01-08.zst": (b"", "bad_archive"),
        "2025-01-09.zst": (zip_bytes(standard_csv), "bad_archive"),
        "2025-01-10.zst": (zstd_bytes(standard_csv) + b"trailing", "bad_archive"),
        "2025-01-11.zip": (zip_bytes(standard_csv)[:-30], "bad_archive"),
        "2025-01-12.zip": (
            uncompressed_zip.replace(b"latitude", b"LATITUDE"),
            "bad_archive",
        ),
        "2025-01-13.zip": (zip_bytes({"DAY.CSV": standard_csv}), "no_csv"),
        "2025-01-14.zip": (zip_bytes(b""), "bad_header"),
        "2025-01-15.zip": (
            zip_bytes(standard_csv.replace(b"mmsi", b"MMSI")),
            "bad_header",
        ),
        "2025-01-16.zst": (zstd_bytes(standard_csv + b"1,2,3\n"), "bad_row"),
        "2025-01-17.zst": (zstd_bytes(standard_csv + b"," * 17 + b"\n"), "bad_row"),
        "2025-01-18.zip": (zip_bytes(reordered_csv + b"\xff" + b"," * 17), "bad_row"),
        "2025-01-19.zip": (
            zip_bytes(csv_bytes([report(1, base_date_time="noon")])),
            "bad_time",
        ),
        "2025-01-32.zip": (b"", "bad_name"),
    }


def _make_edge_case_rows() -> dict[str, list[dict]]:
    rng = random.Random(5)
    reports = _make_dirty_reports() + _make_grid_reports(rng)
    feed = "odd feed+%41"
    base_url = "https://odd.invalid"
    files = {
        f"{feed}/raw/2025/{name}": content
        for name, (content, _) in make_edge_case_archives().items()
    }
    files |= dict.fromkeys(
        [f"{feed}/raw/25/2025-01-20.zip", "raw/2025/2025-01-20.zip"], b""
    )
    modified_times = [at(rng.randrange(-(10**6), 10**6)) for _ in files]
    response_bodies = {
        1: zstd_bytes(csv_bytes([report("-1")])),
        2: None,
        3: zstd_bytes(csv_bytes([report(1)])),
    }
    date_range = {"start_date": at(-172800).date(), "end_date": at(10**6).date()}
    return {
        "raw_reports": reports,
        "reissued_reports": [
            row for row in rng.choices(reports, k=2000) if "01-02" in row["source_file"]
        ],
        "sea_zones": _make_zones(),
        "vessel_lookups": _make_lookups(),
        "area_lookups": _make_area_requests(),
        "raw_archives": [
            {"path": path, "modified_at": modified_at, "content": content}
            for (path, content), modified_at in zip(files.items(), modified_times)
        ],
        "remote_archives": [
            {
                "url": f"{base_url}/2025/ais-2025-01-0{day}.csv.zst",
                "http_status": 200,
                "content": body,
            }
            for day, body in response_bodies.items()
        ],
        "feed_runs": [
            {"feed": feed, "base_url": base_url, "force_fetch": False} | date_range
        ],
    }


def write_tables_with_edge_cases(source_dir: str, target_dir: str) -> None:
    """Copy the input tables and append the edge-case rows."""
    rows_by_table = _make_edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows_by_table.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), f"{target_dir}/{name}.parquet"
        )
