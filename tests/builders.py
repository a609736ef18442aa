"""Builders for small test inputs. All vessels, locations and files are synthetic."""

import csv
import datetime
import io
import zipfile
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline import schema
from wakeline.reports.broadcasts import to_broadcasts
from wakeline.sources.tables import SCHEMAS
from wakeline.tracks.fixes import to_fixes

BASE_TIME = datetime.datetime(2025, 1, 2)


def at(second: int) -> datetime.datetime:
    """Return the naive UTC datetime ``second`` seconds after 2025-01-02 00:00:00."""
    return BASE_TIME + datetime.timedelta(seconds=second)


def report(
    mmsi: object,
    second: int = 0,
    lat: object = 10.0,
    lon: object = 20.0,
    **overrides: object,
) -> dict:
    """Build a raw report. ``source_file`` defaults to the daily file for its timestamp."""
    values = {
        "source_file": f"ais-{at(second).date()}.csv.zst",
        "mmsi": mmsi,
        "base_date_time": at(second),
        "latitude": lat,
        "longitude": lon,
    } | overrides
    return {
        name: None if values.get(name) is None else str(values[name])
        for name in schema.RAW_REPORTS.names
    }


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], columns: str | StructType
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, treating naive datetimes as UTC."""
    spark_schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    )


def create_reports_df(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of raw reports."""
    return create_df(spark, reports, schema.RAW_REPORTS)


def create_broadcasts_df(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of AIS broadcasts from raw reports."""
    return to_broadcasts(create_reports_df(spark, reports))


def create_fixes_df(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of position fixes from raw reports."""
    return to_fixes(create_broadcasts_df(spark, reports))


def make_ring(*vertices: tuple[float, float]) -> list[dict]:
    """Build a closed polygon ring from (longitude, latitude) vertices."""
    return [{"lon": lon, "lat": lat} for lon, lat in (*vertices, vertices[0])]


def make_bbox_ring(west: float, south: float, east: float, north: float) -> list[dict]:
    """Build a closed ring from a bounding box."""
    return make_ring((west, south), (east, south), (east, north), (west, north))


def make_zone(
    zone_id: int, kind: str, *rings: list[dict] | None, **overrides: object
) -> dict:
    """Build a row for the zones table."""
    return {
        "zone_id": zone_id,
        "kind": kind,
        "ref_lat": 0.0,
        "ref_lon": 0.0,
        "rings": list(rings),
    } | overrides


def create_zones_df(spark: SparkSession, zones: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of zones."""
    return create_df(spark, zones, SCHEMAS["sea_zones"])


def csv_bytes(
    reports: Iterable[dict],
    legacy: bool = False,
    columns: Sequence[str] = schema.RECORD_COLUMNS,
    newline: str = "\n",
) -> bytes:
    """Serialize reports as a daily CSV file with a header row."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=newline)
    writer.writerow(
        schema.LEGACY_HEADERS.get(name, name) if legacy else name for name in columns
    )
    writer.writerows([row.get(name) for name in columns] for row in reports)
    return buffer.getvalue().encode()


def zstd_bytes(*frames: bytes) -> bytes:
    """Build a zstd file with one frame per argument."""
    return b"".join(map(zstandard.ZstdCompressor(write_checksum=True).compress, frames))


def zip_bytes(
    members: dict[str, bytes] | bytes, compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from named members or the contents of a single CSV file."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in (
            members if isinstance(members, dict) else {"day.csv": members}
        ).items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_files(root: Path, files: dict[str, bytes]) -> str:
    """Write files under ``root`` and return its path."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def get_file_mtimes(root: Path) -> dict[str, int]:
    """Return the modification time of each file under ``root``, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*")
        if path.is_file()
    }
