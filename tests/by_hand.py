"""Naive reference implementations used to verify the Spark jobs."""

import csv
import io
import math
import re
import struct
import zipfile

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql.pandas.types import to_arrow_schema

from tests.compare import run_sql
from wakeline import schema
from wakeline.statements import render_statement

_ARCHIVE_PATH_PATTERN = re.compile(r"[^/]+/raw/[0-9]{4}/[^/]*\.(zip|zst)")


def _decompress(path: str, content: bytes) -> bytes | None:
    if path.endswith(".zip"):
        archive = zipfile.ZipFile(io.BytesIO(content))
        return next(
            (
                archive.read(name)
                for name in archive.namelist()
                if name.endswith(".csv")
            ),
            None,
        )
    decoder = zstandard.ZstdDecompressor().decompressobj()
    data = decoder.decompress(content)
    if not decoder.eof:
        raise EOFError(path)
    return data + (
        _decompress(path, decoder.unused_data) if decoder.unused_data else b""
    )


def _parse_archive(path: str, content: bytes) -> tuple[str | None, list[dict]]:
    try:
        data = _decompress(path, content)
    except (zipfile.BadZipFile, zstandard.ZstdError, EOFError):
        return "bad_archive", []
    if data is None:
        return "no_csv", []
    text = data.decode("utf-8-sig", "replace")
    header, *rows = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    header_map = (
        schema.LEGACY_HEADERS
        if "MMSI" in header
        else {name: name for name in schema.RECORD_COLUMNS}
    )
    if not set(header_map.values()) <= set(header):
        return "bad_header", []
    if "�" in text or any(len(row) != len(header) for row in rows):
        return "bad_row", []
    return None, [
        {name: row[header.index(header_map[name])] or None for name in header_map}
        for row in rows
    ]


class Archive:
    """A single archive, parsed in memory and cast to typed columns by the SQL statements."""

    def __init__(self, path: str, content: bytes):
        self.path, self.feed = path, path.split("/")[0]
        self.outcome, self.records = _parse_archive(path, content)
        file_metadata = {"source_file": path.split("/")[-1]}
        rows = [file_metadata, *(record | file_metadata for record in self.records)]
        self._reports = pa.Table.from_pylist(rows, to_arrow_schema(schema.RAW_REPORTS))
        (self.counts,) = self.query("file_counts")
        # Exclude the placeholder first row, added only to parse the date from the file name.
        self.counts["n_raw"] -= 1
        self.counts["n_dropped"] -= 1
        self.day = self.feed, self.counts["date"]
        if self.counts["date"] is None:
            self.outcome = "bad_name"
        self.outcome = self.outcome or (
            "bad_time" if self.counts["n_bad_time"] else "converted"
        )

    def query(self, name: str) -> list[dict]:
        """Run the named SQL statement on this archive's records only."""
        return run_sql(
            None, render_statement(name), raw_reports=self._reports
        ).to_pylist()

    def totals(self) -> dict:
        """Return the expected data lake totals for this archive's date."""
        return {
            "n_broadcasts": self.counts["n_clean"],
            "n_vessels": self.counts["n_mmsi"],
            "distance_m": sum(row["distance_m"] for row in self.query("vessel_days")),
        }


def read_archives(files: list[dict]) -> list[Archive]:
    """Parse files with archive paths, superseding all but one valid archive per feed and date."""
    archives = [
        Archive(file["path"], file["content"])
        for file in files
        if _ARCHIVE_PATH_PATTERN.fullmatch(file["path"])
    ]
    seen_days = set()
    for archive in sorted(archives, key=lambda archive: archive.path, reverse=True):
        if archive.outcome == "converted":
            archive.outcome = "superseded" if archive.day in seen_days else "converted"
            seen_days.add(archive.day)
    return archives


def wkb_point(row: dict) -> bytes | None:
    """Encode a row's position as a WKB point, normalizing signed NaNs to the canonical NaN."""
    position = row["longitude"], row["latitude"]
    if None in position:
        return None
    return struct.pack(
        "<BIdd", 1, 1, *(math.nan if math.isnan(value) else value for value in position)
    )


def distance_m(lat1, lon1, lat2, lon2):
    """Return the haversine distance in metres for scalar or array coordinates in degrees."""
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 12_742_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def exact_pagerank(nodes: list[int], edges: list[tuple[int, int, int]]) -> list[float]:
    """Solve PageRank as a linear system, linking dangling nodes to every node."""
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        adjacency[nodes.index(dst), nodes.index(src)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))).tolist()
