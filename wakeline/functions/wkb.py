"""Little-endian well-known binary (WKB) for points and line strings."""

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, length, lit, shiftright, unhex
from pyspark.sql.types import BinaryType

_LITTLE_ENDIAN = 1
_POINT_KIND = 1
_LINE_STRING_KIND = 2
_POINT_DTYPE = np.dtype(
    [("byte_order", "u1"), ("kind", "<u4"), ("lon", "<f8"), ("lat", "<f8")]
)
_LINE_STRING_HEADER = struct.pack("<BI", _LITTLE_ENDIAN, _LINE_STRING_KIND)
_VERTEX_BYTES = 16


def point_array(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
    """Encode a batch of positions as WKB points; null where a coordinate is null."""
    points = np.empty(len(latitude), _POINT_DTYPE)
    points["byte_order"], points["kind"] = _LITTLE_ENDIAN, _POINT_KIND
    points["lon"] = longitude.to_numpy(zero_copy_only=False)
    points["lat"] = latitude.to_numpy(zero_copy_only=False)
    buffers = [None, pa.py_buffer(points.tobytes())]
    encoded = pa.Array.from_buffers(
        pa.binary(_POINT_DTYPE.itemsize), len(points), buffers
    )
    is_valid = pc.and_(latitude.is_valid(), longitude.is_valid())
    return pc.if_else(is_valid, encoded.cast(pa.binary()), None)


def wkb_point(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Encode a position as a 21-byte WKB point."""
    return arrow_udf(point_array, BinaryType())(latitude, longitude)


def _encode_vertices(paths: pa.Array) -> pa.Array:
    vertices = paths.flatten()
    coordinates = np.column_stack(
        [vertices.field("longitude"), vertices.field("latitude")]
    )
    offsets = paths.offsets.to_numpy()
    offsets = ((offsets - offsets[0]) * _VERTEX_BYTES).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(coordinates.astype("<f8").tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(paths), buffers)


def pack_vertices(path: Column) -> Column:
    """Pack an array of structs with ``longitude`` and ``latitude`` fields into coordinate bytes."""
    return arrow_udf(_encode_vertices, BinaryType())(path)


def wkb_line_string(packed_vertices: Column) -> Column:
    """Build a WKB line string from one or more concatenated ``pack_vertices`` results."""
    n_vertices = (length(packed_vertices) / _VERTEX_BYTES).cast("int")
    count_bytes = [
        unhex(F.hex(shiftright(n_vertices, 8 * i).bitwiseAND(255))) for i in range(4)
    ]
    return concat(lit(_LINE_STRING_HEADER), *count_bytes, packed_vertices)
