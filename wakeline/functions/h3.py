"""H3 cell ids of positions, and their ancestors.

H3 projects a point onto the nearest face of an icosahedron and snaps it to a hexagonal lattice.
Each coarser resolution is a sub-lattice with a seventh of the points, so a cell's digits are the
remainders of repeated division, and the final quotient identifies one of 122 base cells. Lattice
points are written ``a + b * w``, where ``w`` is the cube root of unity ``exp(2j * pi / 3)``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

MAX_RESOLUTION = 15

# The icosahedron of the H3 grid, in radians: for each face, the latitude and longitude of its
# centre and the azimuth of its first lattice axis.
_FACES = np.array(
    [
        (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
        (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
        (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
        (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
        (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
        (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
        (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
        (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
        (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
        (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
        (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
        (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
        (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
        (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
        (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
        (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
        (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
        (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
        (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
        (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
    ]
)
# Distance between base cells on a face's tangent plane, in Earth radii.
_BASE_SPACING = (3 - np.sqrt(5)) / 2
_CUBE_ROOT_OF_UNITY = np.exp(2j * np.pi / 3)
# Offsets and H3 digits of the six lattice directions (anticlockwise), followed by the centre.
_DIRECTION_OFFSETS = np.array(
    [(1, 0), (1, 1), (0, 1), (-1, 0), (-1, -1), (0, -1), (0, 0)], dtype=np.int32
)
_DIGITS = np.array([4, 6, 2, 3, 1, 5, 0])
_CENTRE_DIRECTION = 6
# Valid pentagon directions, anticlockwise from the one that points into its home face.
_PENTAGON_DIRECTIONS = (3, 5, 0, 1, 2)
# Directions from a home face to its edge cells, for each band of five faces.
_HOME_EDGES = ((1, 3), (5,), (1,), (3, 5))


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    radius = np.cos(lat)
    return np.stack([radius * np.cos(lon), radius * np.sin(lon), np.sin(lat)], axis=-1)


def _build_face_frames() -> tuple[np.ndarray, np.ndarray]:
    """Return each face's centre, and its two tangent axes as one complex vector."""
    lat, lon, azimuth = _FACES.T
    centres = _unit_vectors(lat, lon)
    north = _unit_vectors(lat + np.pi / 2, lon)
    return (
        centres,
        (north + 1j * np.cross(centres, north)) * np.exp(1j * azimuth)[:, None],
    )


_CENTRES, _AXES = _build_face_frames()


def _project_to_sphere(face: int, a: int, b: int) -> np.ndarray:
    point = (
        _CENTRES[face]
        + _BASE_SPACING * ((a + b * _CUBE_ROOT_OF_UNITY) * _AXES[face].conj()).real
    )
    return point / np.linalg.norm(point)


def _build_base_cells() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the centre, home face and pentagon flag of each base cell, ordered north to south."""
    cells = []
    for face in range(20):
        for direction in (_CENTRE_DIRECTION, 0, 2, 4, *_HOME_EDGES[face // 5]):
            cells.append(
                (_project_to_sphere(face, *_DIRECTION_OFFSETS[direction]), face, False)
            )
        if face in (0, 19) or 5 <= face < 15:
            cells.append((_project_to_sphere(face, 2, 0), face, True))
    cells.sort(key=lambda cell: -cell[0][2])
    return tuple(np.array(values) for values in zip(*cells))


def _get_lattice_direction(face: int, target: np.ndarray) -> int:
    """Return the lattice direction from a face's centre to the target point."""
    return round(np.angle(target @ _AXES[face]) * 3 / np.pi)


def _get_rotations_to_home_face(
    face: int, centre: np.ndarray, home_face: int, is_pentagon: bool
) -> np.ndarray:
    """Count the 60-degree rotations from a face's axes to a base cell's, per leading direction."""
    if not is_pentagon:
        rotation = (
            _get_lattice_direction(home_face, _CENTRES[face])
            + 3
            - _get_lattice_direction(face, _CENTRES[home_face])
        )
        return np.full(7, 0 if face == home_face else rotation % 6)
    left_axis = np.cross(centre, _CENTRES[home_face])
    angle = np.arctan2(
        _CENTRES[face] @ left_axis, _CENTRES[face] @ np.cross(left_axis, centre)
    )
    directions = np.arange(7)
    sector = (
        round(angle * 2.5 / np.pi)
        + (directions - _get_lattice_direction(face, centre)) % 6
        - 3
    )
    return (np.take(_PENTAGON_DIRECTIONS, sector % 5) - directions) % 6


def _build_base_cell_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build base cell and rotation lookup tables, indexed by face and resolution-0 lattice point."""
    centres, home_faces, is_pentagon = _build_base_cells()
    cells = np.zeros((20, 5, 5), np.int64)
    rotations = np.zeros((20, 5, 5, 7), np.int8)
    for face, a, b in np.ndindex(cells.shape):
        cell = cells[face, a, b] = np.argmax(
            centres @ _project_to_sphere(face, a - 2, b - 2)
        )
        rotations[face, a, b] = _get_rotations_to_home_face(
            face, centres[cell], home_faces[cell], is_pentagon[cell]
        )
    return cells, rotations


_BASE_CELL, _TURNS = _build_base_cell_tables()
_ROTATED_DIGITS = np.concatenate(
    [[*np.roll(_DIGITS[:_CENTRE_DIRECTION], -rotation), 0] for rotation in range(6)]
)


def _nearest_lattice_point(plane_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    b = plane_points.imag / _CUBE_ROOT_OF_UNITY.imag
    a = plane_points.real + b / 2
    # These three families of lines form a triangular grid with six triangles per hexagon.
    p = np.floor(2 * a - b)
    q = np.floor(a + b)
    r = np.floor(2 * b - a)
    return (p + q + 2).astype(np.int32) // 3, (q + r + 2).astype(np.int32) // 3


def _get_lattice_parents(
    a: np.ndarray, b: np.ndarray, resolution: int
) -> tuple[np.ndarray, ...]:
    """Return each point's parent one resolution coarser, and the parent-to-child direction."""
    # Dividing by 2 - w (odd resolutions) or 3 + w (even) equals multiplying by its conjugate / 7.
    c, d = (3, 1) if resolution % 2 else (2, -1)

    def multiply_by_conjugate(
        x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return x * c - y * d, x * d + y * (c - d)

    direction_by_remainder = np.argsort(
        multiply_by_conjugate(*_DIRECTION_OFFSETS.T)[0]
    ).astype(np.int8)
    a, b = multiply_by_conjugate(a, b)
    parent_a, parent_b = (a + 3) // 7, (b + 3) // 7
    return parent_a, parent_b, direction_by_remainder.take(a + 3 - 7 * parent_a)


def lat_lon_to_cell_ids(
    lat: np.ndarray, lon: np.ndarray, resolution: int = MAX_RESOLUTION
) -> np.ndarray:
    """Convert finite coordinates in degrees to H3 ids. Out-of-range values wrap around the sphere."""
    points = _unit_vectors(np.radians(lat), np.radians(lon))
    face = np.argmax(points @ _CENTRES.T, axis=1)
    plane_points = (points * _AXES[face]).sum(axis=1) / (points * _CENTRES[face]).sum(
        axis=1
    )
    scale = (
        7 ** (resolution // 2)
        * (2 - _CUBE_ROOT_OF_UNITY) ** (resolution % 2)
        / _BASE_SPACING
    )
    a, b = _nearest_lattice_point(plane_points * scale)

    directions = {}
    leading_direction = np.full(len(face), _CENTRE_DIRECTION, np.int8)
    for level in range(resolution, 0, -1):
        a, b, directions[level] = _get_lattice_parents(a, b, level)
        leading_direction = np.where(
            directions[level] == _CENTRE_DIRECTION, leading_direction, directions[level]
        )

    ids = _BASE_CELL[face, a + 2, b + 2] << 45 | 1 << 59 | _resolution_bits(resolution)
    rotation_offset = _TURNS[face, a + 2, b + 2, leading_direction] * 7
    for level, direction in directions.items():
        ids |= _ROTATED_DIGITS.take(rotation_offset + direction) << 3 * (
            MAX_RESOLUTION - level
        )
    return ids


def _resolution_bits(resolution: int) -> int:
    """Return the resolution field of an H3 id, with all unused digit bits set to 1."""
    return resolution << 52 | (1 << 3 * (MAX_RESOLUTION - resolution)) - 1


def cell_array(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
    """Return resolution-15 H3 ids for a batch; null where a coordinate is null or not finite."""
    lat, lon = (
        values.to_numpy(zero_copy_only=False) for values in (latitude, longitude)
    )
    is_finite = np.isfinite(lat) & np.isfinite(lon)
    return pa.array(
        lat_lon_to_cell_ids(np.where(is_finite, lat, 0), np.where(is_finite, lon, 0)),
        mask=~is_finite,
    )


def h3_cell(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Return the resolution-15 H3 cell of a position."""
    return arrow_udf(cell_array, LongType())(latitude, longitude)


def h3_ancestor(cell: Column, resolution: int) -> Column:
    """Return the ancestor of an H3 cell at a coarser resolution."""
    return cell.bitwiseAND(~(15 << 52)).bitwiseOR(_resolution_bits(resolution))
