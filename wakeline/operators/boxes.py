"""Multi-resolution grid index that turns a point-in-bounding-box lookup into an equi-join.

Each box is indexed at the finest level where it spans only a few cells, so small and large boxes
cost about the same. A point is then joined on its one cell at each level in use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, floor, greatest, least, lit, sequence, when

# Cell sizes in degrees, by level. Powers of two keep all cell arithmetic exact.
CELL_DEGREES = (1 / 64, 1 / 8, 1.0, 8.0, 64.0)


def cell_key(level: Column, row: Column, col: Column) -> Column:
    """Encode a cell as a single integer key that is unique across levels."""
    return (row * (1 << 20) + col) * len(CELL_DEGREES) + level


def point_cell(level: int) -> Column:
    """Return the key of the cell containing ``latitude`` and ``longitude`` at the given level."""
    cell_size = CELL_DEGREES[level]
    row = floor(F.col("latitude") / cell_size)
    col = floor(F.col("longitude") / cell_size)
    return cell_key(lit(level), row, col)


def _clamp_coordinate(col_name: str, limit: int) -> Column:
    return greatest(least(col_name, lit(limit)), lit(-limit))


def _explode_cell_range(min_col: str, max_col: str, limit: int) -> Column:
    first, last = (
        floor(_clamp_coordinate(col_name, limit) / F.col("cell_degrees"))
        for col_name in (min_col, max_col)
    )
    return explode(when(first <= last, sequence(first, last)))


def explode_grid_rows(
    boxes: DataFrame, max_span: Column | int, finest_level: int = 0
) -> DataFrame:
    """Assign each box a grid ``level`` and explode it to one row per ``grid_row`` it overlaps.

    Boxes are defined by their ``south``, ``north``, ``west`` and ``east`` columns.
    """
    extent = greatest(
        _clamp_coordinate("north", 90) - _clamp_coordinate("south", 90),
        _clamp_coordinate("east", 180) - _clamp_coordinate("west", 180),
    )
    level = sum(
        (extent > cell_size * max_span).cast("int") for cell_size in CELL_DEGREES[:-1]
    )
    return (
        boxes.withColumn("level", greatest(level, lit(finest_level)))
        .withColumn("cell_degrees", lit(list(CELL_DEGREES))[F.col("level")])
        .withColumn("grid_row", _explode_cell_range("south", "north", 90))
    )


def explode_grid_cells(grid_rows: DataFrame) -> DataFrame:
    """Explode ``explode_grid_rows`` output to one row per ``grid_col``, with its ``cell`` key."""
    return grid_rows.withColumn(
        "grid_col", _explode_cell_range("west", "east", 180)
    ).withColumn("cell", cell_key(F.col("level"), F.col("grid_row"), F.col("grid_col")))
