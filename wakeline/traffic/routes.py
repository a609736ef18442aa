"""Find vessels with similar routes using a set similarity join on the grid cells they visit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    floor,
    least,
    lit,
    log,
    pmod,
    shiftright,
    struct,
    when,
)

from wakeline.functions.geodesy import grid_cell
from wakeline.operators.crowds import join_in_blocks
from wakeline.operators.lookups import join_lookup
from wakeline.operators.slices import with_places
from wakeline.scratch import checkpoint, materialize

_CELL_COLUMNS = ["cell_row", "cell_col"]
_PAIR_COLUMNS = ["mmsi_a", "mmsi_b", "n_cells_a", "n_cells_b"]


def compute_footprints(
    fixes: DataFrame, cells_per_degree: int = 16, min_sog: float = 3
) -> DataFrame:
    """Return the distinct grid cells in which each vessel was underway."""
    underway_fixes = fixes.filter(col("sog") >= min_sog)
    return underway_fixes.select("mmsi", *grid_cell(cells_per_degree)).distinct()


def similar_footprints(
    cells: DataFrame, threshold: float = 0.5, min_cells: int = 10
) -> DataFrame:
    """Return all vessel pairs whose footprints have an exact Jaccard similarity >= threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    cells = materialize(cells)
    # Pack each 8x8 tile of cells into a 64-bit bitmap to count intersections one tile at a time.
    bit_index = pmod("cell_row", lit(8)) * 8 + pmod("cell_col", lit(8))
    tile = shiftright("cell_row", 3).cast("long") * (1 << 32) + shiftright(
        "cell_col", 3
    )
    bitmaps = cells.groupBy("mmsi", tile.alias("tile")).agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias("word")
    )
    union_size = col("n_cells_a") + col("n_cells_b") - col("n_shared")
    return (
        _find_candidate_pairs(cells, threshold, min_cells)
        .join(bitmaps.toDF("mmsi_a", "tile", "word_a"), "mmsi_a")
        .join(bitmaps.toDF("mmsi_b", "tile", "word_b"), ["mmsi_b", "tile"])
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.sum(bit_count(col("word_a").bitwiseAND(col("word_b")))).alias("n_shared")
        )
        .withColumn("similarity", col("n_shared") / union_size)
        .filter(col("similarity") >= threshold)
    )


def _filter_by_footprint_size(
    cells: DataFrame, threshold: float, min_cells: int
) -> DataFrame:
    """Return vessels with at least ``min_cells`` cells and a footprint size close to another's."""
    sizes = cells.groupBy("mmsi").count().filter(col("count") >= min_cells)
    # Two footprints can only meet the threshold if their sizes are in the same or adjacent bands.
    banded = sizes.withColumn("band", floor(log(max(2.0, 1 / threshold), "count")))
    nearby_bands = banded.selectExpr("explode(sequence(band - 1, band + 1)) AS band")
    candidate_bands = nearby_bands.groupBy("band").count().filter("count > 1")
    return banded.join(broadcast(candidate_bands), "band", "left_semi").select("mmsi")


def _find_candidate_pairs(
    cells: DataFrame, threshold: float, min_cells: int
) -> DataFrame:
    """Return pairs that pass the prefix and positional filters of Xiao et al. (2008).

    With cells ordered by ascending frequency, two similar footprints must share a cell in their
    prefixes, so there are no false negatives. The most frequent cells, which would produce a
    quadratic number of pairs, are mostly excluded from the join.
    """
    size = col("n_cells")
    suffix_length = col("rest")
    relaxed_threshold = threshold * (1 - 1e-9)
    cells = join_lookup(
        cells,
        _filter_by_footprint_size(cells, relaxed_threshold, min_cells),
        ["mmsi"],
        "left_semi",
    )
    rarities = cells.groupBy(*_CELL_COLUMNS).agg((-count("*")).alias("rarity"))
    prefixes = checkpoint(
        with_places(
            join_lookup(cells, rarities, _CELL_COLUMNS),
            "mmsi",
            ["rarity", *_CELL_COLUMNS],
        )
        .withColumnsRenamed({"place": "rest", "n_places": "n_cells"})
        .filter(suffix_length >= relaxed_threshold * size)
    )
    entry = struct("n_cells", "mmsi", "rest")
    probe_prefixes = prefixes.select(*_CELL_COLUMNS, entry.alias("big"))
    index_prefixes = prefixes.filter(
        suffix_length >= 2 * relaxed_threshold / (1 + relaxed_threshold) * size
    ).select(*_CELL_COLUMNS, entry.alias("small"))
    big, small = col("big"), col("small")
    min_overlap = (big.n_cells + small.n_cells) * (
        relaxed_threshold / (1 + relaxed_threshold)
    )
    first, second = (
        when(big.mmsi < small.mmsi, x).otherwise(y)
        for x, y in ((big, small), (small, big))
    )
    return (
        join_in_blocks(probe_prefixes, index_prefixes, _CELL_COLUMNS)
        .filter((small < big) & (least(big.rest, small.rest) >= min_overlap))
        .select(first.mmsi, second.mmsi, first.n_cells, second.n_cells)
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )
