"""Near-duplicate detection using SimHash fingerprints, BK-tree search and connected components.

Two fingerprints that differ in at most r bits agree on all but r of any set of bit blocks (Manku,
Jain and Das Sarma, 2007). Each combination of blocks is therefore a blocking key for a set of small
trees: every matching pair shares a tree, so a fingerprint only searches the trees it belongs to.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from wakeline.llm.batches import sliced_udf
from wakeline.llm.bk_forest import NODE_DTYPE, build_forest, search_forest
from wakeline.llm.frames import (
    salted_join,
    row_key,
    get_shuffle_partitions,
    store,
    materialize_with_origin,
)
from wakeline.operators.components import connected_components
from wakeline.operators.lookups import join_lookup

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MAX_SHARD_NODES = 8192
MAX_BROADCAST_BYTES = 16 << 20

_SEED = 42
_HASHES_PER_PASS = 1 << 16
_USUAL_TREE_NODES = 64
_SHARDS_PER_TASK = 4


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, as a signed long, by bitwise majority vote over shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text shorter than a shingle
    is treated as one shingle. Null text, or text without words, has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(_compute_simhash(t, shingle_words) for t in texts.to_pylist())
        return pa.array(np.frombuffer(packed, "<i8"))

    return sliced_udf(fingerprint_batch, "long")(coalesce(text, lit("")).cast("binary"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` and ``is_first`` per row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the minimum id in a row's connected component, and ``is_first`` marks the document with that id.

    Each input row gives one output row, including duplicates, and other columns are ignored. Texts
    without words form one group. Rows with a null id match normally but sort last, so the component
    id is null only if every id in the group is null. Ties on id are broken by ``row_key``.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = materialize_with_origin(
        documents.select("doc_id", row_key(), fingerprint)
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "row_key")
    vertices = store(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = connected_components(link_fingerprints(vertices, max_distance)).toDF(
        "fingerprint", "root"
    )
    root = coalesce("root", "fingerprint")
    components = materialize_with_origin(
        vertices.join(roots, "fingerprint", "left").withColumn("root", root)
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("first"))
    labelled = salted_join(components.drop("first"), representatives, "root").select(
        "fingerprint", "first"
    )
    return salted_join(fingerprinted, labelled, "fingerprint").select(
        "doc_id",
        "row_key",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``group_near_duplicates``.

    Ties on id and text are broken by sorting on the other columns serialized as JSON. Such rows
    are deduplicated within each task before the texts are shuffled, which happens only once.
    """
    # The join reuses the window's shuffle only with plain join keys, not struct or null-safe keys.
    id_key = xxhash64("doc_id").alias("id_key")
    join_keys = ["id_key", "row_key"]
    representatives = group_near_duplicates(
        documents, shingle_words, max_distance
    ).filter("is_first")
    keys_to_keep = store(representatives.select(id_key, "row_key").distinct())
    tiebreaker = to_json(col("document").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(tiebreaker))
    return (
        documents.select(id_key, row_key(), struct("*").alias("document"))
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .join(keys_to_keep, join_keys)
        .select("document.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_nodes: int = MAX_SHARD_NODES,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that span each connected component.

    Trees are grouped into shards of up to roughly ``shard_nodes`` nodes, each stored as one row.
    A shard skewed by many near duplicates is split into parts, and each part searches its own trees
    and those of earlier parts. The trees are broadcast if all their nodes fit ``broadcast_bytes``.
    Otherwise, each is shuffled only to the parts that search it; both joins give the same edges.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_bits must lie between 0 and 63")
    n_fingerprints = fingerprints.count()
    n_tasks = get_shuffle_partitions(fingerprints.sparkSession)
    masks = _build_block_masks(n_fingerprints, max_distance)
    keys = [xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    n_shards = max(
        _SHARDS_PER_TASK * n_tasks, 2 * len(masks) * n_fingerprints // shard_nodes
    )
    nodes = fingerprints.select("fingerprint", explode(array(*keys)).alias("tree"))
    nodes = nodes.withColumn("shard", pmod("tree", lit(n_shards)))
    forests = store(_build_forests(nodes, shard_nodes))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["forest"], batch["probes"]):
                yield _link_parts(
                    *(np.frombuffer(blob.as_py(), NODE_DTYPE) for blob in pair),
                    max_distance
                )

    can_broadcast = n_fingerprints * len(masks) * NODE_DTYPE.itemsize <= broadcast_bytes
    joined = (_broadcast_join_trees if can_broadcast else _shuffle_join_trees)(
        forests, n_tasks
    )
    return joined.select("forest", "probes").mapInArrow(
        search_batches, "fingerprint long, other long"
    )


def _broadcast_join_trees(forests: DataFrame, n_tasks: int) -> DataFrame:
    trees = broadcast(forests.selectExpr("shard", "part AS tree_part", "forest"))
    probes = _as_probes(forests).repartition(n_tasks, "shard", "part")
    return probes.join(trees, "shard").filter("tree_part <= part")


def _shuffle_join_trees(forests: DataFrame, n_tasks: int) -> DataFrame:
    trees = forests.selectExpr(
        "shard", "forest", "explode(sequence(part, n_parts - 1)) AS part"
    )
    joined = trees.join(_as_probes(forests), ["shard", "part"])
    return joined.repartition(n_tasks, xxhash64("forest", "probes"))


def _as_probes(forests: DataFrame) -> DataFrame:
    return forests.selectExpr("shard", "part", "forest AS probes")


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), _SEED) for s in shingles], "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_PASS):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_PASS].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build a bitmask per block combination, with the fewest blocks that keep typical trees small."""
    target_bits = math.log2(max(1, n_fingerprints / _USUAL_TREE_NODES))
    n_blocks = min(
        64, max(max_distance + 1, math.ceil(64 * max_distance / (64 - target_bits)))
    )
    bits = [1 << bit for bit in range(63)] + [-1 << 63]
    blocks = [sum(bits[block::n_blocks]) for block in range(n_blocks)]
    return [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]


def _build_forests(nodes: DataFrame, shard_nodes: int) -> DataFrame:
    def build_part_forest(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tree", "ascending"), ("fingerprint", "ascending")])
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        forest = build_forest(fingerprints, table["tree"].to_numpy()).tobytes()
        return table.select(["shard", "part", "n_parts"])[:1].append_column(
            "forest", [[forest]]
        )

    part_counts = nodes.groupBy("shard").agg(
        ceil(count("*") / shard_nodes).alias("n_parts")
    )
    return (
        join_lookup(nodes, part_counts.filter("n_parts > 1"), ["shard"], "left")
        .fillna({"n_parts": 1})
        .withColumn("part", pmod(xxhash64("fingerprint"), "n_parts"))
        .groupBy("shard", "part")
        .applyInArrow(
            build_part_forest, "shard long, part long, n_parts long, forest binary"
        )
    )


def _link_parts(
    forest: np.ndarray, probes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Merge matches with union-find, so a dense cluster emits an edge per member, not per match."""
    fingerprints = np.concatenate([forest["fingerprint"], probes["fingerprint"]]).view(
        np.int64
    )
    values, inverse = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(values))
    for probe_indices, match_indices in search_forest(forest, probes, max_distance):
        edge_roots = roots[
            inverse[np.stack([match_indices, len(forest) + probe_indices])]
        ]
        while (edge_roots[0] != edge_roots[1]).any():
            np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            edge_roots = roots[edge_roots]
    non_root = values != values[roots]
    return pa.record_batch(
        {"fingerprint": values[non_root], "other": values[roots[non_root]]}
    )
