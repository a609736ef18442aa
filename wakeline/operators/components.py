"""Connected components of a graph with integer nodes.

Implements the alternating large-star/small-star algorithm of Kiveris et al. (2014), whose iteration
count grows logarithmically with path length. Between iterations each task also runs union-find on
its own partition, which resolves most small components immediately.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from wakeline.operators.lookups import join_lookup
from wakeline.scratch import materialize

EDGES_PER_MERGE = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Map each ``node`` of a two-column edge table to ``root``, its component's minimum node.

    Root nodes have no row of their own in the result.
    """
    links = edges.toDF("node", "root")
    links = links.withColumns({name: col(name).cast("long") for name in links.columns})
    while True:
        links = materialize(_merge_locally(links, edges_per_merge))
        if _is_star_forest(links):
            return links
        links = _small_star(materialize(_large_star(links)))


def _merge_locally(edges: DataFrame, edges_per_merge: int) -> DataFrame:
    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            for start in range(0, len(batch), edges_per_merge):
                buffer.append(batch.slice(start, edges_per_merge))
                n_buffered += len(buffer[-1])
                if n_buffered >= edges_per_merge:
                    yield _to_stars(pa.concat_batches(buffer))
                    buffer, n_buffered = [], 0
        if buffer:
            yield _to_stars(pa.concat_batches(buffer))

    # Sort so that batch boundaries are deterministic across task retries.
    sorted_edges = edges.hint("rebalance", "root").sortWithinPartitions("root", "node")
    return sorted_edges.mapInArrow(merge_batches, "node bigint, root bigint").distinct()


def _to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Convert a batch of edges to a star forest with the same connected components."""
    nodes, endpoints = np.unique([edges["node"], edges["root"]], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    return (
        endpoints.groupBy("end")
        .agg(((F.max("is_leaf") == 1) & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    new_root = coalesce("least", "root").alias("root")
    return (
        join_lookup(edges, min_neighbours, ["root"], "left")
        .select("node", new_root)
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return join_lookup(edges, _get_min_neighbours(edges), ["node"]).select(
        new_node.alias("node"), col("least").alias("root")
    )
