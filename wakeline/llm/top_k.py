"""Exact top-k search by inner product, over tiles of query blocks and candidate shards."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    forall,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from wakeline.llm.frames import get_shuffle_partitions, store

BLOCK_BYTES = 32 << 20
FAN_IN = 16

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_MIN_SHARD_ROWS = 64
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SCORE = np.iinfo(np.int64).max
_EXCLUDED = -_MAX_SCORE - 1
_TOP_K_SCHEMA = "query_id long, query_key long, shard long, best array<struct<loss: long, vec_id: long>>"


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256,
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Components are
    quantized to ``floor(scale * x)``, so scores are exact integers, clamped to the range of a long.
    Ranks start at 1, ties are broken by the smaller id, and a query never matches its own id. Each
    task multiplies one query block by one candidate shard, each up to about ``block_bytes``, and
    the partial results are merged ``fan_in`` at a time.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter
    vectors are treated as zero-padded. Duplicate candidates are ranked separately; duplicate
    queries are answered once per distinct vector. The result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    queries = _filter_eligible_vectors(queries, 1)
    candidates = _filter_eligible_vectors(candidates, k)
    (n_queries, query_dim), (n_candidates, candidate_dim) = _get_count_and_dimension(
        queries
    ), _get_count_and_dimension(candidates)
    block_rows = max(1, block_bytes // (8 * max(query_dim, candidate_dim, k)))
    n_blocks = max(1, math.ceil(n_queries / block_rows))
    n_tasks = get_shuffle_partitions(queries.sparkSession)
    n_shards = max(
        1,
        math.ceil(n_candidates / block_rows),
        min(n_tasks // n_blocks, n_candidates // _MIN_SHARD_ROWS),
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k, scale)

    partial_top_k = (
        _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .groupBy("block", "shard")
        .cogroup(
            _partition_and_replicate(
                candidates, "shard", n_shards, "block", n_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(search, _TOP_K_SCHEMA)
    )
    return (
        _merge_top_k(partial_top_k, n_shards, k, fan_in)
        .select("query_id", posexplode("best"))
        .selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "-col.loss AS score")
    )


def _filter_eligible_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Drop invalid rows and cap duplicates at ``max_copies``, the most the result can use."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    copies = explode(sequence(lit(1), least("count", lit(max_copies))))
    return store(
        vectors.filter(col("vec_id").isNotNull() & is_finite)
        .groupBy(col("vec_id").cast("long").alias("vec_id"), "embedding")
        .count()
        .select(
            "vec_id", "embedding", xxhash64("vec_id", "embedding").alias("key"), copies
        )
        .drop("col")
    )


def _get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    return vectors.agg(count("*"), zeroifnull(F.max(size("embedding")))).first()


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition the rows and replicate each one for every partition of the other input."""
    replica_ids = sequence(lit(0).cast("long"), lit(n_replicas - 1))
    return vectors.withColumn(partition_col, pmod("key", lit(n_partitions))).withColumn(
        replica_col, explode(replica_ids)
    )


def _merge_top_k(
    partial_top_k: DataFrame, n_shards: int, k: int, fan_in: int
) -> DataFrame:
    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias(
        "best"
    )
    while n_shards > 1:
        parent_shard = expr(f"shard div {fan_in}").alias("shard")
        partial_top_k = partial_top_k.groupBy(
            "query_id", "query_key", parent_shard
        ).agg(merged_top_k)
        n_shards = math.ceil(n_shards / fan_in)
    return partial_top_k


def _search_shard(block: pa.Table, shard: pa.Table, k: int, scale: float) -> pa.Table:
    """Return each query's top ``k`` candidates within one shard.

    The shard must be sorted by id so that ties are broken by the smaller id.
    """
    queries, candidates = _to_matrix(block["embedding"]), _to_matrix(shard["embedding"])
    dim = min(queries.shape[1], candidates.shape[1])
    queries, candidates = (
        _quantize(matrix[:, :dim], scale) for matrix in (queries, candidates)
    )
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()

    scores = np.full((len(block), k), _EXCLUDED)
    ids = np.zeros((len(block), k), np.int64)
    for rows in _chunk_slices(len(block), _TILE_QUERIES):
        for columns in _chunk_slices(len(shard), _TILE_CANDIDATES):
            tile = _inner_products(queries[rows], candidates[columns])
            tile[query_ids[rows, None] == candidate_ids[columns]] = _EXCLUDED
            tile_top_k = _select_top_k(
                tile, np.broadcast_to(candidate_ids[columns], tile.shape), k
            )
            combined = np.hstack([scores[rows], tile_top_k[0]]), np.hstack(
                [ids[rows], tile_top_k[1]]
            )
            scores[rows], ids[rows] = _select_top_k(*combined, k)

    is_valid = scores != _EXCLUDED
    entries = pa.StructArray.from_arrays(
        [-scores[is_valid], ids[is_valid]], ["loss", "vec_id"]
    )
    top_k = pa.ListArray.from_arrays(
        np.append(0, is_valid.sum(axis=1).cumsum()), entries
    )
    return pa.table(
        {
            "query_id": query_ids,
            "query_key": block["key"],
            "shard": block["shard"],
            "best": top_k,
        }
    )


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores and their ids, highest first, using a partial sort."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    top_k_mask = is_above | (
        is_tied & (is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True))
    )
    scores = scores[top_k_mask].reshape(-1, k)
    ids = ids[top_k_mask].reshape(-1, k)
    order = np.argsort(~scores, axis=1, kind="stable")
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute inner products in float64, recomputing with Python ints where rounding may occur."""
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (queries @ candidates.T).astype(np.int64)
        large_norm_rows, large_norm_columns = (
            np.square(matrix).sum(axis=1) >= _MAX_EXACT_DOUBLE_INT
            for matrix in (queries, candidates)
        )
    if large_norm_rows.any():
        scores[large_norm_rows] = _exact_products(queries[large_norm_rows], candidates)
    if large_norm_columns.any():
        scores[:, large_norm_columns] = _exact_products(
            queries, candidates[large_norm_columns]
        )
    return scores


def _exact_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    to_integers = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_integers(queries) @ to_integers(candidates).T, -_MAX_SCORE, _MAX_SCORE
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    has_value = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _quantize(vectors: np.ndarray, scale: float) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.nan_to_num(np.floor(scale * vectors), copy=False)


def _chunk_slices(length: int, chunk_size: int) -> list[slice]:
    return [slice(start, start + chunk_size) for start in range(0, length, chunk_size)]
