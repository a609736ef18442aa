"""Weighted PageRank, computed with joins and aggregations regardless of graph size.

Redistributing the score of dangling nodes uniformly only rescales the solution of
``x = 1 + damping * P x``, so that system is solved and then normalised. Repeatedly propagating the
residual along the edges yields Krylov vectors. Fixed-point iteration sums them, and converges
slowly on closed cycles. Weighting them by least squares (reduced rank extrapolation; Sidi, 2008)
cancels the slow components and needs only their small Gram matrix.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, try_divide, zeroifnull

from wakeline.operators.lookups import join_lookup
from wakeline.scratch import materialize

_STEPS_PER_TABLE = 8
_KRYLOV_COLUMNS = [f"wave_{step}" for step in range(_STEPS_PER_TABLE + 1)]
# Adding a Krylov vector to the scores subtracts it from the residual and adds the next vector.
_RESIDUAL_UPDATE_MATRIX = np.eye(len(_KRYLOV_COLUMNS), _STEPS_PER_TABLE) - np.eye(
    len(_KRYLOV_COLUMNS), _STEPS_PER_TABLE, k=-1
)
_EPSILON = 1e-10


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each bigint ``node``.

    ``edges`` has ``src``, ``dst`` and ``weight``, with both endpoints in ``nodes``. The L1 error is
    at most about ``tolerance``. The extrapolated update is used only if it leaves a smaller
    residual than the fixed-point update, so the residual shrinks on every graph.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    transition_weight = damping * col("weight") / col("leaving")
    weighted_edges = join_lookup(edges, out_weights, ["src"]).select(
        "src", "dst", transition_weight, lit(0.0)
    )
    self_loops = nodes.selectExpr("node", "node AS dst", "0d AS share", "1d AS stays")
    transitions = materialize(self_loops.union(weighted_edges))
    state = transitions.filter("stays = 1").selectExpr(
        "node", "0d AS score", "1d AS residual"
    )
    while True:
        vectors = materialize(_compute_krylov_vectors(state, transitions))
        updates = [
            _update_score_and_residual(np.ones(_STEPS_PER_TABLE)),
            _update_score_and_residual(_solve_least_squares_weights(vectors)),
        ]
        metric_exprs = [
            array(_sum_or_zero(F.abs(residual)), _sum_or_zero(score))
            for score, residual in updates
        ]
        metrics = list(vectors.agg(*metric_exprs).first())
        residual_norm, total_score = min(metrics)
        score, residual = updates[metrics.index([residual_norm, total_score])]
        if residual_norm <= tolerance * (1 - damping) * total_score:
            return vectors.select(
                "node", try_divide(score, lit(total_score)).alias("score")
            )
        state = vectors.select("node", score.alias("score"), residual.alias("residual"))


def _compute_krylov_vectors(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add one Krylov vector column per step. Self-loops (``stays``) preserve earlier columns."""
    state = state.withColumnRenamed("residual", _KRYLOV_COLUMNS[0])
    for prev_col, next_col in zip(_KRYLOV_COLUMNS, _KRYLOV_COLUMNS[1:]):
        passthrough_exprs = [
            expr(f"sum({name} * stays) AS {name}") for name in state.columns[1:]
        ]
        by_destination = state.join(transitions, "node").groupBy(
            col("dst").alias("node")
        )
        state = by_destination.agg(
            *passthrough_exprs, expr(f"sum({prev_col} * share) AS {next_col}")
        )
    return state


def _solve_least_squares_weights(vectors: DataFrame) -> np.ndarray:
    """Return the Krylov vector weights that minimize the L2 norm of the residual."""
    inner_products = ", ".join(
        f"zeroifnull(sum({a} * {b}))"
        for a in _KRYLOV_COLUMNS
        for b in _KRYLOV_COLUMNS
        if a <= b
    )
    gram_upper = np.zeros((len(_KRYLOV_COLUMNS), len(_KRYLOV_COLUMNS)))
    gram_upper[np.triu_indices(len(_KRYLOV_COLUMNS))] = vectors.selectExpr(
        f"array({inner_products})"
    ).first()[0]
    projected_gram = _RESIDUAL_UPDATE_MATRIX.T @ (gram_upper + np.triu(gram_upper, 1).T)
    return (
        1
        + np.linalg.lstsq(
            projected_gram @ _RESIDUAL_UPDATE_MATRIX,
            projected_gram[:, -1],
            rcond=_EPSILON,
        )[0]
    )


def _update_score_and_residual(weights: np.ndarray) -> tuple[Column, Column]:
    """Return the score and residual after adding the Krylov vectors with the given weights."""
    return col("score") + _linear_combination(weights), _linear_combination(
        np.eye(len(_KRYLOV_COLUMNS))[0] - _RESIDUAL_UPDATE_MATRIX @ weights
    )


def _linear_combination(weights: np.ndarray) -> Column:
    return sum(
        col(name) * weight for name, weight in zip(_KRYLOV_COLUMNS, weights.tolist())
    )


def _sum_or_zero(values: Column) -> Column:
    return zeroifnull(F.sum(values))
