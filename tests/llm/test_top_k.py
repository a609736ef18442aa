"""Tests that the tiled top-k search exactly matches a brute-force reference."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.builders import create_df
from tests.llm import by_hand
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, count_row_occurrences
from wakeline.llm.top_k import search_top_k

EDGE_CASE_VECTORS = [
    (100, None),
    (101, [1.0, None]),
    (102, [math.nan, 1.0]),
    (103, [-math.inf]),
    (None, [9.0, 9.0, 9.0]),
    (104, []),
    (105, [2.0, 2.0, 2.0, 5.0]),
    (106, [1e6 + 1 / 256, 1 / 256, 0.0]),
    (107, [1e6 + 1 / 256, 2 / 256, 0.0]),
    (108, [-1e30, 1.0, 1.0]),
    (-1, [0.5, 0.5]),
    (-1, [-0.001, 0.5]),
    *[(109, [0.0, 3.0, 0.0])] * 7,
]


def assert_matches_reference(spark, queries, candidates, **options):
    input_dfs = (
        create_df(spark, rows, "vec_id long, embedding array<double>").withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
        )
        for rows in (queries, candidates)
    )
    actual = count_row_occurrences(
        search_top_k(*input_dfs, 5, **options), "query_id", "rank", "vec_id", "score"
    )
    assert actual == Counter(by_hand.top_k(queries, candidates, 5))


def make_tied_vectors(count):
    rng = random.Random(0)
    return [(200 + n, rng.choices([-1.0, 0.0, 1.0], k=3)) for n in range(count)]


def test_edge_case_vectors_with_multiple_blocks_and_merge_levels(spark):
    vectors = EDGE_CASE_VECTORS + make_tied_vectors(60)
    assert_matches_reference(spark, vectors[:40], vectors, block_bytes=400, fan_in=2)


def test_breaks_ties_by_smallest_id_across_shard_tiles(spark, monkeypatch):
    monkeypatch.setattr("wakeline.llm.top_k._TILE_QUERIES", 7)
    monkeypatch.setattr("wakeline.llm.top_k._TILE_CANDIDATES", 16)
    vectors = make_tied_vectors(400)
    assert_matches_reference(spark, vectors[::20], vectors)


@pytest.mark.parametrize(
    ("n_queries", "n_candidates"), [(0, 0), (0, 3), (2, 0), (1, 1), (2, 3)]
)
def test_small_inputs_return_fewer_than_k_results(spark, n_queries, n_candidates):
    assert_matches_reference(
        spark, make_tied_vectors(n_queries), make_tied_vectors(n_candidates)
    )
