"""Tests that shards are size-balanced, complete and contiguous, even with skewed input."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, octet_length

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    count_row_occurrences,
)
from wakeline.llm.sharding import assign_shards, write_shards


def shard(documents_df, n_shards):
    sharding_cols = octet_length("text"), col("text"), col("doc_id")
    return assign_shards(documents_df, n_shards, *sharding_cols)


def assert_complete_and_contiguous(sharded_df, expected_rows):
    assert count_row_occurrences(sharded_df, "doc_id", "text") == Counter(expected_rows)
    assignments = count_row_occurrences(sharded_df, "shard", "slot")
    row_counts = Counter(shard_id for shard_id, _ in assignments.elements())
    assert assignments == Counter(
        (shard_id, slot) for shard_id, n in row_counts.items() for slot in range(n)
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_assigns_every_row_and_preserves_columns(spark, rows):
    documents_df = create_documents_df(spark, rows)
    sharded_df = shard(documents_df, 40)
    assert sharded_df.columns == documents_df.columns
    assert_complete_and_contiguous(sharded_df, rows)


def test_splits_hot_keys_and_colocates_small_groups(spark):
    rows = [(n, f"{n // 2} " + "x" * (n // 2 % 90)) for n in range(8000)]
    rows += [(10_000 + n, "copied " * 7) for n in range(8000)] + [
        (None, "repeated " * 5)
    ] * 8000
    sharded_df = shard(create_documents_df(spark, rows), 7)
    assert_complete_and_contiguous(sharded_df, rows)
    sizes = dict(sharded_df.groupBy("shard").agg(F.sum(length("text"))).collect())
    assert sizes == pytest.approx(
        dict.fromkeys(range(7), sum(sizes.values()) / 7), rel=0.02
    )
    split_keys_df = (
        sharded_df.groupBy("text")
        .agg(count_distinct("shard").alias("n"))
        .filter("n > 1")
    )
    assert {row.text for row in split_keys_df.collect()} == {
        "copied " * 7,
        "repeated " * 5,
    }


def test_assignments_are_independent_of_partitioning_and_written_in_slot_order(
    spark, tmp_path
):
    documents_df = create_documents_df(
        spark, [(n, "x" * (n % 300)) for n in range(2000)]
    )
    sharded_df = shard(documents_df, 3)
    columns = ("doc_id", "shard", "slot")
    assert count_row_occurrences(sharded_df, *columns) == count_row_occurrences(
        shard(documents_df.repartition(5, "text"), 3), *columns
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(sharded_df.filter("shard = 1").count()))
