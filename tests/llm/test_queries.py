"""Tests for the predefined LLM queries on the sample tables."""

import hashlib
import os
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.llm import by_hand
from wakeline.llm import queries
from wakeline.statements import render_statement


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return read_column(folder, "documents", "text")


def read_column(data_dir, table_name, column):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def token_count(text):
    n_tokens = len(by_hand.token_ids(text))
    return len(text.encode()), n_tokens, n_tokens > 1024


def secret_digest(text):
    spans = by_hand.find_pattern_spans(text)
    kind_counts = Counter(kind for kind, _, _ in spans)
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    return (
        kind_counts["assign"],
        kind_counts["access"],
        kind_counts["hex"],
        sha256(serialized.encode()),
    )


def round_trip(text):
    token_ids = by_hand.rank_encoding().encode_ordinary(text)
    return (
        len(token_ids),
        sha256(by_hand.pack_token_ids(token_ids)),
        sha256(text.encode()),
    )


LEADING_COLUMNS = {
    queries.token_counts: token_count,
    queries.quality_verdicts: by_hand.text_statistics,
    queries.secret_findings: secret_digest,
    queries.balanced_shards: lambda text: (
        len(text.encode()) + 16,
        zlib.crc32(text.encode()),
    ),
    queries.near_copy_groups: lambda text: (f"{by_hand.fingerprint(text):016x}",),
    queries.bpe_round_trip: round_trip,
}
SQL_NAME_OVERRIDES = {
    queries.nearest_vectors: "best_inner_products",
    queries.repeated_passages: "repeated_bytes",
}


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_per_document_results_match_reference(spark, folder, texts, query):
    rows = query(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, *values in rows:
        expected = LEADING_COLUMNS[query](texts[doc_id])
        assert tuple(values[: len(expected)]) == expected


@pytest.mark.parametrize("query", SQL_NAME_OVERRIDES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    table_names = "documents", "embeddings"
    tables = {name: pq.read_table(f"{folder}/{name}.parquet") for name in table_names}
    assert_same_rows(
        query(spark, folder),
        run_sql(None, render_statement(SQL_NAME_OVERRIDES[query]), **tables),
    )


def test_packed_chunks_have_valid_checksums_and_low_padding(spark, folder, texts):
    tokens_by_doc = {
        doc_id: [*by_hand.token_ids(text), 0] for doc_id, text in texts.items()
    }
    chunks = queries.packed_pieces(spark, folder).collect()
    for chunk in chunks:
        chunk_tokens = tokens_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(by_hand.pack_token_ids(chunk_tokens))
    n_tokens = sum(chunk.length for chunk in chunks)
    assert n_tokens == sum(map(len, tokens_by_doc.values()))
    assert n_tokens > 0.99 * 1024 * len({chunk.sequence_id for chunk in chunks})


def test_predicts_held_out_labels_without_leakage(spark, plain_tables_dir, tmp_path):
    labels_df = queries.read_table(spark, plain_tables_dir, "labels")
    flip_held_out_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flip_held_out_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read_table(spark, plain_tables_dir).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores_df = queries.quality_scores(spark, plain_tables_dir)
    assert_same_rows(scores_df, queries.quality_scores(spark, str(tmp_path)))

    true_labels = read_column(plain_tables_dir, "labels", "quality")
    held_out = [
        row for row in scores_df.collect() if row.held_out and row.doc_id in true_labels
    ]
    assert (
        sum(row.predicted == true_labels[row.doc_id] for row in held_out)
        >= 0.95 * len(held_out)
        > 0
    )
