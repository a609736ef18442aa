"""Test the effect of each pipeline stage and its handling of edge-case and empty inputs."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.builders import create_df
from tests.llm import by_hand
from tests.llm.corpora import (
    create_documents_df,
    junk,
    make_edge_case_rows,
    prose,
    count_row_occurrences,
)
from wakeline.scratch import materialize, get_shared_folder

LABELS_SCHEMA = "doc_id long, quality int"


def write_tables(spark, sf_dir, rows=(), labels=()):
    create_documents_df(spark, rows).write.parquet(f"{sf_dir}/documents.parquet")
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{sf_dir}/labels.parquet")
    return str(sf_dir)


def test_removes_injected_defects_and_preserves_clean_texts(spark, tmp_path):
    clean = {n: prose(n) for n in range(60)} | {60: prose(60, 3000)}
    low_quality = {n: junk(n) for n in range(100, 130)}
    # The password is a dummy test value.
    injected = {
        200: clean[1],
        201: clean[60] + " fine",
        202: f"{prose(202)} ({clean[2][:400]})",
        203: f"{prose(203)} password: hunter2hunter2",
        204: junk(204),
    }
    labels = [(n, int(n in clean)) for n in clean | low_quality]
    sf_dir = write_tables(
        spark, tmp_path, list((clean | low_quality | injected).items()), labels
    )

    actual = {}
    for chunk in corpus_pipeline.run(spark, sf_dir).orderBy("start").collect():
        actual[chunk.doc_id] = actual.get(chunk.doc_id, b"") + chunk.ids
    expected = clean | {
        202: f"{prose(202)} ()",
        203: f"{prose(203)} password: [SECRET]",
    }
    assert actual == {
        n: by_hand.pack_token_ids([*by_hand.token_ids(text), 0])
        for n, text in expected.items()
    }


@pytest.mark.parametrize(
    ("name", "lost_ids"),
    [
        ("quality_classifier", []),
        ("simhash_near_dedup", [2, 3, 6, None, None]),
        ("suffix_array_dedup", []),
        ("secret_scan", []),
    ],
)
def test_stage_preserves_schema_and_non_duplicate_edge_case_rows(
    spark, tmp_path, name, lost_ids
):
    documents = create_documents_df(spark, make_edge_case_rows())
    unlabelled_dir = write_tables(spark, tmp_path)
    result = dict(corpus_pipeline.STAGES)[name](spark, documents, unlabelled_dir)
    assert result.dtypes == documents.dtypes
    before = count_row_occurrences(documents, "*")
    after = count_row_occurrences(result, "*")
    assert after <= before
    assert Counter(row[0] for row in (before - after).elements()) == Counter(lost_ids)


def test_passage_dedup_updates_n_chars_and_drops_emptied_documents(spark):
    documents = create_documents_df(
        spark, [(1, prose(1)), (2, prose(1)), (3, f"é{prose(1)}")]
    )
    result = corpus_pipeline.remove_repeated_passages(spark, documents, "")
    assert count_row_occurrences(result, "doc_id", "n_chars") == Counter(
        [(1, len(prose(1))), (3, 1)]
    )


def test_packs_all_edge_case_rows(spark):
    chunks = corpus_pipeline.pack_sequences(
        spark, create_documents_df(spark, make_edge_case_rows()), ""
    )
    assert count_row_occurrences(chunks.filter("start = 0"), "doc_id") == Counter(
        row[:1] for row in make_edge_case_rows()
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()


def test_deletes_stage_output_after_next_is_written(spark, tmp_path, monkeypatch):
    sf_dir = write_tables(spark, tmp_path, [(1, prose(1))])
    shared_dir = Path(get_shared_folder(spark))
    existing_markers = set(shared_dir.rglob("_SUCCESS"))
    table_counts = []

    def count_new_tables():
        return len(set(shared_dir.rglob("_SUCCESS")) - existing_markers)

    def count_and_materialize(spark, docs, sf_dir):
        table_counts.append(count_new_tables())
        return materialize(docs)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", count_and_materialize)] * 4
    )
    assert count_row_occurrences(corpus_pipeline.run(spark, sf_dir), "text") == {
        (prose(1),): 1
    }
    assert (table_counts, count_new_tables()) == ([0, 1, 1, 1], 1)
    assert spark.read.parquet(f"{sf_dir}/documents.parquet").count() == 1
