"""Test the corpus jobs on a simulated cluster with a network-mounted checkpoint directory."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.builders import create_df
from tests.llm.corpora import create_documents_df, junk, prose
from wakeline.llm import queries

CLEAN, ALL = range(40), range(60)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write 40 clean and 20 low-quality documents, each with a label and an embedding."""
    tables = {
        "documents": create_documents_df(
            spark, [(n, (prose if n in CLEAN else junk)(n)) for n in ALL]
        ),
        "labels": create_df(
            spark, [(n, int(n in CLEAN)) for n in ALL], "doc_id long, quality int"
        ),
        "embeddings": create_df(
            spark, [(n, [n]) for n in ALL], "vec_id long, embedding array<float>"
        ),
    }
    root = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return str(root)


CASES = [
    (corpus_pipeline.run, "doc_id", CLEAN),
    (queries.nearest_vectors, "vec_id", [1, 2, 3, 4, 5, 59, 58, 57, 56, 55]),
    (queries.token_counts, "doc_id", ALL),
    (queries.quality_verdicts, "doc_id", ALL),
    (queries.packed_pieces, "doc_id", ALL),
    (queries.repeated_passages, "doc_id", ALL),
    (queries.quality_scores, "predicted", {1: 40, 0: 20}),
    (queries.balanced_shards, "doc_id", ALL),
    (queries.near_copy_groups, "component_id", ALL),
]


@pytest.mark.usefixtures("as_if_on_a_cluster")
@pytest.mark.parametrize(("job", "column", "expected"), CASES)
def test_job_requires_only_checkpoint_dir(spark, folder, job, column, expected):
    assert Counter(row[column] for row in job(spark, folder).collect()) == Counter(
        expected
    )


def test_finds_duplicate_passages_on_viewfs(spark, tmp_path, checkpoint_in_store):
    text = prose(1)
    create_documents_df(spark, [(1, text), (2, text)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    checkpoint_in_store()
    result = queries.repeated_passages(spark, str(tmp_path))
    assert dict(result.select("doc_id", "n_removed").collect()) == {
        1: 0,
        2: len(text.encode()),
    }


def test_trains_quality_classifier_on_viewfs(spark, folder, checkpoint_in_store):
    checkpoint_dir = checkpoint_in_store()
    predicted = queries.quality_scores(spark, folder).select("doc_id", "predicted")
    assert sorted(predicted.collect()) == [(n, int(n in CLEAN)) for n in ALL]
    assert checkpoint_dir.is_dir() and not list(checkpoint_dir.rglob("*.parquet"))


def test_vector_search_stores_tables_on_viewfs_without_host(
    spark, folder, checkpoint_in_store
):
    checkpoint_dir = checkpoint_in_store("viewfs:///shared")
    result = queries.nearest_vectors(spark, folder).orderBy("query_id", "rank")
    assert [row.vec_id for row in result.collect()] == [
        1,
        2,
        3,
        4,
        5,
        59,
        58,
        57,
        56,
        55,
    ]
    (app_dir,) = checkpoint_dir.iterdir()
    assert len(list(app_dir.glob("stage-*"))) == 2
