"""Test that the classifier learns passage-level attention from document-level labels alone."""

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import create_df
from tests.llm.corpora import create_documents_df, junk, make_edge_case_rows, prose
from wakeline.llm.attention import train_network, init_network
from wakeline.llm.frames import row_key
from wakeline.llm.passages import extract_passage_features, split_passages
from wakeline.llm.quality_classifier import fit_classifier

LABELS_SCHEMA = "doc_id long, label int"


def labelled_text(n):
    """Generate clean text, with one low-quality passage in the middle when ``n`` is even."""
    middle = prose(-n, 60) if n % 2 else junk(n, 60)
    return f"{prose(n, 300)} {middle} {prose(n + 5000, 300)}"


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [(n, labelled_text(n)) for n in range(100, 260)]
    documents = create_documents_df(spark, make_edge_case_rows() + texts)
    labels = [(n, n % 2) for n in range(100, 260)]
    labels += [(1, 1), (6, 1), (6, 1), (8, 0), (8, 1), (9, None), (None, 0), (999, 0)]
    return fit_classifier(documents, create_df(spark, labels, LABELS_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = init_network(5)
    network.output[:] = rng.normal(size=network.output.shape)
    instances = rng.normal(size=(8, 5))
    offsets = np.array([0, 1, 5, 8])
    labels = np.r_[1, 0, 1]

    def compute_loss():
        scores = network.score(network.encode(instances), offsets)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for layer, gradient in zip(network, network.gradient(instances, offsets, labels)):
        base_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=layer.shape)
        layer += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifies_held_out_texts_by_single_low_quality_passage(classifier):
    scores = classifier.score_texts(
        pa.array(map(labelled_text, range(1000, 1100)))
    ).to_numpy()
    assert ((scores >= 0.3) == np.arange(100) % 2).mean() >= 0.95

    passages, offsets = split_passages(pa.array([labelled_text(1002)]))
    network = classifier.network
    weights = network.weigh(network.encode(extract_passage_features(passages)), offsets)
    assert b"###" in passages[weights.argmax()].as_py()


def test_score_depends_only_on_row_text(spark, classifier):
    scored = (
        create_documents_df(spark, make_edge_case_rows())
        .select("text", classifier.score("text"))
        .collect()
    )
    assert len(scored) == len(make_edge_case_rows())
    for text, score in scored:
        assert (
            0 <= score == classifier.score_texts(pa.array([text or ""]))[0].as_py() <= 1
        )


def test_texts_beyond_max_bytes_are_not_shuffled_or_written(spark, tmp_path, stages_of):
    path = f"{tmp_path}/documents.parquet"
    max_bytes = 200_000
    create_documents_df(spark, [(n, prose(n, 8_000)) for n in range(60)]).write.parquet(
        path
    )
    documents = spark.read.parquet(path)
    labels = create_df(spark, [(n, n % 2) for n in range(60)], LABELS_SCHEMA)
    stages = stages_of(lambda: fit_classifier(documents, labels, max_bytes=max_bytes))
    assert (
        0
        < sum(stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages)
        < max_bytes
    )


def test_trains_on_deduplicated_full_texts_within_max_bytes(spark):
    within_limit = [(1, prose(1)), (1, prose(2)), (2, junk(3)), (3, None)]
    oversized = [(n, prose(n, 2_000)) for n in range(1, 9)]
    documents = create_documents_df(
        spark, within_limit * 3 + oversized + [(None, prose(4))]
    )
    labels = create_df(spark, [(n, n % 2) for n in range(1, 9)], LABELS_SCHEMA)
    max_bytes = sum(len((text or "").encode()) for _, text in within_limit)
    model = fit_classifier(documents, labels, max_bytes=max_bytes)

    sample = create_documents_df(spark, within_limit).orderBy(row_key()).collect()
    passages, offsets = split_passages(pa.array(row.text or "" for row in sample))
    targets = np.array([row.doc_id % 2 for row in sample])
    expected = train_network(extract_passage_features(passages), offsets, targets)
    assert all(map(np.array_equal, model.network, expected))


@pytest.mark.parametrize(
    ("rows", "labels", "bounds"),
    [
        ([], [], {}),
        ([(1, "text")], [(2, 1)], {}),
        ([(1, "text")], [(1, 1)], {"max_bytes": 3}),
        ([(1, "text")], [(1, 1)], {"max_documents": 0}),
    ],
)
def test_scores_default_to_one_half_without_training_data(spark, rows, labels, bounds):
    documents = create_documents_df(spark, rows)
    untrained_model = fit_classifier(
        documents, create_df(spark, labels, LABELS_SCHEMA), **bounds
    )
    assert documents.select(untrained_model.score("text")).collect() == [(0.5,)] * len(
        rows
    )
