"""A quality score that learns from document labels which passages of a text to attend to."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from wakeline.llm.attention import AttentionNetwork, train_network, init_network
from wakeline.llm.batches import sanitize_text, sliced_udf, iter_slices
from wakeline.llm.frames import row_key, store
from wakeline.llm.passages import N_FEATURES, extract_passage_features, split_passages
from wakeline.scratch import scratch_scope

MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_BYTES = 32 << 20

_SLICE_BYTES = 256 << 10


class QualityClassifier(NamedTuple):
    """A trained model of a few thousand weights, which travels with the tasks that apply it."""

    network: AttentionNetwork

    def score(self, text: Column | str) -> Column:
        """The probability of label 1, from every passage of a text and from nothing else.

        A null text is scored as an empty one, which is a single empty passage.
        """
        return sliced_udf(self.score_texts, "double")(sanitize_text(text))

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Score a batch. Rounding keeps a text's score independent of the rest of the batch."""
        passages, offsets = split_passages(texts)
        encoded = np.vstack(
            [self.network.encode(part) for part in _iter_feature_batches(passages)]
        )
        return pa.array(self.network.score(encoded, offsets).round(9))


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityClassifier:
    """Train on the documents that have a ``label`` of 0 or 1 under their ``doc_id`` in ``labels``.

    The sample is drawn by hash, and holds at most ``max_documents`` whole texts of ``max_bytes``
    in all. Null ids and labels are left out, an id's differing labels are averaged, repeated rows
    count once, and other columns are ignored. With nothing to learn from, all texts score 0.5.
    """
    with scratch_scope(documents.sparkSession):
        sample = _sample_training_data(documents, labels, max_documents, max_bytes)
    if not len(sample):
        return QualityClassifier(init_network(N_FEATURES))
    passages, offsets = split_passages(sample["text"].combine_chunks())
    instances = np.vstack(list(_iter_feature_batches(passages)))
    return QualityClassifier(
        train_network(instances, offsets, sample["label"].to_numpy())
    )


def _iter_feature_batches(passages: pa.Array) -> Iterator[np.ndarray]:
    return (
        extract_passage_features(passages[part])
        for part in iter_slices(passages, _SLICE_BYTES)
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Choose ids, measure their texts where they are read, and fetch only the texts that fit.

    The chosen ids can hold any amount of text, so none is shuffled or stored ahead of the bound.
    """
    chosen = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        # Labels compress so well that their files' size would invite a broadcast of them all.
        .join(documents.select("doc_id").distinct().hint("merge"), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = documents.select("doc_id", row_key(), sanitize_text("text").alias("text"))
    measured = texts.select("doc_id", "row_key", octet_length("text").alias("size"))
    candidates = store(measured.join(broadcast(chosen), "doc_id").distinct())
    sizes = candidates.select("row_key", "size").orderBy("row_key").take(max_documents)
    fitting, total = [], 0
    for key, size in sizes:
        if total + size <= max_bytes:
            fitting.append(key)
            total += size
    keys = documents.sparkSession.createDataFrame(
        pa.table({"row_key": pa.array(fitting, "int64")})
    )
    wanted = candidates.join(broadcast(keys), "row_key")
    sample = texts.join(broadcast(wanted), ["doc_id", "row_key"]).distinct()
    return sample.toArrow().sort_by("row_key")
