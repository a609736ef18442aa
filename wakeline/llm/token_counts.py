"""Count tokens per document, tokenizing each distinct pre-token in the corpus only once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    isnull,
    lit,
    log2,
    octet_length,
    struct,
    when,
)

from wakeline.llm.batches import sanitize_text, split_batches
from wakeline.llm.bpe import ByteBpe
from wakeline.llm.frames import row_key, store
from wakeline.llm.merges import TOKEN_ID_DTYPE
from wakeline.llm.pretokens import PreTokenizer

MAX_BROADCAST_BYTES = 16 << 20

_BYTES_PER_ENTRY = 8
_FREQUENCIES_SCHEMA = """
    doc_id long, row_key long, pretoken binary, frequency long, n_bytes long, common_tokens long"""


def count_tokens(
    documents: DataFrame, bpe: ByteBpe, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_rows`` for each document.

    Subword counts are computed once per distinct pre-token, joined to each document's pre-token
    frequencies and summed, so token ids are never stored. The most frequent pre-tokens, up to
    ``broadcast_bytes``, are broadcast and joined map-side. This keeps hot keys out of the shuffle
    join, which handles only the rare pre-tokens.

    Texts are counted without truncation or added tokens. Null text is treated as empty, and a null
    id is treated as a regular id. Rows with the same id and text collapse into one result, with
    their count in ``n_rows``; an id with several texts yields one result per text. Other columns
    are ignored, and empty input yields an empty result.
    """
    text = sanitize_text("text").alias("text")
    texts = documents.select(col("doc_id").cast("long"), row_key(), text)
    subword_counts = store(
        _count_subwords(_compute_corpus_frequencies(texts, bpe.pretokenize), bpe)
    )
    common_pretokens, rare_pretokens = _split_by_frequency(
        subword_counts, broadcast_bytes
    )

    # Summary rows have a null pre-token; salt the join key so they do not skew one partition.
    salt = when(isnull("pretoken"), col("row_key")).otherwise(0)
    n_rows = count("n_bytes")
    n_tokens = F.sum(coalesce("common_tokens", col("frequency") * col("n_pieces")))
    return (
        _compute_per_document_frequencies(texts, bpe.pretokenize, common_pretokens)
        .withColumn("entry", struct("pretoken", salt.alias("lane")))
        .join(rare_pretokens, "entry", "left")
        .groupBy("doc_id", "row_key")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            call_function("div", n_tokens, n_rows).alias("n_tokens"),
            n_rows.alias("n_rows"),
        )
        .drop("row_key")
    )


def _compute_corpus_frequencies(
    texts: DataFrame, pretokenize: PreTokenizer
) -> DataFrame:
    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            counts = pretokenize(batch["text"])[0].value_counts()
            yield pa.record_batch(counts.flatten(), ["pretoken", "uses"])

    partial_counts = texts.select("text").mapInArrow(
        count_pretokens, "pretoken binary, uses long"
    )
    return partial_counts.groupBy("pretoken").agg(F.sum("uses").alias("uses"))


def _count_subwords(pretokens: DataFrame, bpe: ByteBpe) -> DataFrame:
    def add_subword_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "pretoken"):
            encoded_sizes = pc.binary_length(
                bpe.encode_pretokens(batch["pretoken"])
            ).to_numpy()
            yield batch.append_column(
                "n_pieces", pa.array(encoded_sizes // TOKEN_ID_DTYPE.itemsize)
            )

    return pretokens.mapInArrow(
        add_subword_counts, "pretoken binary, uses long, n_pieces int"
    )


def _split_by_frequency(
    subword_counts: DataFrame, max_bytes: int
) -> tuple[pa.Table, DataFrame]:
    """Split pre-tokens into a collected table of common ones and a DataFrame of the rest.

    Those with the most occurrences per byte are collected first, up to ``max_bytes``.
    """
    entry_bytes = octet_length("pretoken") + _BYTES_PER_ENTRY
    tier = floor(4 * log2(col("uses") / entry_bytes)).alias("tier")
    broadcast_tiers, total_bytes = [], 0
    for tier_id, n_bytes in sorted(
        subword_counts.groupBy(tier).agg(F.sum(entry_bytes)).collect(), reverse=True
    ):
        if total_bytes + n_bytes <= max_bytes:
            broadcast_tiers.append(tier_id)
            total_bytes += n_bytes
    join_key = struct("pretoken", lit(0).cast("long").alias("lane")).alias("entry")
    return (
        subword_counts.filter(tier.isin(broadcast_tiers))
        .select("pretoken", "n_pieces")
        .toArrow(),
        subword_counts.filter(~tier.isin(broadcast_tiers)).select(join_key, "n_pieces"),
    )


def _compute_per_document_frequencies(
    texts: DataFrame, pretokenize: PreTokenizer, common_pretokens: pa.Table
) -> DataFrame:
    """For each text, emit a summary row for common pre-tokens and a frequency row per rare one."""
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        common_pretokens.combine_chunks()
    )

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            pretokens, offsets = pretokenize(batch["text"])
            encoded = pretokens.dictionary_encode()
            row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            packed_pairs, frequency = np.unique(
                row_indices << 32 | encoded.indices, return_counts=True
            )
            row_indices, dict_indices = np.divmod(packed_pairs, 1 << 32)

            n_subwords = _lookup_subword_counts(
                encoded.dictionary, broadcast_lookup.value
            )[dict_indices]
            is_rare = n_subwords == 0
            keys = batch.drop_columns("text")
            yield _build_frequency_batch(
                keys,
                n_bytes=pc.binary_length(batch["text"]).cast(pa.int64()),
                common_tokens=np.bincount(
                    row_indices, frequency * n_subwords, len(batch)
                ).astype(np.int64),
            )
            yield _build_frequency_batch(
                keys.take(row_indices[is_rare]),
                pretoken=encoded.dictionary.take(dict_indices[is_rare]),
                frequency=frequency[is_rare],
            )

    return texts.mapInArrow(count_pretokens, _FREQUENCIES_SCHEMA)


def _lookup_subword_counts(
    pretokens: pa.Array, common_pretokens: pa.Table
) -> np.ndarray:
    """Return the subword count of each distinct pre-token, or 0 if it is not a common one.

    The hash table is built on ``pretokens``, the smaller side.
    """
    match_indices = pc.index_in(common_pretokens["pretoken"], pretokens)
    n_subwords = np.zeros(len(pretokens), np.int64)
    n_subwords[match_indices.drop_null().to_numpy()] = common_pretokens[
        "n_pieces"
    ].filter(match_indices.is_valid())
    return n_subwords


def _build_frequency_batch(
    keys: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    null_columns = {"pretoken": pa.nulls(len(keys), pa.binary())}
    null_columns |= dict.fromkeys(
        ("frequency", "n_bytes", "common_tokens"), pa.nulls(len(keys), "int64")
    )
    return pa.record_batch(
        dict(zip(keys.column_names, keys.columns)) | null_columns | columns
    )
