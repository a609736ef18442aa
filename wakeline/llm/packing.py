"""Pack tokenized documents into training sequences, splitting only those longer than a sequence."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)

from wakeline.llm.batches import (
    sanitize_text,
    concatenate_ranges,
    split_batches,
    to_binary_array,
    to_buffer,
)
from wakeline.llm.bpe import ByteBpe
from wakeline.llm.cutting_stock import Pattern, plan_patterns
from wakeline.llm.frames import salted_rank, materialize_with_origin
from wakeline.llm.merges import TOKEN_ID_DTYPE

_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = ["length", "first_rank", "n_pieces", "per_sequence", "first_id", "base"]


def tokenize_and_chunk(
    documents: DataFrame, tokenizer: ByteBpe, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks every ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and its packed ``ids``. Null or
    empty text yields one chunk containing only ``end_id``. All rows are processed, including
    duplicates and rows with a null id. Other columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            data, offsets = to_buffer(tokenizer.encode_texts(batch["text"]))
            offsets = offsets // TOKEN_ID_DTYPE.itemsize
            ids = np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            n_chunks = -(-doc_tokens // capacity)
            rows = np.repeat(np.arange(len(batch)), n_chunks)
            starts = concatenate_ranges(0, n_chunks) * capacity
            chunk_offsets = np.append(offsets[rows] + rows + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": doc_tokens[rows],
                    "ids": to_binary_array(ids, chunk_offsets),
                }
            )

    texts_df = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts_df.mapInArrow(chunk_batches, _CHUNKS_SCHEMA)


def pack_chunks(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Only the ``length`` histogram (at most ``capacity`` rows) is collected to the driver. Its
    cutting-stock patterns assign a slot to the n-th chunk of each length, with chunks ranked by
    input partition, then ``doc_id`` and ``start``. Duplicate chunks each get their own slot, other
    columns are preserved, and empty input yields no rows.
    """
    materialized_df = materialize_with_origin(
        chunks_df.select("length", struct("*").alias("piece"))
    )
    patterns = plan_patterns(
        dict(materialized_df.groupBy("length").count().collect()), capacity
    )
    slots_df = chunks_df.sparkSession.createDataFrame(_build_slot_table(patterns))
    slot_idx = col("rank") - col("first_rank")
    assigned_chunk = (
        col("piece")
        .withField(
            "sequence_id",
            col("first_id") + call_function("div", slot_idx, "per_sequence"),
        )
        .withField(
            "offset", col("base") + slot_idx % col("per_sequence") * col("length")
        )
    )
    return (
        salted_rank(materialized_df, "length", ["piece.doc_id", "piece.start"])
        .join(broadcast(slots_df), "length")
        .filter((slot_idx >= 0) & (slot_idx < col("n_pieces")))
        .select(assigned_chunk.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, chunk ``offsets`` and padded ``ids``."""
    ids = expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)")
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        rpad(ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
    )


def _build_slot_table(patterns: Sequence[Pattern]) -> pa.Table:
    """Map ranges of chunk ranks to sequences and offsets, with one row per pattern and length."""
    slots, next_rank, first_id = [], Counter(), 0
    for items, n_sequences in patterns:
        base_offset = 0
        for length, count in sorted(items.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    count * n_sequences,
                    count,
                    first_id,
                    base_offset,
                )
            )
            next_rank[length] += count * n_sequences
            base_offset += count * length
        first_id += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
