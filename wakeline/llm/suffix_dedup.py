"""Exact, byte-level deduplication of substrings that already occur in an earlier document.

Corpus suffixes are grouped into segments and partitioned into q-gram buckets (see ``anchors``).
Segments that share a bucket are shuffled with their bytes, and each task runs bucket pointer
refinement until every bucket holds identical windows. The smallest ``doc_id`` keeps each window.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wakeline.llm.anchors import split_segments, find_shared_segments
from wakeline.llm.batches import (
    lengths_to_offsets,
    concatenate_ranges,
    split_batches,
    to_binary_array,
    to_buffer,
)
from wakeline.llm.bucket_pointers import INITIAL_DEPTH, compute_bucket_pointers
from wakeline.llm.frames import (
    salted_join,
    row_key,
    get_shuffle_partitions,
    store,
    materialize_with_origin,
)
from wakeline.operators.lookups import join_lookup
from wakeline.scratch import scratch_path, scratch_scope

MIN_MATCH_BYTES = 50
BUCKET_BYTES = 1 << 20

_TEXT_BYTES_PER_ANCHOR_BUCKET = 16 << 20
_EXTRACTION_SLICE_BYTES = 1 << 20
_BUCKETS_PER_TASK = 4
_SKEW_FACTOR = 3
_SEGMENTS_SCHEMA = (
    "doc_id long, row_key long, start long, end long, anchor long, bytes binary"
)
_RUNS_SCHEMA = "doc_id long, row_key long, start long, end long"


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_MATCH_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return each row as a ``document`` struct with ``repeats``, its maximal duplicate spans.

    A byte is a duplicate if it lies in a substring of ``min_bytes`` that also occurs in a document
    with a smaller ``doc_id``. Matches are computed on the original input and never cross document
    boundaries. Spans are UTF-8 byte offsets with a ``start`` and an exclusive ``end``. Each task
    refines about ``bucket_bytes`` of text at a time.

    All input rows and columns are preserved. Null or short texts have no spans. Rows with the same
    id are not deduplicated against each other, and rows with a null id are excluded from matching.
    """
    if min_bytes < INITIAL_DEPTH:
        raise ValueError(f"min_bytes must be at least {INITIAL_DEPTH}")
    spark = documents.sparkSession
    texts = documents.filter(
        isnotnull("doc_id") & (octet_length("text") >= min_bytes)
    ).select(col("doc_id").cast("long"), row_key(), col("text").cast("binary"))
    spans_path = scratch_path(spark, "repeats")
    with scratch_scope(spark):
        n_buckets = _count_buckets(
            texts, octet_length("text"), _TEXT_BYTES_PER_ANCHOR_BUCKET
        )
        shared_segments = store(find_shared_segments(texts, min_bytes, n_buckets))
        segments = materialize_with_origin(
            _extract_segments(texts.join(shared_segments, "row_key"), min_bytes)
        )
        spans = store(
            _merge_runs(_find_duplicate_runs(segments, min_bytes, bucket_bytes)),
            spans_path,
        )
    return (
        documents.select(struct("*").alias("document"))
        .join(spans, _document_join_condition(spans), "left")
        .select("document", coalesce("repeats", array()).alias("repeats"))
    )


def remove_spans_as_bytes(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` with ``spans`` removed. Null text yields empty bytes."""
    return _remove_spans(text, spans, whole_characters=False)


def remove_spans_as_text(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``, including partially covered characters. Preserves nulls."""
    return when(
        text.isNotNull(),
        _remove_spans(text, spans, whole_characters=True).cast("string"),
    )


def _document_join_condition(spans: DataFrame) -> Column:
    same_id = col("document.doc_id") == spans["doc_id"]
    return same_id & (row_key("document.") == spans["row_key"])


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_row_spans(content: bytes, row_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(content)]
        chunks = [content[start:end] for start, end in zip(starts, ends)]
        if whole_characters and row_spans:
            chunks = [chunk.decode(errors="ignore").encode() for chunk in chunks]
        return b"".join(chunks)

    @arrow_udf("binary")
    def remove_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                remove_row_spans(content.as_py(), row_spans.as_py())
                for content, row_spans in zip(contents, span_lists)
            ),
            pa.binary(),
        )

    return remove_spans_udf(coalesce(text, lit("")).cast("binary"), spans)


def _count_buckets(df: DataFrame, row_bytes: Column, bucket_bytes: int) -> int:
    total_bytes = df.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    min_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return max(min_buckets, math.ceil(total_bytes / bucket_bytes))


def _extract_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Extract the segments listed in each text's ``starts`` column, along with their bytes.

    A segment that also occurs under a smaller id in the same batch slice is a known duplicate and
    is emitted without its bytes. Heavily duplicated segments are therefore shuffled to their
    buckets once per slice rather than once per copy.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _EXTRACTION_SLICE_BYTES):
            data, offsets = to_buffer(batch["text"])
            is_shared_start = np.zeros(len(data), bool)
            n_starts = batch["starts"].value_lengths()
            is_shared_start[
                np.repeat(offsets[:-1], n_starts) + batch["starts"].flatten()
            ] = True
            segments = split_segments(data, offsets, window_size)
            is_shared = is_shared_start[offsets[segments.rows] + segments.starts]
            row_indices, starts, n_windows, anchors = (
                values[is_shared] for values in segments
            )

            sizes = n_windows + window_size - 1
            doc_ids = batch["doc_id"].to_numpy()[row_indices]
            contents = to_binary_array(
                data[concatenate_ranges(offsets[row_indices] + starts, sizes)],
                lengths_to_offsets(sizes),
            )
            is_first_doc = doc_ids == _min_by_group(
                doc_ids, contents.dictionary_encode().indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "row_key": batch["row_key"].take(row_indices),
                    "start": starts,
                    "end": starts + sizes,
                    "anchor": pa.array(
                        (anchors >> 32).view(np.int64), mask=~is_first_doc
                    ),
                    "bytes": pc.if_else(is_first_doc, contents, None),
                }
            )

    return texts.mapInArrow(extract, _SEGMENTS_SCHEMA)


def _find_duplicate_runs(
    segments: DataFrame, window_size: int, bucket_bytes: int
) -> DataFrame:
    """Return the byte ranges of all runs of windows that also occur under a smaller ``doc_id``."""
    known_duplicates = segments.filter("anchor IS NULL")
    candidates = segments.filter("anchor IS NOT NULL")
    segment_size = col("end") - col("start")
    n_buckets = _count_buckets(candidates, segment_size, bucket_bytes)
    bucketed = candidates.withColumn("bucket", col("anchor") % n_buckets).drop("anchor")
    bucket_sizes = bucketed.groupBy("bucket").agg(F.sum(segment_size).alias("load"))
    skewed_buckets = store(
        bucket_sizes.filter(col("load") > _SKEW_FACTOR * bucket_bytes).select("bucket")
    )

    def refine(bucket: pa.Table) -> pa.Table:
        return _refine_bucket(bucket, window_size)

    refined_runs = (
        join_lookup(bucketed.drop("origin"), skewed_buckets, ["bucket"], "left_anti")
        .groupBy("bucket")
        .applyInArrow(refine, _RUNS_SCHEMA)
    )
    skewed_runs = _compare_skewed_bucket_windows(
        join_lookup(bucketed, skewed_buckets, ["bucket"]), window_size
    )
    return refined_runs.unionByName(skewed_runs).unionByName(
        known_duplicates.select(refined_runs.columns)
    )


def _refine_bucket(segments: pa.Table, window_size: int) -> pa.Table:
    """Sort the suffixes of a bucket's distinct segments and return runs of duplicate windows."""
    encoded = segments["bytes"].combine_chunks().dictionary_encode()
    data, offsets = to_buffer(encoded.dictionary)
    dict_indices = encoded.indices.to_numpy()
    n_windows = np.diff(offsets)[dict_indices] - window_size + 1
    row_indices = np.repeat(np.arange(len(segments)), n_windows)
    window_offsets = concatenate_ranges(0, n_windows)

    buckets = compute_bucket_pointers(data, window_size)[
        offsets[dict_indices][row_indices] + window_offsets
    ]
    doc_ids = segments["doc_id"].to_numpy()[row_indices]
    is_duplicate = doc_ids > _min_by_group(doc_ids, buckets)
    continues_run = np.append(
        is_duplicate & np.roll(is_duplicate, 1) & (window_offsets > 0), False
    )
    is_run_start = is_duplicate & ~continues_run[:-1]
    is_run_end = is_duplicate & ~continues_run[1:]
    positions = segments["start"].to_numpy()[row_indices] + window_offsets
    return (
        segments.select(["doc_id", "row_key"])
        .take(row_indices[is_run_start])
        .append_column("start", pa.array(positions[is_run_start]))
        .append_column("end", pa.array(positions[is_run_end] + window_size))
    )


def _compare_skewed_bucket_windows(segments: DataFrame, window_size: int) -> DataFrame:
    """Find duplicates in skewed buckets by grouping on the full window, so none needs refining."""
    windows = segments.selectExpr(
        "*", f"explode(sequence(0, length(bytes) - {window_size})) AS step"
    ).selectExpr(
        "doc_id",
        "row_key",
        "origin",
        "start + step AS start",
        f"substring(bytes, step + 1, {window_size}) AS window",
    )
    min_doc_ids = windows.groupBy("window").agg(F.min("doc_id").alias("owner"))
    return (
        salted_join(windows, min_doc_ids, "window")
        .filter("doc_id > owner")
        .selectExpr("doc_id", "row_key", "start", f"start + {window_size} AS end")
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent runs into spans.

    Runs never share a window, so sorting by start also sorts them by end.
    """
    starts_sql = (
        "filter(runs, (run, at) -> at = 0 OR run.start > get(runs, at - 1).end).start"
    )
    ends_sql = "filter(runs, (run, at) -> at = size(runs) - 1 OR run.end < get(runs, at + 1).start).end"
    span_sql = "(low, high) -> named_struct('start', low, 'end', high)"
    return (
        runs.groupBy("doc_id", "row_key")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("runs"))
        .selectExpr(
            "doc_id",
            "row_key",
            f"zip_with({starts_sql}, {ends_sql}, {span_sql}) AS repeats",
        )
    )


def _min_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    group_mins = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]
