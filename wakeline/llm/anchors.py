"""Split texts into segments whose suffixes belong in the same initial q-gram bucket.

A *window* is the first ``width`` bytes of a suffix, and its *anchor* (minimizer) is the minimum
hash of its q-grams (Roberts et al., 2004). Identical windows share an anchor, and adjacent windows
usually do. A *segment* is a run of windows with the same anchor, so about a dozen suffixes can be
shuffled as one row.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from wakeline.llm.batches import (
    concatenate_ranges,
    find_run_offsets,
    split_batches,
    to_binary_array,
    to_buffer,
    sliding_uint64_windows,
)

MAX_SEGMENT_WINDOWS = 4096

_WINDOWS_PER_PASS = 1 << 16
_OCCURRENCE_DTYPE = np.dtype([("row_key", "<i8"), ("start", "<i4"), ("tag", "<u4")])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays of each segment's row index, byte offset in its text, window count and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray


def split_segments(data: np.ndarray, offsets: np.ndarray, width: int) -> Segments:
    """Split concatenated texts into segments. Each text is segmented independently of the others."""
    change_offsets, anchors = _find_anchor_changes(data, width)
    window_limits = np.maximum(offsets[:-1], offsets[1:] - width + 1)
    boundaries = np.sort(
        np.concatenate([change_offsets, offsets, window_limits]), kind="stable"
    )
    starts, sizes = boundaries[:-1], np.diff(boundaries)
    rows = np.minimum(offsets.searchsorted(starts, "right"), len(window_limits)) - 1

    n_chunks = np.where(
        starts < window_limits[rows], -(-sizes // MAX_SEGMENT_WINDOWS), 0
    )
    rows, starts, sizes = (
        np.repeat(values, n_chunks) for values in (rows, starts, sizes)
    )
    chunk_offsets = concatenate_ranges(0, n_chunks) * MAX_SEGMENT_WINDOWS
    return Segments(
        rows,
        starts + chunk_offsets - offsets[rows],
        np.minimum(sizes - chunk_offsets, MAX_SEGMENT_WINDOWS),
        anchors[change_offsets.searchsorted(starts, "right") - 1],
    )


def find_shared_segments(texts_df: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """For each ``row_key``, return the ``starts`` of segments whose anchor occurs more than once.

    All other suffixes are in singleton buckets and need no refinement. Only hashes are shuffled,
    and a hash collision can only cause a false positive.
    """

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            segments = split_segments(*to_buffer(batch["text"]), width)
            yield _pack_occurrences(segments, batch["row_key"].to_numpy(), n_buckets)

    def find_duplicates(blocks: pa.Table) -> pa.Table:
        occurrences = to_buffer(blocks["sightings"].combine_chunks())[0].view(
            _OCCURRENCE_DTYPE
        )
        order = np.argsort(occurrences["tag"])
        counts = np.diff(find_run_offsets(occurrences["tag"][order]))
        duplicates = occurrences[np.sort(order[np.repeat(counts > 1, counts)])]
        return pa.table(
            {name: duplicates[name].copy() for name in ("row_key", "start")}
        )

    # Sort so that a retried task produces the same slices, and therefore the same blocks.
    return (
        texts_df.select("row_key", "text")
        .sortWithinPartitions("row_key")
        .mapInArrow(emit_occurrences, "bucket long, sightings binary")
        .groupBy("bucket")
        .applyInArrow(find_duplicates, "row_key long, start int")
        .groupBy("row_key")
        .agg(collect_set("start").alias("starts"))
    )


def _pack_occurrences(
    segments: Segments, row_keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack the anchor occurrences in a slice of texts into one binary block per bucket.

    Two occurrences are enough to detect a duplicate in an anchor's bucket. If the slice has at
    least two more, they are salted into another bucket to reduce skew and match each other there.
    """
    order = np.argsort(segments.anchors)
    anchors = segments.anchors[order]
    counts = np.diff(find_run_offsets(anchors))
    should_salt = np.repeat(counts >= 4, counts) & (concatenate_ranges(0, counts) >= 2)
    anchors[should_salt] = _mix_hash(
        anchors[should_salt] ^ row_keys[:1].view(np.uint64)
    )

    buckets = ((anchors >> 32) % n_buckets).astype(np.int64)
    bucket_order = np.argsort(buckets * len(order) + order)
    order = order[bucket_order]
    anchors = anchors[bucket_order]
    buckets = buckets[bucket_order]
    fields = [
        row_keys[segments.rows[order]],
        segments.starts[order],
        anchors.astype(np.uint32),
    ]
    occurrences = np.rec.fromarrays(fields, _OCCURRENCE_DTYPE)
    bucket_offsets = find_run_offsets(buckets)
    return pa.record_batch(
        {
            "bucket": buckets[bucket_offsets[:-1]],
            "sightings": to_binary_array(occurrences, bucket_offsets),
        }
    )


def _find_anchor_changes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of windows whose anchor differs from the previous window's."""
    change_offsets = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - width + 1, _WINDOWS_PER_PASS):
        window_anchors = _compute_window_anchors(
            data[start : start + _WINDOWS_PER_PASS + width], width
        )
        run_starts = find_run_offsets(window_anchors)[min(start, 1) : -1]
        change_offsets.append(start + run_starts)
        anchors.append(window_anchors[run_starts])
    return np.concatenate(change_offsets), _mix_hash(np.concatenate(anchors))


def _compute_window_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Hash q-grams of about half a window, then take the sliding minimum by doubling the span."""
    q = 8 * max(1, width // 16)
    words = sliding_uint64_windows(data)
    n_grams = len(data) - q + 1
    min_hashes = np.zeros(n_grams, np.uint64)
    for offset in range(0, q, 8):
        min_hashes = _mix_hash(min_hashes ^ words[offset : offset + n_grams])
    span = 1
    while step := min(span, width - q + 1 - span):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    return min_hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> 32)
