"""Bucket-pointer refinement of suffixes (Schürmann and Stoye, 2007), to a fixed depth."""

import numpy as np

from wakeline.llm.batches import find_run_offsets, sliding_uint64_windows

INITIAL_DEPTH = 8


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Bucket suffixes by their first ``depth`` bytes and return each suffix's bucket pointer.

    A pointer is the suffix array index of the bucket's first entry. Suffixes are first bucketed by
    their leading 8 bytes. Each pass then sorts the non-singleton buckets by the pointers of the
    suffixes a fixed offset later. The previous pass already refined those pointers, so the depth
    doubles without comparing the text again. Pointers are only valid for suffixes of at least
    ``depth`` bytes.
    """
    pointers = np.zeros(len(data), np.int64)
    suffixes = positions = np.arange(len(data))
    keys = sliding_uint64_windows(data)
    sorted_depth = INITIAL_DEPTH
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bucket_offsets = find_run_offsets(keys[order])
        bucket_sizes = np.diff(bucket_offsets)
        pointers[suffixes] = np.repeat(positions[bucket_offsets[:-1]], bucket_sizes)
        if sorted_depth >= depth:
            return pointers
        needs_refinement = np.repeat(bucket_sizes > 1, bucket_sizes)
        suffixes = suffixes[needs_refinement]
        positions = positions[needs_refinement]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] * len(data) + pointers.take(
            suffixes + offset, mode="clip"
        )
        sorted_depth += offset
