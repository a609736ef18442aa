"""Vectorized BPE merging, with pre-tokens batched as the rows of padded matrices."""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from wakeline.llm.batches import (
    lengths_to_offsets,
    concatenate_ranges,
    to_binary_array,
    to_buffer,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)

_MATRIX_CELLS = 1 << 18
_PAD = _NO_MERGE = np.iinfo(np.int32).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairRankTable:
    """An open-addressing hash table from token id pairs to merge ranks, with vectorized lookups."""

    def __init__(self, ranks: Mapping[tuple[int, int], int]):
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys = self._pack(*np.array(list(ranks), np.int64).reshape(-1, 2).T)
        values = np.array(list(ranks.values()))
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``_NO_MERGE`` (above all ranks) if it has none."""
        keys = self._pack(left, right).ravel()
        slots = self._home(keys)
        pending = np.flatnonzero(self._taken_by_other(slots, keys))
        while len(pending):
            slots[pending] = self._next(slots[pending])
            pending = pending[self._taken_by_other(slots[pending], keys[pending])]
        return self._ranks[slots].reshape(left.shape)

    def as_dict(self) -> dict[tuple[int, int], int]:
        """Return the ranks as a dict for scalar lookups."""
        occupied = self._keys >= 0
        left, right = np.divmod(self._keys[occupied], 1 << 32)
        return dict(
            zip(zip(left.tolist(), right.tolist()), self._ranks[occupied].tolist())
        )

    @staticmethod
    def _pack(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - self._bits).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def _taken_by_other(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self._keys[slots]
        return (stored_keys >= 0) & (stored_keys != keys)


class BpeMerger:
    """Starts from one id per byte and merges the leftmost lowest-rank pair until none remains.

    ``byte_ids`` maps each byte to its token id, and ``merged_ids`` maps each rank to the merged id.
    """

    def __init__(
        self,
        byte_ids: Sequence[int],
        ranks: Mapping[tuple[int, int], int],
        merged_ids: Sequence[int],
    ):
        self._byte_ids = np.array(byte_ids, np.int32)
        self._pairs = PairRankTable(ranks)
        self._merged_ids = np.array(merged_ids, np.int32)

    def __call__(self, pretokens: pa.Array) -> pa.Array:
        """Return the packed token ids of each pre-token."""
        data, offsets = to_buffer(pretokens)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        buckets = np.searchsorted(BUCKET_WIDTHS, lengths)
        for bucket, width in enumerate(BUCKET_WIDTHS):
            bucket_rows = np.flatnonzero(buckets == bucket)
            batch_size = _MATRIX_CELLS // width
            for start in range(0, len(bucket_rows), batch_size):
                rows = bucket_rows[start : start + batch_size]
                positions = concatenate_ranges(offsets[rows], lengths[rows])
                token_mask = np.arange(width + 1) < lengths[rows, None]
                matrix = np.full(token_mask.shape, _PAD, np.int32)
                matrix[token_mask] = ids[positions]
                ids[positions] = self._merge_rows(matrix)[token_mask]

        oversized_rows = np.flatnonzero(buckets == len(BUCKET_WIDTHS))
        ranks = self._pairs.as_dict() if len(oversized_rows) else {}
        for row in oversized_rows:
            positions = slice(offsets[row], offsets[row + 1])
            ids[positions] = self._merge_by_heap(ids[positions].tolist(), ranks)
        is_token = ids != _PAD
        return to_binary_array(
            ids[is_token].astype(TOKEN_ID_DTYPE), lengths_to_offsets(is_token)[offsets]
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply one merge per row per pass, dropping one column and any finished rows each time.

        The last column is always padding, so both ends of a row have a neighbour that never merges.
        """
        result, rows = np.full_like(ids, _PAD), np.arange(len(ids))
        ranks = self._pairs.find(ids, np.roll(ids, -1, axis=1))
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            result[rows[~can_merge], : ids.shape[1]] = ids[~can_merge]
            rows, ids, ranks, merge_pos, min_ranks = (
                values.compress(can_merge, axis=0)
                for values in (rows, ids, ranks, merge_pos, min_ranks)
            )
            shift_mask = np.arange(ids.shape[1] - 1) > merge_pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            row_idx = np.arange(len(rows))
            merged_ids = self._merged_ids[min_ranks]
            ids[row_idx, merge_pos] = merged_ids
            ranks[row_idx, merge_pos - 1] = self._pairs.find(
                ids[row_idx, merge_pos - 1], merged_ids
            )
            ranks[row_idx, merge_pos] = self._pairs.find(
                merged_ids, ids[row_idx, merge_pos + 1]
            )
        return result

    def _merge_by_heap(
        self, ids: list[int], ranks: Mapping[tuple[int, int], int]
    ) -> list[int]:
        """Merge a long pre-token with a heap, avoiding the quadratic cost of one pass per merge."""
        size, ids = len(ids), [*ids, _PAD]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks.get((ids[pos], ids[next_pos[pos]])) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._merged_ids[rank]), _PAD
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (pair := (ids[left], ids[right])) in ranks:
                    heapq.heappush(heap, (ranks[pair], left))
        return ids[:size]
