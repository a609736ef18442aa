"""Split texts into passages and extract fixed-length, language-agnostic feature vectors."""

import string

import numpy as np
import pyarrow as pa

from wakeline.llm.batches import (
    lengths_to_offsets,
    concatenate_ranges,
    find_run_offsets,
    to_binary_array,
    to_buffer,
    sliding_uint64_windows,
)

PASSAGE_BYTES = 512

# Byte classes whose bigrams capture text structure. All unlisted bytes share one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"\"'()-",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_TRIGRAM_BITS = 7
_TRIGRAM_WEIGHT = 0.25
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

N_FEATURES = _N_BYTE_CLASSES**2 + 2**_TRIGRAM_BITS + 3


def split_passages(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text evenly into one or more passages; return them with per-text offsets."""
    data, offsets = to_buffer(texts)
    sizes = np.diff(offsets)
    n_passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    rows = np.repeat(np.arange(len(texts)), n_passages)
    starts = (
        offsets[rows]
        + concatenate_ranges(0, n_passages) * sizes[rows] // n_passages[rows]
    )
    return to_binary_array(data, np.append(starts, len(data))), lengths_to_offsets(
        n_passages
    )


def extract_passage_features(passages: pa.Array) -> np.ndarray:
    """Return byte-class bigram, hashed trigram, word repetition and length features per passage."""
    data, offsets = to_buffer(passages)
    sizes = np.diff(offsets)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    bytes_left = -concatenate_ranges(-sizes, sizes)

    def compute_sqrt_frequencies(
        values: np.ndarray, n_values: int, mask: np.ndarray
    ) -> np.ndarray:
        flat_indices = (rows * n_values + values)[mask]
        counts = np.bincount(flat_indices, minlength=len(sizes) * n_values).reshape(
            -1, n_values
        )
        return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))

    def compute_duplicate_ratio(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        keys = np.sort(rows[mask] << 32 | _hash(values[mask], 32))
        n_total = np.bincount(keys >> 32, minlength=len(sizes))
        n_distinct = np.bincount(
            keys[find_run_offsets(keys)[:-1]] >> 32, minlength=len(sizes)
        )
        return (n_total - n_distinct) / np.maximum(1, n_total)

    classes = _build_byte_class_table()[data]
    windows = sliding_uint64_windows(data)
    is_word_start = (data > ord(" ")) & (
        (np.roll(data, 1) <= ord(" ")) | (bytes_left == sizes[rows])
    )
    trigrams = _hash(windows & 0xFFFFFF, _TRIGRAM_BITS)
    features = [
        compute_sqrt_frequencies(
            classes * _N_BYTE_CLASSES + np.roll(classes, -1),
            _N_BYTE_CLASSES**2,
            bytes_left >= 2,
        ),
        compute_sqrt_frequencies(trigrams, 2**_TRIGRAM_BITS, bytes_left >= 3)
        * _TRIGRAM_WEIGHT,
        compute_duplicate_ratio(windows & 0xFFFFFF, is_word_start & (bytes_left >= 3)),
        compute_duplicate_ratio(windows, is_word_start & (bytes_left >= 8)),
        np.sqrt(sizes / PASSAGE_BYTES),
    ]
    return np.column_stack(features).astype(np.float32)


def _hash(values: np.ndarray, bits: int) -> np.ndarray:
    return (values * _HASH_MULTIPLIER >> 64 - bits).view(np.int64)


def _build_byte_class_table() -> np.ndarray:
    table = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES):
        table[list(members)] = class_id
    return table
