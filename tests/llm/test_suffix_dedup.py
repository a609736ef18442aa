"""Tests that duplicate spans have exact byte offsets regardless of bucketing."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm import by_hand
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    count_row_occurrences,
)
from wakeline.llm.anchors import split_segments
from wakeline.llm.batches import to_buffer
from wakeline.llm.bucket_pointers import compute_bucket_pointers
from wakeline.llm.suffix_dedup import (
    remove_spans_as_bytes,
    find_repeats,
    remove_spans_as_text,
)


def assert_matches_reference(spark, rows, min_bytes=50, **options):
    repeats_df = find_repeats(create_documents_df(spark, rows), min_bytes, **options)
    deduped_col = remove_spans_as_bytes(col("document.text"), col("repeats"))
    assert Counter(
        (doc_id, tuple(map(tuple, spans)), content)
        for doc_id, spans, content in repeats_df.select(
            "document.doc_id", "repeats", deduped_col
        ).collect()
    ) == Counter(by_hand.find_duplicate_spans(rows, min_bytes))


def make_overlapping_texts(count):
    """Build texts that share substrings of varying length around 50 bytes and a common passage."""
    rng = random.Random(0)
    source_text = prose(50, 600)
    common_passage = prose(51, 40)

    def sample_fragment():
        start = rng.randrange(len(source_text))
        return rng.choice(
            [source_text[start : start + rng.randint(40, 90)], common_passage, "z" * 70]
        )

    return [
        (100 + n, "".join(sample_fragment() + prose(n, k) for k in range(4)))
        for n in range(count)
    ]


@pytest.mark.parametrize("depth", [8, 13, 50])
def test_bucket_pointers_match_iff_prefixes_match(depth):
    rng = random.Random(depth)
    content = b"".join(rng.choices([b"a" * 30, b"ab" * 9, b"\0" * 20, b"c"], k=200))
    pointers = compute_bucket_pointers(np.frombuffer(content, np.uint8), depth)
    prefixes = [
        content[offset : offset + depth] for offset in range(len(content) - depth + 1)
    ]
    pairs = set(zip(prefixes, pointers))
    assert len(pairs) == len(set(prefixes)) == len(set(pointers[: len(prefixes)]))


def test_segments_cover_each_window_once_and_equal_windows_share_anchor():
    texts = [
        (text or "").encode()
        for _, text in make_edge_case_rows() + make_overlapping_texts(40)
    ]
    anchor_by_window, seen = {}, []
    for row_idx, start, n_windows, anchor in zip(
        *split_segments(*to_buffer(pa.array(texts)), 50)
    ):
        for offset in range(start, start + n_windows):
            seen.append((row_idx, offset))
            assert (
                anchor_by_window.setdefault(
                    texts[row_idx][offset : offset + 50], anchor
                )
                == anchor
            )
    assert seen == [
        (row_idx, offset)
        for row_idx, text in enumerate(texts)
        for offset in range(len(text) - 49)
    ]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + make_overlapping_texts(150), []],
    ids=["odd", "empty"],
)
def test_spans_match_brute_force_reference(spark, rows):
    assert_matches_reference(spark, rows)


@pytest.mark.usefixtures("as_if_large")
def test_spans_match_reference_with_oversized_buckets(spark):
    assert_matches_reference(
        spark,
        make_overlapping_texts(150) + [(n, prose(7)) for n in range(60)],
        21,
        bucket_bytes=100,
    )


def test_matches_require_50_bytes_in_one_document_and_partial_characters_are_removed(
    spark,
):
    a = prose(1).replace("é", "e")[:50]
    b = prose(2).replace("é", "e")[:50]
    rows = [
        (1, a + "é"),
        (2, b),
        (3, f"#{a[:49]}#{a[25:]}é{b[:25]}#"),
        (4, f"<{a}è>"),
        (5, None),
    ]
    repeats_df = find_repeats(create_documents_df(spark, rows))
    deduped_col = remove_spans_as_text(col("document.text"), col("repeats"))
    assert count_row_occurrences(repeats_df, "document.doc_id", deduped_col) == Counter(
        [*rows[:3], (4, "<>"), (5, None)]
    )
