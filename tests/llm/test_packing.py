"""Test that packing places every token exactly once in a near-minimal number of sequences."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import by_hand
from tests.llm.corpora import create_documents_df, make_edge_case_rows, prose
from wakeline.llm.bpe import read_tokenizer_file, vocabulary_path
from wakeline.llm.cutting_stock import plan_patterns, solve_relaxation
from wakeline.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from wakeline.llm.queries import TOKENIZER_FILE


def count_bins(histogram, capacity):
    """Return the packing plan's bin count, asserting that every item has exactly one slot."""
    patterns = plan_patterns(histogram, capacity)
    slot_counts = Counter()
    for items, n_bins in patterns:
        assert sum(length * count for length, count in items.items()) <= capacity
        slot_counts.update({length: count * n_bins for length, count in items.items()})
    assert slot_counts == histogram
    return sum(pattern.n_bins for pattern in patterns)


def test_lp_relaxation_reaches_known_optimum():
    lengths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97]) * 1000
    columns, counts = solve_relaxation(lengths, demand, 100, gap=0)
    assert counts.sum() == pytest.approx(452_250) and counts @ columns == pytest.approx(
        demand
    )


def test_column_generation_beats_first_fit_decreasing():
    # First-fit decreasing needs 11,000 bins for this input.
    assert count_bins({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100) == 9000


@pytest.mark.parametrize("scale", [1, 10**9])
def test_rounded_plan_is_near_optimal_at_any_scale(scale):
    rng = random.Random(scale)
    histogram = {length: rng.randint(1, 20 * scale) for length in range(20, 70)}
    lower_bound = math.ceil(
        sum(length * count for length, count in histogram.items()) / 128
    )
    assert count_bins(histogram, 128) <= 1.001 * lower_bound + 3


def test_rejects_lengths_above_capacity():
    with pytest.raises(ValueError, match="between"):
        plan_patterns({9: 1}, 8)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + [(100 + n, prose(n, n % 40)) for n in range(200)], []],
    ids=["odd", "empty"],
)
def test_sequences_contain_every_chunk_at_its_assigned_offset(spark, rows):
    bpe = read_tokenizer_file(vocabulary_path(TOKENIZER_FILE))
    packed = pack_chunks(
        tokenize_and_chunk(create_documents_df(spark, rows), bpe, 64, end_id=7), 64
    )
    chunks = packed.orderBy("offset").collect()
    expected = Counter()
    for doc_id, text in rows:
        ids = [*by_hand.token_ids(text), 7]
        expected.update(
            (doc_id, start, len(ids), by_hand.pack_token_ids(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        )
    assert Counter((c.doc_id, c.start, c.doc_tokens, c.ids) for c in chunks) == expected

    sequences = {}
    for chunk in chunks:
        prefix = sequences.get(chunk.sequence_id, b"")
        assert (4 * chunk.offset, 4 * chunk.length) == (len(prefix), len(chunk.ids))
        sequences[chunk.sequence_id] = prefix + chunk.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(chunk.length for chunk in chunks) / 64 + 5
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed, 64, 9).collect()
    } == {
        sequence_id: ids + by_hand.pack_token_ids([9] * (64 - len(ids) // 4))
        for sequence_id, ids in sequences.items()
    }
