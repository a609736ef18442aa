"""Tests for pattern- and entropy-based secret detection. All credentials here are fake."""

import math
import random
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import by_hand
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    count_row_occurrences,
)
from wakeline.llm.secret_scan import SecretScanner, Span, window_entropies

RANDOM_KEY = "q7Zp2LxV9mKd4RtB8wYc1NfH6sJg"
TEXT_FRAGMENTS = [
    "ToKen",
    "api_key",
    "paſſword",
    "AKIA",
    "X7" * 8,
    "0af9" * 3,
    "12345",
    *"=:\"' é😀\n.",
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "secret=", "passwd' : '"]), max_size=25
    ).map("".join)
)
def test_patterns_match_leftmost_and_discard_short_matches(text):
    spans = [
        span[:3] for span in SecretScanner().scan_text(text) if span.kind != "entropy"
    ]
    assert spans == by_hand.find_pattern_spans(text)


def test_incremental_entropies_match_full_recomputation():
    text = "".join(random.Random(0).choices("aaabbcdefg", k=300))
    probabilities = [
        [n / 20 for n in Counter(text[offset : offset + 20]).values()]
        for offset in range(281)
    ]
    expected = [-sum(p * math.log2(p) for p in window) for window in probabilities]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
        string.ascii_letters + "0189+/",
    ],
)
def test_entropy_detects_random_keys_not_matched_by_patterns(alphabet):
    rng, scanner = random.Random(1), SecretScanner()
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    detected = [
        scanner.scan_text(f"use {key}.") == [Span("entropy", 4, 44, 4)] for key in keys
    ]
    assert sum(detected) >= 0.97 * len(keys)


@pytest.mark.parametrize("length", [20, 24])
@pytest.mark.parametrize(
    "letters",
    ["ABCDEF", string.ascii_uppercase, string.ascii_lowercase, string.ascii_letters],
)
def test_redacts_short_random_keys(letters, length):
    # The keys are synthetic test data.
    rng, scanner = random.Random(2), SecretScanner()
    keys = [
        "".join(rng.choices(letters + string.digits, k=length)) for _ in range(3000)
    ]
    redacted = [scanner.redact_text(f"use {key}.", "*") == "use *." for key in keys]
    assert sum(redacted) >= 0.99 * len(keys)


def test_sliding_window_detects_key_in_low_entropy_string():
    assert SecretScanner().scan_text("z" * 500 + RANDOM_KEY + "z" * 500)


@pytest.mark.parametrize(
    "harmless",
    [
        "3f2b8c1e-9d47-4a60-b5e3-7c08d1f6a294",
        "AbstractSingletonProxyFactoryBean",
        "org/licenses/LICENSE-2/quick_brown_fox",
        "donaudampfschiffahrtsgesellschaftskapitaenswitwe",
        "+3141-5926-5358/9793_2384-6264-0795",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        RANDOM_KEY + "EXAMPLE",
    ],
)
def test_harmless_strings_are_not_flagged(harmless):
    assert SecretScanner().scan_text(harmless) == []


def test_allow_list_suppresses_only_entropy_findings():
    spans = SecretScanner(allow_list=[".*"]).scan_text(
        f"{RANDOM_KEY} token={RANDOM_KEY}"
    )
    assert spans == [Span("assign", 29, 63, 35)]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_secrets_have_no_spans_and_are_unchanged(spark, rows):
    documents_df = create_documents_df(spark, rows)
    scanner = SecretScanner()
    assert documents_df.select(scanner.spans("text")).collect() == [([],)] * len(rows)
    assert count_row_occurrences(
        documents_df, "doc_id", scanner.redact("text")
    ) == Counter(rows)


def test_spans_use_code_point_offsets_and_redaction_merges_overlaps(spark):
    text = f'😀 token = "{"04db9b1e7f3a" * 2}" and {RANDOM_KEY}'
    scanner = SecretScanner()
    documents_df = create_documents_df(spark, [(1, text)])
    spans, redacted = documents_df.select(
        scanner.spans("text"), scanner.redact("text")
    ).first()
    assert [span[:3] for span in spans] == [
        ("assign", 2, 35),
        ("hex", 11, 35),
        ("entropy", 11, 35),
        ("entropy", 41, 69),
    ]
    assert redacted == '😀 token = "[SECRET]" and [SECRET]'
