"""Test BPE encoding, decoding and token counts against the reference tokenizer libraries."""

import base64
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm import by_hand
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    count_row_occurrences,
)
from wakeline.llm.bpe import read_rank_file, read_tokenizer_file, vocabulary_path
from wakeline.llm.pretokens import SPLIT_PATTERN
from wakeline.llm.queries import RANK_FILE, TOKENIZER_FILE
from wakeline.llm.token_counts import count_tokens

TEXT_FRAGMENTS = [
    *" \n\t'sa1!é漢😀\x1c\x85　",
    "  ",
    "'re",
    "ll",
    " the",
    "<|endoftext|>",
    "<|endof",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
)
FAST_SETTINGS = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def by_ranks():
    return read_rank_file(vocabulary_path(RANK_FILE))


@pytest.fixture(scope="module")
def by_merges():
    return read_tokenizer_file(vocabulary_path(TOKENIZER_FILE))


def expected_ids(texts, encode):
    return [by_hand.pack_token_ids(encode(text)) for text in texts]


@FAST_SETTINGS
@given(TEXTS_STRATEGY)
def test_both_vocabulary_formats_match_reference_encoders(by_ranks, by_merges, texts):
    encoders = {
        by_ranks: by_hand.rank_encoding().encode_ordinary,
        by_merges: by_hand.token_ids,
    }
    for bpe, encode in encoders.items():
        ids = bpe.encode_texts(pa.array(texts))
        assert ids.to_pylist() == expected_ids(texts, encode)
        assert bpe.decode_ids(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_bucketed_and_oversized_pretokens_match_tiktoken(name):
    texts = [
        (unit * 600)[:n]
        for unit in ("a", "the", "-", " ", "語é")
        for n in range(1, 600, 7)
    ]
    ids = read_rank_file(vocabulary_path(name)).encode_texts(pa.array(texts))
    assert ids.to_pylist() == expected_ids(
        texts, by_hand.rank_encoding(name).encode_ordinary
    )


def test_splitting_of_recent_unicode_characters_matches_tiktoken(by_ranks):
    code_points = [
        *range(0x800, 0x900),
        *range(0x10000, 0x12000),
        *range(0x32000, 0x33500),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    ids = by_ranks.encode_texts(pa.array(texts))
    assert ids.to_pylist() == expected_ids(
        texts, by_hand.rank_encoding().encode_ordinary
    )


def test_token_unreachable_by_merges_is_encoded_by_exact_match(tmp_path):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"abcd": 257,
        b"aa": 258,
    }
    lines = [
        b"%s %d" % (base64.b64encode(token), rank) for token, rank in ranks.items()
    ]
    (tmp_path / "own.tiktoken").write_bytes(b"\n".join(lines))
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["abcd", "abcde", "aaaaa"]
    ids = read_rank_file(tmp_path / "own.tiktoken").encode_texts(pa.array(texts))
    assert ids.to_pylist() == expected_ids(texts, reference.encode_ordinary)


def test_rejects_unknown_ids_and_unsupported_tokenizers(by_ranks):
    with pytest.raises(IndexError):
        by_ranks.decode_ids(pa.array([by_hand.pack_token_ids([60_000])]))
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_file(vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_encode_decode_round_trip(spark, by_ranks, rows):
    encoded = create_documents_df(spark, rows).withColumn(
        "ids", by_ranks.encode("text")
    )
    encode = by_hand.rank_encoding().encode_ordinary
    assert count_row_occurrences(
        encoded, "doc_id", "ids", by_ranks.decode("ids")
    ) == Counter(
        (doc_id, by_hand.pack_token_ids(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_null_ids_decode_to_empty_bytes(spark, by_ranks):
    assert spark.range(1).select(by_ranks.decode(lit(None).cast("binary"))).first() == (
        b"",
    )


@pytest.mark.parametrize(
    ("rows", "broadcast_bytes"),
    [
        (make_edge_case_rows(), 0),
        (make_edge_case_rows(), 4000),
        (make_edge_case_rows(), 1 << 20),
        ([], 4000),
    ],
    ids=["all_rare", "mixed", "all_common", "empty"],
)
def test_token_counts_are_independent_of_broadcast_size(
    spark, by_merges, rows, broadcast_bytes
):
    counts = count_tokens(create_documents_df(spark, rows), by_merges, broadcast_bytes)
    assert count_row_occurrences(
        counts, "doc_id", "n_bytes", "n_tokens", "n_rows"
    ) == Counter(
        (doc_id, len((text or "").encode()), len(by_hand.token_ids(text)), n_rows)
        for (doc_id, text), n_rows in Counter(rows).items()
    )
