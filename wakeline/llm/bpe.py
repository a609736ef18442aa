"""Byte-level BPE encoding and decoding as column functions.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, the layout that
training code memory-maps. Unpack a value with ``numpy.frombuffer(ids, "<u4")``.
"""

import base64
import json
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, octet_length

from wakeline.llm.batches import (
    concatenate_runs,
    sanitize_text,
    sliced_udf,
    to_binary_array,
    to_buffer,
)
from wakeline.llm.merges import TOKEN_ID_DTYPE, BpeMerger
from wakeline.llm.pretokens import PreTokenizer


class ByteBpe:
    """A byte-level BPE tokenizer, loaded once on the driver and serialized with the tasks.

    A pre-token found in ``whole_tokens`` maps directly to that token's id, regardless of merges.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merger: BpeMerger,
        pretokenize: PreTokenizer,
        whole_tokens: Iterable[bytes],
    ):
        self.pretokenize = pretokenize
        self._merge = merger
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._whole = pa.array(whole_tokens, pa.binary())
        whole_ids = np.array(
            [ids[token] for token in self._whole.to_pylist()], TOKEN_ID_DTYPE
        )
        self._whole_ids = to_binary_array(whole_ids, np.arange(len(whole_ids) + 1))

    def encode(self, text: Column | str) -> Column:
        """Encode text as packed token ids, without truncation. Null or empty text yields no ids."""
        return sliced_udf(self.encode_texts, "binary")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes (empty for null). An unknown id fails the job."""
        return sliced_udf(self.decode_ids, "binary")(coalesce(ids, lit(b"")))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one UDF, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_ids(ids)], ["ids", "decoded"]
            )

        return_type = "struct<ids: binary, decoded: binary>"
        return sliced_udf(encode_and_decode, return_type)(sanitize_text(text))

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts, merging each distinct pre-token only once."""
        pretokens, offsets = self.pretokenize(texts)
        distinct = pretokens.dictionary_encode()
        ids = self.encode_pretokens(distinct.dictionary).take(distinct.indices)
        return concatenate_runs(ids, offsets)

    def encode_pretokens(self, pretokens: pa.Array) -> pa.Array:
        """Return the packed token ids of each pre-token."""
        whole_ids = self._whole_ids.take(pc.index_in(pretokens, self._whole))
        return pc.coalesce(whole_ids, self._merge(pretokens))

    def decode_ids(self, ids: pa.Array) -> pa.Array:
        """Decode a batch of packed token ids."""
        data, offsets = to_buffer(ids)
        tokens = self._tokens.take(data.view(TOKEN_ID_DTYPE))
        if tokens.null_count or (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("a value does not hold packed ids of this vocabulary")
        return concatenate_runs(tokens, offsets // TOKEN_ID_DTYPE.itemsize)


def count_ids(ids: Column | str) -> Column:
    """Count the token ids in a packed value."""
    return (octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_rank_file(path: str | os.PathLike) -> ByteBpe:
    """Load a ``.tiktoken`` file, where a pair's merge rank is the rank of the resulting token.

    The format has no special tokens, so their strings are encoded as ordinary text.
    """
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    ranks = {
        (ids[token[:split]], ids[token[split:]]): rank
        for token, rank in ids.items()
        for split in range(1, len(token))
        if token[:split] in ids and token[split:] in ids
    }
    merger = BpeMerger(_byte_ids(ids), ranks, range(max(ids.values()) + 1))
    return ByteBpe(ids, merger, PreTokenizer(), list(ids))


def read_tokenizer_file(path: str | os.PathLike) -> ByteBpe:
    """Load a Hugging Face tokenizers ``.json`` file, which lists its merges in rank order.

    As in that library, an added token that appears in the text is encoded as that single token.
    """
    spec = _read_spec(path)
    vocabulary = spec["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]
    added_tokens = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    ids = {
        token.translate(alphabet).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
        if token.encode() not in added_tokens
    } | added_tokens
    ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
    merger = BpeMerger(_byte_ids(ids), ranks, [vocabulary[a + b] for a, b in merges])
    return ByteBpe(ids, merger, PreTokenizer(list(added_tokens)), list(added_tokens))


def _read_spec(path: str | os.PathLike) -> dict:
    """Parse a ``.json`` tokenizer file and validate that it is plain byte-level BPE."""
    spec = json.loads(Path(path).read_bytes())
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    unsupported = [spec["normalizer"], pretokenizer.get("add_prefix_space")]
    unsupported += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    unsupported += [model.get("ignore_merges"), not pretokenizer.get("use_regex", True)]
    for token in spec["added_tokens"]:
        unsupported += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (model["type"], pretokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spec


def _byte_ids(ids: Mapping[bytes, int]) -> list[int]:
    return [ids[bytes([byte])] for byte in range(256)]


def _build_byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 to space and non-printable bytes; the rest are plain Latin-1."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, 256))
