"""Naive reference implementations of the corpus operators, used to verify the Spark jobs."""

import base64
import math
import re
from collections import Counter
from functools import cache

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from wakeline.llm.bpe import vocabulary_path
from wakeline.llm.pretokens import SPLIT_PATTERN
from wakeline.llm.queries import RANK_FILE, TOKENIZER_FILE

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


@cache
def rank_encoding(name=RANK_FILE):
    lines = map(bytes.split, vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def tokenizer():
    return Tokenizer.from_file(str(vocabulary_path(TOKENIZER_FILE)))


def token_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def top_k(queries, candidates, k):
    def quantize_valid_vectors(rows):
        return [
            (vec_id, tuple(math.floor(256 * x) for x in vector))
            for vec_id, vector in rows
            if vec_id is not None
            and vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    max_score, results, candidates = 2**63 - 1, [], quantize_valid_vectors(candidates)
    for query_id, query in set(quantize_valid_vectors(queries)):
        scored = sorted(
            (
                -max(
                    -max_score,
                    min(max_score, sum(a * b for a, b in zip(query, vector))),
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def text_statistics(text):
    """Count words, word characters, symbols, duplicate lines and words in duplicate 8-grams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def find_pattern_spans(text):
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assign_pattern = key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) > 5
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 19
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23
    ]
    return sorted(spans, key=lambda span: span[1])


def find_duplicate_spans(rows, window_size=50):
    """Return ``(doc_id, duplicate byte spans, remaining bytes)`` for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, content in sorted(row for row in rows if row[0] is not None):
        for start in range(len(content) - window_size + 1):
            min_doc_ids.setdefault(content[start : start + window_size], doc_id)
    results = []
    for doc_id, content in rows:
        mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_ids[content[start : start + window_size]] < doc_id
            ):
                mask[start : start + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, masked in zip(content, mask) if not masked),
            )
        )
    return results


def fingerprint(text):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_hamming_components(values, max_distance=3):
    values = set(values)
    edges = (
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(values, edges)
