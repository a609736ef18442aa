"""Detect credentials in text using fixed regex patterns and entropy checks on long strings."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from wakeline.llm.batches import sanitize_text, sliced_udf


class Span(NamedTuple):
    """A finding's code point offsets, end exclusive. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


class CharacterClass(NamedTuple):
    """An alphabet with its sliding window size and entropy threshold in bits."""

    alphabet: str
    window: int
    min_entropy: float


# Maps each secret kind to its regex and minimum value length. Spans with the same start offset are
# reported in this order, ahead of entropy findings.
PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}

CANDIDATE_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"

# The shortest candidate has only one window, so each threshold is the entropy that 99.9% of single
# random windows reach, rounded down. The windows are drawn from 16, 36, 36 and 62 characters.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 20, 2.7),
    CharacterClass("A-Z0-9", 20, 3.24),
    CharacterClass("a-z0-9", 20, 3.24),
    CharacterClass("A-Za-z0-9+/_-", 20, 3.48),
)

# High-entropy false positives: UUIDs, numbers, words, identifiers and paths built from words,
# placeholders, and sequential letters or digits.
ALLOW_LIST = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9+/_-]+",
    r"(?>[A-Z]?[a-z]{2,}|(?:[A-Z]+|[a-z]|v?[0-9]+)(?![A-Za-z0-9])|[+/_=-])++",
    r"(?i:.*(example|sample|dummy|placeholder|changeme|xxxxxx).*)",
    r"(?i:.*(abcdefgh|01234567).*)",
)

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, value_start: long>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string()} | dict.fromkeys(Span._fields[1:], pa.int64())
)


class SecretScanner:
    """Column functions that detect or redact secrets in whole texts of any length.

    In addition to the fixed ``PATTERNS``, a candidate string is reported with kind ``entropy`` if
    a window within one of the ``char_classes`` reaches that class's entropy threshold, unless it
    fully matches an ``allow_list`` pattern. The allow-list never suppresses fixed-pattern matches.
    Each row is scanned independently, regardless of its other columns or any duplicates.
    """

    def __init__(
        self,
        char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
        allow_list: Sequence[str] = ALLOW_LIST,
    ):
        self._patterns = {
            kind: (re.compile(regex), n) for kind, (regex, n) in PATTERNS.items()
        }
        self._candidate = re.compile(CANDIDATE_PATTERN)
        self._runs = {
            c: re.compile(f"[{c.alphabet}]{{{c.window},}}") for c in char_classes
        }
        self._allowed = [re.compile(pattern) for pattern in allow_list]

    def spans(self, text: Column | str) -> Column:
        """Return ``Span`` structs sorted by start, then kind. Null or empty text has no spans."""

        def scan_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(self.scan_text, texts.to_pylist()), pa.list_(_SPAN_ARROW_TYPE)
            )

        return sliced_udf(scan_batch, _SPANS_SCHEMA)(sanitize_text(text))

    def redact(self, text: Column | str, mask: str = "[SECRET]") -> Column:
        """Replace each contiguous run of secret characters with ``mask``. Nulls are preserved."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.redact_text(t, mask) for t in texts.to_pylist()], pa.string()
            )

        return when(
            isnotnull(text), sliced_udf(redact_batch, "string")(sanitize_text(text))
        )

    def scan_text(self, text: str) -> list[Span]:
        """Return the secret spans in a string. Spans of different kinds can overlap."""
        spans = [*self._match_patterns(text), *self._match_entropy(text)]
        return sorted(spans, key=lambda span: span.start)

    def redact_text(self, text: str, mask: str) -> str:
        """Mask the secret values in a string, preserving the key names in assignments."""
        segments, cursor = [], 0
        for start, end in sorted(
            (span.value_start, span.end) for span in self.scan_text(text)
        ):
            if start > cursor or not segments:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]])

    def _match_patterns(self, text: str) -> Iterator[Span]:
        for kind, (pattern, min_length) in self._patterns.items():
            for match in pattern.finditer(text):
                if len(match["value"]) >= min_length:
                    yield Span(kind, *match.span(), match.start("value"))

    def _match_entropy(self, text: str) -> Iterator[Span]:
        for match in self._candidate.finditer(text):
            allowed = any(pattern.fullmatch(match[0]) for pattern in self._allowed)
            if not allowed and self._looks_random(match[0]):
                yield Span("entropy", *match.span(), match.start())

    def _looks_random(self, candidate: str) -> bool:
        return any(
            entropy >= char_class.min_entropy
            for char_class, run_pattern in self._runs.items()
            for run in run_pattern.findall(candidate)
            for entropy in window_entropies(run, char_class.window)
        )


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, updating counts incrementally."""
    terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts, total = Counter(), 0.0
    for i, incoming in enumerate(text):
        if i >= window_size:
            outgoing = text[i - window_size]
            counts[outgoing] -= 1
            total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if i >= window_size - 1:
            yield math.log2(window_size) - total / window_size
