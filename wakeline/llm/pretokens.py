"""Split texts into pre-tokens, the spans within which byte-level BPE applies merges."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from wakeline.llm.batches import to_binary_array, to_buffer

# The byte-level BPE pre-tokenization regex, and the contractions it matches first.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_LETTER, _NUMBER, _OTHER, _BLANK = range(4)


class PreTokenizer:
    """A vectorized implementation of ``SPLIT_PATTERN`` matching for batches of texts.

    Character classes are inferred from the tokenizers library because its Unicode tables match
    tiktoken's, whereas Python's regex engines use other Unicode versions. Each occurrence of a
    token in ``special_tokens`` becomes its own pre-token.
    """

    def __init__(self, special_tokens: Sequence[bytes] = ()):
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._classes: dict[int, int] = {}
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as a flat binary array, and each text's offset into that array."""
        data, offsets = to_buffer(texts)
        content = data.tobytes()
        is_boundary = np.zeros(len(data) + 1, bool)
        special_spans = self._find_specials(content, offsets)
        is_boundary[offsets] = is_boundary[special_spans] = True

        is_lead_byte = (data & 0xC0) != 0x80
        codepoints = np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
        is_boundary[:-1][is_lead_byte] = self._match_starts(
            codepoints, is_boundary[:-1][is_lead_byte]
        )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), boundaries.searchsorted(offsets)

    def _find_specials(self, content: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._specials:
            for start, end in zip(offsets, offsets[1:]):
                spans += [
                    match.span()
                    for match in self._specials.finditer(content, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _match_starts(
        self, codepoints: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a match, given a mask of text starts."""
        classes = self._classify(codepoints)
        is_whitespace = classes == _BLANK
        is_match_start = np.append(is_text_start, True)
        has_prefix_space = (codepoints[:-1] == ord(" ")) & ~is_whitespace[1:]
        is_match_start[1:-1] |= (classes[1:] != classes[:-1]) & ~has_prefix_space
        is_match_start[:-2] |= (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
        )

        apostrophes = np.flatnonzero(is_match_start[:-1] & (codepoints == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(contraction) <= len(codepoints)]
            for i, letter in enumerate(contraction[1:], 1):
                matches = matches[
                    (codepoints[matches + i] == ord(letter))
                    & ~is_text_start[matches + i]
                ]
            is_match_start[matches + 1], is_match_start[matches + len(contraction)] = (
                False,
                True,
            )
        return is_match_start[:-1]

    def _classify(self, codepoints: np.ndarray) -> np.ndarray:
        table = np.zeros(max(128, codepoints.max(initial=0) + 1), np.uint8)
        for codepoint in [
            *range(128),
            *np.unique(codepoints[codepoints >= 128]).tolist(),
        ]:
            if codepoint not in self._classes:
                self._classes[codepoint] = self._class_of(chr(codepoint))
            table[codepoint] = self._classes[codepoint]
        return table[codepoints]

    def _class_of(self, character: str) -> int:
        for class_id, sample_char in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(self._split(sample_char + character)) == 1:
                return class_id
        return _BLANK
