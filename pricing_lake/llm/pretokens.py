"""Vectorized pre-tokenization: the split that byte-level BPE applies before merging."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from pricing_lake.llm.arrays import to_byte_buffer, from_byte_buffer

# The pre-tokenization regex published with byte-level BPE vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def character_classes() -> np.ndarray:
    """Build a lookup table from each code point to its character class in ``PATTERN``."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    for class_id, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = class_id
    return char_classes


def split_pretokens(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the matches of ``PATTERN`` as a flat UTF-8 array, with per-text offsets into it.

    Whether a match starts at a character depends only on nearby characters, so vectorized
    operations can find all starts, about ten times as fast as the regex.
    """
    data, text_offsets = to_byte_buffer(texts)
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    is_text_boundary = np.zeros(len(char_offsets), bool)
    is_text_boundary[np.searchsorted(char_offsets, text_offsets)] = True

    class_ids = char_classes.take(code_points)
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= class_ids[1:] != class_ids[:-1]
    # Split off the last whitespace before other text; a plain space attaches to the next pre-token.
    is_last_whitespace = (
        (class_ids[:-1] == _BLANK) & (class_ids[1:] != _BLANK) & ~is_text_boundary[1:-1]
    )
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        match_starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            match_starts = match_starts[~is_text_boundary[match_starts + offset]]
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(letter)
            ]
        is_start[match_starts + 1] = False
        is_start[match_starts + len(contraction)] = True

    split_offsets = char_offsets[is_start]
    return from_byte_buffer(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    ).astype(np.int32)
