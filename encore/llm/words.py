r"""Vectorized pre-tokenization of text batches for byte-level tokenizers.

The result is equivalent to repeatedly matching

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Word boundaries depend only on nearby characters, so they can be found with array comparisons
instead of creating a Python string per word.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
from tokenizers import Regex, decoders

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
OTHER, LETTER, NUMBER, SPACE = range(4)
SURROGATES = slice(0xD800, 0xE000)


@cache
def character_classes() -> np.ndarray:
    """Return the character class of every code point according to the `tokenizers` regex engine.

    Python and other packages may use different Unicode versions, which would change the splits.
    """
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), SURROGATES)
    characters = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        members = decoders.Replace(Regex(negated_pattern), "").decode([characters])
        classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return classes


def find_word_starts(
    data: np.ndarray, offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the starting byte offset of every word in concatenated, valid UTF-8 texts."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    classes = class_table.take(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[byte_offsets.searchsorted(offsets)] = True

    # Each run of one character class is a word, except that the last whitespace character before
    # a word is split from its run. If it is a space, it becomes part of the following word.
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-2] |= (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_start[1:-1]
    )

    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for lookahead, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + lookahead]]
            matches = matches[code_points[matches + lookahead] == letter]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return byte_offsets[is_word_start[:-1]]
