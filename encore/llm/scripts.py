"""Tokenize texts into words that each use a single Unicode script."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from encore.llm.batches import (
    byte_array,
    flatten_bytes,
    counts_to_offsets,
    run_boundaries,
)

# Unicode blocks for each script, as inclusive code point ranges. Japanese kana are treated as Han
# because the two are mixed within words.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Han": ((0x3000, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x33FFF)),
}
SCRIPTS = ("None", "Other", *SCRIPT_RANGES)

# There are no letters at or above this code point.
LAST_CODE_POINT = 0x34000
FEATURE_BITS = 18

# Odd multipliers for hashing character trigrams and unigrams.
_BEFORE, _SELF, _AFTER, _ALONE = map(
    np.uint32, (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)
)


class Words(NamedTuple):
    """Words in a batch of concatenated texts, with offsets in code points.

    `features` has one column per character and two rows: unigram hashes and within-word trigram
    hashes. `first` holds the index of each text's first word, followed by the total word count.
    """

    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    first: np.ndarray
    text_offsets: np.ndarray
    features: np.ndarray
    character_script: np.ndarray


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build code point lookup tables: script (for letters and marks), letter flag and lowercase."""
    code_points = range(LAST_CODE_POINT + 1)
    category = np.fromiter(
        (unicodedata.category(chr(cp))[0] for cp in code_points), "U1"
    )
    script_table = np.full(len(code_points), SCRIPTS.index("Other"), np.uint8)
    for name, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            script_table[first : last + 1] = SCRIPTS.index(name)
    script_table[~np.isin(category, ["L", "M"])] = 0
    lowercase_table = np.fromiter(
        (ord(chr(cp).lower()[0]) for cp in code_points), np.uint32
    )
    return script_table, category == "L", lowercase_table


def split_words(texts: pa.Array) -> Words:
    """Split texts into words: single-script runs of letters and marks with at least one letter.

    Null texts produce no words.
    """
    script_table, is_letter, lowercase_table = _character_tables()
    contents = texts.cast(pa.large_binary()).to_pylist()
    decoded = [(content or b"").decode(errors="replace") for content in contents]
    offsets = counts_to_offsets(list(map(len, decoded)))
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    code_points = np.minimum(code_points, LAST_CODE_POINT).astype(np.intp)

    script = script_table.take(code_points)
    lowercased = lowercase_table.take(code_points)
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = script[1:] != script[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(
        np.diff(counts_to_offsets(is_letter.take(code_points))[boundaries])
    )
    start = boundaries[word_runs]
    end = boundaries[word_runs + 1]

    trigram = lowercased * _SELF
    in_same_run = ~is_boundary[1:-1]
    trigram[1:] += lowercased[:-1] * _BEFORE * in_same_run
    trigram[:-1] += lowercased[1:] * _AFTER * in_same_run
    features = (np.stack([lowercased * _ALONE, trigram]) >> (32 - FEATURE_BITS)).astype(
        np.intp
    )
    return Words(
        start,
        end,
        script[start],
        start.searchsorted(offsets),
        offsets,
        features,
        script,
    )


def _trailing_word_bytes(data: np.ndarray) -> int:
    """Return the byte length of the trailing single-script run, or 0 if it spans all of `data`."""
    script_table, _, _ = _character_tables()
    decoded = data.tobytes().decode(errors="replace")
    script = script_table.take(
        np.frombuffer(decoded.encode("utf-32-le"), "<u4"), mode="clip"
    )
    start = run_boundaries(script)[-2]
    return len(decoded[start:].encode()) if start and script[-1] else 0


def split_at_word_boundaries(text: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split a single text at word boundaries into zero-copy chunks of up to about `max_bytes`.

    A word is split only if it exceeds the limit, and then at a character boundary.
    """
    remaining, _ = flatten_bytes(text)
    while len(remaining):
        end = min(max_bytes, len(remaining))
        while (
            end < min(max_bytes + 3, len(remaining)) and remaining[end] & 0xC0 == 0x80
        ):
            end += 1
        if end < len(remaining):
            end -= _trailing_word_bytes(remaining[:end])
        yield byte_array(np.array([0, end]), remaining[:end])
        remaining = remaining[end:]
