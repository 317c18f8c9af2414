"""Word shingles and their circulant MinHash signatures (C-MinHash; Li and Li, 2022).

Classic MinHash uses one permutation per signature coordinate. C-MinHash uses only two: an initial
permutation randomizes shingle positions, and a second, circularly shifted by one position per
coordinate, ranks them. A shingle's ranks for all coordinates are therefore one contiguous slice of
a single lookup table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from encore.errors import InputError
from encore.llm.batches import flatten_bytes, run_boundaries
from encore.llm.hashing import mix64, range_hashes

HASH_UNIVERSE_SIZE = 1 << 21
SHINGLES_PER_LOOKUP = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity, in percent, for two shingle sets to match.
        band_rows: Signature coordinates per band. Higher values give fewer false positive
            candidates, which helps on larger corpora, but require more bands.
        miss_chance: Maximum false negative probability for a pair exactly at the threshold.
        seed: Random seed for the two permutations.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1:
            raise InputError("shingle_words and band_rows must be at least 1")
        if not (0 < self.min_percent <= 100 and 0 < self.miss_chance < 1):
            raise InputError(
                "min_percent must lie in 1..100, and miss_chance between 0 and 1"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def links(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the offsets that delimit each text's words."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return range_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words produces one shingle, and a text without words produces none.
    """
    word_hashes, offsets = _word_hashes(texts)
    ngram_hashes = [word_hashes]
    for shift in range(1, shingle_words):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[shift:])
    sets = []
    for start, end in pairwise(offsets.tolist()):
        shift = max(min(end - start, shingle_words) - 1, 0)
        shingles = np.sort(ngram_hashes[shift][start : end - shift].view(np.int64))
        sets.append(shingles[run_boundaries(shingles)[:-1]])
    return sets


@lru_cache(maxsize=1)
def permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and each position's rank under every shift of the second."""
    rng = np.random.default_rng(seed)
    initial_perm, ranks = (
        rng.permutation(np.arange(HASH_UNIVERSE_SIZE, dtype=np.int32)) for _ in range(2)
    )
    return initial_perm, sliding_window_view(
        np.append(ranks, ranks[: coordinates - 1]), coordinates
    )


def signatures(sets: list[np.ndarray], coordinates: int, seed: int) -> np.ndarray:
    """Compute the MinHash signature matrix, with one row per shingle set."""
    initial_perm, shifted_ranks = permutations(seed, coordinates)
    signature_matrix = np.full((len(sets), coordinates), HASH_UNIVERSE_SIZE, np.int32)
    for signature, shingles in zip(signature_matrix, sets):
        positions = initial_perm[shingles & (HASH_UNIVERSE_SIZE - 1)]
        for start in range(0, len(positions), SHINGLES_PER_LOOKUP):
            ranks = shifted_ranks[positions[start : start + SHINGLES_PER_LOOKUP]]
            np.minimum(signature, ranks.min(axis=0), out=signature)
    return signature_matrix


def band_buckets(sets: list[np.ndarray], minhash: MinHashConfig) -> np.ndarray:
    """Return one row of LSH bucket ids per set, hashing each band's index and signature values."""
    signature_matrix = signatures(sets, minhash.bands * minhash.band_rows, minhash.seed)
    bands = signature_matrix.astype(np.uint64).reshape(
        len(sets), minhash.bands, minhash.band_rows
    )
    buckets = mix64(np.arange(minhash.bands, dtype=np.uint64))
    for row in range(minhash.band_rows):
        buckets = mix64(buckets + bands[:, :, row])
    return buckets.view(np.int64)
