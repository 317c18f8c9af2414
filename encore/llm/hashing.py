"""Vectorized 64-bit hashing of byte ranges."""

from __future__ import annotations

import numpy as np

from encore.llm.batches import counts_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST, SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where every input bit affects every output bit."""
    mixed = values + GOLDEN
    mixed ^= mixed >> np.uint64(30)
    mixed *= FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range. Ranges must be non-empty."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = counts_to_offsets(chunk_counts)
    range_ids = np.repeat(np.arange(len(starts)), chunk_counts)
    byte_offsets = (np.arange(len(range_ids)) - chunk_offsets[range_ids]) << 3
    remaining = lengths[range_ids] - byte_offsets
    chunks = (
        uint64_windows(data)[starts[range_ids] + byte_offsets]
        & _LOW_BYTES[np.minimum(remaining, 8)]
    )
    prefix_sums = np.cumsum(mix64(mix64(chunks) + remaining.view(np.uint64)))
    return np.diff(prefix_sums[chunk_offsets[1:] - 1], prepend=np.uint64(0))


def rolling_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of `window_size` bytes."""
    hashed_bytes = min(window_size, 8)
    hashes = (
        uint64_windows(data)[: len(data) - hashed_bytes + 1] & _LOW_BYTES[hashed_bytes]
    )
    while hashed_bytes < window_size:
        step = min(hashed_bytes, window_size - hashed_bytes)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        hashed_bytes = hashed_bytes + step
    return mix64(hashes)
