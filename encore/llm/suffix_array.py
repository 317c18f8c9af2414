"""Two-stage suffix sorting (Itoh and Tanaka, 1999) for a single block of bytes.

Finding fixed-length repeats only requires sorting suffixes by a prefix of that length. Comparisons
therefore stop at `depth` bytes, and suffixes that share that prefix may appear in any order.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from encore.llm.batches import counts_to_offsets, run_boundaries
from encore.llm.hashing import uint64_windows

SUFFIXES_PER_COMPARISON = 512


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a view with one row per suffix, holding its first `depth` bytes, zero-padded."""
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)


def classify_suffix_types(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than their successor), based on the next differing byte."""
    boundaries = run_boundaries(data)
    run_bytes = data[boundaries[:-1]]
    is_s_type = np.zeros(len(run_bytes), bool)
    is_s_type[:-1] = run_bytes[:-1] < run_bytes[1:]
    return np.repeat(is_s_type, np.diff(boundaries))


def _sort_suffixes_by_prefix(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first eight bytes as a uint64, breaking ties by string comparison."""
    sort_keys = uint64_windows(data)[suffixes].byteswap()
    order = sort_keys.argsort()
    suffixes = suffixes[order]
    run_lengths = np.diff(run_boundaries(sort_keys[order]))
    is_tied = np.repeat(run_lengths > 1, run_lengths)
    prefixes = _prefixes(data, depth)[suffixes[is_tied]].view(f"S{depth}").ravel()
    suffixes[is_tied] = suffixes[is_tied][prefixes.argsort(kind="stable")]
    return suffixes


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first `depth` bytes."""
    is_s_type = classify_suffix_types(data)
    bucket_offsets = counts_to_offsets(np.bincount(data, minlength=256))
    suffix_array = np.empty(len(data), np.intp)

    # Stage 1: sort the S-type suffixes directly and place them at the end of their buckets.
    s_suffixes = _sort_suffixes_by_prefix(data, np.flatnonzero(is_s_type), depth)
    s_ends = np.cumsum(np.bincount(data[s_suffixes], minlength=256))
    suffix_array[
        np.arange(len(s_suffixes)) + (bucket_offsets[1:] - s_ends)[data[s_suffixes]]
    ] = s_suffixes

    # Stage 2: induced sort of the L-type suffixes. Each is larger than its successor, so a
    # left-to-right scan reaches the successor first and appends the suffix at its bucket's head.
    bucket_heads = bucket_offsets[:-1].copy()
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def induce(successors: np.ndarray) -> None:
        induced = successors[follows_l_type[successors]] - 1
        if len(induced):
            buckets = data[induced]
            counts = np.bincount(buckets, minlength=256)
            bucket_heads[:] += counts
            positions = np.arange(len(induced)) + np.repeat(
                bucket_heads - counts.cumsum(), counts
            )
            suffix_array[positions] = induced[buckets.argsort(kind="stable")]

    induce(np.array([len(data)]))
    s_starts = bucket_offsets[1:] - np.diff(s_ends, prepend=0)
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_end := bucket_heads[byte]):
            induce(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce(suffix_array[s_starts[byte] : bucket_offsets[byte + 1]])
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor, capped at `depth`."""
    heads = uint64_windows(data)[suffix_array]
    prefixes = _prefixes(data, depth + 1)
    mismatch = heads[1:] ^ heads[:-1]
    lcp = np.bitwise_count(~mismatch & (mismatch - np.uint64(1))).astype(np.intp) // 8
    tied_pairs = np.flatnonzero(mismatch == 0)
    for start in range(0, len(tied_pairs), SUFFIXES_PER_COMPARISON):
        pairs = tied_pairs[start : start + SUFFIXES_PER_COMPARISON]
        differs = prefixes[suffix_array[pairs]] != prefixes[suffix_array[pairs + 1]]
        differs[:, depth] = True
        lcp[pairs] = differs.argmax(axis=1)
    min_suffix_lengths = len(data) - np.maximum(suffix_array[1:], suffix_array[:-1])
    return np.concatenate([[0], np.minimum(lcp, min_suffix_lengths.clip(max=depth))])
