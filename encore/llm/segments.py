"""Segment texts by minimizer so that identical windows share an anchor regardless of position.

A window's anchor is its minimizer: the smallest hash among its substrings of length
`anchor_bytes`. It depends only on the window's content, and adjacent windows usually share it. A
segment is a run of windows with the same anchor, and every window belongs to exactly one segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from encore.llm.batches import run_boundaries
from encore.llm.hashing import rolling_hashes

WINDOWS_PER_PASS = 1 << 14
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Segments(NamedTuple):
    """Byte ranges in concatenated texts. `places` counts the selected anchor positions in each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    places: np.ndarray


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of `width` hashes, comparing high bits."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).view(np.int64)


def _anchor_changes(data: np.ndarray, window: int, anchor_bytes: int):
    """Return the window offsets where the anchor position changes, and the anchor at each."""
    chunks = []
    for offset in range(0, len(data) - window + 1, WINDOWS_PER_PASS):
        hashes = rolling_hashes(
            data[offset : offset + WINDOWS_PER_PASS + window - 1], anchor_bytes
        )
        argmins = _leftmost_minima(hashes, window - anchor_bytes + 1)
        changes = run_boundaries(argmins)[:-1]
        chunks.append(
            (offset + changes, offset + argmins[changes], hashes[argmins[changes]])
        )
    changes, positions, anchors = map(np.concatenate, zip(*chunks))
    run_starts = run_boundaries(positions)[:-1]
    return changes[run_starts], anchors[run_starts].view(np.int64)


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Segments:
    """Split concatenated texts, each at least `window` bytes long, into segments."""
    changes, anchors = _anchor_changes(data, window, anchor_bytes)
    start_limits = offsets[1:] - window + 1
    starts = np.sort(np.concatenate([changes, offsets[:-1]]))
    starts = starts[run_boundaries(starts)[:-1]]
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < start_limits[text_ids]
    starts = starts[in_bounds]
    text_ids = text_ids[in_bounds]
    anchor = anchors[np.searchsorted(changes, starts, "right") - 1]

    # Periodic text selects the same anchor once per period. Merge these runs in window-sized
    # buckets to avoid producing either one segment per byte or a single unbounded segment.
    buckets = (starts - offsets[text_ids]) // window
    is_boundary = np.ones(len(starts), bool)
    is_boundary[1:] = (
        (np.diff(anchor) != 0) | (np.diff(text_ids) != 0) | (np.diff(buckets) != 0)
    )
    anchor_counts = np.diff(np.flatnonzero(is_boundary), append=len(is_boundary))
    starts = starts[is_boundary]
    text_ids = text_ids[is_boundary]
    anchor = anchor[is_boundary]
    run_ends = np.minimum(np.append(starts[1:], len(data)), start_limits[text_ids])
    return Segments(text_ids, starts, run_ends + window - 1, anchor, anchor_counts)
