"""Batched Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np

STEPS_PER_BLOCK = 32


def _compute_score_gaps(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return each label's score gap to the best path after each step, capped at `penalty`.

    A path with a larger gap would be replaced by a switch from the best path, so these capped
    integers are the full state of the recurrence, and they quickly become independent of the
    initial state. Blocks of steps are therefore computed in parallel from a guessed initial state
    and recomputed only when that state changes. The result matches a single sequential pass for
    any sequence length.
    """
    num_labels, num_steps = scores.shape
    padding = -num_steps % STEPS_PER_BLOCK
    blocks = np.pad(scores, ((0, 0), (0, padding))).reshape(
        num_labels, -1, STEPS_PER_BLOCK
    )
    blocks = np.ascontiguousarray(blocks.transpose(2, 0, 1))
    is_continuation = (
        np.pad(~is_sequence_start, (0, padding)).reshape(-1, STEPS_PER_BLOCK).T
    )
    gaps = np.empty_like(blocks)
    initial_states = np.zeros_like(blocks[0])
    stale = np.arange(blocks.shape[2])
    while len(stale):
        state = initial_states.take(stale, axis=1)
        active_blocks = blocks.take(stale, axis=2)
        for step, carry_mask in zip(active_blocks, is_continuation.take(stale, axis=1)):
            step -= state * carry_mask
            state = np.minimum(step.max(axis=0) - step, penalty, out=step)
        gaps[:, :, stale] = active_blocks
        stale = stale[stale + 1 < blocks.shape[2]] + 1
        stale = stale[(gaps[-1][:, stale - 1] != initial_states[:, stale]).any(axis=0)]
        initial_states[:, stale] = gaps[-1][:, stale - 1]
    return gaps.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_steps]


def decode_runs(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, ...]:
    """Return the first step, last step and label of each run on the Viterbi paths, in order.

    `scores` is an integer matrix of shape (labels, steps), `offsets` holds the sequence boundaries,
    and `penalty` must be positive. Ties go to the lowest label index.
    """
    num_steps = scores.shape[1]
    if not num_steps:
        return (np.empty(0, np.intp),) * 3
    nonempty = np.flatnonzero(np.diff(offsets))
    sequence_starts = offsets[nonempty]
    last = offsets[nonempty + 1] - 1
    is_sequence_start = np.zeros(num_steps, bool)
    is_sequence_start[sequence_starts] = True
    gaps = _compute_score_gaps(scores, is_sequence_start, penalty)

    # Backtrack: a path keeps its label until that label's score gap equals the penalty.
    switch_points = np.concatenate([[-1], np.flatnonzero(gaps == penalty)])
    runs = []
    while len(last):
        label = gaps[:, last].argmin(axis=0)
        prev_switch = (
            switch_points[switch_points.searchsorted(label * num_steps + last) - 1]
            - label * num_steps
        )
        first = np.maximum(prev_switch + 1, sequence_starts)
        runs.append((first, last, label))
        sequence_starts, last = (
            sequence_starts[first > sequence_starts],
            first[first > sequence_starts] - 1,
        )
    first, last, label = map(np.concatenate, zip(*runs))
    order = first.argsort()
    return first[order], last[order], label[order]


def _prepend_initial_state(gaps: np.ndarray, *scores: np.ndarray) -> np.ndarray:
    """Prepend a synthetic step that initializes each label to its given score gap."""
    return np.column_stack([-gaps, *scores]).astype(np.int32)


def advance_state(gaps: np.ndarray, scores: np.ndarray, penalty: int) -> np.ndarray:
    """Return a sequence's state after a chunk, given the previous state `gaps` (initially zeros)."""
    padded_scores = _prepend_initial_state(gaps, scores)
    return _compute_score_gaps(
        padded_scores, np.zeros(padded_scores.shape[1], bool), penalty
    )[:, -1].copy()


def decode_chunk_runs(
    gaps: np.ndarray, scores: np.ndarray, next_label: int | None, penalty: int
) -> tuple[np.ndarray, ...]:
    """Return the part of a sequence's `decode_runs` result that falls within one chunk.

    `gaps` is the state before the chunk. `next_label` is the label of the step after it, if any.
    """
    num_labels, num_steps = scores.shape
    terminal_step = (
        []
        if next_label is None
        else [(np.arange(num_labels) != next_label) * -(penalty + 1)]
    )
    padded_scores = _prepend_initial_state(gaps, scores, *terminal_step)
    first, last, label = decode_runs(
        padded_scores, np.array([0, padded_scores.shape[1]]), penalty
    )
    first = np.maximum(first, 1) - 1
    last = np.minimum(last, num_steps) - 1
    in_chunk = first <= last
    return first[in_chunk], last[in_chunk], label[in_chunk]
