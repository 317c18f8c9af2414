"""A deterministic automaton over tokens that accepts exactly the BPE tokenizations.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from one state with
an arc for every byte. Applying a merge of u and v then

- adds an arc uv parallel to every path u, v, and
- redirects the arcs u to a new copy of their target state that has no arc v.

All arcs of a token end in the same state, and states have nearly every arc, so the table stores a
target per token and the gaps (missing arcs) of each state. Columns are ordered so that a token is
followed by the tokens that later merges form by appending to it. A state without an arc for the
token has none for those either, so each merge removes a single contiguous range of columns.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from encore.errors import InputError

START_STATE = 0
NO_TOKEN = -1
END_OF_WORD = 1 << 30
SMALL_BATCH_WORDS = 8

Merge = tuple[int, int, int]


class ByteTrie(NamedTuple):
    """A double-array trie over the bytes of the token labels.

    A node's child for a byte is `base[node] + byte`, provided that `parent` points back to the node.
    `token` holds the longest token on the path to each node.
    """

    base: np.ndarray
    parent: np.ndarray
    token: np.ndarray

    def longest_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each byte of the concatenated words."""
        next_bytes = np.append(data.astype(np.int32), 0)
        next_bytes[offsets] = END_OF_WORD
        starts = np.arange(len(data))
        node = self.base[0] + data.astype(np.intp)
        depth = 1
        deepest_node = node.copy()
        while len(starts):
            child = self.base.take(node) + next_bytes.take(starts + depth)
            active = np.flatnonzero(self.parent.take(child, mode="clip") == node)
            starts = starts.take(active)
            node = child.take(active)
            depth = depth + 1
            deepest_node[starts] = node
        return self.token.take(deepest_node)


class TokenAutomaton(NamedTuple):
    """The transition tables. A state is identified by the offset of its row's first cell.

    Tables indexed by token have a trailing sentinel entry, so `NO_TOKEN` is a valid index.

    Attributes:
        gaps: The sorted boundaries of all cell ranges that have no arc.
        target: For each token, the state in which its arcs end.
        column: For each token, its column index.
        length: For each token, its label's length in bytes; 0 if its merge can never apply.
        shorter: For each token, the longest token that is a proper prefix of its label.
        spelling: The trie used to match token labels against the input.
    """

    gaps: np.ndarray
    target: np.ndarray
    column: np.ndarray
    length: np.ndarray
    shorter: np.ndarray
    spelling: ByteTrie

    def has_arc(self, prev_token, token):
        """Check whether the state after `prev_token` has an arc for `token`. Also accepts arrays."""
        return (
            self.gaps.searchsorted(
                self.target[prev_token] + self.column[token], "right"
            )
            & 1
            == 0
        )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Check whether these tokens are the BPE tokenization of their concatenated bytes."""
        path = np.array([NO_TOKEN, *tokens])
        return bool(
            self.length[path[1:]].all() and self.has_arc(path[:-1], path[1:]).all()
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-empty words, returning the token ids and the per-word offsets.

        Arcs are tried longest first, backtracking at dead ends. Each prefix of a word matches only
        one path, so no position is entered twice and the running time is linear. The search is
        vectorized across words until so few remain that it is faster to finish them individually.
        """
        longest = np.append(self.spelling.longest_tokens(data, offsets), NO_TOKEN)
        # The token that ends before each byte; a word's first byte has none.
        incoming_tokens = np.full(len(data) + 1, NO_TOKEN)
        final_tokens = np.full(len(data) + 1, NO_TOKEN)
        pos, end = offsets[:-1].copy(), offsets[1:]
        token = longest[pos]
        while len(pos) > SMALL_BATCH_WORDS:
            prev_token = incoming_tokens[pos]
            is_dead_end = token == NO_TOKEN
            can_advance = self.has_arc(prev_token, token) & ~is_dead_end
            incoming_tokens[pos[is_dead_end]] = NO_TOKEN
            attempted_token = np.where(is_dead_end, prev_token, token)
            pos += self.length[attempted_token] * (
                can_advance.astype(np.int8) - is_dead_end
            )
            done = pos == end
            final_tokens[pos[done]] = token[done]
            incoming_tokens[pos[can_advance & ~done]] = token[can_advance & ~done]
            token = np.where(can_advance, longest[pos], self.shorter[attempted_token])
            pos = pos[~done]
            end = end[~done]
            token = token[~done]
        for word_state in zip(pos, end, token):
            final_tokens[word_state[1]] = self._finish(
                *word_state, longest, incoming_tokens
            )
        tokens_by_end = np.maximum(incoming_tokens, final_tokens)
        ends = np.flatnonzero(tokens_by_end != NO_TOKEN)
        return tokens_by_end[ends].astype(np.int32), ends.searchsorted(offsets, "right")

    def _finish(
        self, pos, end, token, longest: np.ndarray, incoming_tokens: np.ndarray
    ) -> int:
        """Finish tokenizing a single word and return its last token."""
        while True:
            if token == NO_TOKEN:
                prev_token, incoming_tokens[pos] = incoming_tokens[pos], NO_TOKEN
                pos = pos - self.length[prev_token]
                token = self.shorter[prev_token]
            elif not self.has_arc(incoming_tokens[pos], token):
                token = self.shorter[token]
            elif (pos := pos + self.length[token]) == end:
                return token
            else:
                incoming_tokens[pos], token = token, longest[pos]


def _assign_columns(byte_tokens: Sequence[int], merges: Sequence[Merge], size: int):
    """Return each token's column index and the width of the column range each merge removes."""
    subtree_size = [1] * size
    column = [0] * size
    widths = []
    for left, right, merged in reversed(merges):
        column[merged] = subtree_size[left]
        subtree_size[left] += subtree_size[merged]
        widths.append(subtree_size[right])
    next_column = 0
    for token in byte_tokens:
        column[token], next_column = next_column, next_column + subtree_size[token]
    for left, _, merged in merges:
        column[merged] += column[left]
    return column, widths[::-1]


def _insert_gap(gaps: array, start: int, end: int) -> array:
    lo = bisect_left(gaps, start)
    hi = bisect_right(gaps, end)
    boundaries = [
        boundary for boundary, index in ((start, lo), (end, hi)) if index % 2 == 0
    ]
    return gaps[:lo] + array(gaps.typecode, boundaries) + gaps[hi:]


def _build_byte_trie(
    labels: Mapping[int, bytes], size: int
) -> tuple[np.ndarray, ByteTrie]:
    """Return each token's longest proper prefix among the tokens, and the byte trie."""
    token_by_label = {label: token for token, label in labels.items()}
    next_bytes = defaultdict(set)
    for label in token_by_label:
        for depth, byte in enumerate(label):
            next_bytes[label[:depth]].add(byte)
    num_slots = 2 + sum(
        max(child_bytes) - min(child_bytes) + 1 for child_bytes in next_bytes.values()
    )
    base = [0] * num_slots
    parent = [-1] * num_slots
    token = [NO_TOKEN] * num_slots
    longest_prefix = np.full(size, NO_TOKEN)
    queue = [(b"", 0)]
    next_slot = 1
    for prefix, node in queue:
        if child_bytes := next_bytes.get(prefix):
            base[node] = next_slot - min(child_bytes)
            next_slot = base[node] + max(child_bytes) + 1
        for byte in child_bytes or ():
            child, label = base[node] + byte, prefix + bytes([byte])
            parent[child], token[child] = node, token_by_label.get(label, token[node])
            if label in token_by_label:
                longest_prefix[token_by_label[label]] = token[node]
            queue.append((label, child))
    return longest_prefix, ByteTrie(
        *(np.array(table, np.int32) for table in (base, parent, token))
    )


def _merges_to_ids(
    vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
):
    seen = {bytes([byte]) for byte in range(256)}
    if not seen <= vocabulary.keys():
        raise InputError("the vocabulary must have a token for every byte")
    for left, right in merges:
        merged = left + right
        if (
            left not in seen
            or right not in seen
            or merged in seen
            or merged not in vocabulary
        ):
            raise InputError(
                f"{left!r} + {right!r} does not make a new token from earlier ones"
            )
        seen.add(merged)
        yield vocabulary[left], vocabulary[right], vocabulary[merged]


def compile_merges(
    vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> TokenAutomaton:
    """Build the token automaton by applying each merge in priority order."""
    merge_ids = list(_merges_to_ids(vocabulary, merges))
    size = max(vocabulary.values()) + 2
    labels = {vocabulary[bytes([byte])]: bytes([byte]) for byte in range(256)}
    column, widths = _assign_columns(list(labels), merge_ids, size)
    gaps = [array("H" if size < 1 << 16 else "I")]
    target = [START_STATE] * size
    for (left, right, merged), width in zip(merge_ids, widths):
        state_gaps = gaps[target[left]]
        has_path = not bisect_right(state_gaps, column[right]) & 1
        if has_path and left in labels and right in labels:
            labels[merged], target[merged] = labels[left] + labels[right], target[right]
            target[left] = len(gaps)
            gaps.append(_insert_gap(state_gaps, column[right], column[right] + width))

    # Drop unreachable states; most copies were superseded by later ones.
    row_offsets = {state: row * size for row, state in enumerate(sorted(set(target)))}
    index_dtype = np.min_scalar_type(len(row_offsets) * size)
    return TokenAutomaton(
        np.concatenate(
            [
                np.array(gaps[state], index_dtype) + offset
                for state, offset in row_offsets.items()
            ]
        ),
        np.array([row_offsets[state] for state in target], index_dtype),
        np.array(column, index_dtype),
        np.array([len(labels.get(token, b"")) for token in range(size)]),
        *_build_byte_trie(labels, size),
    )
