"""Lossless counting quotient filters over packed word ids (based on Pandey et al., 2017).

A phrase's word ids are packed into a key of up to 128 bits, which is permuted to distribute keys
uniformly. The leading bits (the quotient) are stored implicitly: one bitmap marks the occupied
quotients, and another marks the end of each quotient's run of remainders. The remainder holds all
other bits and the permutation is invertible, so phrases never collide and can always be decoded.

Filters are built and merged in bulk and never updated, so they need no empty slots.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from encore.llm.batches import run_boundaries
from encore.llm.hashing import FIRST, SECOND, mix64

MAX_KEY_BITS = 128


def _low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return values & np.uint64((1 << bits) - 1)


def _permute_bits(
    values: np.ndarray, bits: int, factor1: int, factor2: int
) -> np.ndarray:
    """Apply a multiply-xorshift-multiply permutation with two odd factors.

    The xorshift is self-inverse, so passing the factors' modular inverses in reverse order inverts
    the permutation.
    """
    values = _low_bits(values * np.uint64(factor1), bits)
    return _low_bits(
        (values ^ values >> np.uint64((bits + 1) // 2)) * np.uint64(factor2), bits
    )


def _to_bytes(values: np.ndarray, bits: int) -> bytes:
    return (
        values.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : -(-bits // 8)]
        .T.tobytes()
    )


def _from_bytes(data: bytes, count: int) -> np.ndarray:
    padded = np.zeros((count, 8), np.uint8)
    for i, byte_plane in enumerate(
        np.frombuffer(data, np.uint8).reshape(-1, max(count, 1))
    ):
        padded[:, i] = byte_plane
    return padded.view("<u8").ravel()


def _set_bit_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool))


class KeyCounts(NamedTuple):
    """Sorted, distinct permuted keys and their counts. Each key is split into a head and a tail."""

    head_bits: int
    tail_bits: int
    heads: np.ndarray
    tails: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_phrases(cls, ids: Sequence[np.ndarray], id_bits: int) -> KeyCounts:
        """Count phrases, given one array of unsigned word ids per position in the phrase."""
        heads = tails = np.zeros(len(ids[0]), np.uint64)
        head_bits = min(len(ids) * id_bits, 64)
        shift = np.uint64(id_bits)
        for num_packed, column in enumerate(ids, start=1):
            if num_packed * id_bits > 64:
                tails = tails << shift | heads >> np.uint64(64 - id_bits)
            heads = heads << shift | column
        heads = _permute_bits(heads ^ mix64(tails), head_bits, FIRST, SECOND)
        counts = np.ones(len(heads), np.uint64)
        return cls(
            head_bits, len(ids) * id_bits - head_bits, heads, tails, counts
        )._added_up()

    @classmethod
    def merged(cls, partial_counts: Iterable[KeyCounts]) -> KeyCounts:
        """Sum partial counts with the same key width. A stable sort merges their sorted runs."""
        head_bits, tail_bits, *columns = zip(*partial_counts)
        return cls(head_bits[0], tail_bits[0], *map(np.concatenate, columns))._added_up(
            "stable"
        )

    def _added_up(self, sort_kind: str | None = None) -> KeyCounts:
        ordered = self.taken(self.heads.argsort(kind=sort_kind))
        is_run_start = np.ones(len(self.heads), bool)
        is_run_start[1:] = ordered.heads[1:] != ordered.heads[:-1]
        if (~is_run_start[1:] & (ordered.tails[1:] != ordered.tails[:-1])).any():
            ordered = ordered.taken(np.lexsort((ordered.tails, ordered.heads)))
            is_run_start[1:] |= ordered.tails[1:] != ordered.tails[:-1]
        starts = np.flatnonzero(is_run_start)
        return ordered.taken(starts)._replace(
            counts=np.add.reduceat(ordered.counts, starts)
        )

    def taken(self, indexer: np.ndarray | slice) -> KeyCounts:
        return KeyCounts(*self[:2], *(column[indexer] for column in self[2:]))

    def cut(self, bits: int) -> Iterator[tuple[int, KeyCounts]]:
        """Partition by a `bits`-bit key prefix. Yield (prefix, counts) with the prefix stripped."""
        suffix_bits = self.head_bits - bits
        prefixes = self.heads >> np.uint64(suffix_bits)
        stripped = self._replace(
            head_bits=suffix_bits, heads=_low_bits(self.heads, suffix_bits)
        )
        for start, end in pairwise(run_boundaries(prefixes)):
            yield int(prefixes[start]), stripped.taken(slice(start, end))

    def phrases(self, prefix: int, length: int, id_bits: int) -> np.ndarray:
        """Decode each key into a row of word ids, given the prefix stripped by `cut`."""
        bits = min(length * id_bits, 64)
        shift = np.uint64(id_bits)
        inverses = (pow(int(factor), -1, 1 << 64) for factor in (SECOND, FIRST))
        heads = _permute_bits(
            self.heads | np.uint64(prefix << self.head_bits), bits, *inverses
        )
        heads = _low_bits(heads ^ mix64(self.tails), bits)
        tails = self.tails
        ids = []
        for _ in range(length):
            ids.append(_low_bits(heads, id_bits))
            heads = heads >> shift | tails << np.uint64(64 - id_bits)
            tails = tails >> shift
        return np.column_stack(ids[::-1])


class QuotientFilter(NamedTuple):
    """Compact encoding of a non-empty `KeyCounts`. Only `repeated` keys have a `counters` entry."""

    quotient_bits: int
    remainder_bits: int
    tail_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    tails: bytes
    repeated: bytes
    counters: bytes

    @classmethod
    def of(cls, key_counts: KeyCounts) -> QuotientFilter:
        quotient_bits = min(len(key_counts.heads).bit_length(), key_counts.head_bits)
        remainder_bits = key_counts.head_bits - quotient_bits
        quotients = (key_counts.heads >> np.uint64(remainder_bits)).view(np.int64)
        occupied = np.zeros(1 << quotient_bits, bool)
        repeated = key_counts.counts > 1
        occupied[quotients] = True
        return cls(
            quotient_bits,
            remainder_bits,
            key_counts.tail_bits,
            np.packbits(occupied).tobytes(),
            np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
            _to_bytes(_low_bits(key_counts.heads, remainder_bits), remainder_bits),
            _to_bytes(key_counts.tails, key_counts.tail_bits),
            np.packbits(repeated).tobytes(),
            _to_bytes(
                key_counts.counts[repeated], int(key_counts.counts.max()).bit_length()
            ),
        )

    def tally(self) -> KeyCounts:
        """Decode all keys and counts. The k-th occupied quotient's run ends at the k-th run end."""
        run_lengths = np.diff(_set_bit_positions(self.run_ends), prepend=-1)
        quotients = (
            _set_bit_positions(self.occupied).view(np.uint64).repeat(run_lengths)
        )
        size = len(quotients)
        repeated = _set_bit_positions(self.repeated)
        heads = quotients << np.uint64(self.remainder_bits) | _from_bytes(
            self.remainders, size
        )
        counts = np.ones(size, np.uint64)
        counts[repeated] = _from_bytes(self.counters, len(repeated))
        head_bits = self.quotient_bits + self.remainder_bits
        return KeyCounts(
            head_bits, self.tail_bits, heads, _from_bytes(self.tails, size), counts
        )
