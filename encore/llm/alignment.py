"""Align the byte-level BPE (A) and SentencePiece (B) tokenizations of a text.

Both tokenizers first encode the whole text. An anchor is a byte offset where both have a token
boundary followed by a token with a leading space. Anchors split the two id sequences into windows,
usually one word each. A window's alignment depends only on its ids, so it is computed once for
each distinct pair of id tuples, and the window alignments are then concatenated.

An alignment is a path with one step per pair of overlapping tokens. Each step records whether the A
token, the B token or both end there. A step where both end closes a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from encore.llm.batches import (
    byte_array,
    flatten_bytes,
    flat_lists,
    interleave_runs,
    list_array,
    map_column,
    memoised_flat_map,
    counts_to_offsets,
    slice_by_bytes,
    struct_array,
)
from encore.llm.bpe import (
    BYTES_PER_PASS,
    DEFAULT_TOKENIZER,
    Vocabulary,
    compile_vocabulary,
    encode_texts,
    resolve_tokenizer_file,
)
from encore.llm.pieces import PieceModel, encode_pieces, load_piece_model
from encore.storage.locations import PathLike

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"
A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

_ALIGNMENT_SCHEMA = (
    "struct<a_ids: array<int>, b_ids: array<int>,"
    " groups: array<struct<a_end: int, b_end: int>>, links: array<struct<a: int, b: int>>>"
)


class _TokenMetadata(NamedTuple):
    """Each token's bytes, byte length and leading-space flag, indexed by token id."""

    labels: pa.Array
    lengths: np.ndarray
    is_marked: np.ndarray

    @classmethod
    def of(cls, labels: pa.Array) -> _TokenMetadata:
        has_leading_space = pc.starts_with(labels, " ").to_numpy(zero_copy_only=False)
        return cls(labels, pc.binary_length(labels).to_numpy(), has_leading_space)

    def spells(self, tokens: pa.ListArray, texts: pa.Array) -> np.ndarray:
        """Check whether each text's tokens decode to exactly its original bytes."""
        ids, offsets = flat_lists(tokens)
        data, byte_offsets = flatten_bytes(self.labels.take(ids))
        decoded = byte_array(byte_offsets[offsets], data)
        return pc.equal(decoded, texts.cast(pa.binary())).to_numpy(zero_copy_only=False)


def _mask_token_lists(tokens: pa.ListArray, keep_mask: np.ndarray) -> pa.ListArray:
    ids, offsets = flat_lists(tokens)
    counts = np.diff(offsets)
    return list_array(
        counts_to_offsets(counts * keep_mask), ids[keep_mask.repeat(counts)]
    )


def _build_window_keys(
    sides: list[_TokenMetadata], tokens: list[pa.ListArray]
) -> tuple[pa.Array, np.ndarray]:
    """Return each window's key (A ids, then bitwise-inverted B ids) and the per-text offsets."""
    (a_ids, a_offsets), (b_ids, _) = map(flat_lists, tokens)
    candidate_indices, candidate_offsets = [], []
    for metadata, ids in zip(sides, (a_ids, b_ids)):
        candidate_indices.append(
            np.append(np.flatnonzero(metadata.is_marked.take(ids)), len(ids))
        )
        candidate_offsets.append(
            counts_to_offsets(metadata.lengths.take(ids))[candidate_indices[-1]]
        )
    boundary_counts = np.zeros(candidate_offsets[0][-1] + 1, np.int8)
    for offsets in candidate_offsets:
        boundary_counts[offsets] += 1
    a_anchors, b_anchors = (
        indices[boundary_counts[offsets] == 2]
        for indices, offsets in zip(candidate_indices, candidate_offsets)
    )
    keys = interleave_runs(a_ids, a_anchors, ~b_ids, b_anchors)
    return byte_array(
        keys.itemsize * (a_anchors + b_anchors), keys
    ), a_anchors.searchsorted(a_offsets)


def _window_paths(sides: list[_TokenMetadata], keys: pa.Array) -> pa.ListArray:
    """Compute each window's alignment path from its token ids alone."""
    data, offsets = flatten_bytes(keys)
    ids = data.view(np.int32)
    is_a = ids >= 0
    a_ends = counts_to_offsets(sides[0].lengths.take(ids[is_a]))
    b_ends = counts_to_offsets(sides[1].lengths.take(~ids[~is_a]))
    end_flags = np.zeros(a_ends[-1] + 1, np.int8)
    end_flags[a_ends[1:]] = A_ENDS
    end_flags[b_ends[1:]] += B_ENDS
    boundaries = np.flatnonzero(end_flags)
    window_ends = a_ends[counts_to_offsets(is_a)[offsets // ids.itemsize]]
    return list_array(
        boundaries.searchsorted(window_ends, "right"), end_flags[boundaries]
    )


def _paths_to_alignments(
    tokens: list[pa.ListArray], paths: pa.ListArray
) -> pa.StructArray:
    """Convert each text's alignment path to groups and links."""
    steps, offsets = flat_lists(paths)
    token_indices = {}
    for name, flag, token_lists in zip("ab", (A_ENDS, B_ENDS), tokens):
        is_token_end = steps & flag > 0
        text_starts = token_lists.offsets.to_numpy()[:-1].repeat(np.diff(offsets))
        token_indices[name] = (
            is_token_end.cumsum(dtype=np.int32) - is_token_end - text_starts
        )
    group_end_steps = np.flatnonzero(steps == BOTH_END)
    group_ends = {
        f"{name}_end": indices[group_end_steps] + 1
        for name, indices in token_indices.items()
    }
    return struct_array(
        a_ids=tokens[0],
        b_ids=tokens[1],
        groups=list_array(group_end_steps.searchsorted(offsets), group_ends),
        links=list_array(offsets, token_indices),
    )


def align_texts(
    a: Vocabulary, b: PieceModel, texts: pa.Array
) -> Iterator[pa.StructArray]:
    """Return alignments per `slice_by_bytes` slice. Texts must be empty or start with a space."""
    sides = [_TokenMetadata.of(a.labels), _TokenMetadata.of(b.labels)]
    validated_tokens = []
    for text_slice, *tokens in zip(
        slice_by_bytes(texts), encode_texts(a, texts), encode_pieces(b, texts)
    ):
        is_lossless = sides[0].spells(tokens[0], text_slice) & sides[1].spells(
            tokens[1], text_slice
        )
        validated_tokens.append(
            [_mask_token_lists(token_lists, is_lossless) for token_lists in tokens]
        )
    windows = [_build_window_keys(sides, tokens) for tokens in validated_tokens]
    return map(
        _paths_to_alignments,
        validated_tokens,
        memoised_flat_map(windows, partial(_window_paths, sides)),
    )


class Aligner:
    """Aligns a byte-level BPE file `a` with a SentencePiece model `b` that adds a leading space.

    They default to `byte_bpe_50k.json` and `piece_bpe_32k.model` in the local directory set by
    TOKENIZER_DIR. Both are broadcast, and their size depends only on their vocabularies.
    """

    def __init__(
        self, spark: SparkSession, a: PathLike | None = None, b: PathLike | None = None
    ) -> None:
        vocabulary = compile_vocabulary(
            resolve_tokenizer_file(spark, a, DEFAULT_TOKENIZER).read_text()
        )
        model = resolve_tokenizer_file(spark, b, DEFAULT_PIECE_MODEL).read_bytes()
        self._tokenizers = spark.sparkContext.broadcast(
            (vocabulary._replace(added={}), model)
        )

    def align(self, text: Column) -> Column:
        """Return a struct of `a_ids`, `b_ids`, `groups` and `links` for the space-prefixed text.

        A group ends at each shared token boundary and holds the cumulative token count of each side
        (`a_end`, `b_end`). A link holds the zero-based indices `a` and `b` of two tokens whose
        bytes overlap. No special tokens are added, and any in the input are treated as plain text.

        All four are empty if the text is null, empty or invalid UTF-8, or if either tokenizer fails
        to round-trip it exactly. Very long texts are aligned whole, using about 60 times their size
        in memory. Rows are processed independently, so duplicate rows, empty tables and other
        columns need no special handling.
        """
        tokenizers = self._tokenizers

        def transform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary, model = tokenizers.value
            for batch in batches:
                for texts in slice_by_bytes(batch.fill_null(""), limit=BYTES_PER_PASS):
                    yield from align_texts(vocabulary, load_piece_model(model), texts)

        prefixed_text = F.when(
            text != "", F.concat(F.lit(" "), F.try_validate_utf8(text))
        )
        return map_column(prefixed_text, transform, _ALIGNMENT_SCHEMA)
