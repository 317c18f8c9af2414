"""SentencePiece tokenization of Arrow arrays, encoding each distinct word only once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from encore.llm.batches import (
    byte_array,
    flatten_bytes,
    memoised_flat_map,
    slice_by_bytes,
)

SPACE_MARK = "\u2581"


class PieceModel(NamedTuple):
    """A SentencePiece model, its piece bytes by id, and whether pieces respect word boundaries."""

    processor: SentencePieceProcessor
    labels: pa.Array
    keeps_words_apart: bool


@lru_cache(maxsize=1)
def load_piece_model(content: bytes) -> PieceModel:
    processor = SentencePieceProcessor(model_proto=content)

    def get_piece_bytes(piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(SPACE_MARK, " ").encode()

    labels = list(map(get_piece_bytes, range(processor.get_piece_size())))
    respects_word_boundaries = not any(b" " in label.lstrip(b" ") for label in labels)
    return PieceModel(
        processor, pa.array(labels, pa.large_binary()), respects_word_boundaries
    )


def _split_words(model: PieceModel, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces, returning the words and each text's word offsets."""
    data, offsets = flatten_bytes(texts)
    is_space = data == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1] & model.keeps_words_apart
    # The model would treat a lone trailing space as empty text, so keep it with the previous word.
    is_word_start[offsets - 1], is_word_start[offsets] = False, True
    boundaries = np.flatnonzero(is_word_start)
    return byte_array(boundaries, data), boundaries.searchsorted(offsets)


def encode_pieces(model: PieceModel, texts: pa.Array) -> Iterator[pa.ListArray]:
    """Yield the token ids for each `slice_by_bytes` chunk of `texts`.

    Each text must already start with the prefix space that the model adds.
    """

    def encode(words: pa.Array) -> pa.ListArray:
        unprefixed = [word[1:].decode() for word in words.to_pylist()]
        return pa.array(
            model.processor.encode(unprefixed, num_threads=1), pa.list_(pa.int32())
        )

    return memoised_flat_map(
        [_split_words(model, chunk) for chunk in slice_by_bytes(texts)], encode
    )
