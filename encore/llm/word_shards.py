"""Split a corpus into dictionary-encoded word shards, each with a small local dictionary.

Global word IDs can then be attached by joining on those dictionaries, so the vocabulary never has
to fit on one machine. Each shard has a bounded token count, regardless of document boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import (
    SLICE_BYTES,
    Batches,
    flatten_bytes,
    list_array,
    map_batches,
)
from encore.llm.frames import LARGE_ROW_PARQUET_OPTIONS
from encore.storage.scratch import materialize

# BLANKS delimit words. BREAKS delimit segments, and phrases never span segments.
BLANKS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
IN_WORD, BLANK, BREAK = range(3)

_BYTE_CLASSES = np.array(
    [BREAK * (byte in BREAKS) + (byte in BLANKS) for byte in range(256)], np.uint8
)
_SHARD_SCHEMA = "carried int, codes binary, entries array<struct<lang: string, word: string, n: bigint>>"


def _iter_windows(data: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and byte classes of windows that each end just after a delimiter."""
    start, width = 0, size
    while start < len(data):
        byte_classes = _BYTE_CLASSES.take(data[start : start + width])
        if length := len(byte_classes.tobytes().rstrip(bytes([IN_WORD]))):
            yield start, byte_classes[:length]
        start = start + length
        width = size if length else 2 * width


def _tokenize_batch(
    batch: pa.RecordBatch, lang_to_id: dict[str, int], window: int
) -> Batches:
    """Yield batches of lowercased `word` tokens and `lang` IDs. Each break becomes an empty word."""
    data, offsets = flatten_bytes(batch["text"])
    lang_ids = np.array(
        [
            lang_to_id.setdefault(lang, len(lang_to_id))
            for lang in batch["lang"].to_pylist()
        ]
    )
    for start, byte_classes in _iter_windows(data, window):
        in_word = byte_classes == IN_WORD
        delimiters = np.flatnonzero(~in_word)
        word_ends = delimiters - np.arange(len(delimiters))
        token_counts = (np.diff(word_ends, prepend=0) > 0).astype(int) + (
            byte_classes[delimiters] == BREAK
        )
        token_offsets = np.append(0, word_ends.repeat(token_counts)).astype(np.int32)
        word_bytes = data[start : start + len(byte_classes)][in_word].tobytes().lower()
        buffers = [None, pa.py_buffer(token_offsets), pa.py_buffer(word_bytes)]
        token_lang_ids = lang_ids[
            offsets.searchsorted(start + delimiters, "right") - 1
        ].repeat(token_counts)
        words = pa.Array.from_buffers(pa.string(), len(token_lang_ids), buffers)
        yield pa.record_batch({"lang": token_lang_ids, "word": words})


def _encode_shard(
    tokens: pa.RecordBatch, overlap_count: int, lang_to_id: dict[str, int]
) -> pa.RecordBatch:
    words = tokens["word"].dictionary_encode()
    terms = pa.array(
        tokens["lang"].to_numpy() << 32 | words.indices.to_numpy()
    ).dictionary_encode()
    codes = terms.indices.to_numpy()
    distinct_terms = terms.dictionary.to_numpy()
    entries = {
        "lang": pa.array(list(lang_to_id)).take(distinct_terms >> 32),
        "word": words.dictionary.take(distinct_terms & 0xFFFFFFFF),
        "n": np.bincount(codes[overlap_count:], minlength=len(distinct_terms)),
    }
    return pa.record_batch(
        {
            "carried": pa.array([overlap_count], pa.int32()),
            "codes": [codes.tobytes()],
            "entries": list_array([0, len(distinct_terms)], entries),
        }
    )


def _iter_shards(batches: Batches, shard_tokens: int, overlap: int) -> Batches:
    lang_to_id = {}
    buffer = []
    overlap_count = 0
    token_count = 0
    for batch in batches:
        for tokens in _tokenize_batch(
            batch, lang_to_id, min(SLICE_BYTES, shard_tokens)
        ):
            buffer.append(tokens)
            if (token_count := token_count + len(tokens)) >= shard_tokens:
                shard = pa.concat_batches(buffer)
                buffer = [shard.take(np.arange(len(shard))[-overlap:])]
                yield _encode_shard(shard, overlap_count, lang_to_id)
                overlap_count, token_count = len(buffer[0]), 0
    if token_count:
        yield _encode_shard(pa.concat_batches(buffer), overlap_count, lang_to_id)


def build_word_shards(
    documents: DataFrame, shard_tokens: int, overlap: int
) -> DataFrame:
    """Materialize one row per `shard`, with tokens stored as 32-bit `codes` indexing `entries`.

    Each entry has a `lang`, a `word` and its count `n`; an empty word marks a break. The first
    `carried` codes repeat up to `overlap` tokens from the previous shard and are not counted.
    """
    texts = documents.select(
        F.expr("make_valid_utf8(coalesce(string(lang), 'und')) AS lang"),
        F.concat(F.make_valid_utf8(F.coalesce("text", F.lit(""))), F.lit("\n")).alias(
            "text"
        ),
    )
    split_into_shards = partial(
        _iter_shards, shard_tokens=shard_tokens, overlap=overlap
    )
    shards = map_batches(texts, split_into_shards, _SHARD_SCHEMA).withColumn(
        "shard", F.monotonically_increasing_id()
    )
    return materialize(shards, LARGE_ROW_PARQUET_OPTIONS)
