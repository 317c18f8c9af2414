"""Compact fingerprints of operator outputs, for comparing runs without transferring the outputs."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import (
    Batches,
    map_column,
    map_to_rows,
    slice_by_bytes,
    struct_array,
)
from encore.llm.chat import parse_turns, unescape

_CONVERSATION_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string,"
    " loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)
_TOKEN_DIGEST_SCHEMA = (
    "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["transcript"])
        for role, text in parse_turns(part["transcript"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["transcript"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_conversations(batches: Batches) -> Iterator[tuple]:
    sliced = (
        rows for batch in batches for rows in slice_by_bytes(batch, batch["transcript"])
    )
    parts = (part for rows in sliced for part in rows.to_pylist())
    return (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests of the turns and loss span text in transcripts.

    SHA-256 is sequential, so a conversation's parts are streamed in order through a single task.
    """
    by_conversation = transcripts.repartition("conv_id")
    ordered = by_conversation.sortWithinPartitions("conv_id", F.asc_nulls_last("part"))
    return map_to_rows(ordered, _digest_conversations, _CONVERSATION_DIGEST_SCHEMA)


def _digest_tokens(batches: Iterator[pa.StructArray]) -> Iterator[pa.StructArray]:
    for batch in batches:
        ids = [row.values.to_numpy().astype("<u4") for row in batch.field("token_ids")]
        texts = [text.as_buffer() for text in batch.field("decoded")]
        yield struct_array(
            n_tokens=[len(row) for row in ids],
            ids_sha256=[sha256(row).hexdigest() for row in ids],
            decoded_sha256=[sha256(text).hexdigest() for text in texts],
        )


def token_digests(round_trip: Column) -> Column:
    """Count tokens and hash the 32-bit ids and decoded text of a `Tokenizer.round_trip` column."""
    return map_column(round_trip, _digest_tokens, _TOKEN_DIGEST_SCHEMA)
