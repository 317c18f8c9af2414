"""Byte-level BPE encoding and decoding of text columns, driven by a tokenization automaton."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.llm.automaton import TokenAutomaton, compile_merges
from encore.llm.batches import (
    flatten_bytes,
    list_array,
    map_column,
    counts_to_offsets,
    slice_by_bytes,
    struct_array,
)
from encore.llm.words import character_classes, find_word_starts
from encore.storage.locations import Location, PathLike

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Tokenizer files map these bytes to the same code point. Other bytes are remapped from U+0100 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Bytes of text per encoding pass. Each distinct word is encoded once per pass.
BYTES_PER_PASS = 8 << 20


class Vocabulary(NamedTuple):
    """A compiled tokenizer: the automaton, the added tokens that bypass it, and token bytes by id.

    Includes the pre-tokenizer's character classes so that all tasks split text consistently.
    """

    automaton: TokenAutomaton
    added: dict[str, int]
    labels: pa.Array
    classes: np.ndarray


def _find_unsupported_options(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    checks = {
        "model": model.get("type", "BPE") != "BPE",
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in options},
        **{
            flag: any(token[flag] for token in config["added_tokens"]) for flag in flags
        },
    }
    return [name for name, is_unsupported in checks.items() if is_unsupported]


@lru_cache(maxsize=1)
def compile_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Compile a byte-level BPE tokenizer from JSON in the `tokenizers` library format."""
    config = json.loads(tokenizer_json)
    if unsupported := _find_unsupported_options(config):
        raise InputError(
            f"not a plain byte-level BPE tokenizer: see its {', '.join(unsupported)}"
        )
    non_printable_bytes = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    code_point_to_byte = dict(enumerate(non_printable_bytes, start=0x100))

    def to_bytes(token: str) -> bytes:
        return token.translate(code_point_to_byte).encode("latin-1")

    model = config["model"]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_to_id = {
        to_bytes(token): token_id
        for token, token_id in model["vocab"].items()
        if token not in added_tokens
    }
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    automaton = compile_merges(
        token_to_id, [(to_bytes(left), to_bytes(right)) for left, right in merge_pairs]
    )
    labels = {token_id: label for label, token_id in token_to_id.items()}
    labels |= {token_id: content.encode() for content, token_id in added_tokens.items()}
    label_array = pa.array(
        [labels.get(token_id, b"") for token_id in range(max(labels) + 1)],
        pa.large_binary(),
    )
    return Vocabulary(automaton, added_tokens, label_array, character_classes())


def _pre_tokenize(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words and the word count per text. An added token counts as one word."""
    data, offsets = flatten_bytes(texts)
    longest_first = sorted(map(str.encode, vocabulary.added), key=len, reverse=True)
    added_token_pattern = re.compile(
        b"|".join(map(re.escape, longest_first)) or b"(?!)"
    )
    matches = (
        match
        for text_span in pairwise(offsets)
        for match in added_token_pattern.finditer(data, *text_span)
    )
    match_bounds = np.array(
        [bound for match in matches for bound in match.span()], np.int64
    )
    starts = find_word_starts(
        data, np.concatenate([offsets, match_bounds]), vocabulary.classes
    )
    if len(match_bounds):
        in_added_token = (
            match_bounds.searchsorted(starts, "left")
            & match_bounds.searchsorted(starts, "right")
            & 1
        )
        starts = np.union1d(starts[in_added_token == 0], match_bounds[::2])
    buffers = [
        None,
        pa.py_buffer(np.int32(np.append(starts, len(data)))),
        pa.py_buffer(data),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return words, np.diff(starts.searchsorted(offsets))


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> Iterator[pa.ListArray]:
    """Yield the token ids for each slice of `texts` produced by `slice_by_bytes`."""
    words, word_counts = zip(
        *(_pre_tokenize(text_slice, vocabulary) for text_slice in slice_by_bytes(texts))
    )
    # Put added tokens first in the dictionary so that they can bypass the automaton.
    added_tokens = pa.array([b"", *vocabulary.added], pa.binary())
    dict_encoded = pa.chunked_array([added_tokens, *words]).dictionary_encode()
    indices = np.concatenate([chunk.indices for chunk in dict_encoded.chunks])[
        len(added_tokens) :
    ]
    distinct_words = dict_encoded.chunks[-1].dictionary[len(added_tokens) :]

    tokens, token_offsets = vocabulary.automaton.encode(*flatten_bytes(distinct_words))
    added_token_ids = pa.array(
        [[], *([token_id] for token_id in vocabulary.added.values())],
        pa.list_(pa.int32()),
    )
    ids_by_word = pa.concat_arrays([added_token_ids, list_array(token_offsets, tokens)])
    for slice_indices, words_per_text in zip(
        np.split(indices, np.cumsum(list(map(len, words)))), word_counts
    ):
        ids = ids_by_word.take(slice_indices)
        yield list_array(
            ids.offsets.to_numpy()[counts_to_offsets(words_per_text)], ids.values
        )


def _decode(labels: pa.Array, token_ids: pa.ListArray) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    data, token_offsets = flatten_bytes(
        labels.take(pa.array(ids, mask=(ids < 0) | (ids >= len(labels))))
    )
    text_offsets = token_offsets[
        counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    ]
    texts = (data[start:end].tobytes() for start, end in pairwise(text_offsets))
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def resolve_tokenizer_file(
    spark: SparkSession, path: PathLike | None, default_filename: str
) -> Location:
    """Resolve `path`, falling back to `default_filename` in the local TOKENIZER_DIR directory."""
    if path is not None:
        return Location(spark, path)
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError("name a tokenizer file, or set TOKENIZER_DIR")
    return Location(
        spark,
        f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{default_filename}",
    )


class Tokenizer:
    """Column functions that give the same results as the `tokenizers` library.

    `path` is a byte-level BPE file and defaults to `byte_bpe_50k.json` in the local TOKENIZER_DIR
    directory. It is compiled once and broadcast; table size depends only on the vocabulary. Texts
    are encoded in full, without truncation, padding or inserted special tokens. An added token's
    string is encoded as that token wherever it appears in a text.

    Rows are processed independently with no shuffle, so duplicate rows, empty tables and extra
    columns need no special handling. Null text is treated as empty, and invalid UTF-8 as U+FFFD.
    """

    def __init__(self, spark: SparkSession, path: PathLike | None = None) -> None:
        vocabulary = compile_vocabulary(
            resolve_tokenizer_file(spark, path, DEFAULT_TOKENIZER).read_text()
        )
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def _from_ids(
        self, text: Column, postprocess: Callable, result_type: str
    ) -> Column:
        vocabulary = self._vocabulary

        def transform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for texts in slice_by_bytes(batch, limit=BYTES_PER_PASS):
                    for ids in encode_texts(vocabulary.value, texts):
                        yield postprocess(vocabulary.value.labels, ids)

        return map_column(F.make_valid_utf8(text), transform, result_type)

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token ids."""
        return self._from_ids(text, lambda _, ids: ids, "array<int>")

    def count(self, text: Column) -> Column:
        """Count the tokens in a text. The ids never leave the Python worker."""
        return self._from_ids(
            text, lambda _, ids: ids.value_lengths().cast(pa.int64()), "bigint"
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in one pass, returning a struct of `token_ids` and `decoded`."""
        return self._from_ids(
            text,
            lambda labels, ids: struct_array(
                token_ids=ids, decoded=_decode(labels, ids)
            ),
            "struct<token_ids: array<int>, decoded: string>",
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to text by concatenating their bytes, skipping nulls and unknown ids."""
        vocabulary = self._vocabulary

        def transform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (_decode(vocabulary.value.labels, batch) for batch in batches)

        return map_column(token_ids, transform, "string")
