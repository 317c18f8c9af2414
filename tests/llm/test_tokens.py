import itertools
import json
import math
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.llm.automaton import compile_merges
from encore.llm.batches import flatten_bytes
from encore.llm.bpe import (
    DEFAULT_TOKENIZER,
    Tokenizer,
    compile_vocabulary,
    encode_texts,
)
from encore.llm.token_counts import (
    length_histogram,
    length_percentiles,
    truncated_totals,
)
from encore.llm.words import character_classes, find_word_starts
from tests.llm.support import documents, generate_text
from tests.support import in_order, rows_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  b   c\n\n d\t\te \r\n",
    "I'm sure they'll've DON'T ''s",
    "a<|endoftext|> b <|endoftext|><|endoftext|> <|endoftext",
    "|> ends in the next text",
    "日本語 😀👩\u200d👩\u200d👧 e\u0301 ٣½² \x00\x1c\x1f\x85\u00a0\u180e\u2003\u200b\ufeff\ufffd x",
    "a" * 20_001,
    "=" * 999 + " " * 999 + "0" * 999,
    generate_text(20_000, 1),
]


@pytest.fixture(scope="module")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return tokenizers.Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from([*"  \n''stmdé1.", "re", "ve", "l"])).map("".join)
    )
)
def test_word_boundaries_match_pretokenizer_regex(texts):
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    spans = itertools.pairwise(
        [*find_word_starts(data, offsets, character_classes()), len(data)]
    )
    words = [data[start:end].tobytes().decode() for start, end in spans]
    assert words == [word for text in texts for word in regex.findall(pattern, text)]


def test_encoding_matches_tokenizers_library_across_code_points(tokenizer_dir, library):
    vocabulary = compile_vocabulary((tokenizer_dir / DEFAULT_TOKENIZER).read_text())
    # Unicode planes 4-13 are unassigned and 15-16 are private use, so sampling them is enough.
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)]
    characters = list(map(chr, [*code_points, *range(0x40000, 0x110000, 997)]))
    texts = [
        "".join(f"a{char}'s1{char} " for char in characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    ids = [
        row
        for batch in encode_texts(vocabulary, pa.array(texts))
        for row in batch.to_pylist()
    ]
    expected = library.encode_batch_fast(texts, add_special_tokens=False)
    assert [i for i, encoding in enumerate(expected) if ids[i] != encoding.ids] == []


def apply_bpe_merges(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        i = 0
        while i < len(tokens):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = [b"".join(pair)]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_bpe_merges(seed):
    rng = random.Random(seed)
    known_tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(known_tokens), rng.choice(known_tokens)
        if len(merged := b"".join(pair)) <= 6 and merged not in known_tokens:
            known_tokens.append(merged)
            merges.append(pair)
    vocabulary = [bytes([byte]) for byte in range(256)] + known_tokens[2:]
    rng.shuffle(vocabulary)
    ids = {token: i for i, token in enumerate(vocabulary)}
    automaton = compile_merges(ids, merges)
    words = [
        *map(bytes, itertools.product(b"ab", repeat=8)),
        bytes(rng.choices(b"ab", k=500)),
    ]
    encoded, offsets = automaton.encode(*flatten_bytes(pa.array(words)))
    for word, (start, end) in zip(words, itertools.pairwise(offsets), strict=True):
        assert [vocabulary[token] for token in encoded[start:end]] == apply_bpe_merges(
            word, merges
        )
    for tokens in map(list, itertools.product(known_tokens, repeat=2)):
        is_canonical = apply_bpe_merges(b"".join(tokens), merges) == tokens
        assert automaton.accepts([ids[token] for token in tokens]) == is_canonical


def test_encode_matches_tokenizers_library_and_decode_round_trips(
    spark, tokenizer, library
):
    rng = random.Random(0)
    pieces = [library.decode([token]) for token in range(50_256)]
    random_texts = [
        "".join(rng.choices(pieces, k=200)).replace(" ", sep) for sep in ["", " "] * 100
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4], *random_texts, "\n".join(pieces)]
        )
    )
    encoded_df = documents(spark, rows).withColumn(
        "ids", tokenizer.encode(F.col("text"))
    )
    results = encoded_df.withColumn("decoded", tokenizer.decode(F.col("ids"))).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_round_trip_preserves_columns_with_conflicting_names(spark, tokenizer):
    conflicting_columns = dict.fromkeys(["token_ids", "decoded", "ids"], F.lit("x"))
    input_df = documents(spark, [(1, "a")]).withColumns(conflicting_columns)
    result_df = input_df.withColumn("coded", tokenizer.round_trip(F.col("text")))
    assert result_df.collect() == [(1, "a", "x", "x", "x", ([64], "a"))]


def test_decode_handles_invalid_utf8_nulls_and_out_of_range_ids(
    spark, tokenizer, library
):
    invalid_utf8_ids = [127, 64, 50_256, 162, 245]
    ids_df = spark.createDataFrame(
        [(invalid_utf8_ids,), (None,), ([64, None, -1, 99_999],)], "ids array<int>"
    )
    decoded = [
        row[0] for row in ids_df.select(tokenizer.decode(F.col("ids"))).collect()
    ]
    assert decoded == [
        library.decode(invalid_utf8_ids, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizers(tokenizer_dir):
    with pytest.raises(InputError, match="normalizer"):
        compile_vocabulary((tokenizer_dir / "word_bpe_49k.json").read_text())
    misordered_config = json.loads((tokenizer_dir / DEFAULT_TOKENIZER).read_text())
    misordered_config["model"]["merges"].reverse()
    with pytest.raises(InputError, match="earlier ones"):
        compile_vocabulary(json.dumps(misordered_config))


def test_histogram_statistics_match_raw_token_lengths(spark, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS[2:],
        *(generate_text(n * n, n) for n in range(1, 40)),
        *["the same"] * 30,
    ]
    lengths = sorted(
        len(library.encode(text, add_special_tokens=False)) for text in texts
    )
    conflicting_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "n_tokens", F.lit(5)
    )
    histogram_df = length_histogram(conflicting_df, tokenizer)

    def percentile(percent):
        return lengths[max(math.ceil(percent * len(lengths) / 100), 1) - 1]

    def count_retained(limit):
        return sum(min(length, limit) for length in lengths)

    rows = sorted(histogram_df.collect())
    assert [row.n_tokens for row in rows for _ in range(row.documents)] == lengths
    assert [row.next_length for row in rows] == [
        *(row.n_tokens for row in rows[1:]),
        None,
    ]
    for row in rows:
        assert (row.total_documents, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.truncated_tokens == count_retained(row.n_tokens)
        assert row.percentiles == [
            p for p in range(101) if percentile(p) == row.n_tokens
        ]
    percents = [0.0, 12.5, 50.0, 99.9, 100.0]
    limits = [0, 1, 2, 3, 1024, 4096, 10**9]
    actual_percentiles = sorted(length_percentiles(histogram_df, percents).collect())
    assert actual_percentiles == [
        (percent, percentile(percent)) for percent in percents
    ]
    assert rows_of(truncated_totals(histogram_df, limits)) == in_order(
        (
            limit,
            count_retained(limit),
            sum(lengths) - count_retained(limit),
            sum(n > limit for n in lengths),
        )
        for limit in limits
    )


def test_handles_null_texts_and_empty_input(spark, tokenizer):
    histogram_df = length_histogram(documents(spark, [(1, None), (2, "")]), tokenizer)
    assert rows_of(histogram_df, "n_tokens", "documents", "total_tokens") == [(0, 2, 0)]
    assert length_histogram(documents(spark, []), tokenizer).count() == 0
    assert (
        documents(spark, []).select(tokenizer.round_trip(F.col("text"))).collect() == []
    )
