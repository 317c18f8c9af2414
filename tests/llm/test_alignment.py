import os
import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from encore.llm import alignment, queries
from encore.llm.alignment import DEFAULT_PIECE_MODEL, Aligner
from encore.llm.bpe import DEFAULT_TOKENIZER
from encore.llm.pieces import load_piece_model
from encore.llm.token_links import compute_link_statistics
from tests.llm.support import documents, generate_text, read_stored_rows
from tests.support import in_order, rows_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  ",
    "a ",
    " a  b   c\n\n d\t\te \r\n  ",
    "I'm sure they'll've DON'T ''s",
    "a<|endoftext|> <s>b</s> <unk> <0x41>",
    "the mark \u2581 itself comes back as a space",
    "日本語 😀👩\u200d👧 e\u0301 ٣½² \x00\x1c\x85\u00a0\u2003\ufeff\ufffd ﬁ \U000323b0",
    "a" * 3001,
    "=" * 99 + " " * 99 + "0" * 99,
]


@cache
def libraries():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    bpe = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/{DEFAULT_TOKENIZER}")
    bpe.encode_special_tokens = True
    return bpe, sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/{DEFAULT_PIECE_MODEL}"
    )


@cache
def piece_bytes(at):
    piece = libraries()[1].id_to_piece(at)
    is_byte = libraries()[1].is_byte(at)
    return (
        bytes.fromhex(piece[3:5]) if is_byte else piece.replace("\u2581", " ").encode()
    )


@cache
def plain_alignment(text):
    """Return both tokenizers' IDs for the full text, with groups and links from byte offsets."""
    b_ids = libraries()[1].encode(text or "")
    if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
        return [], [], [], []
    a_encoding = libraries()[0].encode(f" {text}", add_special_tokens=False)
    token_lengths = list(map(len, a_encoding.tokens)), [
        len(piece_bytes(b_id)) for b_id in b_ids
    ]
    a_ends, b_ends = (
        {end: i for i, end in enumerate(accumulate(lengths), 1)}
        for lengths in token_lengths
    )
    byte_to_token = (
        [i for i, length in enumerate(lengths) for _ in range(length)]
        for lengths in token_lengths
    )
    groups = [(i, b_ends[end]) for end, i in a_ends.items() if end in b_ends]
    return a_encoding.ids, b_ids, groups, list(dict.fromkeys(zip(*byte_to_token)))


def reference_statistics(rows):
    def get_linked_ids(text):
        a_ids, b_ids, _, links = plain_alignment(text)
        return [(a_ids[a], b_ids[b]) for a, b in links]

    counts = Counter(pair for _, text in rows for pair in set(get_linked_ids(text)))
    max_counts = {}
    results = []
    for (a_id, _), count in counts.most_common():
        max_counts.setdefault(a_id, count)
    for doc_id, text in rows:
        a_ids, b_ids, groups, _ = parts = plain_alignment(text)
        serialized = ";".join(
            f"{','.join(map(str, a_ids[a:a_end]))}|{','.join(map(str, b_ids[b:b_end]))}"
            for (a, b), (a_end, b_end) in pairwise([(0, 0), *groups])
        )
        n_best_links = sum(
            counts[pair] == max_counts[pair[0]] for pair in get_linked_ids(text)
        )
        digest = sha256(serialized.encode()).hexdigest() if serialized else ""
        results.append(
            (
                doc_id,
                *map(len, parts),
                n_best_links,
                sum(map(counts.get, get_linked_ids(text))),
                digest,
            )
        )
    return results, [
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    ]


@pytest.fixture(scope="module")
def aligner(spark):
    return Aligner(spark)


def test_alignments_match_byte_level_reference(spark, aligner):
    rng = random.Random(0)
    pieces = [piece_bytes(piece_id).decode() for piece_id in range(259, 32_000)] + [
        " ",
        "\n",
    ] * 2000
    random_texts = ["".join(rng.choices(pieces, k=size % 90)) for size in range(400)]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                generate_text(45_000, 1),
                *EDGE_CASE_TEXTS[::-1],
            ]
        )
    )
    aligned = (
        documents(spark, rows).select("text", aligner.align(F.col("text"))).collect()
    )
    assert len(aligned) == len(rows)
    for text, actual in aligned:
        assert tuple(actual) == plain_alignment(text), text


def test_duplicate_windows_are_aligned_once(aligner, monkeypatch):
    original_window_paths = alignment._window_paths
    window_counts = []

    def window_paths_spy(sides, keys):
        window_counts.append(len(keys))
        return original_window_paths(sides, keys)

    monkeypatch.setattr(alignment, "_window_paths", window_paths_spy)
    vocabulary, model = aligner._tokenizers.value
    texts = pa.array([" unbelievable tokenizers disagree" * 500] * 40)
    aligned = alignment.align_texts(vocabulary, load_piece_model(model), texts)
    assert sum(map(len, aligned)) == 40 and window_counts == [3]


@pytest.mark.parametrize("max_broadcast_pairs", [0, 60, 1_000_000])
def test_link_statistics_match_reference(spark, aligner, max_broadcast_pairs):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(25, seed % 20, "abé") for seed in range(30)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (7, "a repeated row"),
        (7, "a repeated row"),
    ]
    conflicting_cols = dict.fromkeys(["row", "pairs", "summary", "n_a"], F.lit("x"))
    documents_df = documents(spark, rows).withColumns(conflicting_cols)
    actual = compute_link_statistics(documents_df, aligner, max_broadcast_pairs)
    assert list(map(rows_of, actual)) == list(map(in_order, reference_statistics(rows)))


def test_empty_tables_and_invalid_text_have_no_tokens(spark, aligner):
    assert (
        compute_link_statistics(documents(spark, []), aligner).documents.collect() == []
    )
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    assert compute_link_statistics(invalid_df, aligner).documents.collect() == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ]


def test_tokenizer_alignment_query_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected, _ = reference_statistics(
        read_stored_rows(data_dir, "documents", "doc_id", "text")
    )
    assert rows_of(queries.tokenizer_alignment(spark, data_dir)) == in_order(expected)
