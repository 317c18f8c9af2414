"""Compare the named queries against brute-force results on the generated tables."""

import zlib
from hashlib import sha256
from os import environ

import numpy as np
import tokenizers

from encore.llm import queries
from encore.llm.bpe import DEFAULT_TOKENIZER
from tests.llm.support import (
    brute_force_duplicate_groups,
    brute_force_repeats,
    query_duckdb,
    recall_at_k,
    read_stored_rows,
)
from tests.support import assert_close, in_order, rows_of


def test_near_duplicates(spark, generated):
    expected = brute_force_duplicate_groups(
        read_stored_rows(generated, "documents", "doc_id", "text"), width=2
    )
    assert rows_of(queries.near_duplicates(spark, generated)) == in_order(expected)


def test_benchmark_contamination(spark, generated):
    expected = query_duckdb(
        queries.BENCHMARK_CONTAMINATION_SQL, generated, "documents", "benchmark"
    )
    assert expected
    assert_close(queries.benchmark_contamination(spark, generated).collect(), expected)


def test_document_languages_on_held_out_documents(spark, generated):
    labels = dict(read_stored_rows(generated, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, generated).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_token_round_trip_and_length_histogram(spark, generated):
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        f"{environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    expected = []
    for doc_id, text in read_stored_rows(generated, "documents", "doc_id", "text"):
        ids = hf_tokenizer.encode(text, add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4"),
            hf_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(content).hexdigest() for content in contents))
        )
    assert rows_of(queries.token_round_trip(spark, generated)) == in_order(expected)
    histogram = sorted(queries.token_length_histogram(spark, generated).collect())
    lengths = [row.n_tokens for row in histogram for _ in range(row.documents)]
    assert lengths == sorted(row[1] for row in expected)


def test_embedding_neighbours(spark, generated):
    rows = sorted(read_stored_rows(generated, "embeddings", "vec_id", "embedding"))
    matrix = np.array([vector for _, vector in rows])
    result = queries.embedding_neighbours(spark, generated).collect()
    assert (
        len(result) == 20 * len(matrix[::20])
        and recall_at_k(result, matrix, 20) >= 0.95
    )


def test_repeated_passages(spark, generated):
    ids, texts = zip(*read_stored_rows(generated, "documents", "doc_id", "text"))
    expected = []
    for doc_id, text, (spans, kept_bytes) in zip(
        ids, texts, brute_force_repeats(texts, 200)
    ):
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert rows_of(queries.repeated_passages(spark, generated)) == in_order(expected)
