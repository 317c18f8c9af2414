"""Synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def create_df(spark, schema: pa.Schema, rows):
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark, rows):
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def read_stored_rows(data_dir, table_name, *columns) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def query_duckdb(sql, data_dir, *table_names) -> list[tuple]:
    connection = duckdb.connect()
    for name in table_names:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql).fetchall()


def generate_words(count, seed, alphabet="abcdefghijklmnopqrstuvwxyz") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(word_count, seed, alphabet="abcdefghijklmnopqrstuvwxyz") -> str:
    return " ".join(generate_words(word_count, seed, alphabet))


def shingles(text, width) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_duplicate_groups(rows, width, threshold_pct=80) -> list[tuple]:
    """Return `(doc_id, n_shingles, component_id, kept)` rows using all-pairs Jaccard similarity."""
    shingle_sets, labels = [shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            min_size, max_size = sorted((len(left), len(right)))
            if (
                left
                and labels[i] != labels[j]
                and 100 * min_size >= threshold_pct * max_size
            ):
                if 100 * len(left & right) >= threshold_pct * (
                    min_size + max_size - len(left & right)
                ):
                    old_label, new_label = labels[i], labels[j]
                    labels = [
                        new_label if label == old_label else label for label in labels
                    ]
    min_doc_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return [
        (
            doc_id,
            len(doc_shingles),
            min_doc_ids.get(label),
            doc_id == min_doc_ids.get(label),
        )
        for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels)
    ]


def brute_force_repeats(texts, window) -> list[tuple[list, bytes]]:
    """Return each text's repeated spans and remaining bytes by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + window])
        for data in encoded_texts
        for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded_texts:
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[hash(data[i : i + window])] > 1:
                mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, repeated in zip(data, mask) if not repeated))
        )
    return results


def recall_at_k(results, embeddings, k) -> float:
    """Return the fraction of true k nearest neighbors retrieved, asserting each score is exact."""
    hits = 0
    for query_id in {row.query_id for row in results}:
        scores = embeddings @ embeddings[query_id]
        scores[query_id] = -np.inf
        true_neighbors = set(np.argsort(-scores)[:k])
        for row in (row for row in results if row.query_id == query_id):
            assert np.isclose(row.score, scores[row.vec_id], rtol=1e-12, atol=0)
            hits += row.vec_id in true_neighbors
    return hits / len(results)
