"""Corpus-level statistics on the token alignment links between two tokenizers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.alignment import Aligner
from encore.llm.batches import (
    flatten_bytes,
    flat_lists,
    interleave_runs,
    list_array,
    map_column,
    struct_array,
)
from encore.llm.frames import LARGE_ROW_PARQUET_OPTIONS, stepwise
from encore.storage.scratch import materialize

# The most frequent ID pairs, up to this limit, use a broadcast join. The rest use a shuffle join.
MAX_BROADCAST_PAIRS = 1 << 21

# Separator after an ID in serialized groups: before another ID, the B side, a new group or the end.
SEPARATORS = (",", "|", ";", "")

_SIZE_FIELDS = {
    "n_a": "a_ids",
    "n_b": "b_ids",
    "n_groups": "groups",
    "n_links": "links",
}
_SUMMARY_SCHEMA = (
    f"struct<{', '.join(f'{name}: bigint' for name in _SIZE_FIELDS)}, groups_sha256: string,"
    " pairs: array<bigint>, copies: array<int>>"
)


class LinkStatistics(NamedTuple):
    """Per-document and per-pair statistics returned by `compute_link_statistics`."""

    documents: DataFrame
    pairs: DataFrame


@lru_cache(maxsize=4)
def _build_id_strings(bits: int) -> pa.Array:
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(1 << bits) for sep in SEPARATORS]
    )


def _global_token_positions(
    batch: pa.StructArray, list_field: str, position_field: str, ids_field: str
) -> np.ndarray:
    """Convert the token positions of groups or links from text-relative to batch-relative."""
    lists = batch.field(list_field)
    text_starts = flat_lists(batch.field(ids_field))[1][:-1]
    return lists.flatten().field(position_field).to_numpy() + text_starts.repeat(
        lists.value_lengths()
    )


def _hash_groups(batch: pa.StructArray) -> list[str]:
    """Return the SHA-256 of each text's groups, serialized as `a1,a2|b1;a3|b2,b3`, or "" if none."""
    encoded_sides, offsets = [], []
    for separator_index, side in enumerate("ab", start=1):
        ids, side_offsets = flat_lists(batch.field(f"{side}_ids"))
        ends = _global_token_positions(batch, "groups", f"{side}_end", f"{side}_ids")
        codes = ids * len(SEPARATORS)
        codes[ends - 1] += separator_index
        encoded_sides += [codes, np.append(0, ends)]
        offsets.append(side_offsets)
    codes = interleave_runs(*encoded_sides)
    text_offsets = sum(offsets)
    codes[np.unique(text_offsets)[1:] - 1] += 1
    id_strings = _build_id_strings(
        (int(codes.max(initial=0)) // len(SEPARATORS)).bit_length()
    )
    data, ends = flatten_bytes(id_strings.take(codes))
    texts = (data[start:end] for start, end in pairwise(ends[text_offsets]))
    return [sha256(text).hexdigest() if len(text) else "" for text in texts]


def _count_pairs_per_text(batch: pa.StructArray) -> dict[str, pa.ListArray]:
    """Return each text's distinct linked ID `pairs` (A in the high 32 bits) and counts (`copies`)."""
    a_ids, b_ids = (
        flat_lists(batch.field(f"{side}_ids"))[0][
            _global_token_positions(batch, "links", side, f"{side}_ids")
        ]
        for side in "ab"
    )
    pairs = a_ids.astype(np.int64) << 32 | b_ids
    offsets = batch.field("links").offsets.to_numpy()
    offsets = offsets - offsets[0]
    for start, end in pairwise(offsets):
        pairs[start:end].sort()
    is_run_start = np.ones(len(pairs) + 1, bool)
    is_run_start[1:-1], is_run_start[offsets] = pairs[1:] != pairs[:-1], True
    starts = np.flatnonzero(is_run_start)
    pair_offsets = starts.searchsorted(offsets)
    counts = np.diff(starts).astype(np.int32)
    return {
        "pairs": list_array(pair_offsets, pairs[starts[:-1]]),
        "copies": list_array(pair_offsets, counts),
    }


def _summarize_alignments(
    batches: Iterator[pa.StructArray],
) -> Iterator[pa.StructArray]:
    for batch in batches:
        sizes = {
            name: batch.field(field).value_lengths().cast("int64")
            for name, field in _SIZE_FIELDS.items()
        }
        yield struct_array(
            **sizes, groups_sha256=_hash_groups(batch), **_count_pairs_per_text(batch)
        )


def _aggregate_pair_counts(summaries: DataFrame) -> DataFrame:
    pairs = summaries.select(F.explode("pairs").alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count("*").alias("documents"))
    max_count = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("is_best", F.col("documents") == max_count)


def _join_pair_counts(
    links: DataFrame, counts: DataFrame, max_broadcast: int
) -> DataFrame:
    """Join links to their pair counts, broadcasting the most frequent pairs to avoid skew."""
    frequency_bucket = F.floor(F.log2("documents"))
    bucket_sizes = sorted(
        counts.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    cumulative_sizes = accumulate(size for _, size in bucket_sizes)
    overflow_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, cumulative_sizes)
        if total > max_broadcast
    ]
    if not overflow_buckets:
        return links.join(F.broadcast(counts), "pair")
    frequent_pairs = F.broadcast(counts.filter(frequency_bucket > overflow_buckets[0]))
    rare_links = links.join(frequent_pairs, "pair", "left_anti")
    return links.join(frequent_pairs, "pair").union(rare_links.join(counts, "pair"))


def compute_link_statistics(
    documents: DataFrame,
    aligner: Aligner,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> LinkStatistics:
    """Align each `text` once and compare its links with corpus-wide pair counts.

    The `pairs` result has one row per linked (`a_id`, `b_id`), with the number of `documents` that
    link them and `is_best`, which marks the highest count for the A ID, including ties.

    The `documents` result has one row per input row: `doc_id`, the alignment sizes (`n_a`, `n_b`,
    `n_groups`, `n_links`), `n_best` (the number of links whose pair is best), `count_sum` (the
    pair counts summed over all links) and `groups_sha256` (a fingerprint of the groups).

    A text with no tokens (see `Aligner.align`) gets zero counts and an empty digest. Document IDs
    may be null or duplicated, and each duplicate row counts as a separate document. Empty input
    produces empty DataFrames. Other columns are ignored.
    """
    with stepwise(documents.sparkSession) as persist_result:
        summary = map_column(
            aligner.align(F.col("text")), _summarize_alignments, _SUMMARY_SCHEMA
        )
        with_row_ids = documents.select("doc_id", summary.alias("summary")).select(
            "doc_id", "summary.*", F.monotonically_increasing_id().alias("row")
        )
        summaries = materialize(with_row_ids, LARGE_ROW_PARQUET_OPTIONS)
        counts = materialize(_aggregate_pair_counts(summaries))
        exploded = summaries.select(
            "row", "copies", F.posexplode("pairs").alias("at", "pair")
        )
        links = exploded.selectExpr("row", "pair", "copies[at] AS links")
        support = (
            _join_pair_counts(links, counts, max_broadcast_pairs)
            .groupBy("row")
            .agg(
                F.expr("sum(IF(is_best, links, 0)) AS n_best"),
                F.expr("sum(links * documents) AS count_sum"),
            )
        )
        document_stats = summaries.join(support, "row", "left").fillna(
            0, ["n_best", "count_sum"]
        )
        id_exprs = [
            "int(shiftright(pair, 32)) AS a_id",
            f"int(pair & {0xFFFFFFFF}) AS b_id",
        ]
        return LinkStatistics(
            persist_result(
                document_stats.select(
                    "doc_id", *_SIZE_FIELDS, "n_best", "count_sum", "groups_sha256"
                )
            ),
            persist_result(counts.selectExpr(*id_exprs, "documents", "is_best")),
        )
