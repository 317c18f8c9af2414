"""Exact counts of all frequent phrases, using counting quotient filters merged across shards.

A phrase cannot be more frequent than its words, so only frequent words get an id. Each shard counts
phrases of those words in one filter per phrase length. Filters are partitioned into segments by the
prefix of their permuted keys, then merged per segment. A phrase takes one filter entry regardless
of its count, and keys are uniformly distributed in any language, so the merges are not skewed.

Word pairs are counted first. A bitmap of the frequent pairs then prunes nearly all longer phrases
that cannot be frequent before they reach the filters.

A filter is split into at most 2 ** `FAN_OUT_BITS` partitions. Larger corpora need additional
passes, each of which merges groups of shards and splits them again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from encore.errors import InputError
from encore.llm.batches import Batches, list_array, map_batches
from encore.llm.frames import LARGE_ROW_PARQUET_OPTIONS, stepwise
from encore.llm.quotient_filter import MAX_KEY_BITS, QuotientFilter, KeyCounts
from encore.llm.word_shards import build_word_shards
from encore.operators.membership import bloom_prefilter
from encore.operators.ordering import add_row_numbers
from encore.operators.partitioning import skew_join
from encore.storage.scratch import materialize

SHARD_TOKENS = 1 << 20
FAN_OUT_BITS = 8
# Gives a two-word key enough bits to partition a corpus of any size into segments.
MIN_ID_BITS = 16

# The frequent-pair bitmap is broadcast and capped at 32 MB. More pairs only add false positives.
PAIRS_PER_WORD = 4
MAX_BITMAP_WORDS = 1 << 22
PAIR_HASH_MULTIPLIER = 1_000_000_007

_SEGMENT_KEYS = ("words", "segment", "group")
_FILTER_SCHEMA = pa.schema(
    dict.fromkeys([*_SEGMENT_KEYS, *QuotientFilter._fields[:3]], pa.int64())
    | dict.fromkeys(QuotientFilter._fields[3:], pa.binary())
)


class PhraseCounts(NamedTuple):
    """Phrase counts (`lang`, `words`, `count`) and total word counts per language (`lang`, `n`)."""

    phrases: DataFrame
    totals: DataFrame


def _build_segment_filters(
    key_counts: KeyCounts, bits: int, length: int, segment: int, group: int
) -> pa.RecordBatch:
    """Partition the counts by the next `bits` key bits and build one filter per sub-segment."""
    rows = (
        (length, segment << bits | prefix, group, *QuotientFilter.of(partition))
        for prefix, partition in key_counts.cut(bits)
    )
    return pa.RecordBatch.from_pylist(
        [dict(zip(_FILTER_SCHEMA.names, row)) for row in rows], _FILTER_SCHEMA
    )


def _pair_bit_position(first, second, bitmap_words: int):
    """Hash a pair of word ids to a bitmap position. Accepts Spark columns or 64-bit arrays."""
    return (first * PAIR_HASH_MULTIPLIER + second) % (64 * bitmap_words - 1)


def _build_pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """Build a bitmap of 64-bit words with a bit set for each pair in the `ids` column."""
    bitmap = np.zeros(
        min(pairs.count() // PAIRS_PER_WORD + 1, MAX_BITMAP_WORDS), np.int64
    )
    positions = pairs.select(
        _pair_bit_position(pairs.ids[0], pairs.ids[1], len(bitmap)).alias("place")
    )
    bits = F.expr("bit_or(shiftleft(1L, int(place & 63)))")
    indices, masks = (
        positions.groupBy(F.shiftright("place", 6)).agg(bits).toArrow().columns
    )
    bitmap[indices.to_numpy()] = masks.to_numpy()
    return bitmap


def _count_shards(
    batches: Batches, lengths: range, id_bits: int, bits: int, sieve: Broadcast | None
) -> Batches:
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        codes = np.frombuffer(shard["codes"].as_buffer(), np.int32)
        packed = shard["ids"].values.to_numpy()
        code_to_id = np.zeros(codes.max() + 1, np.uint32)
        code_to_id[packed >> 32] = packed.astype(np.uint32)
        # Id 0 marks delimiters, infrequent words and the padding before the first token.
        ids, first = (
            np.append(np.uint32(0), code_to_id[codes]),
            1 + shard["carried"].as_py(),
        )
        is_pair_end = np.append(False, (ids[:-1] > 0) & (ids[1:] > 0))
        if sieve:
            positions = _pair_bit_position(
                ids[:-1].astype(np.int64), ids[1:], len(sieve.value)
            )
            is_pair_end[1:] &= sieve.value[positions >> 6] >> (positions & 63) & 1 > 0
        ends = np.arange(first, len(ids))
        for length in range(2, lengths.stop):
            ends = ends[is_pair_end[ends - (length - 2)]]
            if len(ends) and length in lengths:
                key_counts = KeyCounts.of_phrases(
                    [ids[ends - lag] for lag in range(length)[::-1]], id_bits
                )
                yield _build_segment_filters(
                    key_counts, bits, length, 0, shard["group"].as_py()
                )


def _merged(group: pa.Table) -> tuple[KeyCounts, list[int]]:
    rows = group.select(QuotientFilter._fields).to_pylist()
    key_counts = KeyCounts.merged(QuotientFilter(**row).tally() for row in rows)
    return key_counts, [group[name][0].as_py() for name in _SEGMENT_KEYS]


def _merge_and_split(bits: int) -> Callable[[pa.Table], pa.Table]:
    def merge(group: pa.Table) -> pa.Table:
        key_counts, segment_key = _merged(group)
        return pa.Table.from_batches(
            [_build_segment_filters(key_counts, bits, *segment_key)]
        )

    return merge


def _merge_and_decode(id_bits: int, min_count: int) -> Callable[[pa.Table], pa.Table]:
    def merge(group: pa.Table) -> pa.Table:
        key_counts, (length, segment, _) = _merged(group)
        frequent = key_counts.taken(key_counts.counts >= min_count)
        ids = frequent.phrases(segment, length, id_bits).view(np.int64)
        id_lists = list_array(np.arange(len(ids) + 1) * length, ids.ravel())
        return pa.table({"ids": id_lists, "count": frequent.counts.view(np.int64)})

    return merge


def _count_frequent_phrases(
    shards: DataFrame,
    id_bits: int,
    segment_bits: int,
    min_count: int,
    lengths: range,
    sieve: Broadcast | None = None,
) -> DataFrame:
    """Return `ids` and `count` for the frequent phrases of the given lengths.

    `shards` must have an `ids` column that maps shard-local codes to word ids.
    """
    schema = from_arrow_schema(_FILTER_SCHEMA)
    bits = min(segment_bits, FAN_OUT_BITS)
    count_fn = partial(
        _count_shards, lengths=lengths, id_bits=id_bits, bits=bits, sieve=sieve
    )
    filters = map_batches(
        shards.withColumn("group", F.xxhash64("shard")), count_fn, schema
    )
    while True:
        segment_bits -= bits
        bucketed = filters.withColumn(
            "group", F.pmod("group", F.lit(1 << segment_bits))
        )
        groups = bucketed.groupBy(*_SEGMENT_KEYS)
        if not (bits := min(segment_bits, FAN_OUT_BITS)):
            decode_fn = _merge_and_decode(id_bits, min_count)
            return groups.applyInArrow(decode_fn, "ids array<bigint>, count bigint")
        filters = groups.applyInArrow(_merge_and_split(bits), schema)


def _ids_to_words(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    exploded = phrases.select("*", F.posexplode("ids").alias("place", "id"))
    with_words = skew_join(exploded, vocabulary.select("id", "lang", "word"), "id")
    words = F.sort_array(F.collect_list(F.struct("place", "word"))).word
    return (
        with_words.groupBy("ids", "lang", "count").agg(words.alias("words")).drop("ids")
    )


def count_phrases(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    shard_tokens: int = SHARD_TOKENS,
) -> PhraseCounts:
    """Count phrases of up to `max_words` words that occur at least `min_count` times per `lang`.

    A-Z is lower-cased. `text` is split at `.,;:!?` and line breaks, then tokenized on spaces and
    tabs. Occurrences may overlap, but cannot span that punctuation or a line break. `shard_tokens`
    bounds memory per task, even for a very long text, and does not affect the result.

    Null text is treated as empty, a null `lang` as `und`, and invalid UTF-8 as U+FFFD. Rows are not
    deduplicated. Empty input produces empty DataFrames. Other columns are ignored.
    """
    if min(min_count, max_words - 1, shard_tokens) < 1:
        raise InputError(
            "min_count and shard_tokens must be at least 1, and max_words at least 2"
        )
    with stepwise(documents.sparkSession) as persist_result:
        shards = build_word_shards(documents, shard_tokens, overlap=max_words - 1)
        exploded = shards.select(
            "shard", F.posexplode("entries").alias("code", "entry")
        )
        entries = exploded.select("shard", "code", "entry.*").where("word != ''")
        word_counts = materialize(
            entries.groupBy("lang", "word").agg(F.sum("n").alias("count"))
        )
        is_frequent = F.col("count") >= min_count
        total_words, vocab_size = word_counts.agg(
            F.sum("count"), F.count_if(is_frequent)
        ).first()
        id_bits = max(vocab_size.bit_length(), MIN_ID_BITS)
        if id_bits > 32 or id_bits * max_words > MAX_KEY_BITS:
            raise InputError(
                f"phrases of {max_words} among {vocab_size} words do not fit a key"
            )
        vocabulary = add_row_numbers(
            word_counts.where(is_frequent), F.spark_partition_id(), "id"
        )

        term = {"term": F.struct("lang", "word")}
        candidates = bloom_prefilter(
            entries.withColumns(term), vocabulary.withColumns(term), "term"
        )
        by_shard = candidates.join(
            vocabulary.hint("shuffle_hash"), ["lang", "word"]
        ).groupBy("shard")
        ids = by_shard.agg(
            F.expr("collect_list(shiftleft(bigint(code), 32) + id) AS ids")
        )
        # Use enough segments that each has no more phrases of a given length than a shard.
        segment_bits = ((total_words or 0) // shard_tokens).bit_length()
        with_ids = materialize(
            shards.drop("entries").join(ids.hint("merge"), "shard"),
            LARGE_ROW_PARQUET_OPTIONS,
        )
        count_frequent = partial(
            _count_frequent_phrases, with_ids, id_bits, segment_bits, min_count
        )
        phrases = materialize(count_frequent(range(2, 3)))
        if max_words > 2:
            bitmap_bc = documents.sparkSession.sparkContext.broadcast(
                _build_pair_bitmap(phrases)
            )
            phrases = phrases.union(
                materialize(count_frequent(range(3, max_words + 1), bitmap_bc))
            )

        unigrams = vocabulary.select("lang", F.array("word").alias("words"), "count")
        return PhraseCounts(
            persist_result(unigrams.unionByName(_ids_to_words(phrases, vocabulary))),
            persist_result(word_counts.groupBy("lang").agg(F.sum("count").alias("n"))),
        )
