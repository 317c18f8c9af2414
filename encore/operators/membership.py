"""Filter rows by key membership, using a Bloom filter to avoid shuffling non-matching rows.

A key set too large to broadcast still fits in a Bloom filter with a few bits per key. This blocked
Bloom filter keeps all of a key's bits in one 64-bit word, so Spark builds it with one aggregation
and probes it with one join, without collecting keys to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.partitioning import HotKeys, skew_join
from encore.storage.scratch import materialize

KEYS_PER_WORD = 4
MAX_PROBES = 6
# Cap the broadcast filter at 32 MB of words. Additional keys only raise the false positive rate.
MAX_FILTER_WORDS = 1 << 22


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` is in `keys_df` without a shuffle, at a ~0.5% false positive rate.

    `keys_df` is counted, so it should be materialized, and its key must have the same type as in
    `rows`. Above about 130 million keys the filter would saturate, so all rows are returned.
    """
    num_keys = max(keys_df.count(), 1)
    num_words = min(
        1 << ((num_keys - 1) // KEYS_PER_WORD).bit_length(), MAX_FILTER_WORDS
    )
    num_probes = min(32 * num_words // num_keys, MAX_PROBES)
    if not num_probes:
        return rows

    def add_word_and_mask(df: DataFrame) -> DataFrame:
        bit_exprs = (
            f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
            for i in range(num_probes)
        )
        word_index = f"shiftright(_hash, {6 * MAX_PROBES}) & {num_words - 1}"
        hashed_df = df.withColumn("_hash", F.xxhash64(key))
        return hashed_df.withColumns(
            {"_word": F.expr(word_index), "_mask": F.expr(" | ".join(bit_exprs))}
        )

    bloom_df = (
        add_word_and_mask(keys_df.select(key))
        .groupBy("_word")
        .agg(F.bit_or("_mask").alias("_bits"))
    )
    probed_df = add_word_and_mask(rows).join(F.broadcast(bloom_df), "_word")
    return probed_df.filter("_bits & _mask = _mask").select(rows.columns)


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, heavy: HotKeys | None = None
) -> DataFrame:
    """Inner join `rows` to `keys_df` after a Bloom prefilter. `keys_df` must be unique on `key`.

    See `skew_join` for `heavy`.
    """
    materialized_df = materialize(keys_df)
    return skew_join(
        bloom_prefilter(rows, materialized_df, key), materialized_df, key, heavy=heavy
    )
