"""Partitioning, aggregation and join helpers for data with skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A hot key causes a straggler task; an oversized key must never be processed by a single task.
HEAVY_KEY_ROWS = 100_000
OVERSIZED_KEY_ROWS = 10_000_000
MAX_HEAVY_KEYS = 1_000
PROBE_FRACTION = 0.001

# Each row expands into many value counts, so it can use 2 KB of task memory.
ROWS_PER_TASK = 200_000

# Partition size for narrow rows (a key and a few numbers) that are only sorted or joined.
ROWS_PER_SORT = 500_000

MAX_LOOKUP_BYTES = 32 << 20
LOOKUP_ROW_BYTES = 128

HotKeys = Mapping[Any, float]


def find_hot_keys(rows: DataFrame, key: Column | str) -> HotKeys:
    """Return the top `MAX_HEAVY_KEYS` hot keys at most, with row counts estimated from a sample.

    If `key` is an expression, it is evaluated only on the sampled rows.
    """
    sample = rows.sample(PROBE_FRACTION, seed=0).select(key).toDF("key").dropna()
    key_counts = sample.groupBy("key").agg(
        (F.count("*") / PROBE_FRACTION).alias("rows")
    )
    hot_keys = key_counts.filter(F.col("rows") >= HEAVY_KEY_ROWS)
    return dict(hot_keys.orderBy(F.desc("rows"), "key").limit(MAX_HEAVY_KEYS).collect())


class KeyStats(NamedTuple):
    """The hot keys and row count that `aggregate_by_key` needs to repartition a table."""

    heavy: HotKeys
    row_count: int


def collect_key_stats(rows: DataFrame, key: Column) -> KeyStats:
    """Estimate the hot keys (see `find_hot_keys`) and get the exact row count in a single pass."""
    sampled = rows.select(F.when(F.rand(seed=0) < PROBE_FRACTION, key).alias("key"))
    key_counts = sampled.rollup("key").agg(
        F.count("*").alias("n"), F.grouping("key").alias("total")
    )
    is_hot = F.isnotnull("key") & (F.col("n") / PROBE_FRACTION >= HEAVY_KEY_ROWS)
    stats_df = key_counts.filter((F.col("total") == 1) | is_hot)
    stats = (
        stats_df.orderBy(F.desc("total"), F.desc("n"), "key")
        .limit(1 + MAX_HEAVY_KEYS)
        .collect()
    )
    hot_keys = {row.key: row.n / PROBE_FRACTION for row in stats[1:]}
    return KeyStats(hot_keys, stats[0].n if stats else 0)


def task_count(
    rows: DataFrame, row_count: int, rows_per_task: int | None = None
) -> int | None:
    """Return the task count for `rows_per_task`, at least one per core; None if one task suffices."""
    rows_per_task = rows_per_task or ROWS_PER_SORT
    if row_count <= rows_per_task:
        return None
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(row_count / rows_per_task), cores)


def repartition_by_row_count(
    rows: DataFrame,
    keys: Sequence[str],
    row_count: int,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Hash-partition on `keys`, sizing the partitions by row count.

    Spark sizes them by compressed bytes, which are a poor predictor of memory use.
    """
    num_partitions = task_count(rows, row_count, rows_per_task)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def range_partition_by_row_count(
    rows: DataFrame, order: Sequence[Column | str], row_count: int
) -> DataFrame:
    """Range-partition on `order`, sizing the partitions like `repartition_by_row_count`."""
    num_partitions = task_count(rows, row_count)
    return (
        rows.repartitionByRange(num_partitions, *order)
        if num_partitions
        else rows.repartitionByRange(*order)
    )


def aggregate_by_key(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    heavy: HotKeys | None = None,
    rows_per_task: int | None = None,
    gathering: Callable[[DataFrame], DataFrame] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Apply chained aggregations that all group on `key`, reading and shuffling the data once.

    The rows are counted unless `row_count` is given. Each task gets at most about `rows_per_task`
    rows (default `ROWS_PER_TASK`), so task memory does not grow with the table.

    Regular keys then need no further shuffle. Hot keys are salted with a hash of `row_id`, or of
    all columns if there is no `row_id`, so their rows never all land in one task: each aggregation
    pre-aggregates them and merges on its own, finer grouping columns. Hot keys are detected by
    sampling unless passed as `heavy`. They affect only the execution path, not the result. Keys
    must be strings or numbers.

    `gathering` is a faster equivalent of `aggregate` that needs all rows of a key in one partition.
    It is used for regular keys, unless the hot key list has reached `MAX_HEAVY_KEYS`.
    """
    heavy = find_hot_keys(rows, key) if heavy is None else heavy
    non_null_df = rows.filter(F.isnotnull(key))
    if (
        heavy
        and len(heavy) == MAX_HEAVY_KEYS
        and min(heavy.values()) >= OVERSIZED_KEY_ROWS
    ):
        # Keys missing from the capped list may also be oversized, so treat every key as hot.
        return aggregate(non_null_df)
    size_args = (
        rows.count() if row_count is None else row_count
    ), rows_per_task or ROWS_PER_TASK
    aggregate_locally = (
        gathering if gathering and len(heavy) < MAX_HEAVY_KEYS else aggregate
    )
    if not heavy:
        return aggregate_locally(
            repartition_by_row_count(non_null_df, [key], *size_args)
        )
    row_hash = F.hash("row_id" if "row_id" in rows.columns else "*")
    # Replace hot keys with the salt. A composite (key, salt) key would slow down regular keys.
    tagged_df = non_null_df.withColumn(
        "_heavy_key", F.when(F.col(key).isin(list(heavy)), F.col(key))
    )
    salt = F.when(
        F.isnotnull("_heavy_key"), row_hash.try_cast(rows.schema[key].dataType)
    )
    salted_df = repartition_by_row_count(
        tagged_df.withColumn(key, F.coalesce(salt, key)), [key], *size_args
    )
    # Referencing the partition id blocks predicate pushdown, so both branches reuse one shuffle.
    is_hot = F.when(F.spark_partition_id() >= 0, F.isnotnull("_heavy_key"))
    regular_result = aggregate_locally(salted_df.filter(~is_hot).drop("_heavy_key"))
    hot_df = (
        salted_df.filter(is_hot).withColumn(key, F.col("_heavy_key")).drop("_heavy_key")
    )
    return regular_result.union(aggregate(hot_df))


def reduce_by_key(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    key_stats: KeyStats | None = None,
) -> DataFrame:
    """Run `aggregate_by_key` for a single aggregation with little state per key.

    Small inputs are aggregated directly, without explicit repartitioning.
    """
    hot_keys, row_count = key_stats or (None, rows.count())
    if task_count(rows, row_count):
        return aggregate_by_key(
            rows, key, aggregate, hot_keys, ROWS_PER_SORT, row_count=row_count
        )
    return aggregate(rows.filter(F.isnotnull(key)))


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    heavy: HotKeys | None = None,
) -> DataFrame:
    """Join to a lookup table of any size that has one row per key, or few rows for the hot keys.

    Hot keys use a broadcast join, so their rows are not shuffled. They are detected by sampling
    unless passed as `heavy`.
    """
    heavy = find_hot_keys(rows, key) if heavy is None else heavy
    if not heavy:
        return rows.join(lookup_df, key, how)
    is_hot = F.col(key).isin(list(heavy))
    is_null_or_hot = F.isnull(key) | is_hot
    broadcast_result = rows.filter(is_null_or_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), key, how
    )
    return (
        rows.filter(~is_null_or_hot).join(lookup_df, key, how).union(broadcast_result)
    )


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join to a materialized, usually small lookup table with string keys and a few numeric columns.

    Uses a broadcast join if its estimated size is at most `MAX_LOOKUP_BYTES`, else `skew_join`.
    """
    size_bytes = lookup_df.agg(F.sum(F.octet_length(key) + LOOKUP_ROW_BYTES)).first()[0]
    if (size_bytes or 0) <= MAX_LOOKUP_BYTES:
        return rows.join(F.broadcast(lookup_df), key, how)
    return skew_join(rows, lookup_df, key, how)
