"""Key-based operators. Null keys are treated as missing: they form no group and never match."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.partitioning import reduce_by_key


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def dedup_by_key(
    df: DataFrame,
    key: str,
    order_col: str = "row_id",
    keep: Literal["first", "last", "first_present"] = "first",
) -> DataFrame:
    """Deduplicate to one row per key, recording the original number of rows in `row_count`.

    Keeps the first row, the last row, or each column's first non-null value. Partial aggregation
    runs before the shuffle, so a key can have any number of rows.
    """
    agg_fn = {
        "first": lambda name: F.min_by(name, order_col),
        "last": lambda name: F.max_by(name, order_col),
        "first_present": lambda name: F.min_by(
            name, F.when(F.isnotnull(name), F.col(order_col))
        ),
    }[keep]
    agg_exprs = [agg_fn(name).alias(name) for name in df.columns if name != key]
    return (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(*agg_exprs, F.count("*").alias("row_count"))
    )


def _union_tagged_keys(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    return union_all(
        df.select(key, F.lit(i).alias("_table")) for i, df in enumerate(tables.values())
    )


def _count_tagged_keys(
    tagged_df: DataFrame, table_names: Iterable[str], key: str
) -> DataFrame:
    count_exprs = [
        F.expr(f"count_if(_table = {i})").alias(name)
        for i, name in enumerate(table_names)
    ]
    return tagged_df.groupBy(key).agg(*count_exprs)


def key_counts(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per key, including the null key, with one count column named after each table."""
    return _count_tagged_keys(_union_tagged_keys(tables, key), tables, key)


def union_distinct_keys(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return the distinct keys across all tables, with an `in_<name>` flag for each table."""
    flags = [f"{name} > 0 AS in_{name}" for name in tables]
    # A hot key's rows are identical, so use the input partition ID as a salt.
    tagged_df = _union_tagged_keys(tables, key).withColumn(
        "_reader", F.spark_partition_id()
    )
    counts_df = reduce_by_key(
        tagged_df, key, lambda df: _count_tagged_keys(df, tables, key)
    )
    return counts_df.selectExpr(key, *flags)


def join_to_spine(
    spine_df: DataFrame,
    dfs: Iterable[DataFrame],
    key: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Left join each DataFrame onto the spine's keys, leaving nulls for unmatched keys.

    Callers that know the row count can set `num_partitions` for the join.
    """
    join_inputs = [spine_df.select(key), *dfs]
    if num_partitions:
        join_inputs = [df.repartition(num_partitions, key) for df in join_inputs]
    return reduce(lambda left, right: left.join(right, key, "left"), join_inputs)


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per group by `order_by`, numbered from 1 in `rank_col`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit within
    each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
