"""Exact quantiles for groups of any size.

Spark's `percentile` holds every distinct value of a group in one task's memory. This module
instead counts each distinct value, range-partitions the counts by value, and computes cumulative
sums within each partition and then across the partition totals:

    distribution(rows, "amount", by=["hall"]).groupBy("hall").agg(quantile(0.5))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.columns import melt
from encore.operators.partitioning import find_hot_keys, task_count
from encore.storage.scratch import materialize

RANGE_COLUMN = "_range"

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def in_ranges(
    rows: DataFrame, order: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Range-partition on `order` and add the partition id, increasing with `order`, as `_range`."""
    partitioned_df = (
        rows.repartitionByRange(tasks, *order)
        if tasks
        else rows.repartitionByRange(*order)
    )
    return partitioned_df.withColumn(RANGE_COLUMN, F.spark_partition_id())


def exclusive_cumsum(column: str, partition_by: Sequence[str], order: str) -> Column:
    """Sum `column` over the preceding rows of each group, returning 0 for the first row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def distribution(
    rows: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the cumulative frequency distribution of each group's non-null values.

    Returns the grouping columns, each distinct `value`, its count `n`, the count of rows `below`
    it and the group's `total`. `weight` names an optional column of frequency weights.
    """
    counts = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).alias("value"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("n"))
    )
    ranges = materialize(in_ranges(counts, [*by, "value"]))
    if num_partitions := task_count(ranges, ranges.count()):
        # Spark caps the default number of range partitions, regardless of the number of values.
        ranges = materialize(in_ranges(ranges, [*by, "value"], num_partitions))
    range_keys = [*by, RANGE_COLUMN]
    offsets = (
        ranges.groupBy(range_keys)
        .agg(F.sum("n").alias("n"))
        .select(
            *range_keys,
            exclusive_cumsum("n", by, RANGE_COLUMN).alias("offset"),
            F.sum("n").over(Window.partitionBy(*by)).alias("total"),
        )
    )
    return (
        (
            ranges.repartitionByRange(num_partitions, RANGE_COLUMN)
            if num_partitions
            else ranges
        )
        .withColumn("below", exclusive_cumsum("n", range_keys, "value"))
        .join(offsets, range_keys)
        .selectExpr(*by, "value", "n", "offset + below AS below", "total")
    )


def quantile(q: float) -> Column:
    """Aggregate a `distribution` to the interpolated value at position q * (total - 1)."""
    position = f"{float(q)!r}D * (total - 1)"
    lower = f"max(IF(below <= floor({position}), value, NULL))"
    upper = f"max(IF(below <= ceil({position}), value, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def exact_quantile(rows: DataFrame, value: str, q: float) -> float | None:
    """Return an interpolated quantile of a column, or None if it has no non-null values."""
    return distribution(rows, value).agg(quantile(q)).first()[0]


def median_by_key(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the exact median of each column for each non-null key.

    Uses Spark's built-in `median` for regular keys and `distribution` for hot keys.
    """
    hot_keys = list(find_hot_keys(rows, key))
    is_hot = F.col(key).isin(hot_keys)
    regular_groups = rows.filter(F.isnotnull(key) & ~is_hot).groupBy(key)
    medians = regular_groups.agg(*(F.median(name).alias(name) for name in columns))
    if not hot_keys:
        return medians
    hot_counts = distribution(
        melt(rows.filter(is_hot), columns, [key]), "value", [key, "feature"]
    )
    hot_medians = hot_counts.groupBy(key, "feature").agg(quantile(0.5).alias("median"))
    return medians.union(
        hot_medians.groupBy(key).pivot("feature", list(columns)).max("median")
    )


def approx_quantiles(value: str, probabilities: Sequence[float]) -> Column:
    """Aggregate raw rows to approximate quantiles in a single pass with bounded memory."""
    return F.percentile_approx(value, list(probabilities), SKETCH_ACCURACY)
