"""Exact global ranks and quantile tiers without a single-partition sort.

Rows are range-partitioned on their full sort key, so tied values can span partitions. Each task
numbers its own rows, and only one count per partition is collected to the driver to convert the
local row numbers to global ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from encore.operators.columns import create_small_table
from encore.operators.partitioning import range_partition_by_row_count
from encore.storage.scratch import materialize

UNKNOWN_TIER = "unknown"


def add_row_numbers(
    rows: DataFrame,
    run_key: Column,
    name: str,
    extra_aggs: Sequence[Column] = (),
    record: Callable[[Row], None] = lambda stats: None,
) -> DataFrame:
    """Add consecutive 1-based row numbers in the existing order, without shuffling the rows.

    `run_key` identifies and orders the contiguous runs of rows within partitions, such as file
    splits or sorted partitions. Rows are materialized first so that a retry cannot renumber them.

    `extra_aggs` are computed in the same pass as the run sizes, where column `name` increases
    monotonically within each run. The `record` callback is called for each run in order, with a
    Row containing `run`, `size` and the extra aggregates.
    """
    indexed_df = materialize(
        rows.withColumns({"_run": run_key, name: F.monotonically_increasing_id()})
    )
    run_stats = indexed_df.groupBy("_run").agg(
        F.min(name), F.count("*").alias("size"), *extra_aggs
    )
    offsets, next_number = [], 1
    for stats in sorted(run_stats.withColumnRenamed("_run", "run").collect()):
        record(stats)
        key, first_id, size, *_ = stats
        offsets.append((key, next_number - first_id))
        next_number += size
    schema = f"_run {indexed_df.schema['_run'].dataType.simpleString()}, _shift bigint"
    offsets_df = F.broadcast(create_small_table(rows.sparkSession, offsets, schema))
    return (
        indexed_df.join(offsets_df, "_run")
        .withColumn(name, F.col(name) + F.col("_shift"))
        .drop("_run", "_shift")
    )


def ordinal_rank(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str = "rank",
    row_count: int = 0,
) -> DataFrame:
    """Add each row's 1-based rank by `order`, which should end in a unique tie-breaker column.

    If `row_count` is given, it is used to size the partitions instead of leaving that to Spark.
    """
    sorted_df = range_partition_by_row_count(
        rows, order, row_count
    ).sortWithinPartitions(*order)
    return add_row_numbers(sorted_df, F.spark_partition_id(), name)


def tier_upper_ranks(count: int, tiers: int) -> list[int]:
    """Return the highest rank in each of `tiers` equal-sized tiers over ranks 1 to `count`.

    Boundaries are interpolated quantiles of the ranks: six rows in four tiers split 2, 1, 1, 2,
    whereas `ntile` would give 2, 2, 1, 1.
    """
    return [1 + tier * (count - 1) // tiers for tier in range(1, tiers + 1)]


def _first_matching_label(conditions: Sequence[Column], labels: Sequence) -> Column:
    """Return the label of the first true condition, defaulting to the last label."""
    tier = F.when(conditions[0], labels[0])
    for condition, label in zip(conditions[1:], labels[1:]):
        tier = tier.when(condition, label)
    return tier.otherwise(labels[-1])


def tier_by_cuts(value: Column, bounds: Sequence, labels: Sequence) -> Column:
    """Bin `value` by inclusive upper bounds, defaulting to the last label. Nulls stay null."""
    return F.when(
        value.isNotNull(),
        _first_matching_label([value <= bound for bound in bounds], labels),
    )


def quantile_tier(
    rows: DataFrame, measure: str, tie_breaker: str, labels: Sequence[str]
) -> Column:
    """Build an expression that assigns `rows` to equal-sized tiers by `measure`.

    Only the two sort columns are ranked to find the tier boundaries. The full table is compared
    with those boundaries and never shuffled. Null values get a null tier. If the measure has at
    most one distinct value, every row's tier is "unknown".
    """
    order = [measure, tie_breaker]
    non_null_df = rows.filter(F.col(measure).isNotNull()).select(order)
    ranked_df = ordinal_rank(non_null_df, order, "_rank")
    upper_ranks = tier_upper_ranks(ranked_df.count(), len(labels))
    bounds = {
        row["_rank"]: row
        for row in ranked_df.filter(F.col("_rank").isin(1, *upper_ranks)).collect()
    }
    if len({row[measure] for row in bounds.values()}) <= 1:
        return F.lit(UNKNOWN_TIER)
    value = F.col(measure)
    tie_value = F.col(tie_breaker)
    conditions = [
        F.when(value == bound[measure], tie_value <= bound[tie_breaker]).otherwise(
            value < bound[measure]
        )
        for bound in (bounds[rank] for rank in upper_ranks[:-1])
    ]
    return F.when(value.isNotNull(), _first_matching_label(conditions, labels))
