"""Exact, scalable measurement of feature drift between two populations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.arithmetic import without_noise
from encore.functions.literals import collection_literal, quote_identifier
from encore.operators.keyed import union_all
from encore.operators.quantiles import RANGE_COLUMN, in_ranges, exclusive_cumsum
from encore.storage.scratch import materialize

_SIDES = ("baseline", "fresh")


def value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows (`n`) per `feature` and `value`, rounding to nine decimals and including nulls."""
    values_sql = ", ".join(f"double({quote_identifier(name)})" for name in features)
    melted_df = df.selectExpr(f"posexplode(array({values_sql})) AS (at, value)")
    # Group by feature index, which is much cheaper to hash for every value than the feature name.
    counts_df = melted_df.groupBy(
        "at", without_noise(F.col("value")).alias("value")
    ).count()
    feature = collection_literal(list(features), "array<string>")[F.col("at")]
    return counts_df.select(
        feature.alias("feature"), "value", F.col("count").alias("n")
    )


def compare_distributions(baseline_df: DataFrame, fresh_df: DataFrame) -> DataFrame:
    """Compare two `value_counts`, returning non-null and null counts and a `distance` per feature.

    `distance` is the Kolmogorov-Smirnov statistic: the largest gap between the two empirical CDFs,
    or null if either side has no non-null values. Cumulative sums are computed within value ranges
    and then across them, so no single task holds an entire feature.
    """
    combined_df = union_all(
        df.withColumnRenamed("n", side)
        for side, df in zip(_SIDES, (baseline_df, fresh_df))
    )
    count_exprs = {
        f"{side}_{kind}": F.sum(
            F.expr(f"IF(value IS {null_check}, coalesce({side}, 0), 0)")
        )
        for side in _SIDES
        for kind, null_check in (("values", "NOT NULL"), ("nulls", "NULL"))
    }
    counts_df = combined_df.groupBy("feature", "value").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    ranged_df = materialize(in_ranges(counts_df, ["feature", "value"]))
    range_keys = ["feature", RANGE_COLUMN]
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]

    offsets_df = ranged_df.groupBy(range_keys).agg(*sum_exprs)
    cumulative_df = ranged_df
    cdfs = []
    for side in _SIDES:
        count_col = f"{side}_values"
        offsets_df = offsets_df.withColumns(
            {
                f"{side}_offset": exclusive_cumsum(
                    count_col, ["feature"], RANGE_COLUMN
                ),
                f"{side}_total": F.sum(count_col).over(Window.partitionBy("feature")),
            }
        )
        cumulative_df = cumulative_df.withColumn(
            f"{side}_below", exclusive_cumsum(count_col, range_keys, "value")
        )
        cdfs.append(
            F.expr(
                f"try_divide({side}_offset + {side}_below + {count_col}, {side}_total)"
            )
        )
    distance = F.max(F.abs(cdfs[0] - cdfs[1])).alias("distance")
    return (
        cumulative_df.join(offsets_df.drop(*count_exprs), range_keys)
        .groupBy("feature")
        .agg(*sum_exprs, distance)
    )
