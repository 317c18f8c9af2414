"""ROC-AUC: the fraction of positive-negative pairs in which the positive scores higher."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.quantiles import (
    RANGE_COLUMN,
    in_ranges,
    approx_quantiles,
    exclusive_cumsum,
)
from encore.storage.scratch import materialize

AUC_BINS = 2**9


def roc_auc(
    rows: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the exact `auc` and the `positives` and `negatives` counts per group.

    Ties count as half. Null scores are skipped, and a single-class group has a null AUC. To avoid
    enumerating pairs or sorting a whole group in one task, rows are aggregated by score, and pairs
    are counted first within score ranges and then across ranges from their totals.
    """
    weight_sql = weight or "1"
    counts_df = rows.selectExpr(
        *by,
        score,
        f"IF({label} = 1, {weight_sql}, 0) AS positives",
        f"IF({label} = 0, {weight_sql}, 0) AS negatives",
    )
    return auc_from_counts(counts_df, score, by)


def auc_from_counts(
    rows: DataFrame,
    score: str,
    by: Sequence[str] = (),
    num_partitions: int | None = None,
    suffixes: Sequence[str] = ("",),
) -> DataFrame:
    """Compute `roc_auc` from pre-aggregated `positives` and `negatives` counts.

    Callers that know the row count can set `num_partitions`. Several populations can share one
    sort, with `suffixes` identifying each population's two count columns and its `auc` column.
    """

    def expand_suffixes(template: str) -> list[Column]:
        return [F.expr(template.format(suffix)) for suffix in suffixes]

    def count_negatives_below(
        partition_cols: Sequence[str], order_col: str
    ) -> dict[str, Column]:
        return {
            f"beaten{suffix}": exclusive_cumsum(
                f"negatives{suffix}", partition_cols, order_col
            )
            for suffix in suffixes
        }

    class_counts = [
        *expand_suffixes("coalesce(sum(positives{0}), 0) AS positives{0}"),
        *expand_suffixes("coalesce(sum(negatives{0}), 0) AS negatives{0}"),
    ]
    score_counts_df = (
        rows.filter(F.isnotnull(score)).groupBy(*by, score).agg(*class_counts)
    )
    ranged_df = in_ranges(score_counts_df, [*by, score], num_partitions)
    range_totals_df = (
        (
            ranged_df.repartition(num_partitions, *by, RANGE_COLUMN)
            if num_partitions
            else ranged_df
        )
        .withColumns(count_negatives_below([*by, RANGE_COLUMN], score))
        .groupBy(*by, RANGE_COLUMN)
        .agg(
            *class_counts,
            *expand_suffixes(
                "sum(positives{0} * (beaten{0} + negatives{0} / 2)) AS wins{0}"
            ),
        )
    )
    return (
        range_totals_df.withColumns(count_negatives_below(by, RANGE_COLUMN))
        .groupBy(*by)
        .agg(
            *class_counts,
            *expand_suffixes(
                "sum(wins{0} + double(positives{0}) * beaten{0}) AS wins{0}"
            ),
        )
        .select(
            "*",
            *expand_suffixes(
                "try_divide(wins{0}, double(positives{0}) * negatives{0}) AS auc{0}"
            ),
        )
        .drop(*(f"wins{suffix}" for suffix in suffixes))
    )


def bin_by_quantile(values: DataFrame) -> DataFrame:
    """Replace each `value` in a melted DataFrame with an order-preserving bin index per `feature`.

    Bin edges are approximate quantiles, so the worst-case AUC error is slightly above
    1 / `AUC_BINS`. Each edge also gets its own bin, so a heavily tied value never shares one.
    """
    bin_edges = approx_quantiles(
        "value", [step / AUC_BINS for step in range(1, AUC_BINS)]
    )
    edges_df = materialize(values.groupBy("feature").agg(bin_edges.alias("_cuts")))
    df = values.join(F.broadcast(edges_df), "feature").withColumn("_below", F.lit(0))
    # Binary search for the number of bin edges below the value, one step per projection.
    step = AUC_BINS
    while step := step // 2:
        increment = f"IF(get(_cuts, _below + {step - 1}) < value, {step}, 0)"
        df = df.withColumn("_below", F.expr(f"_below + {increment}"))
    bin_index = F.expr("2 * _below + int(get(_cuts, _below) <=> value)")
    return df.withColumn("value", F.when(F.isnotnull("value"), bin_index)).select(
        values.columns
    )
