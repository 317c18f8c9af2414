"""Pearson correlations of many column pairs in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.arithmetic import safe_divide
from encore.functions.literals import quote_identifier
from encore.operators.columns import create_small_table


def _pearson_r(co_moment: Column, x_moment: Column, y_moment: Column) -> Column:
    r = F.coalesce(
        safe_divide(co_moment, F.sqrt(x_moment) * F.sqrt(y_moment)), F.lit(0.0)
    )
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return one row per column pair with `pair_no`, the names `x` and `y`, `pair_count` and `r`.

    Each pair uses only rows where both values are non-null. An undefined r is returned as 0.
    """
    structs_sql = ", ".join(
        f"struct({i} AS pair_no, double({quote_identifier(x)}) AS x, double({quote_identifier(y)}) AS y)"
        for i, (x, y) in enumerate(pairs)
    )
    # Rounding error can give a constant column a tiny variance, so compare min and max instead.
    both_vary = F.expr("min(x) < max(x) AND min(y) < max(y)")
    r = _pearson_r(F.covar_pop("x", "y"), F.var_pop("x"), F.var_pop("y"))
    stats_df = (
        df.selectExpr(f"inline(array({structs_sql}))")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair_no")
        .agg(F.count("*").alias("pair_count"), F.when(both_vary, r).alias("r"))
    )
    indexed_pairs = [(i, x, y) for i, (x, y) in enumerate(pairs)]
    pairs_df = create_small_table(
        df.sparkSession, indexed_pairs, "pair_no int, x string, y string"
    )
    return pairs_df.join(stats_df, "pair_no", "left").fillna(0, ["pair_count", "r"])


def indicator_correlation(
    active_count: Column, joint_count: Column, row_count: int, positives: int
) -> Column:
    """Compute Pearson r between a binary indicator and a binary label from counts.

    Of `row_count` rows, `positives` have the label set, `active_count` have the indicator set and
    `joint_count` have both.
    """
    active_count = active_count.cast("double")
    joint_count = joint_count.cast("double")
    label_moment = F.lit(float(positives) * (row_count - positives))
    return _pearson_r(
        joint_count * row_count - active_count * positives,
        active_count * (row_count - active_count),
        label_moment,
    )
