"""Robust scaling: center by the median and scale by the interquartile range (IQR).

MLlib's `RobustScaler` uses approximate quantiles and zeroes out columns with a zero IQR, which
erases rare binary flags. This module uses exact quantiles and divides such columns by 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.arithmetic import without_noise
from encore.functions.literals import quote_identifier, sql_double
from encore.models.folds import NO_FOLD
from encore.operators.columns import melt
from encore.operators.quantiles import distribution, quantile


@dataclass(frozen=True)
class Scaler:
    """Per-feature median (`center`) and IQR (`spread`). Omits features with no training values."""

    center: Mapping[str, float]
    spread: Mapping[str, float]

    def sql(self, name: str) -> str:
        """Return a SQL expression for the scaled feature, or 0 if it had no training values."""
        if name not in self.center:
            return sql_double(0)
        center = sql_double(self.center[name])
        spread = sql_double(self.spread[name])
        return f"(({quote_identifier(name)} - {center}) / {spread})"

    def array(self, features: Sequence[str]) -> Column:
        """Return an array of scaled features, rounded so trees don't split on float error."""
        return F.array(*(without_noise(F.expr(self.sql(name))) for name in features))


def fit_scalers_from_distribution(
    distribution_df: DataFrame, groups: Iterable[int]
) -> dict[int, Scaler]:
    """Fit one scaler per group from a `distribution` keyed by `group` and `feature`."""
    quartiles_df = distribution_df.groupBy("group", "feature").agg(
        *map(quantile, (0.25, 0.5, 0.75))
    )
    rows = sorted(quartiles_df.collect())
    return {
        group_id: Scaler(
            {name: median for group, name, _, median, _ in rows if group == group_id},
            {
                name: q3 - q1 or 1.0
                for group, name, q1, _, q3 in rows
                if group == group_id
            },
        )
        for group_id in groups
    }


def fit_scalers_by(
    df: DataFrame, features: Sequence[str], by: Column, groups: Iterable[int]
) -> dict[int, Scaler]:
    """Fit one scaler per value in `groups`, using the rows where `by` equals that value."""
    melted_df = melt(df.withColumn("group", by), features, keep=["group"])
    return fit_scalers_from_distribution(
        distribution(melted_df, "value", ["group", "feature"]), groups
    )


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a single scaler on all rows."""
    return fit_scalers_by(df, features, F.lit(NO_FOLD), [NO_FOLD])[NO_FOLD]


def fold_distribution(
    df: DataFrame, features: Sequence[str], folds: Iterable[int]
) -> DataFrame:
    """Compute the feature distributions of each fold's training set in a single pass.

    Each fold's `group` covers the rows of all other folds. The `NO_FOLD` group covers all rows.
    """
    counts_df = (
        melt(df, features, keep=["fold"]).groupBy("fold", "feature", "value").count()
    )
    training_df = counts_df.withColumn(
        "group", F.explode(F.lit([NO_FOLD, *folds]))
    ).filter("group != fold")
    return distribution(training_df, "value", ["group", "feature"], weight="count")
