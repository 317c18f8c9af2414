"""Feature selection by correlation with the label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from encore.errors import InputError
from encore.functions.arithmetic import TIE_DECIMALS
from encore.operators.correlation import correlations


def label_correlations(training_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each `feature`'s Pearson `r` with the label over its `pair_count` non-null pairs."""
    pairs = [(name, "label") for name in features]
    return correlations(training_df, pairs).selectExpr(
        "x AS feature", "pair_count", "r"
    )


def top_k_features(
    training_df: DataFrame, candidates: Sequence[str], k: int
) -> dict[str, float]:
    """Return the top `k` candidates and their r, ranked by absolute r. Ties keep input order."""
    if not candidates:
        raise InputError("there is no numeric feature to choose from")
    r_by_feature = dict(
        label_correlations(training_df, candidates).select("feature", "r").collect()
    )
    ranked = sorted(
        candidates, key=lambda name: -round(abs(r_by_feature[name]), TIE_DECIMALS)
    )
    return {name: r_by_feature[name] for name in ranked[:k]}
