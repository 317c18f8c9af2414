"""Feature screening reports: AUC, quartiles, collinearity, coverage and label correlation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.features.addresses import active_indicators
from encore.features.labels import requested_accounts
from encore.features.records import ACCOUNT
from encore.functions.arithmetic import without_noise
from encore.operators.auc import bin_by_quantile, roc_auc
from encore.operators.columns import melt, create_small_table
from encore.operators.correlation import correlations, indicator_correlation
from encore.operators.keyed import union_all
from encore.operators.quantiles import approx_quantiles
from encore.storage.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
REDUNDANT_R = 0.999999


def _fill_missing_features(
    features: Sequence[str], stats_df: DataFrame, count_cols: list[str]
) -> DataFrame:
    """Add a row with zero counts for each feature missing from `stats_df`."""
    features_df = create_small_table(
        stats_df.sparkSession, zip(features), "feature string"
    )
    return features_df.join(stats_df, "feature", "left").fillna(0, count_cols)


def feature_auc(
    training_df: DataFrame, features: Sequence[str], exact: bool = True
) -> DataFrame:
    """Compute the univariate ROC AUC of each feature against the label.

    If `exact` is false, the result is accurate to within 0.005, and a fixed number of bins is
    shuffled and sorted instead of all distinct values.
    """
    long_df = melt(training_df, features, ["label"]).withColumn(
        "value", without_noise(F.col("value"))
    )
    auc_df = roc_auc(
        long_df if exact else bin_by_quantile(long_df), "value", "label", by=["feature"]
    )
    return _fill_missing_features(features, auc_df, ["positives", "negatives"])


def approx_quartiles(training_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's exact `value_count` and approximate quartiles in a single pass."""
    quartiles = approx_quantiles("value", list(QUARTILES.values()))
    stats_df = (
        melt(training_df, features)
        .groupBy("feature")
        .agg(
            F.count("value").alias("value_count"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )
    return _fill_missing_features(features, stats_df, ["value_count"])


def collinearity(matrix_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise feature correlations and flag redundant pairs."""
    return correlations(matrix_df, list(combinations(features, 2))).select(
        F.col("x").alias("feature_a"),
        F.col("y").alias("feature_b"),
        "r",
        (F.abs("r") >= REDUNDANT_R).alias("redundant"),
    )


def coverage(
    labelled_df: DataFrame, requests_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's null count, mean and range for training and known requested accounts."""
    populations = {
        "training": labelled_df.filter("label IS NOT NULL"),
        "requested": labelled_df.join(
            requested_accounts(requests_df), ACCOUNT, "left_semi"
        ),
    }
    combined_df = union_all(
        df.withColumn("population", F.lit(name)) for name, df in populations.items()
    )
    stats_df = (
        melt(combined_df, features, ["population"])
        .groupBy("feature", "population")
        .agg(
            F.count("*").alias("account_count"),
            F.count_if(F.isnull("value")).alias("null_count"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    keys_df = create_small_table(
        labelled_df.sparkSession,
        product(features, populations),
        "feature string, population string",
    )
    return keys_df.join(stats_df, keys_df.columns, "left").fillna(
        0, ["account_count", "null_count"]
    )


def indicator_correlations(labelled_levels_df: DataFrame) -> DataFrame:
    """Correlate each address indicator with the label without building a dense one-hot encoding."""
    counts_df = materialize(
        active_indicators(labelled_levels_df)
        .groupBy("indicator")
        .agg(
            F.count("label").alias("account_count"),
            F.expr("count_if(label = 1) AS positives"),
        )
    )
    # Every account has exactly one ZIP indicator, so the ZIP counts sum to the training set totals.
    zip_counts_df = counts_df.filter(F.col("indicator").startswith("zip_"))
    n_accounts, n_positives = (
        zip_counts_df.agg(F.sum("account_count"), F.sum("positives")).fillna(0).first()
    )
    r = indicator_correlation(
        F.col("account_count"), F.col("positives"), n_accounts, n_positives
    )
    return counts_df.withColumn("r", r)
