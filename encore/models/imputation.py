"""Impute missing values using statistics from the training accounts only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.features.labels import requested_accounts
from encore.features.records import ACCOUNT
from encore.functions.arithmetic import finite
from encore.operators.columns import melt
from encore.operators.encoding import frequent_levels
from encore.operators.partitioning import repartition_by_row_count, task_count
from encore.operators.quantiles import distribution, quantile
from encore.operators.summaries import weighted_statistic


@dataclass(frozen=True)
class FillValues:
    """Training statistics for a numeric feature. Median and mode are None if it has no values."""

    value_count: int = 0
    median: float | None = None
    mode: float | None = None


Imputation = Mapping[str, FillValues]


def imputation_from_dict(data: Mapping[str, Mapping]) -> Imputation:
    return {name: FillValues(**values) for name, values in data.items()}


def fit_imputation(training: DataFrame, features: Sequence[str]) -> Imputation:
    """Compute the exact median and smallest mode of each feature present in `training`."""
    present = [name for name in features if name in training.columns]
    if not present:
        raise InputError(f"none of the chosen features exists: {list(features)}")
    values = melt(training, present).withColumn("value", finite(F.col("value")))
    feature_stats = (
        distribution(values, "value", by=["feature"])
        .groupBy("feature")
        .agg(weighted_statistic("count"), quantile(0.5), weighted_statistic("mode"))
    )
    fill_values = {name: FillValues(*stats) for name, *stats in feature_stats.collect()}
    return {name: fill_values.get(name, FillValues()) for name in present}


def _impute_column(name: str, fill_value: float | None) -> Column:
    return F.coalesce(finite(F.col(name).cast("double")), F.lit(fill_value))


def build_training_matrix(training: DataFrame, imputation: Imputation) -> DataFrame:
    """Cast the features in `imputation` to double and fill missing values with their medians."""
    return training.withColumns(
        {name: _impute_column(name, fill.median) for name, fill in imputation.items()}
    )


def impute_scoring_features(imputation: Imputation) -> list[Column]:
    """Return feature columns for known accounts, imputed with the training median (0 if none)."""
    return [
        _impute_column(name, fill.median or 0.0).alias(name)
        for name, fill in imputation.items()
    ]


def build_scoring_matrix(
    features: DataFrame, requests: DataFrame, imputation: Imputation
) -> DataFrame:
    """Return one imputed row per requested ID, with `is_known` flagging IDs in the feature table.

    Missing values for known accounts use the training median, or 0 if there is none. Unknown
    accounts and features absent from the table are filled with 0.
    """
    known = features.withColumns(
        {"is_known": F.lit(True)}
        | {name: F.lit(0.0) for name in imputation if name not in features.columns}
    )
    feature_columns = [
        F.when(F.col("is_known"), imputed).otherwise(0.0).alias(name)
        for name, imputed in zip(imputation, impute_scoring_features(imputation))
    ]
    requested, request_count = (
        requested_accounts(requests).select(ACCOUNT),
        requests.count(),
    )
    if task_count(requests, request_count):
        row_count = request_count + features.count()
        requested, lookup = (
            repartition_by_row_count(df, [ACCOUNT], row_count)
            for df in (requested, known)
        )
    else:
        # The semi join lets a short list of requests filter a large table without shuffling it.
        lookup = known.join(requested, ACCOUNT, "left_semi")
    return requested.join(lookup, ACCOUNT, "left").select(
        ACCOUNT, *feature_columns, F.isnotnull("is_known").alias("is_known")
    )


def impute_text(
    df: DataFrame, training: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Impute text columns with their training modes, and count the imputed values in each row."""
    modes = (
        frequent_levels(training, columns)
        .groupBy("field")
        .agg(weighted_statistic("mode", "level"))
    )
    fill_values = dict(modes.collect())
    filled_count = sum((F.isnull(name).cast("int") for name in fill_values), F.lit(0))
    imputed = {
        name: F.coalesce(name, F.lit(mode)) for name, mode in fill_values.items()
    }
    return df.withColumns({**imputed, "filled_count": filled_count})
