"""Explain scores through feature contributions relative to a median baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.features.records import ACCOUNT
from encore.functions.arithmetic import without_noise
from encore.functions.literals import collection_literal
from encore.models.ensemble import SCORES, Ensemble
from encore.operators.partitioning import repartition_by_row_count, skew_join
from encore.storage.scratch import materialize

_PROFILE = "_profile"


def feature_effects(model: Ensemble, matrix: DataFrame) -> DataFrame:
    """Return the drop in scores when a feature is set to its median, per account and feature.

    Accounts with identical features are deduplicated into a profile, which is scored once unchanged
    and once per feature. `reason_rank` ranks an account's features by absolute `effect`, breaking
    ties by feature order.
    """
    profile_key = F.array(*model.features).cast("string").alias(_PROFILE)
    accounts = materialize(matrix.select(ACCOUNT, profile_key, *model.features))
    profiles = materialize(accounts.drop(ACCOUNT).dropDuplicates([_PROFILE]))
    effects = materialize(_profile_effects(model, profiles))
    return skew_join(accounts.select(ACCOUNT, _PROFILE), effects, _PROFILE).drop(
        _PROFILE
    )


def _profile_effects(model: Ensemble, profiles: DataFrame) -> DataFrame:
    features = model.features
    medians = model.scaler.center
    feature_index = F.col("at")
    effect_count = len(features) * profiles.count()
    actual = model.score(
        repartition_by_row_count(profiles, [_PROFILE], effect_count)
    ).select(
        _PROFILE,
        *features,
        F.struct(*SCORES).alias("actual"),
        F.posexplode(F.array(*features)).alias("at", "feature_value"),
    )
    ablated_features = {
        name: F.when(feature_index == features.index(name), median).otherwise(
            F.col(name)
        )
        for name, median in medians.items()
    }
    effects = {
        "tree_effect": "tree_score",
        "ridge_effect": "ridge_score",
        "effect": "predicted",
    }
    with_effects = model.score(actual.withColumns(ablated_features)).withColumns(
        {name: F.col("actual")[score] - F.col(score) for name, score in effects.items()}
    )
    rank_window = Window.partitionBy(_PROFILE).orderBy(
        without_noise(F.abs("effect")).desc(), feature_index
    )
    return repartition_by_row_count(with_effects, [_PROFILE], effect_count).select(
        _PROFILE,
        collection_literal(features, "array<string>")[feature_index].alias("feature"),
        "feature_value",
        collection_literal(list(map(medians.get, features)), "array<double>")[
            feature_index
        ].alias("typical_value"),
        "actual.tree_score",
        "actual.predicted",
        *effects,
        F.row_number().over(rank_window).alias("reason_rank"),
    )
