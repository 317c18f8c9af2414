"""Cross-validated ensemble of boosted trees and ridge regression."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.features.records import ACCOUNT
from encore.models.folds import NO_FOLD
from encore.models.imputation import Imputation, imputation_from_dict
from encore.models.ridge import Ridge
from encore.models.scaling import Scaler
from encore.models.trees import Forest, mean_probability
from encore.operators.auc import roc_auc
from encore.operators.columns import melt, create_small_table
from encore.operators.keyed import union_all
from encore.settings import Settings

# Maps each score column to its AUC column in the report.
SCORES = {
    "tree_score": "tree_auc",
    "ridge_score": "ridge_auc",
    "predicted": "blend_auc",
}


def mean_of(scores: Iterable[Column]) -> Column:
    """Return the unweighted mean of the score columns, without clipping."""
    first, *rest = scores
    return sum(rest, first) / (1 + len(rest))


def _with_blended_score(
    df: DataFrame, tree_score: Column, ridge_score: Column
) -> DataFrame:
    scored = df.withColumns({"tree_score": tree_score, "ridge_score": ridge_score})
    return scored.withColumn(
        "predicted", mean_of([F.col("tree_score"), F.col("ridge_score")])
    )


@dataclass(frozen=True)
class FoldModels:
    """The models fitted with one fold held out. The forest is truncated to its best round."""

    fold: int
    scaler: Scaler
    ridge: Ridge
    forest: Forest
    best_round: int

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> FoldModels:
        return cls(
            data["fold"],
            Scaler(**data["scaler"]),
            Ridge(**data["ridge"]),
            Forest(**data["forest"]),
            data["best_round"],
        )

    def tree_score(self, features: Sequence[str]) -> Column:
        return mean_probability([self.forest], [self.scaler.array(features)])


@dataclass(frozen=True)
class Ensemble:
    """The fitted models and preprocessing state required for scoring.

    The keys of `imputation` are the selected feature columns, and `names` holds their display
    names. The two differ only for address indicators.
    """

    settings: Settings
    imputation: Imputation
    scaler: Scaler
    folds: Sequence[FoldModels]
    names: Sequence[str]

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Ensemble:
        return cls(
            Settings.from_dict(data["settings"]),
            imputation_from_dict(data["imputation"]),
            Scaler(**data["scaler"]),
            [FoldModels.from_dict(fold) for fold in data["folds"]],
            data["names"],
        )

    @property
    def features(self) -> list[str]:
        return list(self.imputation)

    def score(self, matrix: DataFrame) -> DataFrame:
        """Add `tree_score`, `ridge_score` and their mean `predicted`, averaged over the folds."""
        use_full_scaler = self.settings.scoring_scaler == "full"
        scalers = (
            [self.scaler]
            if use_full_scaler
            else [models.scaler for models in self.folds]
        )
        inputs = [scaler.array(self.features) for scaler in scalers]
        return _with_blended_score(
            matrix,
            mean_probability([models.forest for models in self.folds], inputs),
            mean_of(
                models.ridge.score(scaler)
                for models, scaler in zip(self.folds, cycle(scalers))
            ),
        )

    def out_of_fold(
        self,
        training: DataFrame,
        keep_columns: Sequence[str] = (ACCOUNT, "label", "fold"),
    ) -> DataFrame:
        """Score every training account with the models that were not fitted on it."""
        scored = union_all(
            _with_blended_score(
                training.filter(F.col("fold") == models.fold),
                models.tree_score(self.features),
                models.ridge.score(models.scaler),
            )
            for models in self.folds
        )
        return scored.select(*keep_columns, *SCORES)

    def report(self, out_of_fold: DataFrame) -> DataFrame:
        """Report counts, exact AUCs and the best round per fold. Fold 0 pools all scores."""
        with_overall = out_of_fold.withColumn(
            "fold", F.explode(F.array("fold", F.lit(NO_FOLD)))
        )
        scores = melt(with_overall, list(SCORES), keep=["fold", "label"])
        metrics = (
            roc_auc(scores, "value", "label", by=["fold", "feature"])
            .groupBy("fold")
            .agg(
                F.max(F.col("positives") + F.col("negatives")).alias("account_count"),
                F.max("positives").alias("positives"),
                *(
                    F.max(F.when(F.col("feature") == score, F.col("auc"))).alias(name)
                    for score, name in SCORES.items()
                ),
            )
        )
        best_rounds = [
            (NO_FOLD, None),
            *((models.fold, models.best_round) for models in self.folds),
        ]
        return (
            create_small_table(
                out_of_fold.sparkSession, best_rounds, "fold int, best_round int"
            )
            .join(metrics, "fold", "left")
            .fillna(0, ["account_count", "positives"])
            .select(*metrics.columns, "best_round")
        )


@dataclass(frozen=True)
class RidgeBaseline:
    """A fast, exactly reproducible ridge model fitted on all training accounts."""

    imputation: Imputation
    scaler: Scaler
    ridge: Ridge

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> RidgeBaseline:
        return cls(
            imputation_from_dict(data["imputation"]),
            Scaler(**data["scaler"]),
            Ridge(**data["ridge"]),
        )

    def score(self, matrix: DataFrame) -> DataFrame:
        """Add the ridge score as `predicted`."""
        return matrix.withColumn("predicted", self.ridge.score(self.scaler))
