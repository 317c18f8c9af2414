"""Lazily evaluated pipeline from cleaned tables to feature matrices and ridge models."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.features.addresses import indicator_columns, with_indicators
from encore.features.geography import tier_flags
from encore.features.labels import unique_account_labels
from encore.features.records import ACCOUNT, Records
from encore.features.table import FeatureTable, account_features, candidate_features
from encore.models.ensemble import RidgeBaseline
from encore.models.folds import NO_FOLD, assign_stratified_folds
from encore.models.imputation import (
    Imputation,
    fit_imputation,
    build_scoring_matrix,
    build_training_matrix,
)
from encore.models.ridge import CrossProducts, Ridge
from encore.models.scaling import (
    Scaler,
    fit_scaler,
    fold_distribution,
    fit_scalers_from_distribution,
)
from encore.models.selection import top_k_features
from encore.operators.columns import numeric_columns
from encore.operators.drift import value_counts
from encore.session import run_concurrently
from encore.settings import DEFAULT_SETTINGS, Settings
from encore.storage.locations import PathLike


@dataclass
class Study:
    """Modelling pipeline whose steps and their dependencies are computed on first access and cached.

    Feature selection and imputation are fitted on all training accounts rather than per fold, so
    cross-validated scores are slightly optimistic.
    """

    records: Records
    settings: Settings = DEFAULT_SETTINGS

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: PathLike,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> Study:
        return cls(Records.open(spark, folder), settings)

    @cached_property
    def _built(self) -> FeatureTable:
        build_features = (
            account_features if self.settings.features else candidate_features
        )
        return build_features(
            self.records, self.settings, [unique_account_labels(self.records.labels)]
        )

    @cached_property
    def candidates(self) -> list[str]:
        return numeric_columns(self._built.rows, exclude=["label"])

    @cached_property
    def table(self) -> FeatureTable:
        """Labelled candidate features, or all features plus named indicators if `settings.features` is set."""
        df, basis = self._built.rows, self._built.basis
        unknown_features = [
            name for name in self.settings.features if name not in self.candidates
        ]
        indicator_cols = (
            indicator_columns(df, unknown_features) if unknown_features else {}
        )
        return FeatureTable(
            with_indicators(df, indicator_cols),
            replace(basis, indicators=indicator_cols),
        )

    @cached_property
    def features(self) -> DataFrame:
        """Features for every known account, with a null `label` for unlabelled accounts."""
        return self.table.rows

    @cached_property
    def training(self) -> DataFrame:
        return self.features.filter("label IS NOT NULL")

    @cached_property
    def training_counts(self) -> DataFrame:
        """Training set `value_counts` for all numeric features except the tier flags."""
        flags = tier_flags()
        return value_counts(
            self.training, [name for name in self.candidates if name not in flags]
        )

    @cached_property
    def correlations(self) -> dict[str, float]:
        """Each candidate feature's correlation with the label, strongest first."""
        return top_k_features(self.training, self.candidates, len(self.candidates))

    @cached_property
    def ranking(self) -> dict[str, float]:
        """The `top_k` strongest entries in `correlations`."""
        return dict(islice(self.correlations.items(), self.settings.top_k))

    @cached_property
    def columns(self) -> dict[str, str]:
        """Feature-to-column mapping for the usable configured features, or the top-ranked if none are set."""
        available = {
            **self.table.basis.indicators,
            **dict(zip(self.candidates, self.candidates)),
        }
        names = self.settings.features or self.ranking
        if not (
            columns := {name: available[name] for name in names if name in available}
        ):
            raise InputError(f"no usable feature among those named: {', '.join(names)}")
        return columns

    @cached_property
    def chosen(self) -> list[str]:
        return list(self.columns.values())

    @cached_property
    def imputation(self) -> Imputation:
        return fit_imputation(self.training, self.chosen)

    @cached_property
    def matrix(self) -> DataFrame:
        """The training accounts with their label and imputed features."""
        return build_training_matrix(self._unfilled(), self.imputation)

    @cached_property
    def folded(self) -> DataFrame:
        """The training matrix with a stratified `fold` column."""
        unimputed_df = self._unfilled()
        folds_df, imputation = run_concurrently(
            self.records.spark,
            lambda: assign_stratified_folds(
                unimputed_df, ACCOUNT, self.settings.folds, self.settings.seed
            ),
            lambda: self.imputation,
        )
        return build_training_matrix(folds_df, imputation)

    @cached_property
    def requested(self) -> DataFrame:
        """The imputed features for every requested account ID."""
        return build_scoring_matrix(
            self.features, self.records.requests, self.imputation
        )

    @cached_property
    def scaler(self) -> Scaler:
        return fit_scaler(self.matrix, self.chosen)

    @cached_property
    def fold_values(self) -> DataFrame:
        """The `fold_distribution` of the chosen features, which scalers and bins share."""
        return fold_distribution(self.folded, self.chosen, self.settings.fold_numbers)

    @cached_property
    def fold_scalers(self) -> dict[int, Scaler]:
        """Scalers keyed by held-out fold, with the full training set's scaler under `NO_FOLD`."""
        return fit_scalers_from_distribution(
            self.fold_values, [NO_FOLD, *self.settings.fold_numbers]
        )

    @cached_property
    def baseline(self) -> RidgeBaseline:
        matrix_df = self.matrix
        scaler, cross_products = run_concurrently(
            self.records.spark,
            lambda: self.scaler,
            lambda: self._sums(matrix_df, F.lit(NO_FOLD)),
        )
        ridge = cross_products.solve([NO_FOLD], scaler, self.settings.ridge_penalty)
        return RidgeBaseline(self.imputation, scaler, ridge)

    @cached_property
    def fold_ridges(self) -> dict[int, Ridge]:
        """Ridge models keyed by held-out fold, each fitted on the remaining folds."""
        matrix_df = self.folded
        folds = self.settings.fold_numbers
        scalers, cross_products = run_concurrently(
            self.records.spark,
            lambda: self.fold_scalers,
            lambda: self._sums(matrix_df, F.col("fold")),
        )
        return cross_products.solve_folds(folds, scalers, self.settings.ridge_penalty)

    def _unfilled(self) -> DataFrame:
        return self.training.select(ACCOUNT, "label", *self.chosen)

    def _sums(self, matrix_df: DataFrame, group_col: Column) -> CrossProducts:
        return CrossProducts.about_medians(matrix_df, self.imputation, group_col)
