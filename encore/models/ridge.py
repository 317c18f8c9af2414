"""Closed-form ridge regression of the 0/1 label, from cross-product sums computed in one pass.

The sums are additive across groups, and rescaling the inputs only rescales the sums. One Spark
aggregation therefore yields the models for all folds, each with its own scaler.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.literals import quote_identifier, sql_double
from encore.models.imputation import Imputation
from encore.models.scaling import Scaler


@dataclass(frozen=True)
class Ridge:
    """A linear model over scaled features."""

    intercept: float
    weights: Mapping[str, float]

    def score(self, scaler: Scaler) -> Column:
        """Return the unclipped prediction for a row of imputed, unscaled features."""
        # Dividing the weights here keeps the generated code small enough to be compiled.
        terms = [
            f"({quote_identifier(name)} - {sql_double(center)})"
            f" * {sql_double(self.weights[name] / scaler.spread[name])}"
            for name, center in scaler.center.items()
        ]
        return F.expr(" + ".join([sql_double(self.intercept), *terms]))


@dataclass(frozen=True)
class CrossProducts:
    """Per-group Gram matrices of (1, features, label), with features scaled by `basis`."""

    features: Sequence[str]
    basis: Scaler
    sums: Mapping[int, np.ndarray]

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], basis: Scaler, group_key: Column
    ) -> CrossProducts:
        """Sum cross products by group. Any `basis` centred near the data avoids precision loss."""
        terms = [
            "1D",
            *(f"coalesce({basis.sql(name)}, 0)" for name in features),
            "double(label)",
        ]
        upper = np.triu_indices(len(terms))
        products = ", ".join(f"sum(t{i} * t{j})" for i, j in zip(*upper))
        aggregated = (
            df.withColumn("group", group_key)
            .selectExpr("group", *(f"{term} AS t{i}" for i, term in enumerate(terms)))
            .groupBy("group")
            .agg(F.expr(f"array({products})"))
        )
        sums = {}
        for group, values in aggregated.collect():
            sums[group] = np.zeros((len(terms), len(terms)))
            sums[group][upper] = sums[group].T[upper] = values
        return cls(features, basis, sums)

    @classmethod
    def about_medians(
        cls, matrix: DataFrame, imputation: Imputation, group_key: Column
    ) -> CrossProducts:
        """Compute a training matrix's cross products, centred on its imputation medians."""
        medians = {
            name: fill.median for name, fill in imputation.items() if fill.value_count
        }
        return cls.of(
            matrix,
            list(imputation),
            Scaler(medians, dict.fromkeys(medians, 1.0)),
            group_key,
        )

    def count(self, group: int) -> int:
        return round(self.sums[group][0, 0]) if group in self.sums else 0

    def positives(self, group: int) -> int:
        return round(self.sums[group][0, -1]) if group in self.sums else 0

    def solve(self, groups: Iterable[int], scaler: Scaler, penalty: float) -> Ridge:
        """Fit a ridge model on the rows in `groups`, with features scaled by `scaler`.

        Minimises the sum of squared errors plus `penalty` times the squared weights. The intercept
        is not penalised. If there are no rows, the model predicts 0.
        """
        group_sums = [self.sums[group] for group in groups if group in self.sums]
        if not group_sums:
            return Ridge(0.0, dict.fromkeys(self.features, 0.0))
        gram = sum(group_sums)
        means = gram[0, 1:] / gram[0, 0]
        scatter = gram[1:, 1:] - gram[0, 0] * np.outer(means, means)
        scale, offset = np.array(
            [self._rescaling(name, scaler) for name in self.features]
        ).T
        normal_matrix = scatter[:-1, :-1] * np.outer(scale, scale) + penalty * np.eye(
            len(scale)
        )
        weights = np.linalg.solve(normal_matrix, scatter[:-1, -1] * scale)
        intercept = means[-1] - weights @ (means[:-1] * scale + offset)
        return Ridge(float(intercept), dict(zip(self.features, weights.tolist())))

    def solve_folds(
        self, folds: Sequence[int], scalers: Mapping[int, Scaler], penalty: float
    ) -> dict[int, Ridge]:
        """Fit one model per held-out fold, each trained on the remaining folds."""
        return {
            fold: self.solve(
                (other for other in folds if other != fold), scalers[fold], penalty
            )
            for fold in folds
        }

    def _rescaling(self, name: str, scaler: Scaler) -> tuple[float, float]:
        """Return the scale factor and offset that convert a feature from `basis` to `scaler`."""
        if name not in scaler.center:
            return 0.0, 0.0
        offset = self.basis.center[name] - scaler.center[name]
        return (
            self.basis.spread[name] / scaler.spread[name],
            offset / scaler.spread[name],
        )
