"""Tests for imputation, scaling, folds, ridge regression and calibration on synthetic data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.models.calibration import Calibration
from encore.models.folds import NO_FOLD, assign_stratified_folds
from encore.models.imputation import (
    FillValues,
    fit_imputation,
    build_scoring_matrix,
    build_training_matrix,
)
from encore.models.ridge import CrossProducts
from encore.models.scaling import (
    Scaler,
    fit_scaler,
    fold_distribution,
    fit_scalers_from_distribution,
)
from encore.models.selection import top_k_features
from encore.settings import Boosting, Settings
from tests.support import rows_of, table

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def sample():
    """Return features, a noisy label derived from two of them, and fold IDs from 1 to 3."""
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=900).round(1), rng.integers(0, 4, (900, 2))])
    y = (x[:, 0] * (x[:, 1] - 1) + rng.normal(size=900) > 0.8).astype(int)
    return x, y, rng.integers(1, 4, 900)


@pytest.fixture(scope="module")
def matrix(spark, sample):
    x, y, folds = sample
    rows = zip(*x.T, y, folds)
    return table(spark, "a double, b double, c double, label int, fold int", *rows)


def test_settings_reject_unknown_keys_and_invalid_values():
    assert Settings.from_dict({"boosting": {"patience": 7}}).boosting == Boosting(
        patience=7
    )
    for config in ({"fold": 3}, {"folds": 1}, {"boosting": {"learning_rate": 0}}):
        with pytest.raises(InputError):
            Settings.from_dict(config)


def test_feature_selection_breaks_ties_by_column_order(spark):
    rows = [(0.0, -x, x, label) for x, label in [(0.1, 0), (0.7, 1), (0.3, 0)]]
    training_df = table(spark, "flat double, mirror double, x double, label int", *rows)
    ranking = top_k_features(training_df, ["flat", "mirror", "x"], 2)
    assert list(ranking) == ["mirror", "x"] and ranking["mirror"] < 0


def test_imputation_uses_training_medians_and_zero_fills_unknown_ids(spark):
    values = [1, 2, 3, 10, 11, 12, None, float("inf")]
    rows = [(f"k{i}", value, None) for i, value in enumerate(values)]
    features_df = table(spark, "account_id string, x double, empty double", *rows)
    imputation = fit_imputation(features_df, ["x", "empty", "absent"])
    assert imputation == {"x": FillValues(6, 6.5, 1.0), "empty": FillValues()}
    imputed_rows = rows_of(build_training_matrix(features_df, imputation))
    assert imputed_rows[-2:] == [("k6", 6.5, None), ("k7", 6.5, None)]

    requests_df = table(
        spark, "row_id int, account_id string", *enumerate(["k6", "new", "k6", None])
    )
    scoring_df = build_scoring_matrix(
        features_df, requests_df, {**imputation, "absent": FillValues(1, 9.0, 9.0)}
    )
    assert rows_of(scoring_df) == [
        ("k6", 6.5, 0.0, 0.0, True),
        ("new", 0.0, 0.0, 0.0, False),
    ]
    with pytest.raises(InputError, match="none of the chosen features"):
        fit_imputation(features_df, ["absent"])


def test_scaler_uses_unit_scale_when_iqr_is_zero(spark):
    df = table(
        spark, "x double, flag double", *zip([1, 2, 3, 10, 11, 12], [0, 0, 0, 0, 0, 1])
    )
    assert fit_scaler(df, ["x", "flag"]) == Scaler(
        {"x": 6.5, "flag": 0}, {"x": 8.5, "flag": 1}
    )


def test_folds_are_balanced_and_deterministic_per_seed(spark, many_tasks):
    rows = [(f"k{n:03}", int(n < 38)) for n in range(251)]
    accounts_df = table(spark, "key string, label int", *rows)
    assignments = rows_of(assign_stratified_folds(accounts_df, "key", 5, seed=42))
    for labels in ({0}, {1}, {0, 1}):
        sizes = Counter(fold for _, label, fold in assignments if label in labels)
        assert (
            sorted(sizes) == [1, 2, 3, 4, 5]
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
    assert (
        rows_of(assign_stratified_folds(accounts_df.repartition(7), "key", 5, seed=42))
        == assignments
    )
    assert (
        rows_of(assign_stratified_folds(accounts_df, "key", 5, seed=43)) != assignments
    )


def test_ridge_penalises_the_weight_but_not_the_intercept(spark):
    df = table(spark, "x double, label int", (-1, 0), (0, 0), (1, 1))
    identity_scaler = Scaler({"x": 0.0}, {"x": 1.0})
    ridge = CrossProducts.of(df, ["x"], identity_scaler, F.lit(0)).solve(
        [0], identity_scaler, penalty=1.0
    )
    assert (ridge.weights["x"], ridge.intercept) == pytest.approx((1 / 3, 1 / 3))


def test_single_pass_scaler_and_ridge_match_numpy_for_each_fold(
    matrix, sample, many_tasks
):
    x, y, folds = sample
    scalers = fit_scalers_from_distribution(
        fold_distribution(matrix, FEATURES, [1, 2, 3]), [NO_FOLD, 1, 2, 3]
    )
    cross_products = CrossProducts.of(matrix, FEATURES, scalers[NO_FOLD], F.col("fold"))
    for fold, scaler in scalers.items():
        q1, median, q3 = np.quantile(x[folds != fold], [0.25, 0.5, 0.75], axis=0)
        design = np.insert((x[folds != fold] - median) / (q3 - q1), 0, 1, axis=1)
        augmented_design = np.vstack([design, np.sqrt(2.5) * np.eye(4)[1:]])
        expected = np.linalg.lstsq(augmented_design, [*y[folds != fold], 0, 0, 0])[0]
        ridge = cross_products.solve({1, 2, 3} - {fold}, scaler, penalty=2.5)
        assert [ridge.intercept, *ridge.weights.values()] == pytest.approx(
            expected, abs=1e-12
        )


def test_calibration_pools_adjacent_violators_and_interpolates(spark):
    training_df = table(
        spark, "predicted double, label int", (1, 0), (2, 1), (3, 0), (4, 1), (4, 1)
    )
    scoring_df = table(spark, "predicted double", *zip([0, 1, 1.5, 2, 3, 3.5, 9]))
    calibrated = Calibration.fit(training_df).apply(scoring_df).collect()
    assert [row.probability for row in calibrated] == [0, 0, 0.25, 0.5, 0.5, 0.75, 1]
