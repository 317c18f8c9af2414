"""Tests and a closed-form reference for ridge regression with one-hot encoded address features."""

import numpy as np
import pandas as pd
import pytest

from encore.errors import InputError
from encore.models.wide_ridge import fit_wide_ridge
from tests.support import fetch_sql_rows, table

SMALL_MATRIX_SCHEMA = "account_id string, label int, x double, empty double, zip_level string, city_level string"


def solve_closed_form(data_dir) -> tuple[pd.DataFrame, pd.Series]:
    """Return per-account weights and predictions, plus all coefficients, by dense least squares."""
    df = pd.DataFrame(fetch_sql_rows("account_features", data_dir)).set_index(
        "account_id"
    )
    labels = pd.Series(
        {row[0]: row.label for row in fetch_sql_rows("labelled_accounts", data_dir)}
    )
    numeric = df.select_dtypes("number")
    numeric = numeric.fillna(numeric.loc[labels.index].median())
    q1, median, q3 = (numeric.loc[labels.index].quantile(q) for q in (0.25, 0.5, 0.75))
    scaled = ((numeric - median) / (q3 - q1).replace(0, 1)).fillna(0)
    indicators = pd.get_dummies(
        df[["zip_level", "city_level"]], ["zip", "city"], dtype=float
    )
    features = pd.concat([scaled, indicators], axis=1).assign(intercept=1.0)
    assert scaled.shape[1] == 54
    penalty = np.eye(features.shape[1])[:-1]
    design_matrix = np.vstack([features.loc[labels.index], penalty])
    coefficients = np.linalg.lstsq(
        design_matrix, [*labels, *[0] * len(penalty)], rcond=1e-15
    )[0]
    weights = pd.Series(coefficients, features.columns)
    scores = df[["zip_level", "city_level"]].assign(
        label=labels,
        zip_weight=("zip_" + df.zip_level).map(weights),
        city_weight=("city_" + df.city_level).map(weights),
        predicted=features @ weights,
    )
    return scores, weights


@pytest.mark.parametrize("label", [0, 1])
def test_predicts_constant_label_and_gives_unseen_categories_zero_weight(spark, label):
    train_df = table(
        spark,
        SMALL_MATRIX_SCHEMA,
        ("a", label, 1.0, None, "1", "x"),
        ("b", label, 3, None, "2", "X"),
    )
    model = fit_wide_ridge(train_df, ["x", "empty"], penalty=1.0)
    row = model.score(
        table(spark, SMALL_MATRIX_SCHEMA, ("c", None, None, 5.0, "3", "y"))
    ).first()
    assert (row.zip_weight, row.city_weight) == (0, 0)
    assert row.predicted == pytest.approx(label, abs=1e-6)


def test_rejects_empty_training_set(spark):
    with pytest.raises(InputError, match="no labelled account"):
        fit_wide_ridge(table(spark, SMALL_MATRIX_SCHEMA), ["x"], penalty=1.0)
