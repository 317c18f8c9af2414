"""A small hand-built ensemble and a training matrix with many duplicate feature vectors."""

from dataclasses import replace

import numpy as np

from encore.models.ensemble import Ensemble, FoldModels
from encore.models.imputation import FillValues
from encore.models.ridge import Ridge
from encore.models.scaling import Scaler
from encore.models.trees import Forest
from encore.settings import QUICK_SETTINGS, Boosting
from tests.support import table

FEATURES = ["a", "b"]


def make_small_ensemble(leaves=2, penalty=1.0) -> Ensemble:
    scaler = Scaler(dict.fromkeys(FEATURES, 1.0), dict.fromkeys(FEATURES, 2.0))
    forest = Forest(-0.5, [[0, 0.1, -0.3, 0.4 if leaves == 2 else [1, 0.1, 0.2, 0.9]]])
    fold_models = [
        FoldModels(
            fold, scaler, Ridge(0.1 * fold, {"a": 0.2 / penalty, "b": 0.13}), forest, 1
        )
        for fold in (1, 2)
    ]
    settings = replace(
        QUICK_SETTINGS,
        folds=2,
        ridge_penalty=penalty,
        boosting=Boosting(max_leaves=leaves),
    )
    return Ensemble(
        settings, dict.fromkeys(FEATURES, FillValues()), scaler, fold_models, FEATURES
    )


def make_small_matrix(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 3, (300, 2)).astype(float)
    y = (x.sum(axis=1) + rng.normal(size=300) > 2.5).astype(int)
    rows = zip(map(str, range(300)), y, rng.integers(1, 3, 300), *x.T)
    return table(
        spark, "account_id string, label int, fold int, a double, b double", *rows
    )


def track_scored_row_counts(monkeypatch) -> list[int]:
    """Patch `Ensemble.out_of_fold` to record each call's input row count in the returned list."""
    row_counts = []
    original_out_of_fold = Ensemble.out_of_fold

    def out_of_fold_spy(model, df, *passthrough_cols):
        row_counts.append(df.count())
        return original_out_of_fold(model, df, *passthrough_cols)

    monkeypatch.setattr(Ensemble, "out_of_fold", out_of_fold_spy)
    return row_counts
