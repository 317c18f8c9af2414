"""Tests for feature attribution using a small ensemble."""

import pytest
from pyspark.sql import functions as F

from encore.models.ensemble import Ensemble
from encore.models.reasons import feature_effects
from encore.operators import partitioning
from tests.ensembles import FEATURES, make_small_ensemble, make_small_matrix


@pytest.mark.parametrize("heavy_rows", [35, 100_000])
def test_feature_effects_deduplicates_feature_vectors_before_scoring(
    spark, monkeypatch, heavy_rows
):
    model = make_small_ensemble(31)
    matrix_df = make_small_matrix(spark)
    original_score = Ensemble.score
    scored_counts = []

    def predict(df):
        return dict(
            original_score(model, df).select("account_id", "predicted").collect()
        )

    def count_and_score(self, df):
        scored_counts.append(df.count())
        return original_score(self, df)

    monkeypatch.setattr(partitioning, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(partitioning, "HEAVY_KEY_ROWS", heavy_rows)
    monkeypatch.setattr(Ensemble, "score", count_and_score)
    rows = feature_effects(model, matrix_df).collect()
    assert scored_counts == [9, 18]

    scores = predict(matrix_df)
    rows_by_key = {(row.account_id, row.feature): row for row in rows}
    baseline_scores = {
        name: predict(matrix_df.withColumn(name, F.lit(1.0))) for name in FEATURES
    }
    assert len(rows) == len(rows_by_key) == 600
    for account_id, score in scores.items():
        effects = {name: score - baseline_scores[name][account_id] for name in FEATURES}
        ranked_features = sorted(
            FEATURES, key=lambda name: -round(abs(effects[name]), 9)
        )
        for rank, name in enumerate(ranked_features, start=1):
            row = rows_by_key[account_id, name]
            expected = pytest.approx((score, effects[name], rank))
            assert (row.predicted, row.effect, row.reason_rank) == expected
