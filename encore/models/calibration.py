"""Calibrate unbounded scores into probabilities that sum to the expected subscriber count."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.arithmetic import without_noise


def _with_score(df: DataFrame) -> DataFrame:
    return df.withColumn("score", without_noise(F.col("predicted")))


@dataclass(frozen=True)
class Calibration:
    """The breakpoints of a non-decreasing, piecewise linear map from score to probability."""

    scores: list[float]
    probabilities: list[float]

    @classmethod
    def fit(cls, out_of_fold: DataFrame) -> Calibration:
        """Fit an exact isotonic regression of `label` on `predicted`, pooling tied scores."""
        by_score = _with_score(out_of_fold).groupBy("score")
        positive_rates = by_score.agg(
            F.avg("label").alias("label"), F.count("*").alias("accounts")
        )
        model = IsotonicRegression(featuresCol="score", weightCol="accounts").fit(
            positive_rates
        )
        return cls(
            model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()
        )

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add `score` (`predicted` rounded to nine decimals) and its calibrated `probability`."""
        breakpoints = np.array(self.scores), np.array(self.probabilities)

        def interpolate(scores: pa.Array) -> pa.Array:
            return pa.array(np.interp(scores, *breakpoints))

        probability = F.arrow_udf(interpolate, "double")("score")
        return _with_score(scored).withColumn("probability", probability)
