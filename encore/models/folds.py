"""Assign accounts to stratified cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.ordering import ordinal_rank

# Sentinel for "all training accounts". Actual fold numbers start at 1.
NO_FOLD = 0


def assign_stratified_folds(
    df: DataFrame, key: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a 1-based `fold` that depends only on the keys, their `label`s and the seed.

    Rows are ordered by a seeded hash within each label and assigned round-robin. Assignment
    continues across labels, so fold sizes differ by at most one, both per label and overall.
    """
    hashed = df.withColumn("_draw", F.md5(F.concat(F.lit(f"{seed}:"), key)))
    ranked = ordinal_rank(hashed, ["label", "_draw", key], "fold", df.count()).drop(
        "_draw"
    )
    return ranked.withColumn("fold", ((F.col("fold") - 1) % num_folds + 1).cast("int"))
