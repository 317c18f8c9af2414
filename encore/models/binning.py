"""Bin features once per fold so that boosting trains on aggregated examples.

Tree splits only compare a feature with a bin edge. Accounts with identical bins can therefore be
aggregated into one example, and boosting rounds never need to rescan account-level data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.arithmetic import without_noise
from encore.functions.literals import quote_identifier
from encore.models.scaling import Scaler
from encore.models.trees import Forest, Tree

# Ascending bin edges for each feature, in feature order. Edge b is the upper bound of bin b.
BinEdges = Sequence[Sequence[float]]


def fit_edges(
    values: DataFrame, features: Sequence[str], folds: Sequence[int], max_bins: int
) -> dict[int, BinEdges]:
    """Fit each fold's bin edges from `fold_distribution`, which uses only the other folds' values.

    A feature with at most `max_bins` distinct values gets one bin per value. Other features get
    approximately equal-frequency bins, where a very common value has its own bin. Edges are the
    midpoints between adjacent bins.
    """
    feature_keys = ["group", "feature"]
    distinct_values = values.groupBy(
        *feature_keys, without_noise(F.col("value")).alias("value")
    ).agg(F.expr("(min(below) + sum(n) / 2) / max(total)").alias("share"))
    with_cardinality = distinct_values.join(
        distinct_values.groupBy(feature_keys).count(), feature_keys
    )
    bin_key = F.expr(
        f"IF(count <= {max_bins}, share, floor(share * {max_bins}))"
    ).alias("bin")
    bins = with_cardinality.groupBy(*feature_keys, bin_key).agg(
        F.min("value"), F.max("value")
    )
    bin_ranges = defaultdict(list)
    for fold, name, _, min_value, max_value in sorted(bins.collect()):
        bin_ranges[fold, name].append((min_value, max_value))

    def compute_edges(fold: int, name: str) -> list[float]:
        return [
            left_max / 2 + right_min / 2
            for (_, left_max), (right_min, _) in pairwise(bin_ranges[fold, name])
        ]

    return {fold: [compute_edges(fold, name) for name in features] for fold in folds}


def bin_examples(
    examples: DataFrame, features: Sequence[str], edges: Mapping[int, BinEdges]
) -> DataFrame:
    """Return the `accounts` and `positives` counts per distinct `bins` for each `fold` in `edges`.

    Examples from the fold's own accounts are flagged as `held_out`.
    """

    def assign_bins(folds: pa.Array, batch: pa.Array) -> pa.Array:
        values = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        bins = np.zeros(values.shape, np.int32)
        for fold, fold_edges in edges.items():
            rows = np.flatnonzero(folds.to_numpy() == fold)
            for feature_index, feature_edges in enumerate(fold_edges):
                bins[rows, feature_index] = np.searchsorted(
                    feature_edges, values[rows, feature_index]
                )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * bins.shape[1]
        return pa.ListArray.from_arrays(offsets, bins.ravel())

    inputs = F.array(
        *(without_noise(F.col(quote_identifier(name))) for name in features)
    ).alias("inputs")
    aggregated = examples.groupBy(F.col("fold").alias("own_fold"), inputs).agg(
        F.count("*").alias("accounts"), F.sum("label").alias("positives")
    )
    exploded = aggregated.withColumn("fold", F.explode(F.lit(list(edges))))
    binned = exploded.withColumn(
        "bins", F.arrow_udf(assign_bins, "array<int>")("fold", "inputs")
    )
    return binned.groupBy("fold", F.expr("fold = own_fold AS held_out"), "bins").agg(
        F.sum("accounts").alias("accounts"), F.sum("positives").alias("positives")
    )


def unbin_forest(
    forest: Forest, features: Sequence[str], edges: BinEdges, scaler: Scaler
) -> Forest:
    """Convert a forest's split thresholds from bin indices to scaled feature values."""

    def convert_tree(tree: Tree) -> Tree:
        if not isinstance(tree, list):
            return tree
        feature_index, split_bin, left, right = tree
        offset = (
            edges[feature_index][split_bin] - scaler.center[features[feature_index]]
        )
        return [
            feature_index,
            offset / scaler.spread[features[feature_index]],
            convert_tree(left),
            convert_tree(right),
        ]

    return Forest(forest.base, list(map(convert_tree, forest.trees)))
