"""Boosted trees as plain data, so they can be truncated at any round and serialized to JSON.

A tree is either a leaf value or `[feature index, threshold, left tree, right tree]`, where
values less than or equal to the threshold go left.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Tree = float | list


@dataclass(frozen=True)
class Forest:
    """A tree ensemble in boosting order. The log-odds are `base` plus each tree's leaf value."""

    base: float
    trees: list[Tree]

    def cut(self, rounds: int) -> Forest:
        return Forest(self.base, self.trees[:rounds])


def make_leaf_finder() -> Callable:
    """Build a function that returns each row's leaf value for a tree.

    It is a closure so that executors don't need to import this module. Each split compares a whole
    column and selects between small integer leaf indices, which is several times faster than
    gathering the rows of each branch.
    """

    def find_leaf_indices(node, features, leaves):
        if not isinstance(node, list):
            leaves.append(node)
            return np.min_scalar_type(len(leaves)).type(len(leaves) - 1)
        feature, threshold, *children = node
        left, right = [find_leaf_indices(child, features, leaves) for child in children]
        goes_left = (features[feature] <= threshold).view(np.uint8)
        return right - np.multiply(goes_left, right - left, dtype=right.dtype)

    def find_leaves(tree, features):
        leaves = []
        leaf_indices = find_leaf_indices(tree, features, leaves)
        return np.broadcast_to(np.take(leaves, leaf_indices), features.shape[1])

    return find_leaves


def predict_leaves(
    trees: Mapping[int, Sequence[Tree]], group_col: str, features_col: str
) -> Column:
    """Return each row's leaf index in every tree of its group. Groups need equal tree counts."""
    find_leaves = make_leaf_finder()
    num_trees = max(map(len, trees.values()))

    def evaluate(groups: pa.Array, batch: pa.Array) -> pa.Array:
        features = batch.flatten().to_numpy().reshape(len(batch), -1).T
        leaves = np.zeros((len(batch), num_trees), np.int32)
        for group_id, group_trees in trees.items():
            row_indices = np.flatnonzero(groups.to_numpy() == group_id)
            group_features = np.ascontiguousarray(features[:, row_indices])
            for tree, tree_leaves in zip(group_trees, leaves.T):
                tree_leaves[row_indices] = find_leaves(tree, group_features)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * num_trees
        return pa.ListArray.from_arrays(offsets, leaves.ravel())

    return F.arrow_udf(evaluate, "array<int>")(group_col, features_col)


def _last_log_odds(
    forests: Sequence[Forest], feature_arrays: Sequence[Column], rounds: int
) -> Column:
    """Return the log-odds after each of the last `rounds` rounds, concatenated in forest order.

    `feature_arrays` holds one array per forest, or a single shared array. Uses an Arrow UDF because
    thousands of trees are too many for one SQL expression.
    """
    forest_data = [(forest.base, forest.trees) for forest in forests]
    num_arrays = len(feature_arrays)
    find_leaves = make_leaf_finder()

    def evaluate(batch: pa.Array) -> pa.Array:
        columns = batch.flatten().to_numpy().reshape(len(batch), -1).T
        features = np.split(columns.copy(), num_arrays)
        staged_scores = []
        for i, (base, trees) in enumerate(forest_data):
            log_odds = np.full(len(batch), base)
            for round_no, tree in enumerate(trees, start=1):
                log_odds += find_leaves(tree, features[i % num_arrays])
                if round_no > len(trees) - rounds:
                    staged_scores.append(log_odds.copy())
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(staged_scores)
        return pa.ListArray.from_arrays(offsets, np.column_stack(staged_scores).ravel())

    return F.arrow_udf(evaluate, "array<double>")(F.concat(*feature_arrays))


def staged_log_odds(
    forest: Forest, feature_array: Column, first_round: int = 1
) -> Column:
    """Return the log-odds after each boosting round from `first_round` to the last."""
    return _last_log_odds(
        [forest], [feature_array], len(forest.trees) - first_round + 1
    )


def mean_probability(
    forests: Sequence[Forest], feature_arrays: Sequence[Column]
) -> Column:
    """Average the predicted subscription probability across the forests.

    `feature_arrays` holds one array per forest, or a single shared array.
    """
    log_odds = _last_log_odds(forests, feature_arrays, rounds=1)
    total = F.aggregate(log_odds, F.lit(0.0), lambda acc, x: acc + 1 / (1 + F.exp(-x)))
    return total / len(forests)
