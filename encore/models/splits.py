"""The splits of many boosted trees from one search.

Each tree that is wanted gets a numbered slot, in which its fold's residuals are shifted to a level
of their own. A regression tree then spends its first splits on telling the slots apart, and grows
all the trees below them in the same jobs. A tree depends neither on those beside it nor on how the
examples are stored.

MLlib caches a copy of every example for each tree. Beyond `MAX_CACHED_COPIES`, the same cuts are
therefore found from sums per bin, which need no cache and fewer jobs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.literals import lookup_by_index
from encore.models.histograms import TreeSpec, grow_histogram_trees
from encore.models.trees import Tree
from encore.settings import Boosting

# Residuals lie in -1..1, so no split within a slot gains as much as one between these levels.
SLOT_SPACING = 4

# Fitted accounts times trees. Below this, MLlib's copies and its job per level cost little.
MAX_CACHED_COPIES = 200_000

# MLlib looks for the bins in use among `maxBins` squared examples, which must fit 31 bits.
_MAX_BINS = math.isqrt(2**31)
_MIN_QUANTIZATION_SCALE = 2.0**10

# A split or a leaf in `toDebugString`, PySpark's only public view of a tree's nodes.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: ")
_LEAF = 0.0


def _quantization_scale(slot: int, accounts: int) -> float:
    """Steps per unit at which the slot's summed squares are exact, and so equal in any order."""
    room = math.sqrt(2**53 / accounts) / (SLOT_SPACING * slot + 1)
    return max(2.0 ** math.floor(math.log2(room)), _MIN_QUANTIZATION_SCALE)


def _slot_separation_depth(slots: Sequence[int]) -> int:
    """Evenly spaced slots are halved at each level. Gaps can make the halves unequal."""
    has_gaps = slots[-1] - slots[0] >= len(slots)
    return min((len(slots) - 1).bit_length() + has_gaps, len(slots) - 1)


def _parse_tree(model: DecisionTreeRegressionModel) -> Tree:
    nodes = _NODE_PATTERN.finditer(model.toDebugString)

    def next_tree() -> Tree:
        feature, threshold = next(nodes).groups()
        if feature is None:
            return _LEAF
        return [int(feature), math.floor(float(threshold)), next_tree(), next_tree()]

    return next_tree()


def _extract_subtree(
    shared: Tree, slot: int, features: Sequence[int], max_depth: int
) -> Tree:
    """What one slot sees of the shared tree, whose feature 0 is the slot, with numbered leaves."""
    numbers = count()

    def seen(node: Tree, depth: int) -> Tree:
        if not isinstance(node, list) or depth == max_depth:
            return next(numbers)
        at, last_bin, *sides = node
        if at == 0:
            return seen(sides[slot > last_bin], depth)
        return [features[at - 1], last_bin, *(seen(side, depth + 1) for side in sides)]

    return seen(shared, 0)


def find_splits(
    examples: DataFrame,
    draws: Mapping[int, Sequence[Sequence[int]]],
    accounts: Mapping[int, int],
    boosting: Boosting,
) -> dict[int, list[Tree]]:
    """For each fold and each of its draws of features, a tree with leaves numbered from 0.

    The trees split the examples' `bins` so as to explain their mean `residual`. All folds have
    equally many draws, and `accounts` has the sum of that column for each.
    """
    slots = {
        fold: range((fold - 1) * len(own), fold * len(own))
        for fold, own in draws.items()
    }
    features = {
        slot: drawn for fold in draws for slot, drawn in zip(slots[fold], draws[fold])
    }
    splittable = [
        fold for fold in draws if accounts[fold] >= 2 * boosting.min_leaf_accounts
    ]
    weights = {slot: accounts[fold] for fold in splittable for slot in slots[fold]}
    depth, shared = min(boosting.max_depth, boosting.max_leaves - 1), _LEAF
    grids = {
        slot: _quantization_scale(slot, weight) for slot, weight in weights.items()
    }
    if sum(weights.values()) > MAX_CACHED_COPIES:
        searches = {
            slot: TreeSpec(fold, features[slot], grids[slot], SLOT_SPACING * slot)
            for fold in splittable
            for slot in slots[fold]
        }
        trees = grow_histogram_trees(
            examples, searches, depth, boosting.min_leaf_accounts
        )
        return {
            fold: [trees.get(slot, 0) for slot in own] for fold, own in slots.items()
        }
    if weights:
        own_slots = lookup_by_index(
            {fold: [*slots[fold]] for fold in splittable}, "fold", "array<int>"
        )
        picked = ", ".join(
            f"bins[drawn[{at}]]" for at in range(len(features[min(weights)]))
        )
        rows = examples.withColumn("slot", F.explode(own_slots)).select(
            "*",
            lookup_by_index(features, "slot", "array<int>").alias("drawn"),
            lookup_by_index(grids, "slot", "double").alias("grid"),
        )
        points = rows.select(
            array_to_vector(F.expr(f"array(double(slot), {picked})")).alias("features"),
            F.expr(f"rint(residual * grid) / grid + {SLOT_SPACING} * slot AS label"),
            "accounts",
        )
        finder = DecisionTreeRegressor(
            weightCol="accounts",
            maxDepth=depth + _slot_separation_depth(sorted(weights)),
            minWeightFractionPerNode=(boosting.min_leaf_accounts - 0.5)
            / sum(weights.values()),
            maxBins=_MAX_BINS,
            seed=0,
        )
        shared = _parse_tree(finder.fit(points))
    return {
        fold: [_extract_subtree(shared, slot, features[slot], depth) for slot in own]
        for fold, own in slots.items()
    }
