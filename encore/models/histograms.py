"""Histogram-based split finding for many trees at once on large training sets.

Each upper level of all trees takes one pass over the uncached examples. Tasks build partial
histograms by leaf, feature and bin, a shuffle merges them per tree, and only each leaf's best
splits are collected. Once no leaf exceeds `MAX_SUBTREE_EXAMPLES`, a final pass groups the examples
by leaf and grows the remaining levels within each group. The sums are exact, so the trees depend
neither on the level at which that happens nor on how the examples are partitioned.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from encore.models.trees import Tree, make_leaf_finder
from encore.storage.scratch import releasing_shuffles

# Arrow batches that a task aggregates at once, and the highest cell index for a dense histogram.
BATCHES_PER_CHUNK = 25
MAX_DENSE_CELL = 1 << 20

# Maximum number of examples held in one group while growing a leaf's subtree.
MAX_SUBTREE_EXAMPLES = 500_000

# Sentinel ID shared by all leaves that have no useful split.
_TERMINAL_LEAF = 0
_HISTOGRAM_SCHEMA = "slot bigint, feature bigint, sums binary"
_SPLIT_SCHEMA = "slot bigint, feature bigint, leaf bigint, last_bin bigint, gain double, side bigint"
_LEAF_EXAMPLES_SCHEMA = "slot bigint, leaf bigint, bins binary, figures binary"
_SUBTREE_SCHEMA = "slot bigint, leaf bigint, tree string"


class TreeSpec(NamedTuple):
    """A tree's fold, feature subset, residual quantisation scale (`grid`) and offset (`level`)."""

    fold: int
    features: Sequence[int]
    grid: float
    level: float


def _make_histogram_builder() -> Callable:
    """Return a function that builds sorted histogram rows of (leaf, bin, *summed statistics).

    The first statistic must be the account count.
    """

    def build_histogram(leaves, bins, stats):
        num_bins = int(bins.max()) + 1
        indices = leaves * num_bins + bins
        if (max_index := indices.max()) <= MAX_DENSE_CELL:
            cells = np.arange(max_index + 1)
        else:
            cells, indices = np.unique(indices, return_inverse=True)
        sums = [np.bincount(indices, stat) for stat in stats]
        nonempty = np.flatnonzero(sums[0])
        return np.column_stack(
            [*np.divmod(cells[nonempty], num_bins), *(arr[nonempty] for arr in sums)]
        )

    return build_histogram


def _make_split_finder(min_accounts: int) -> Callable:
    """Return a function that finds each leaf's best split on one feature.

    It returns arrays of leaf ID, threshold bin, gain and the larger child's example count.
    """

    def variance(accounts, total, squares):
        return (squares - total * total / accounts) / accounts

    def shift_moments(sums, offset):
        accounts, total, squares, _ = sums.T
        return (
            accounts,
            total + offset * accounts,
            squares + offset * (2 * total + offset * accounts),
        )

    def find_splits(histogram, offset):
        leaves, bins = histogram[:, :2].T.astype(np.int64)
        _, starts, leaf_indices = np.unique(
            leaves, return_index=True, return_inverse=True
        )
        cumulative = np.cumsum(histogram[:, 2:], axis=0)
        below = cumulative - (cumulative - histogram[:, 2:])[starts][leaf_indices]
        above = np.add.reduceat(histogram[:, 2:], starts)[leaf_indices] - below
        is_valid = (leaves != _TERMINAL_LEAF) & (
            np.minimum(below[:, 0], above[:, 0]) >= min_accounts
        )
        leaves, bins, below, above = (
            arr[is_valid] for arr in (leaves, bins, below, above)
        )
        parent, left, right = (
            shift_moments(sums, offset) for sums in (below + above, below, above)
        )
        gains = variance(*parent)
        for child in (left, right):
            gains = gains - child[0] / parent[0] * variance(*child)
        candidates = np.flatnonzero(
            (gains > 0) & (left[1] / left[0] != right[1] / right[0])
        )
        ranked = candidates[np.lexsort((-gains[candidates], leaves[candidates]))]
        best = ranked[np.unique(leaves[ranked], return_index=True)[1]]
        max_child_sizes = np.maximum(below[best, 3], above[best, 3]).astype(np.int64)
        return leaves[best], bins[best], gains[best], max_child_sizes

    return find_splits


def _make_example_reader(
    searches: Mapping[int, TreeSpec], trees: Mapping[int, Tree]
) -> Callable:
    """Return a batch reader yielding each slot's features, leaves, bins, accounts and residuals."""
    find_leaves = make_leaf_finder()
    specs_by_fold = defaultdict(list)
    for slot, spec in searches.items():
        specs_by_fold[spec.fold].append(
            (slot, trees[slot], list(spec.features), spec.grid)
        )

    def read_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            folds = table["fold"].to_numpy()
            for fold in specs_by_fold.keys() & np.unique(folds).tolist():
                fold_table = table.filter(folds == fold)
                bins = fold_table["bins"].combine_chunks().flatten().to_numpy()
                bins = bins.reshape(len(fold_table), -1).T.copy()
                accounts = fold_table["accounts"].to_numpy().astype(float)
                for slot, tree, features, scale in specs_by_fold[fold]:
                    residuals = (
                        np.rint(fold_table["residual"].to_numpy() * scale) / scale
                    )
                    yield slot, features, find_leaves(
                        tree, bins
                    ), bins, accounts, residuals

    return read_examples


def _task_sums(
    examples: DataFrame, searches: Mapping[int, TreeSpec], trees: Mapping[int, Tree]
) -> DataFrame:
    """Build partial histograms per task, slot and feature.

    Each sums the accounts, residuals, squared residuals and examples by leaf and bin.
    """
    read_examples = _make_example_reader(searches, trees)
    build_histogram = _make_histogram_builder()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slot, features, leaves, bins, accounts, residuals in read_examples(batches):
            stats = accounts, accounts * residuals, accounts * residuals**2, None
            sums = [
                build_histogram(leaves, bins[feature], stats).tobytes()
                for feature in features
            ]
            yield pa.record_batch(
                [[slot] * len(sums), features, sums], ["slot", "feature", "sums"]
            )

    return examples.mapInArrow(aggregate_partition, _HISTOGRAM_SCHEMA)


def _find_best_splits(
    histograms: DataFrame, searches: Mapping[int, TreeSpec], min_accounts: int
) -> dict[int, dict[int, Row]]:
    """Return the first split with the largest variance reduction for each slot and leaf."""
    build_histogram = _make_histogram_builder()
    offsets = {slot: spec.level for slot, spec in searches.items()}
    find_splits = _make_split_finder(min_accounts)

    def merge_and_find_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merged = {}
        for batch in batches:
            partials = defaultdict(list)
            for slot, feature, sums in zip(*batch.to_pydict().values()):
                partials[slot, feature].append(np.frombuffer(sums).reshape(-1, 6))
            for key, parts in partials.items():
                cells = np.concatenate(
                    [*parts, merged[key]] if key in merged else parts
                ).T
                merged[key] = build_histogram(*cells[:2].astype(np.int64), cells[2:])
        for (slot, feature), cells in merged.items():
            splits = find_splits(cells, offsets[slot])
            columns = [
                np.full(len(splits[0]), slot),
                np.full(len(splits[0]), feature),
                *splits,
            ]
            yield pa.record_batch(
                columns, ["slot", "feature", "leaf", "last_bin", "gain", "side"]
            )

    candidates = (
        histograms.repartition("slot", "feature")
        .mapInArrow(merge_and_find_splits, _SPLIT_SCHEMA)
        .collect()
    )
    best_splits = defaultdict(dict)
    for split in sorted(candidates, key=lambda split: (-split.gain, split.feature)):
        best_splits[split.slot].setdefault(split.leaf, split)
    return best_splits


def _group_examples_by_leaf(
    examples: DataFrame, searches: Mapping[int, TreeSpec], trees: Mapping[int, Tree]
) -> DataFrame:
    """Pack sampled feature bins, accounts and residuals per task, slot and non-terminal leaf."""
    read_examples = _make_example_reader(searches, trees)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot, features, leaves, bins, *stats in read_examples(batches):
            arrays = bins[features].T.astype(np.uint16, order="C"), np.column_stack(
                stats
            )
            leaf_ids = np.setdiff1d(np.flatnonzero(np.bincount(leaves)), _TERMINAL_LEAF)
            if leaf_rows := [np.flatnonzero(leaves == leaf_id) for leaf_id in leaf_ids]:
                parts = (
                    [arr.take(rows, axis=0).tobytes() for rows in leaf_rows]
                    for arr in arrays
                )
                columns = [np.full(len(leaf_ids), slot), leaf_ids, *parts]
                yield pa.record_batch(columns, ["slot", "leaf", "bins", "figures"])

    return examples.mapInArrow(pack_partition, _LEAF_EXAMPLES_SCHEMA)


def _grow_subtrees(
    leaf_examples: DataFrame,
    searches: Mapping[int, TreeSpec],
    depth: int,
    min_accounts: int,
) -> dict[int, dict[int, Tree]]:
    """Grow a subtree on each leaf's examples, and return the subtrees by slot and leaf."""
    build_histogram = _make_histogram_builder()
    find_splits = _make_split_finder(min_accounts)
    params_by_slot = {
        slot: (spec.features, spec.level) for slot, spec in searches.items()
    }

    # Nodes are numbered from 1 at the root, and the children of node n are 2n and 2n + 1.
    def find_node_splits(bins, stats, offset):
        nodes, splits = np.ones(bins.shape[1], np.int64), {}
        for _ in range(depth):
            candidates = [
                find_splits(build_histogram(nodes, column, stats), offset)
                for column in bins
            ]
            feature_indices = np.repeat(
                np.arange(len(bins)), [len(result[0]) for result in candidates]
            )
            node_ids, last_bins, gains, _ = map(np.concatenate, zip(*candidates))
            ranked = np.lexsort((-gains, node_ids))
            best = ranked[np.unique(node_ids[ranked], return_index=True)[1]]
            splits |= zip(
                node_ids[best].tolist(),
                zip(feature_indices[best].tolist(), last_bins[best].tolist()),
            )
            by_node = np.full((2, nodes.max() + 1), -1)
            by_node[:, node_ids[best]] = feature_indices[best], last_bins[best]
            feature_index, last_bin = by_node.take(nodes, axis=1)
            goes_right = bins[feature_index, np.arange(len(nodes))] > last_bin
            nodes = np.where(feature_index < 0, _TERMINAL_LEAF, 2 * nodes + goes_right)
        return splits

    def grow_subtree(group: pa.Table) -> pa.Table:
        features, offset = params_by_slot[group["slot"][0].as_py()]
        bins, stats = (
            b"".join(group[name].to_pylist()) for name in ("bins", "figures")
        )
        bins = np.frombuffer(bins, np.uint16).reshape(-1, len(features)).T.copy()
        accounts, residuals = np.frombuffer(stats).reshape(-1, 2).T.copy()
        stats = accounts, accounts * residuals, accounts * residuals**2, None
        splits = find_node_splits(bins, stats, offset)

        def build_node(node):
            if node not in splits:
                return _TERMINAL_LEAF
            return [
                features[splits[node][0]],
                splits[node][1],
                build_node(2 * node),
                build_node(2 * node + 1),
            ]

        return group.select(["slot", "leaf"])[:1].append_column(
            "tree", [[json.dumps(build_node(1))]]
        )

    by_leaf = leaf_examples.groupBy("slot", "leaf")
    subtrees = defaultdict(dict)
    for slot, leaf, tree in by_leaf.applyInArrow(
        grow_subtree, _SUBTREE_SCHEMA
    ).collect():
        subtrees[slot][leaf] = json.loads(tree)
    return subtrees


def _attach_subtrees(tree: Tree, subtrees: Mapping[int, Tree]) -> Tree:
    if isinstance(tree, list):
        return [*tree[:2], *(_attach_subtrees(child, subtrees) for child in tree[2:])]
    return subtrees.get(tree, _TERMINAL_LEAF)


def _apply_splits(tree: Tree, splits: Mapping[int, Row]) -> Tree:
    leaf_ids = count(_TERMINAL_LEAF + 1)
    stumps = {
        leaf: [split.feature, split.last_bin, next(leaf_ids), next(leaf_ids)]
        for leaf, split in splits.items()
    }
    return _attach_subtrees(tree, stumps)


def _number_leaves(tree: Tree, leaf_ids: Iterator[int]) -> Tree:
    if isinstance(tree, list):
        return [*tree[:2], *(_number_leaves(child, leaf_ids) for child in tree[2:])]
    return next(leaf_ids)


def grow_histogram_trees(
    examples: DataFrame, searches: Mapping[int, TreeSpec], depth: int, min_accounts: int
) -> dict[int, Tree]:
    """Grow a regression tree of `residual` on `bins` for each slot, with leaves numbered from 0."""
    spark = examples.sparkSession
    df = examples.select("fold", "bins", "accounts", "residual")
    trees, child_sizes = dict.fromkeys(searches, _TERMINAL_LEAF + 1), [math.inf]
    while depth and searches and max(child_sizes) > MAX_SUBTREE_EXAMPLES:
        splits = _find_best_splits(
            _task_sums(df, searches, trees), searches, min_accounts
        )
        searches, depth = {slot: searches[slot] for slot in splits}, depth - 1
        trees |= {slot: _apply_splits(trees[slot], splits[slot]) for slot in splits}
        child_sizes = [
            split.side
            for slot_splits in splits.values()
            for split in slot_splits.values()
        ]
    if depth and searches:
        wave_size = min(2 * len(child_sizes), spark.sparkContext.defaultParallelism)
        num_tasks = max(math.ceil(sum(child_sizes) / MAX_SUBTREE_EXAMPLES), wave_size)
        with releasing_shuffles(spark):
            by_leaf = _group_examples_by_leaf(df, searches, trees).repartition(
                num_tasks, "slot", "leaf"
            )
            subtrees = _grow_subtrees(by_leaf, searches, depth, min_accounts)
        trees |= {
            slot: _attach_subtrees(trees[slot], slot_subtrees)
            for slot, slot_subtrees in subtrees.items()
        }
    return {slot: _number_leaves(tree, count()) for slot, tree in trees.items()}
