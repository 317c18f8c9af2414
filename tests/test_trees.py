"""Tests that vectorized leaf lookup matches row-by-row tree traversal."""

import numpy as np
import pytest

from encore.models.trees import make_leaf_finder


class ColumnAccessOnlyArray(np.ndarray):
    def __getitem__(self, index):
        assert isinstance(index, int), "rows were gathered"
        return super().__getitem__(index)


@pytest.mark.parametrize("rows", [0, 2000])
@pytest.mark.parametrize("depth", [0, 1, 5, 8, 9])
def test_leaf_finder_matches_traversal_without_row_indexing(depth, rows):
    rng = np.random.default_rng(depth)

    def build_tree(level):
        if level == depth:
            return rng.normal()
        return [
            level,
            int(rng.integers(0, 3)),
            build_tree(level + 1),
            build_tree(level + 1),
        ]

    def traverse(node, row):
        while isinstance(node, list):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        return node

    tree = build_tree(0)
    features = rng.choice([0, 1, 2, np.nan, np.inf, -np.inf], (9, rows))
    leaf_values = make_leaf_finder()(tree, features.view(ColumnAccessOnlyArray))
    assert leaf_values.tolist() == [traverse(tree, row) for row in features.T]
