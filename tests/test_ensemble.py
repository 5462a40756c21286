"""Test that packed ensemble scores match a naive row-by-row traversal of each tree."""

import numpy as np
import pytest

from clickyield.learning.binning import Binning
from clickyield.learning.ensemble import Ensemble
from clickyield.learning.matrix import Predictors
from clickyield.learning.trees import Trees, chance

BIN_EDGES = {
    name: list(range(count)) for name, count in zip("abcde", (0, 6, 7, 254, 700))
}
BINNING = Binning(Predictors(tuple(BIN_EDGES), categories=("e",)), BIN_EDGES)


def make_random_tree(
    rng: np.random.Generator, depth: int, owner: int
) -> tuple[Trees, dict]:
    """Return a tree grown by splitting random leaves, and per-node masks of bins routed right."""
    tree, goes_right = Trees.stumps([owner]), {}
    for _ in range(depth):
        leaves = np.flatnonzero(tree.n_bytes == 0)
        nodes = np.union1d(rng.choice(leaves, 3), leaves[-1:])
        predictors = rng.integers(len(BIN_EDGES), size=len(nodes))
        masks = [rng.random(BINNING.sizes[predictor]) < 0.5 for predictor in predictors]
        goes_right |= zip(nodes.tolist(), masks)
        bitsets = [np.packbits(mask, bitorder="little") for mask in masks]
        tree = tree.with_splits(
            nodes, 1.0, predictors, list(map(len, bitsets)), np.concatenate(bitsets)
        )
    tree.ticks[:] = rng.integers(-300, 300, len(tree.ticks))
    return tree, goes_right


def predict_leaf_value(tree: Trees, goes_right: dict, row: np.ndarray) -> int:
    node = 0
    while tree.left[node] != node:
        node = tree.left[node] + goes_right[node][row[tree.predictor[node]]]
    return tree.ticks[node]


@pytest.mark.parametrize(
    ("depth", "count"),
    [(0, 2), (1, 600), (3, 20), (4, 20), (5, 20), (6, 70), (7, 5), (20, 5)],
)
def test_scores_match_naive_tree_traversal(depth, count):
    rng = np.random.default_rng(depth)
    trees = [make_random_tree(rng, depth, owner=i % 2) for i in range(2 * count + 4)]
    columns = [rng.integers(-1, size, 300).astype(float) for size in BINNING.sizes]
    for column in columns:
        column[0] = np.nan
    selected_trees = trees[1::2][:count]
    leaf_sums = [
        sum(predict_leaf_value(*tree, row) for tree in selected_trees)
        for row in BINNING.apply(columns).T
    ]
    packed = Trees.joined([tree for tree, _ in trees]).owned_by(1, count)
    reloaded = Ensemble.from_bytes(
        Ensemble(BINNING, packed, False, *np.ones((3, 2))).to_bytes()
    )
    assert (reloaded.chances(columns) == chance(np.array(leaf_sums))).all()
    assert len(reloaded.chances([column[:0] for column in columns])) == 0


@pytest.mark.parametrize("depth", range(8))
def test_leaf_mask_scores_match_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    trees = Trees.joined(
        [make_random_tree(rng, i % (depth + 1), owner=0)[0] for i in range(60)]
    )
    columns = [rng.integers(-1, size, 2000).astype(float) for size in BINNING.sizes]
    ensemble = Ensemble(BINNING, trees, False, *np.ones((3, 2)))
    assert bool(ensemble.mask_bytes) == (depth <= 6)
    assert (ensemble.chances(columns, by_masks=True) == ensemble.chances(columns)).all()
    assert len(ensemble.chances([column[:0] for column in columns], by_masks=True)) == 0
