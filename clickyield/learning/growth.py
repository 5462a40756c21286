"""Grow trees level by level from histograms of gradients, Hessians and row counts.

This module never reads the training rows. The histograms are aggregates of a few kilobytes per
node, regardless of table size (Chen and Guestrin, "A Scalable Tree Boosting System", 2016).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

import numpy as np

from clickyield.learning.binning import MISSING_BIN, RARE_BIN
from clickyield.learning.params import TreeParams
from clickyield.learning.trees import Trees, to_fixed_point

GRADIENT, CURVATURE, ROWS = range(3)

_MIN_HESSIAN = 1e-3


class Objective(Protocol):
    """The training objective and sampling strategy for a tree.

    ``row_hashes`` are uniform 32-bit values, regenerated for each tree. ``shares_derivatives`` is
    true if a row's derivatives are the same for all trees that sample it.
    """

    params: TreeParams
    rate: float
    shares_derivatives: bool

    def draws(self, row_hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the rows sampled for the tree."""

    def derivatives(
        self, row_hashes: np.ndarray, label: np.ndarray, margins: np.ndarray
    ) -> tuple:
        """Return each sampled row's loss gradient and Hessian, given fixed-point ``margins``."""

    def offer(
        self, tree_seeds: np.ndarray, node_seeds: np.ndarray, num_predictors: int
    ) -> np.ndarray:
        """Return the candidate predictors that each node may split on."""

    def stays_open(self, totals: np.ndarray, can_split: np.ndarray) -> np.ndarray:
        """Return a mask of the leaves to evaluate again at the next level, given their totals."""


def derive_seeds(seeds: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Derive pseudorandom 64-bit seeds deterministically from ``seeds`` and ``salts``.

    Sampling from derived seeds makes each tree independent of the trees grown alongside it.
    """
    seeds = seeds + np.uint64(salts) + np.uint64(1)
    for _ in range(3):
        seeds = (seeds ^ seeds >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return seeds


def sample_indices(seeds: np.ndarray, count: int, population_size: int) -> np.ndarray:
    """For each seed, sample ``count`` distinct indices below ``population_size`` and sort them."""
    return np.sort(
        derive_seeds(seeds[:, None], np.arange(population_size)).argsort()[:, :count]
    )


class LevelSplits(NamedTuple):
    """The open nodes to ``split``, their gains and conditions, and the ``sums`` of all leaves."""

    split: np.ndarray
    gain: np.ndarray
    tests: tuple[np.ndarray, np.ndarray, np.ndarray]
    sums: np.ndarray


@dataclass(frozen=True)
class GrowthState:
    """Partially grown ``trees``, their random seeds (``tree_keys``) and their open ``nodes``.

    Open nodes are leaves that may still change. Each has a tree index in ``tree_of`` and a seed in
    ``node_keys``. ``bin_counts`` holds the number of bins per member and predictor.
    """

    objective: Objective
    is_category: np.ndarray
    bin_counts: np.ndarray
    trees: Trees
    tree_keys: np.ndarray
    leaf_counts: np.ndarray
    nodes: np.ndarray
    tree_of: np.ndarray
    node_keys: np.ndarray

    def layout(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's candidate predictors and their offsets in the flattened histogram."""
        tree_seeds = self.tree_keys[self.tree_of]
        candidates = self.objective.offer(
            tree_seeds, self.node_keys, len(self.is_category)
        )
        counts = self.bin_counts[self.trees.owner[self.nodes, None], candidates]
        return candidates, np.append(0, counts.cumsum())

    def next_level(self, cells: np.ndarray, totals: np.ndarray) -> LevelSplits:
        """Find the best splits from the ``totals`` of the layout's non-empty ``cells``."""
        params = self.objective.params
        hists = _FeatureHistograms(self, cells, totals)
        splits = hists.best_cuts()
        tree_ids = self.tree_of[splits.node]
        gain_order = np.lexsort((-splits.gain, tree_ids))
        gain_rank = np.arange(len(tree_ids)) - np.searchsorted(tree_ids, tree_ids)
        selected = np.sort(
            gain_order[self.leaf_counts[tree_ids] + gain_rank < params.max_leaves]
        )
        splits = _SplitCandidates(*[arr[selected] for arr in splits])
        unsplit = np.delete(np.arange(len(self.nodes)), splits.node)
        sums = np.hstack(
            [hists.whole[:, unsplit * hists.per_node], splits.sides.reshape(-1, 3).T]
        )
        return LevelSplits(splits.node, splits.gain, hists.tests(splits), sums)

    def grown(self, level: LevelSplits) -> GrowthState:
        """Apply one level of splits and return the updated state."""
        params, (split, gain, conditions, sums) = self.objective.params, level
        trees = self.trees.with_splits(self.nodes[split], gain, *conditions)
        tree_ids = self.tree_of[split]
        children = np.arange(len(self.trees.left), len(trees.left), dtype=np.int32)
        unsplit = np.delete(np.arange(len(self.nodes)), split)
        leaves = np.append(self.nodes[unsplit], children)
        source_idx = np.append(unsplit, split.repeat(2))
        steps = _newton_step(sums, params).clip(-params.max_step, params.max_step)
        has_rows = sums[ROWS] > 0
        trees.ticks[leaves[has_rows]] = to_fixed_point(
            steps[has_rows] * self.objective.rate
        )

        leaf_counts = self.leaf_counts + np.bincount(
            tree_ids, minlength=len(self.leaf_counts)
        )
        can_split = (leaves >= len(self.trees.left)) & (
            sums[ROWS] >= 2 * params.min_leaf_rows
        )
        can_split &= leaf_counts[self.tree_of[source_idx]] < params.max_leaves
        is_open = self.objective.stays_open(sums, can_split)
        child_seeds = derive_seeds(self.node_keys[split, None], np.arange(1, 3) << 32)
        return replace(
            self,
            trees=trees,
            leaf_counts=leaf_counts,
            nodes=leaves[is_open],
            tree_of=self.tree_of[source_idx[is_open]],
            node_keys=np.append(self.node_keys[unsplit], child_seeds)[is_open],
        )


class _SplitCandidates(NamedTuple):
    """Splits of a histogram's ranked bins after ``cell``, with left/right totals in ``sides``."""

    node: np.ndarray
    cell: np.ndarray
    missing_last: np.ndarray
    gain: np.ndarray
    sides: np.ndarray


class _FeatureHistograms:
    """One histogram of non-empty bins per (node, predictor) pair, sorted by rank.

    Numeric bins keep their order. Categorical bins are ranked by the difference between their mean
    gradient and the node's, and rare levels share one rank.
    """

    def __init__(
        self, state: GrowthState, cells: np.ndarray, totals: np.ndarray
    ) -> None:
        candidates, offsets = state.layout()
        self.params = state.objective.params
        self.per_node = candidates.shape[1]
        self.predictor = candidates.ravel()
        self.bin_counts = np.diff(offsets)
        self.is_category = state.is_category[self.predictor]
        self.offer = np.arange(candidates.size).repeat(
            np.diff(np.searchsorted(cells, offsets))
        )
        bins = cells - offsets[self.offer]
        is_category = self.is_category[self.offer]
        self.whole = self._add_up(totals, slice(None))
        self.missing = self._add_up(
            totals, np.flatnonzero(~is_category & (bins == MISSING_BIN))
        )
        mean = self.whole[GRADIENT] / (self.whole[CURVATURE] + _MIN_HESSIAN)
        is_rare = is_category & (
            (totals[ROWS] < self.params.min_level_rows) | (bins == RARE_BIN)
        )
        self.rare_rank = self._pull(self._add_up(totals, np.flatnonzero(is_rare)), mean)
        category_rank = np.where(
            is_rare, self.rare_rank[self.offer], self._pull(totals, mean[self.offer])
        )
        rank = np.where(is_category, category_rank, bins.astype(np.float32))
        order = _argsort_by_group(self.offer, rank)
        self.rank = rank[order]
        self.bins = bins[order]
        self.totals = totals.take(order, axis=1)

    def best_cuts(self) -> _SplitCandidates:
        """Find each node's best positive-gain split, trying missing numeric values on each side."""
        prefix_sums = self.whole.cumsum(axis=1) - self.whole
        cell = np.flatnonzero((np.diff(self.rank) > 0) & (np.diff(self.offer) == 0))
        cell = cell.repeat(1 + (self.missing[ROWS] > 0)[self.offer[cell]])
        hist_idx = self.offer[cell]
        missing_last = np.diff(cell, prepend=-1) == 0
        left = self.totals.cumsum(axis=1).take(cell, axis=1) - prefix_sums.take(
            hist_idx, axis=1
        )
        left[:, missing_last] -= self.missing[:, hist_idx[missing_last]]
        right = self.whole.take(hist_idx, axis=1) - left
        gain = self._loss_saved(left) + self._loss_saved(right)
        gain -= self._loss_saved(self.whole)[hist_idx]
        gain *= np.minimum(left[ROWS], right[ROWS]) >= self.params.min_leaf_rows

        node = hist_idx // self.per_node
        max_gain = np.zeros(len(self.predictor))
        np.maximum.at(max_gain, node, gain)
        best = np.flatnonzero((gain > 0) & (gain == max_gain[node]))
        best = best[np.diff(node[best], prepend=-1) > 0]
        child_totals = np.stack([left[:, best].T, right[:, best].T], axis=1)
        return _SplitCandidates(
            node[best], cell[best], missing_last[best], gain[best], child_totals
        )

    def tests(
        self, splits: _SplitCandidates
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode splits for ``Trees`` as predictor indices, byte counts and packed bitsets."""
        hist_idx = self.offer[splits.cell]
        n_bytes = (self.bin_counts[hist_idx] + 7) // 8
        starts = 8 * (n_bytes.cumsum() - n_bytes)
        split_idx = np.arange(len(hist_idx)).repeat(8 * n_bytes)
        bins = np.arange(len(split_idx)) - starts[split_idx]
        rank = np.where(
            self.is_category[hist_idx][split_idx],
            self.rare_rank[hist_idx][split_idx],
            bins,
        )
        bit_offsets = np.full(len(self.predictor), -1)
        bit_offsets[hist_idx] = starts
        observed = np.flatnonzero(bit_offsets[self.offer] >= 0)
        rank[bit_offsets[self.offer[observed]] + self.bins[observed]] = self.rank[
            observed
        ]
        rank[starts[splits.missing_last] + MISSING_BIN] = np.inf
        bits = np.packbits(rank > self.rank[splits.cell][split_idx], bitorder="little")
        return self.predictor[hist_idx], n_bytes, bits

    def _add_up(self, totals: np.ndarray, cells: np.ndarray | slice) -> np.ndarray:
        hist_idx = self.offer[cells]
        count = len(self.predictor)
        return np.array(
            [np.bincount(hist_idx, stat[cells], count) for stat in totals], np.float64
        )

    def _pull(self, totals: np.ndarray, mean: np.ndarray) -> np.ndarray:
        deviation = totals[GRADIENT] - mean * totals[CURVATURE]
        return (deviation / (totals[CURVATURE] + self.params.level_smoothing)).astype(
            np.float32
        )

    def _loss_saved(self, totals: np.ndarray) -> np.ndarray:
        return -_newton_step(totals, self.params) * _soft_threshold_gradient(
            totals, self.params
        )


def _argsort_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Argsort by group, then 32-bit value, packing both into one integer for a single sort."""
    bits = values.view(np.int32)
    return np.argsort((groups << 32) + (bits ^ (bits >> 31 & 0x7FFFFFFF)))


def _soft_threshold_gradient(totals: np.ndarray, params: TreeParams) -> np.ndarray:
    gradient = totals[GRADIENT]
    return gradient - gradient.clip(-params.l1, params.l1) if params.l1 else gradient


def _newton_step(totals: np.ndarray, params: TreeParams) -> np.ndarray:
    return -_soft_threshold_gradient(totals, params) / (
        totals[CURVATURE] + (params.l2 + _MIN_HESSIAN)
    )
