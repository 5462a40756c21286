"""Hyperparameters for the tree learners, and metrics for selecting the best boosting round."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Metric:
    """An evaluation function of ``(labels, scores, counts)`` and whether to maximise it.

    Inputs are grouped by label and score and sorted by ascending score, with ``counts`` holding the
    row count of each group. The function returns ``None`` when the metric is undefined. It may run
    on an executor, so its result must depend only on its arguments.
    """

    function: Callable[[np.ndarray, np.ndarray, np.ndarray], float | None]
    higher_is_better: bool = True

    def __repr__(self) -> str:
        name = getattr(self.function, "__qualname__", self.function)
        return f"Metric({name}, higher_is_better={self.higher_is_better})"


def _count_classes_by_score(
    labels: np.ndarray, scores: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    rank = np.cumsum(np.diff(scores, prepend=-np.inf) > 0) - 1
    class_counts = np.bincount(
        2 * rank + labels, counts, 2 * (rank.max(initial=-1) + 1)
    )
    return class_counts.reshape(-1, 2).T


def auc(labels: np.ndarray, scores: np.ndarray, counts: np.ndarray) -> float | None:
    """Return ROC AUC: the fraction of correctly ranked positive-negative pairs; ties count half."""
    negatives, positives = _count_classes_by_score(labels, scores, counts)
    total_pairs = positives.sum() * negatives.sum()
    concordant_pairs = (positives * (negatives.cumsum() - negatives / 2)).sum()
    return float(concordant_pairs / total_pairs) if total_pairs else None


def average_precision(
    labels: np.ndarray, scores: np.ndarray, counts: np.ndarray
) -> float | None:
    """Return the mean precision, using each positive row's score as an inclusive threshold."""
    negatives, positives = _count_classes_by_score(labels, scores, counts)[:, ::-1]
    precision = positives.cumsum() / (positives + negatives).cumsum()
    return (
        float((positives * precision).sum() / positives.sum())
        if positives.any()
        else None
    )


AUC = Metric(auc)
AVERAGE_PRECISION = Metric(average_precision)


@dataclass(frozen=True)
class TreeParams:
    """Size and regularisation parameters for each tree.

    Category levels with fewer than ``min_level_rows`` rows in a node are pooled together, and
    ``level_smoothing`` shrinks each level's estimate towards that of its node. ``l1`` and ``l2``
    regularise leaf values, and ``max_step`` clips them before the learning rate is applied.
    """

    max_depth: int = 3
    max_leaves: int = 7
    min_leaf_rows: int = 100
    min_level_rows: int = 30
    level_smoothing: float = 10.0
    number_bins: int = 100
    max_step: float = 10.0
    l1: float = 0.0
    l2: float = 0.0
    seed: int = 0

    def __post_init__(self) -> None:
        self._require_positive("max_depth", "max_leaves", "min_leaf_rows")
        self._require_positive("level_smoothing", "number_bins", "max_step")

    def _require_positive(self, *names: str) -> None:
        for name in names:
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")


@dataclass(frozen=True)
class BoostingParams(TreeParams):
    """Gradient boosting hyperparameters.

    Each round fits one tree to ``row_share`` of the rows and ``predictor_share`` of the columns.
    Training runs for up to ``max_rounds``, stopping early if ``metric`` does not improve for
    ``patience`` consecutive rounds.
    """

    learning_rate: float = 0.1
    positive_weight: float = 1.0
    row_share: float = 0.7
    predictor_share: float = 0.9
    max_rounds: int = 200
    patience: int = 30
    metric: Metric = AUC

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_positive(
            "learning_rate", "positive_weight", "max_rounds", "patience"
        )
        if not (0 < self.row_share <= 1 and 0 < self.predictor_share <= 1):
            raise ValueError(
                "row_share and predictor_share must be above 0 and at most 1"
            )


@dataclass(frozen=True)
class ForestParams(TreeParams):
    """Random forest hyperparameters.

    Each tree trains on a bootstrap sample, and each split considers sqrt(n) of the n predictors.
    Depth is effectively limited only by the leaf constraints. ``max_leaves`` bounds the size of a
    bag, which every executor must hold in memory for scoring.
    """

    trees: int = 100
    max_depth: int = 255
    max_leaves: int = 256
    min_leaf_rows: int = 1
    min_level_rows: int = 3

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_positive("trees")
