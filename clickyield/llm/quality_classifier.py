"""Score document quality with histogram gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.llm.flat_trees import FlatTrees, Split, as_matrix
from clickyield.llm.rows import bounded_sample
from clickyield.llm.text_statistics import (
    RATIOS,
    document_counts,
    statistics_vector,
    join_quality_labels,
)
from clickyield.reporting import report


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for gradient boosting with logistic loss.

    Labelled documents are randomly downsampled to at most ``max_training_rows``. Each feature is
    discretised into at most ``bins`` quantile bins, and a node is split only if the gain exceeds
    ``min_gain``.
    """

    statistics: Sequence[str] = ("n_words", *RATIOS)
    max_training_rows: int = 200_000
    trees: int = 80
    depth: int = 4
    bins: int = 255
    learning_rate: float = 0.15
    min_leaf_rows: int = 2
    min_gain: float = 0.01
    l2: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """A tree ensemble whose leaf values sum to the log-odds of good quality."""

    statistics: Sequence[str]
    trees: FlatTrees

    @classmethod
    def fit(
        cls, counts: DataFrame, labels: DataFrame, settings: ClassifierSettings
    ) -> QualityClassifier:
        """Train a classifier to predict ``labels.quality`` from text counts."""
        features = statistics_vector(settings.statistics).alias("vector")
        labelled_df = join_quality_labels(counts, labels).select(
            "doc_id", features, "quality"
        )
        sample = bounded_sample(
            labelled_df, settings.max_training_rows, settings.seed
        ).toArrow()
        report("quality classifier", fitted_rows=len(sample))
        trees = boost(
            as_matrix(sample["vector"]), sample["quality"].to_numpy(), settings
        )
        return cls(settings.statistics, trees)

    def score(self) -> Column:
        """Return the predicted probability of label 1 for a row of text counts."""
        return 1 / (1 + F.exp(-self.trees.leaf_sum(statistics_vector(self.statistics))))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Return ``doc_id`` and a quality ``score``, based only on the text, for each input row.

    ``labels`` has ``doc_id`` and ``quality``; values other than 0 and 1 are ignored, and labels are
    deduplicated. Null text is scored as empty text, and rows with null or duplicate ids are scored
    normally. If there are no valid labels, every score is 0.5.
    """
    counts = document_counts(documents)
    classifier = QualityClassifier.fit(counts, labels, settings)
    return counts.select("doc_id", classifier.score().alias("score"))


def boost(
    matrix: np.ndarray, labels: np.ndarray, settings: ClassifierSettings
) -> FlatTrees:
    """Fit trees by Newton boosting, starting from one leaf holding the smoothed prior log-odds."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return FlatTrees.of([prior])
    booster = _Booster(matrix, labels, prior, settings)
    return FlatTrees.of([prior, *(booster.add_tree() for _ in range(settings.trees))])


def _compute_bin_edges(
    values: np.ndarray, bin_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin edges and, for each bin, the relative gap between values at its edge.

    Each edge is the midpoint between a quantile and the next distinct value.
    """
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, bin_count) / bin_count, method="lower")
    idx = np.flatnonzero(np.isin(distinct[:-1], quantiles))
    gaps = distinct[idx + 1] - distinct[idx]
    return distinct[idx] + gaps / 2, np.pad(
        gaps / np.ptp(distinct), (0, bin_count - len(idx))
    )


class _Booster:
    """Boosting state: binned training rows and their current predicted log-odds."""

    def __init__(
        self,
        matrix: np.ndarray,
        labels: np.ndarray,
        prior: float,
        settings: ClassifierSettings,
    ) -> None:
        self.settings, self.labels = settings, labels
        self.edges, gaps = zip(
            *[_compute_bin_edges(column, settings.bins) for column in matrix.T]
        )
        self.gaps = np.array(gaps)
        self.bins = np.stack(list(map(np.searchsorted, self.edges, matrix.T)))
        self.log_odds = np.full(len(labels), prior)

    def add_tree(self) -> Split | float:
        probs = 1 / (1 + np.exp(-self.log_odds))
        grad_stats = np.stack(
            [probs - self.labels, probs * (1 - probs), np.ones(len(probs))]
        )
        rows = np.arange(len(probs))
        return self._grow(
            rows, grad_stats, self._histogram(rows, grad_stats), self.settings.depth
        )

    def _histogram(self, rows: np.ndarray, grad_stats: np.ndarray) -> np.ndarray:
        """Sum the gradients, Hessians and row counts by feature and bin."""
        bins = self.bins[:, rows]
        bin_count = self.settings.bins
        return np.array(
            [[np.bincount(x, w, bin_count) for x in bins] for w in grad_stats[:, rows]]
        )

    def _grow(
        self, rows: np.ndarray, grad_stats: np.ndarray, hist: np.ndarray, max_depth: int
    ) -> Split | float:
        best_split = self._best_split(hist) if max_depth else None
        if best_split is None:
            gradient, hessian, _ = hist[:, 0].sum(axis=1)
            leaf_value = (
                -self.settings.learning_rate * gradient / (hessian + self.settings.l2)
            )
            self.log_odds[rows] += leaf_value
            return leaf_value
        feature, split_bin = best_split
        left_mask = self.bins[feature, rows] <= split_bin
        sides = rows[left_mask], rows[~left_mask]
        smaller = min(sides, key=len)
        small_hist = self._histogram(smaller, grad_stats)
        children = [
            self._grow(
                side,
                grad_stats,
                small_hist if side is smaller else hist - small_hist,
                max_depth - 1,
            )
            for side in sides
        ]
        return Split(feature, self.edges[feature][split_bin], *children)

    def _best_split(self, hist: np.ndarray) -> tuple[int, int] | None:
        def score_node(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self.settings.l2)

        left = hist.cumsum(axis=2)
        parent = left[:, :, -1:]
        right = parent - left
        valid = np.minimum(left[2], right[2]) >= max(self.settings.min_leaf_rows, 1)
        gains = np.where(
            valid, score_node(left) + score_node(right) - score_node(parent), -np.inf
        )
        # Break ties by the widest gap between values, which is most robust on unseen documents.
        best_index = np.where(np.isclose(gains, gains.max()), self.gaps, -1).argmax()
        best_split = np.unravel_index(best_index, gains.shape)
        return best_split if gains[best_split] > self.settings.min_gain else None
