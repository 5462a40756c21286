"""Filter documents with two fixed rules and an isolation forest over text statistics.

Random splits isolate outliers sooner than inliers, so a short mean path length indicates an anomaly
(Liu, Ting and Zhou, "Isolation Forest", 2008). Labels are used only to calibrate the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.llm.flat_trees import FlatTrees, Split, as_matrix
from clickyield.llm.rows import ROW_KEY, bounded_sample, join_by_row_key
from clickyield.llm.text_statistics import (
    document_counts,
    statistics_vector,
    join_quality_labels,
)
from clickyield.reporting import report
from clickyield.workspace import materialize_steps

RULE_STATISTICS = (
    "word_length",
    "symbols",
    "short_words",
    "capital_words",
    "bare_words",
)

_SCORE_DIGITS = 4


@dataclass(frozen=True)
class RuleSettings:
    """Settings for the base rules, the isolation forest and threshold calibration.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of its words are in repeated n-grams. Each of the ``trees`` trees is
    fitted on ``rows_per_tree`` passing documents, so their product caps the training sample. Trees
    are kept small because low-quality documents cluster and would mask each other in a large tree.

    Rejecting a good document costs ``false_reject_cost`` times as much as keeping a bad one.
    ``default_threshold`` applies unless both good and bad labelled documents pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    statistics: Sequence[str] = RULE_STATISTICS
    trees: int = 500
    rows_per_tree: int = 64
    false_reject_cost: float = 2.0
    default_threshold: float = 0.68
    seed: int = 0

    def base_failed(self) -> Column:
        """Return whether a row of text counts fails a base rule."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive


@dataclass(frozen=True)
class QualityRules:
    """A fitted forest and its threshold. Leaf values sum to the normalised mean path length."""

    settings: RuleSettings
    forest: FlatTrees
    threshold: float

    @classmethod
    def fit(
        cls, counts: DataFrame, labels: DataFrame, settings: RuleSettings
    ) -> QualityRules:
        """Fit the forest on a sample of ``counts`` and calibrate on all passing labelled rows."""
        passing_df = counts.filter(~settings.base_failed())
        features_df = passing_df.select(
            statistics_vector(settings.statistics).alias("vector")
        )
        # Deduplicate so that heavily duplicated low-quality text does not look like an inlier.
        sample_size = settings.trees * settings.rows_per_tree
        sample = bounded_sample(
            features_df.distinct(), sample_size, settings.seed
        ).toArrow()
        forest = fit_isolation_forest(as_matrix(sample["vector"]), settings)
        rules = cls(settings, forest, settings.default_threshold)
        label_counts = (
            rules.judge(join_quality_labels(passing_df, labels))
            .groupBy("anomaly_score")
            .agg(F.sum("quality"), F.sum(1 - F.col("quality")))
        )
        threshold = find_optimal_threshold(sorted(label_counts.collect()), settings)
        report("quality rules", fitted_rows=len(sample), threshold=threshold)
        return replace(rules, threshold=threshold)

    def judge(self, counts: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly_score`` (0-1, higher is more anomalous) and ``kept``."""
        path_length = self.forest.leaf_sum(statistics_vector(self.settings.statistics))
        score = F.round(F.pow(F.lit(2.0), -path_length), _SCORE_DIGITS)
        scored_df = counts.withColumns(
            {"base_failed": self.settings.base_failed(), "anomaly_score": score}
        )
        is_inlier = F.col("anomaly_score") <= self.threshold
        return scored_df.withColumn("kept", ~F.col("base_failed") & is_inlier)


def evaluate_documents(
    documents: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return each input row's ``document_counts`` and the columns added by ``QualityRules.judge``.

    ``labels`` has ``doc_id`` and ``quality``; values other than 0 and 1 are ignored. Null or empty
    text has counts of 0 and fails the base rules. Rows with null or duplicate ids are evaluated on
    their own text, and identical texts get the same result. A score equal to the threshold passes.
    """
    counts = document_counts(documents)
    return QualityRules.fit(counts, labels, settings).judge(counts)


def drop_rejected(
    documents: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``."""
    rejected_df = materialize_steps(
        documents.sparkSession,
        lambda: evaluate_documents(documents, labels, settings)
        .filter("NOT kept")
        .select(*ROW_KEY),
    )
    return join_by_row_key(documents, rejected_df, "left_anti").select("row.*")


def fit_isolation_forest(matrix: np.ndarray, settings: RuleSettings) -> FlatTrees:
    """Fit an isolation forest. With fewer than two rows, it scores every document as 0.5."""
    sample_size = min(settings.rows_per_tree, len(matrix))
    if sample_size < 2:
        return FlatTrees.of([1.0])
    rng = np.random.default_rng(settings.seed)
    max_depth = (sample_size - 1).bit_length()
    scale = settings.trees * _expected_path_length(sample_size)

    def grow(rows: np.ndarray, depth: int) -> Split | float:
        low, high = rows.min(axis=0), rows.max(axis=0)
        candidate_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(candidate_features):
            return (depth + _expected_path_length(len(rows))) / scale
        feature = candidate_features[rng.integers(len(candidate_features))]
        threshold = rng.uniform(low[feature], np.nextafter(high[feature], -np.inf))
        left = rows[:, feature] <= threshold
        return Split(
            feature,
            threshold,
            grow(rows[left], depth + 1),
            grow(rows[~left], depth + 1),
        )

    samples = (
        rng.choice(matrix, sample_size, replace=False) for _ in range(settings.trees)
    )
    return FlatTrees.of([grow(sample, 0) for sample in samples])


def find_optimal_threshold(
    label_counts: Sequence[tuple[float, int, int]], settings: RuleSettings
) -> float:
    """Return the threshold that minimises misclassification cost.

    ``label_counts`` holds (score, good count, bad count) in ascending score order. The threshold is
    the midpoint of two adjacent scores, or the maximum score. Ties go to the highest threshold.
    """
    scores, n_good, n_bad = np.array(label_counts, float).reshape(-1, 3).T
    if not n_good.any() or not n_bad.any():
        return settings.default_threshold
    costs = np.cumsum(n_bad) + settings.false_reject_cost * (
        n_good.sum() - np.cumsum(n_good)
    )
    best_index = np.flatnonzero(costs == costs.min())[-1]
    return float(scores[best_index : best_index + 2].mean())


def _expected_path_length(row_count: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``row_count`` points."""
    return 2 * sum(1 / count for count in range(2, row_count + 1))
