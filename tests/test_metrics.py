import random

import numpy as np
import pytest

from clickyield.learning.params import auc, average_precision
from clickyield.plans import evaluation
from tests.comparing import pairwise_auc, collect_sorted_rows


def scored(spark, labels, scores):
    return spark.createDataFrame(
        list(zip(labels, scores)), "is_attributed int, score double"
    )


def make_labels_and_tied_scores(num_rows):
    rng = random.Random(5)
    labels = [rng.randrange(2) for _ in range(num_rows)]
    return labels, [round(rng.random() * 0.7 + 0.2 * label, 2) for label in labels]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_auc_is_within_tolerance_of_exact_auc(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    exact_rows = collect_sorted_rows(evaluation.model_auc(spark, data_dir))
    approx_rows = collect_sorted_rows(evaluation.approx_model_auc(spark, data_dir))
    assert approx_rows == [pytest.approx(row, abs=0.002) for row in exact_rows]


def test_metrics_on_aggregated_rows_match_row_level_metrics():
    labels, scores = map(np.array, make_labels_and_tied_scores(400))
    unique_pairs, counts = np.unique(np.c_[scores, labels], axis=0, return_counts=True)
    metric_args = unique_pairs[:, 1].astype(int), unique_pairs[:, 0], counts
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    assert auc(*metric_args) == pytest.approx(pairwise_auc(labels, scores))
    assert average_precision(*metric_args) == pytest.approx(np.mean(precisions))


@pytest.mark.parametrize("metric", [auc, average_precision])
@pytest.mark.parametrize("rows", [0, 3])
def test_metrics_are_undefined_without_positives(metric, rows):
    assert metric(np.zeros(rows, int), np.arange(rows) / 10, np.ones(rows)) is None
