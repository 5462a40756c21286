"""Tests for text statistics and the quality rules and classifier built on them."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from clickyield.llm import text_statistics
from clickyield.llm.flat_trees import FlatTrees, Split
from clickyield.llm.quality_classifier import ClassifierSettings, boost, score_quality
from clickyield.llm.quality_rules import (
    RuleSettings,
    find_optimal_threshold,
    drop_rejected,
    fit_isolation_forest,
    evaluate_documents,
)
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    labels,
    sort_rows,
    prose,
    split_words,
)


def make_noisy_text(n):
    """Generate text for document ``n``, corrupting every 20th document in one of two ways."""
    text = prose(n, 150)
    return text if n % 20 else text.replace(" ", " | " if n % 40 else "### ")


ROWS = [(n, make_noisy_text(n)) for n in range(600)]
LABELS = [(n, int(n % 20 > 0)) for n in range(300)]
LABELS += [(1, 1), (2, None), (None, 0), (3, 7), (-1, 0)]


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab#é😀   \n\n\r\t\x1c\u00a0", max_size=60), max_size=6
    )
)
@example(["a a a a", "a a", "a", "x a a a", "a b c a b c"])
def test_counts_match_reference_implementation(texts):
    actual = text_statistics._count_batch(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row.values())[:5] for row in actual] == list(map(base_counts, texts))


def test_flat_trees_sum_leaf_values_across_trees():
    trees = [
        Split(0, 0.5, 1.0, Split(1, 0.25, 2.0, 4.0)),
        8.0,
        Split(1, 0.5, 16.0, 32.0),
    ]
    features = np.array([[0.5, 0.9], [0.6, 0.25], [0.6, 0.5]] * 400)
    assert FlatTrees.of(trees).leaf_sums(features).tolist() == [41, 26, 28] * 400


def test_isolation_forest_gives_outlier_shortest_path():
    points = np.vstack([np.random.default_rng(0).normal(size=(200, 2)), [[9, 9]]])
    depths = fit_isolation_forest(points, RuleSettings(trees=100)).leaf_sums(points)
    assert depths.argmin() == 200 and 2 ** -depths[200] > 0.65 > 0.5 > 2 ** -np.median(
        depths
    )


def test_threshold_balances_false_accept_and_false_reject_costs():
    histogram = [(0.3, 90, 0), (0.5, 2, 3), (0.7, 0, 9)]
    assert find_optimal_threshold(histogram, RuleSettings(false_reject_cost=1)) == 0.4
    assert find_optimal_threshold(histogram, RuleSettings(false_reject_cost=1.5)) == 0.6
    for degenerate in ([], histogram[:1], histogram[2:]):
        assert (
            find_optimal_threshold(degenerate, RuleSettings(default_threshold=0.9))
            == 0.9
        )


def test_rules_reject_unlabelled_low_quality_documents_and_handle_edge_cases(spark):
    boundary_rows = [
        (700, prose(1, 49)),
        (701, prose(1, 50)),
        (702, f"{prose(1, 30)} " * 2),
    ]
    rows = ROWS + boundary_rows + EDGE_CASE_ROWS
    results = evaluate_documents(
        documents(spark, rows), labels(spark, LABELS)
    ).collect()
    assert sort_rows(row[:6] for row in results) == sort_rows(
        (n, *base_counts(text)) for n, text in rows
    )
    for row in results:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert 0 < row.anomaly_score < 1 and not (row.kept and row.base_failed)
    confusion_matrix = Counter(
        (row.doc_id % 20 > 0, row.kept) for row in results if row[0] in range(300, 600)
    )
    assert confusion_matrix[False, True] == 0 and confusion_matrix[True, False] <= 3

    input_df = documents(spark, rows[::-1]).repartition(3)
    filtered_df = drop_rejected(input_df, labels(spark, LABELS))
    assert collect_sorted_rows(filtered_df.select("doc_id")) == sort_rows(
        row[:1] for row in results if row.kept
    )
    assert_columns_untouched(filtered_df, input_df)


def test_rules_handle_empty_labels_or_documents(spark):
    single_doc_df = documents(spark, [(1, prose(1))])
    assert collect_sorted_rows(
        evaluate_documents(single_doc_df, labels(spark, [])).select("kept")
    ) == [(True,)]
    assert (
        collect_sorted_rows(
            evaluate_documents(documents(spark, []), labels(spark, LABELS))
        )
        == []
    )


def test_boosted_stump_selects_optimal_split():
    rng = np.random.default_rng(0)
    features = rng.integers(12, size=(400, 3)).astype(float)
    y = (features[:, 1] + rng.normal(size=400) > 7).astype(int)
    prior = (y.sum() + 1) / 402

    def leaf_value(mask):
        return (y[mask] - prior).sum() / (mask.sum() * prior * (1 - prior) + 1)

    splits = [column <= threshold for column in features.T for threshold in range(11)]
    best = max(
        splits, key=lambda s: sum(leaf_value(m) * (y[m] - prior).sum() for m in (s, ~s))
    )
    stump_settings = ClassifierSettings(trees=1, depth=1, learning_rate=1)
    stump = boost(features, y, stump_settings)
    expected = np.log(prior / (1 - prior)) + np.where(
        best, leaf_value(best), leaf_value(~best)
    )
    assert stump.leaf_sums(features) == pytest.approx(expected)


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    y = (features[:, 0] * features[:, 1] > 0.1).astype(int)
    trees = boost(features[:2000], y[:2000], ClassifierSettings())
    assert ((trees.leaf_sums(features[2000:]) > 0) == y[2000:]).mean() > 0.95


def test_classifier_fits_bounded_sample_and_scores_every_row(spark, reports):
    input_df = documents(spark, ROWS + EDGE_CASE_ROWS)
    config = ClassifierSettings(max_training_rows=250)
    scored = collect_sorted_rows(score_quality(input_df, labels(spark, LABELS), config))
    assert reports("quality classifier") == [{"fitted_rows": 250}]
    assert len(scored) == len(ROWS + EDGE_CASE_ROWS) and all(
        0 < score < 1 for _, score in scored
    )
    scores = dict(scored)
    assert all((scores[n] > 0.5) == (n % 20 > 0) for n in range(300, 600))
    assert scores[-5] == scores[9002]


def test_classifier_handles_empty_labels_or_documents(spark):
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, None)]), labels(spark, []))
    ) == [(1, 0.5)]
    assert (
        collect_sorted_rows(score_quality(documents(spark, []), labels(spark, LABELS)))
        == []
    )
