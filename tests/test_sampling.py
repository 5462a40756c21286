from collections import Counter
from math import ceil, sqrt

import pytest
from pyspark.sql import functions as F

from clickyield.operators import sampling
from clickyield.operators.sampling import SampleQuota
from tests.building import write_rows
from tests.comparing import collect_sorted_rows

# Every 25 rows include one positive label, one null label and one invalid label (255).
LABELS = {3 * n - 40: {0: 1, 1: None, 2: 255}.get(n % 25, 0) for n in range(25_000)}
POSITIVES, NEGATIVES = 1_000, 22_000


@pytest.fixture(scope="module")
def log_dirs(tmp_path_factory):
    """Write the same click log to two directories with different row order and partitioning."""
    rows = [
        (row_id, row_id % 4, *[None] * 6, label) for row_id, label in LABELS.items()
    ]
    ordered_dir = tmp_path_factory.mktemp("log")
    reversed_dir = tmp_path_factory.mktemp("log")
    write_rows(ordered_dir, "train_clicks", rows)
    write_rows(reversed_dir, "train_clicks", rows[::-1], parts=5)
    return str(ordered_dir), str(reversed_dir)


def assert_uniform_distribution(row_ids):
    decile_counts = Counter((row_id + 40) // 7500 for row_id in row_ids)
    expected = len(row_ids) / 10
    assert all(
        abs(decile_counts[decile] - expected) < 5 * sqrt(expected)
        for decile in range(10)
    )


@pytest.mark.parametrize("size", [0, 1, 4_999, 5_000])
def test_exact_sample_returns_requested_size(spark, size):
    assert sampling.exact_sample(spark.range(5_000), size, 0, "id").count() == size


def test_exact_sample_widens_search_band_when_threshold_is_missed(spark, monkeypatch):
    expected = collect_sorted_rows(
        sampling.exact_sample(spark.range(5_000), 777, 3, "id")
    )
    monkeypatch.setattr(sampling, "_BAND_DEVIATIONS", 0.01)
    assert (
        collect_sorted_rows(sampling.exact_sample(spark.range(5_000), 777, 3, "id"))
        == expected
    )


def test_exact_sample_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="not unique"):
        sampling.exact_sample(spark.range(10).select(F.lit(1).alias("row_id")), 3, 0)


def test_sample_quota_rounds_up_and_is_capped():
    assert [SampleQuota(6, 10).of(population) for population in (0, 1, 6, 7, 600)] == [
        0,
        1,
        1,
        2,
        10,
    ]


def test_member_sample_is_independent_of_other_members(spark, log_dirs):
    clicks_df = spark.read.parquet(f"{log_dirs[0]}/train_clicks.parquet")
    expected_df = sampling.downsample_per_member(clicks_df, range(4), 50, 0).filter(
        "member = 2"
    )
    assert collect_sorted_rows(
        sampling.downsample_per_member(clicks_df, [2], 50, 0)
    ) == collect_sorted_rows(expected_df)


def test_stratified_split_rounds_each_class_half_up(spark):
    labels = [1] * 5 + [0] * 15 + [None, 255]
    df = spark.createDataFrame(
        list(enumerate(labels)), "row_id long, is_attributed int"
    )
    counts = Counter(row[1:] for row in sampling.stratified_split(df, 0.3, 0).collect())
    assert counts == {
        (1, "holdout"): 2,
        (1, "train"): 3,
        (0, "holdout"): 5,
        (0, "train"): 10,
    }


def test_balanced_resamples_downsample_majority_class(spark):
    df = spark.range(90).selectExpr("id AS row_id", "int(id >= 10) AS is_attributed")
    positive_rates_df = (
        sampling.balanced_resamples(df, 5, 0)
        .groupBy("member")
        .agg(F.avg("is_attributed"))
    )
    assert collect_sorted_rows(positive_rates_df) == [
        (member, 0.5) for member in range(5)
    ]
    assert sampling.balanced_resamples(df.filter("is_attributed = 1"), 5, 0).isEmpty()


def test_large_ensemble_sampling_avoids_full_cross_join(spark, monkeypatch):
    replicated_row_counts = []
    original_for_each_member = sampling.for_each_member

    def spy_for_each_member(df, members):
        replicated_row_counts.append(df.count() * len(members))
        return original_for_each_member(df, members)

    monkeypatch.setattr(sampling, "for_each_member", spy_for_each_member)
    clicks_df = spark.range(200_000).selectExpr(
        "id AS row_id", "int(id < 100) AS is_attributed"
    )
    counts_df = (
        sampling.downsample_per_member(clicks_df, range(200), 400, 0)
        .groupBy("member")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(member, 500) for member in range(200)]
    sampling.balanced_resamples(clicks_df, 200, 0)
    assert sum(replicated_row_counts) < 3 * 200_000
