"""Test that scoring jobs return the expected rows and meet ranking quality (AUC) thresholds."""

from dataclasses import replace
from math import ceil

import numpy as np
import pandas as pd
import pytest

from clickyield.cli import discover_jobs
from clickyield.learning import presets
from clickyield.learning.tree_bag import TreeBag
from clickyield.plans import (
    prepared_models,
    streams,
)
from clickyield.sources.score_files import blend_folder
from tests.building import write_rows, build_zip
from tests.comparing import pairwise_auc, read_score_lines

SCORING_JOBS = [
    job for job in discover_jobs().values() if job.__module__.endswith("_models")
]


class GroundTruth:
    """Evaluate scores against a labelled table, using high-conversion apps as proxy test labels."""

    def __init__(self, data_dir, labelled, test):
        self.log, self.test = (
            pd.read_parquet(f"{data_dir}/{n}.parquet") for n in (labelled, test)
        )
        self.labelled = self.log[self.log.is_attributed.isin([0, 1])].set_index(
            "row_id"
        )
        self.labels = self.labelled.is_attributed
        self.positives, self.negatives = int(self.labels.sum()), int(
            (1 - self.labels).sum()
        )

    def auc(self, scored_pdf, score_col="score"):
        assert scored_pdf[score_col].between(0, 1).all()
        return pairwise_auc(self.labels.reindex(scored_pdf.id), scored_pdf[score_col])

    def assert_ranks_test_rows(self, scored_pdf, score_col="score"):
        assert sorted(scored_pdf.id) == sorted(self.test.click_id)
        assert scored_pdf[score_col].between(0, 1).all()
        conversion_rates = self.labelled.groupby("app").is_attributed.mean()
        apps = self.test.set_index("click_id").app[scored_pdf.id]
        is_high_conversion = apps.isin(
            conversion_rates.index[conversion_rates > self.labels.mean()]
        )
        assert pairwise_auc(is_high_conversion, scored_pdf[score_col]) > 0.8


@pytest.fixture(scope="module")
def logs(medium_dir):
    return GroundTruth(medium_dir, "train_clicks", "test_clicks")


@pytest.fixture(scope="module")
def valid(medium_dir):
    return GroundTruth(medium_dir, "prepared_valid", "prepared_test")


@pytest.fixture
def short_presets(monkeypatch):
    """Reduce boosting rounds for tests that run a job twice or only check which rows it returns."""
    for job in ("HOLDOUT", "EXTENDED", "PREPARED", "DEEP_MEMBER"):
        name = f"{job}_BOOSTING"
        monkeypatch.setattr(
            presets, name, limit_boosting_rounds(getattr(presets, name))
        )


def limit_boosting_rounds(params):
    return replace(params, max_rounds=12)


def to_pandas_df(df):
    return df.toArrow().to_pandas().rename(columns={"row_id": "id", "click_id": "id"})


def group_by_split(scored_pdf):
    return dict(list(scored_pdf.groupby("split")))


def assert_scores_written(path, scored_pdf, score_col="score"):
    written_scores = dict(line.split(",") for line in read_score_lines(path))
    assert len(written_scores) == len(scored_pdf) and {
        len(score) for score in written_scores.values()
    } == {11}
    assert [float(written_scores[str(i)]) for i in scored_pdf.id] == pytest.approx(
        scored_pdf[score_col], abs=6e-10
    )


def assert_valid_ensemble_members(
    scored_pdf, ground_truth, num_members, downsample_factor
):
    assert sorted(set(scored_pdf.member)) == list(range(num_members))
    samples = set()
    for _, member_pdf in scored_pdf.groupby("member"):
        train_pdf = group_by_split(member_pdf)["train"]
        test_pdf = group_by_split(member_pdf)["test"]
        class_counts = ground_truth.labels[train_pdf.id].value_counts()
        assert (class_counts[1], class_counts[0]) == (
            ground_truth.positives,
            ceil(ground_truth.negatives / downsample_factor),
        )
        assert ground_truth.auc(train_pdf) > 0.9
        ground_truth.assert_ranks_test_rows(test_pdf)
        samples.add(frozenset(train_pdf.id))
    assert len(samples) == num_members


@pytest.mark.usefixtures("short_presets")
def test_saved_boosted_model_scores_streamed_zip_file(
    spark, medium_dir, logs, tmp_path
):
    (tmp_path / "train_clicks.parquet").symlink_to(f"{medium_dir}/train_clicks.parquet")
    clicks_pdf = pd.read_parquet(
        f"{medium_dir}/test_clicks.parquet", dtype_backend="numpy_nullable"
    )
    archive = build_zip(
        {"log.csv": clicks_pdf.to_csv(index=False, date_format="%F %T.%f")}
    )
    write_rows(tmp_path, "click_files", [("day.csv.zip", archive)])
    scored_pdf = to_pandas_df(streams.stream_boosted_file_scores(spark, str(tmp_path)))
    logs.assert_ranks_test_rows(scored_pdf, "is_attributed")


def test_early_stopping_curve_matches_saved_model(spark, medium_dir, valid, tmp_path):
    curve_pdf = to_pandas_df(
        prepared_models.early_stopping_curve(
            spark, medium_dir, output_dir=str(tmp_path)
        )
    )
    (best_round,) = curve_pdf[curve_pdf.is_best].itertuples()
    assert (
        best_round.Index == curve_pdf.valid_auc.idxmax() and best_round.valid_auc > 0.8
    )
    assert list(curve_pdf.round_no) == list(
        range(1, min(200, best_round.round_no + 30) + 1)
    )
    valid_df = spark.read.parquet(f"{medium_dir}/prepared_valid.parquet")
    scored_pdf = to_pandas_df(
        TreeBag.load(spark, f"{tmp_path}/prepared_model").score(valid_df)
    )
    assert valid.auc(scored_pdf) == pytest.approx(best_round.valid_auc)


def test_custom_metric_matches_returned_scores(spark, medium_dir, valid):
    scored_pdf = to_pandas_df(prepared_models.custom_metric_scores(spark, medium_dir))
    labels = valid.labels[scored_pdf.id].to_numpy()
    scores = scored_pdf.score.to_numpy()
    avg_precision = np.mean(
        [labels[scores >= score].mean() for score in scores[labels == 1]]
    )
    assert len(scored_pdf) == len(valid.labels) and valid.auc(scored_pdf) > 0.8
    assert list(set(scored_pdf.metric_value)) == [
        pytest.approx(avg_precision, abs=1e-9)
    ]


def test_train_monitored_model_does_not_require_validation_table(
    spark, medium_dir, tmp_path
):
    for name in ("prepared_train.parquet", "prepared_test.parquet"):
        (tmp_path / name).symlink_to(f"{medium_dir}/{name}")
    ground_truth = GroundTruth(medium_dir, "prepared_train", "prepared_test")
    splits = group_by_split(
        to_pandas_df(prepared_models.train_monitored_scores(spark, str(tmp_path)))
    )
    assert (
        len(splits["train"]) == len(ground_truth.labels)
        and ground_truth.auc(splits["train"]) > 0.9
    )
    ground_truth.assert_ranks_test_rows(splits["test"])


@pytest.mark.parametrize(
    "job",
    [prepared_models.pca_boosted_scores, prepared_models.category_cross_boosted_scores],
)
def test_models_on_encoded_predictors(spark, medium_dir, valid, tmp_path, job):
    splits = group_by_split(
        to_pandas_df(job(spark, medium_dir, output_dir=str(tmp_path), run="run"))
    )
    assert [len(splits[name]) for name in ("valid", "test")] == [
        len(valid.log),
        len(valid.test),
    ]
    assert valid.auc(splits["valid"]) > 0.8
    assert_scores_written(tmp_path / "run.csv.gz", splits["test"])


def test_pseudo_labels_change_retrained_model(spark, medium_dir, valid):
    scored_pdf = to_pandas_df(
        prepared_models.pseudo_label_scores(spark, medium_dir, threshold=0.82)
    )
    assert (
        scored_pdf.promoted
        == ((scored_pdf.split == "test") & (scored_pdf.first_score > 0.82))
    ).all()
    assert (
        scored_pdf.promoted.any() and (scored_pdf.score != scored_pdf.first_score).any()
    )
    assert (
        min(
            valid.auc(group_by_split(scored_pdf)["valid"], name)
            for name in ("first_score", "score")
        )
        > 0.8
    )


def test_pseudo_labelled_rows_are_removed_from_pool_after_each_pass(
    spark, medium_dir, valid, reports
):
    scored_pdf = to_pandas_df(
        prepared_models.pseudo_label_rounds(spark, medium_dir, threshold=0.82)
    )
    remaining_ids = set(valid.test.click_id)
    promoted_counts = []
    for _, pass_pdf in scored_pdf.groupby("pass_no"):
        pool_pdf = group_by_split(pass_pdf)["pool"]
        assert (
            set(pool_pdf.id) == remaining_ids
            and valid.auc(group_by_split(pass_pdf)["valid"]) > 0.8
        )
        assert (
            pass_pdf.promoted == ((pass_pdf.split == "pool") & (pass_pdf.score > 0.82))
        ).all()
        remaining_ids = set(pool_pdf.id[~pool_pdf.promoted])
        promoted_counts.append(pool_pdf.promoted.sum())
    assert (
        len(promoted_counts) in (2, 3)
        and all(promoted_counts[:-1])
        and (len(promoted_counts) == 3 or not promoted_counts[-1])
    )
    assert [
        metrics["promoted"] for metrics in reports("self-training")
    ] == promoted_counts


def assert_stratified(holdout_pdf, ground_truth):
    class_counts = ground_truth.labels[holdout_pdf.id].value_counts()
    assert [class_counts[1], class_counts[0]] == [
        (3 * n + 5) // 10 for n in (ground_truth.positives, ground_truth.negatives)
    ]
    assert (
        holdout_pdf.predicted == (holdout_pdf.score > 0.5)
    ).all() and ground_truth.auc(holdout_pdf) > 0.8
