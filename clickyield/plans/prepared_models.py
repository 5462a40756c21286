"""Jobs that train and score boosted trees on the prepared train, valid and test tables.

Unless a job documents otherwise, validation labels are used only to select the best round.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.functions.scores import is_labelled
from clickyield.learning import presets
from clickyield.learning.boosting import fit_boosted_trees
from clickyield.learning.components import PrincipalComponents
from clickyield.learning.matrix import Predictors
from clickyield.learning.params import AVERAGE_PRECISION, BoostingParams, Metric
from clickyield.learning.self_training import self_trained_scores, self_training_passes
from clickyield.learning.tree_bag import TreeBag
from clickyield.operators import target_statistics
from clickyield.operators.stacking import SPLITS, in_split, is_training_row, union_all
from clickyield.operators.target_statistics import CLICK_CATEGORIES
from clickyield.plans.delivery import write_test_scores, report_best_round
from clickyield.reporting import report_row_counts
from clickyield.schemas import CATEGORIES, PREPARED_NUMERIC_COLUMNS
from clickyield.sources.tables import read_prepared
from clickyield.workspace import materialize, new_run_name, output_folder


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_rounds: int = 200,
    patience: int = 30,
) -> DataFrame:
    """Return the validation AUC per round and save the model truncated to its best round."""
    params = replace(
        presets.PREPARED_BOOSTING, max_rounds=max_rounds, patience=patience
    )
    model = _fit(
        read_prepared(spark, data_dir, ["train", "valid"]), presets.PREPARED, params
    )
    model.save(spark, f"{output_folder(spark, output_dir)}/prepared_model")
    ensemble = model.only
    has_both_classes = ensemble.class_sizes.all() and ensemble.best_value is not None
    curve = ensemble.curve.tolist() if has_both_classes else []
    return spark.createDataFrame(
        [
            (round_no, auc, round_no == ensemble.tree_count)
            for round_no, auc in enumerate(curve, 1)
        ],
        "round_no int, valid_auc double, is_best boolean",
    )


def custom_metric_scores(
    spark: SparkSession, data_dir: str, *, metric: Metric = AVERAGE_PRECISION
) -> DataFrame:
    """Select the best round by a custom ``metric`` and use it to score labelled validation rows."""
    df = read_prepared(spark, data_dir, ["train", "valid"])
    model = _fit(
        df, presets.PREPARED, replace(presets.PREPARED_BOOSTING, metric=metric)
    )
    return model.score(df.filter(in_split("valid") & is_labelled())).select(
        F.col("id").alias("row_id"),
        "score",
        F.lit(model.only.tree_count).alias("best_round"),
        F.lit(model.only.best_value).cast("double").alias("metric_value"),
    )


def train_monitored_scores(
    spark: SparkSession, data_dir: str, *, depth: int = 3, watch: str = "train"
) -> DataFrame:
    """Fit a model, monitoring AUC on ``train`` or ``valid``, then score the train and test rows."""
    if watch not in ("train", "valid"):
        raise ValueError(f"watch must be 'train' or 'valid', not {watch!r}")
    df = read_prepared(spark, data_dir, list(dict.fromkeys(["train", watch, "test"])))
    params = replace(
        presets.PREPARED_BOOSTING, max_depth=depth, max_leaves=max(2, 2**depth - 1)
    )
    model = _fit(df, presets.PREPARED, params, watch)
    scored_df = model.score(df.filter(is_training_row() | in_split("test")))
    return scored_df.select("split", "id", "score")


def pseudo_label_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run: str | None = None,
    threshold: float = presets.CONFIDENCE_THRESHOLD,
    params: BoostingParams = presets.PREPARED_BOOSTING,
) -> DataFrame:
    """Pseudo-label confident test clicks as positive, refit, and score validation and test rows."""
    df = read_prepared(spark, data_dir)
    scored_df = self_trained_scores(df, presets.PREPARED, params, threshold)
    path = _score_path(spark, output_dir, run or new_run_name("pseudo_label"))
    return write_test_scores(scored_df, path, "first_score", "promoted", "score")


def pseudo_label_rounds(
    spark: SparkSession,
    data_dir: str,
    *,
    max_passes: int = 3,
    threshold: float = presets.CONFIDENCE_THRESHOLD,
    params: BoostingParams = presets.PREPARED_BOOSTING,
) -> DataFrame:
    """Run up to ``max_passes`` of pseudo-labelling and return each pass's scores.

    Stops early when no more clicks qualify for a pseudo-label.
    """
    df = read_prepared(spark, data_dir)
    passes = self_training_passes(df, presets.PREPARED, params, max_passes, threshold)
    split = F.when(in_split("test"), "pool").otherwise("valid").alias("split")
    return union_all(
        result.scored.select(
            F.lit(result.number).alias("pass_no"), split, "id", "score", "promoted"
        )
        for result in passes
    )


def pca_boosted_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run: str | None = None,
    components: int = 10,
    params: BoostingParams = presets.COMPONENT_BOOSTING,
) -> DataFrame:
    """Train on the categorical features and the principal components of the numeric predictors."""
    prepared_df = read_prepared(spark, data_dir)
    pca = PrincipalComponents.of(prepared_df, PREPARED_NUMERIC_COLUMNS, components)
    features_df = materialize(pca.project(prepared_df))
    predictors = Predictors((*CATEGORIES, *pca.names), CATEGORIES)
    model = _fit(features_df, predictors, params)
    path = _score_path(spark, output_dir, run or new_run_name("components"))
    return write_test_scores(
        model.score(features_df.filter(in_split("valid", "test"))), path
    )


def category_cross_boosted_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run: str | None = None,
    params: BoostingParams = presets.CROSS_BOOSTING,
) -> DataFrame:
    """Train with three channel crosses as extra features and keep the best of all rounds.

    The crosses have too many levels to split on directly, so all eight categorical features are
    target-encoded. Training rows use ordered statistics; validation and test rows use statistics
    from the full training table.
    """
    prepared_df = read_prepared(spark, data_dir)
    report_row_counts("prepared tables", prepared_df, "split", SPLITS)
    train_df = prepared_df.filter(is_training_row())
    scoring_df = prepared_df.filter(in_split("valid", "test"))
    encoded_train_df = target_statistics.add_ordered_statistics(
        train_df, CLICK_CATEGORIES, "id"
    )
    totals_df = materialize(target_statistics.level_totals(train_df, CLICK_CATEGORIES))
    encoded_scoring_df = target_statistics.add_scoring_statistics(
        scoring_df, totals_df, CLICK_CATEGORIES
    )
    features_df = materialize(
        encoded_train_df.unionByName(encoded_scoring_df).drop(*CATEGORIES)
    )

    feature_names = (
        *target_statistics.statistic_names(CLICK_CATEGORIES),
        *PREPARED_NUMERIC_COLUMNS,
    )
    model = _fit(features_df, Predictors(feature_names), params)
    path = _score_path(spark, output_dir, run or new_run_name("crosses"))
    return write_test_scores(
        model.score(features_df.filter(in_split("valid", "test"))), path
    )


def _fit(
    df: DataFrame,
    predictors: Predictors,
    params: BoostingParams,
    eval_split: str = "valid",
) -> TreeBag:
    model = fit_boosted_trees(
        df, predictors, params, in_split("train"), in_split(eval_split)
    )
    report_best_round(f"metric on {eval_split}", model)
    return model


def _score_path(spark: SparkSession, output_dir: str | None, run: str) -> str:
    return f"{output_folder(spark, output_dir)}/{run}.csv.gz"
