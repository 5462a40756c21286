"""Jobs that evaluate models on the labelled predictions in ``holdout_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickyield.operators import metrics
from clickyield.sources.tables import read_table

_MODEL_COLUMN = "model_name"


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.exact_auc(_scores(spark, data_dir), [_MODEL_COLUMN])


def approx_model_auc(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.002
) -> DataFrame:
    """Estimate each model's AUC within ``tolerance``, for very large holdout sets."""
    return metrics.approximate_auc(_scores(spark, data_dir), [_MODEL_COLUMN], tolerance)


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold each model's scores into predicted labels and compute accuracy."""
    return metrics.accuracy(_scores(spark, data_dir), [_MODEL_COLUMN])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's clicks by true and predicted label."""
    return metrics.confusion_counts(_scores(spark, data_dir), [_MODEL_COLUMN])


def blend_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean blend's AUC with and without each model to measure its contribution."""
    return metrics.leave_one_out_auc(_scores(spark, data_dir), _MODEL_COLUMN, "row_id")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")
