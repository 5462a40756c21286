"""Assign pseudo-labels to unlabelled clicks from the high-confidence scores in a score file."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.functions.scores import known
from clickyield.schemas import LABEL


def label_confident_positives(
    clicks: DataFrame, scores: DataFrame, threshold: float
) -> DataFrame:
    """Label each click 1 if any of its scores exceeds ``threshold``, and null otherwise."""
    positive_ids = scores.filter(known(LABEL) > threshold).select("click_id").distinct()
    return clicks.join(positive_ids.withColumn(LABEL, F.lit(1)), "click_id", "left")


def assign_pseudo_labels(
    clicks: DataFrame, scores: DataFrame, threshold: float
) -> DataFrame:
    """Keep clicks with all scores above ``threshold`` (label 1) or below ``1 - threshold`` (0)."""
    if not 0.5 <= threshold <= 1:
        raise ValueError(f"threshold must lie between 0.5 and 1, not {threshold}")
    # In floating point, 1 - 0.99 is slightly more than 0.01, which would admit a score of 0.01.
    complement = float(1 - Decimal(str(threshold)))
    label = F.when(F.min(known(LABEL)) > threshold, 1).when(
        F.max(known(LABEL)) < complement, 0
    )
    labels = (
        scores.groupBy("click_id")
        .agg(label.alias(LABEL))
        .filter(F.col(LABEL).isNotNull())
    )
    return clicks.join(labels, "click_id")
