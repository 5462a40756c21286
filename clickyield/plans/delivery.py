"""Output steps shared by the scoring jobs: report training metrics and write test scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.learning.ensemble import Ensemble
from clickyield.learning.tree_bag import TreeBag
from clickyield.operators.stacking import in_split
from clickyield.reporting import report
from clickyield.schemas import LABEL
from clickyield.sources.score_files import write_scores
from clickyield.workspace import materialize


def report_best_round(subject: str, model: TreeBag) -> None:
    """Report a boosted model's best round, best metric value and per-round metric curve."""
    report(subject, **get_round_metrics(model.only))


def get_round_metrics(ensemble: Ensemble) -> dict[str, object]:
    """Return an ensemble's best round, best metric value and per-round metric curve."""
    curve = ensemble.curve.round(6).tolist()
    return {
        "best_round": ensemble.tree_count,
        "best_value": ensemble.best_value,
        "curve": curve,
    }


def as_score_file(scored_df: DataFrame) -> DataFrame:
    """Select the test rows and rename their columns to match the score file schema."""
    columns = F.col("id").alias("click_id"), F.col("score").alias(LABEL)
    return scored_df.filter(in_split("test")).select(*columns)


def write_test_scores(scored_df: DataFrame, path: str, *columns: str) -> DataFrame:
    """Write the test scores to ``path`` and return split, id and ``columns`` for all rows.

    ``columns`` defaults to ``score``. The result is materialized so scoring runs only once.
    """
    materialized_df = materialize(
        scored_df.select("split", "id", *(columns or ["score"]))
    )
    write_scores(as_score_file(materialized_df), path)
    report("score file", path=path)
    return materialized_df
