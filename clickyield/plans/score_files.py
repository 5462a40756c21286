"""Compare, blend, repair and export score files.

The blending jobs read gzip CSV score files from the data directory if they exist. Otherwise, like
the other jobs, they read the files' rows from the ``predictions`` table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield import folders
from clickyield.operators.blending import is_member_file, side_by_side
from clickyield.sources import score_files
from clickyield.sources.tables import read_table
from clickyield.workspace import new_run_name, output_folder

_RUNS = {
    "score_a": "run_a.csv.gz",
    "score_b": "run_b.csv.gz",
    "score_c": "run_c.csv.gz",
}


def align_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot three runs' scores to one row per click, to compare them and find missing scores."""
    return side_by_side(read_table(spark, data_dir, "predictions"), _RUNS)


def blend_prediction_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: Sequence[str] = tuple(_RUNS.values()),
    output_dir: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Average the given score files and write the result to ``<run>.csv.gz``."""
    output_path = _blend_path(spark, output_dir, run)
    paths = [f"{data_dir}/{name}" for name in files]
    if any(folders.exists(spark, path) for path in paths):
        return score_files.blend_files(spark, paths, output_path)
    scores_df = read_table(spark, data_dir, "predictions").filter(
        F.col("file_name").isin(*files)
    )
    return score_files.write_blend(scores_df, output_path)


def blend_bag_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "bag",
    output_dir: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Average the score files of all ensemble members in ``folder`` into ``<run>.csv.gz``."""
    output_path = _blend_path(spark, output_dir, run)
    if folders.is_folder(spark, f"{data_dir}/{folder}"):
        return score_files.blend_folder(spark, f"{data_dir}/{folder}", output_path)
    scores_df = read_table(spark, data_dir, "predictions").filter(
        is_member_file(folder)
    )
    return score_files.write_blend(scores_df, output_path)


def write_prediction_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    compress: bool = True,
    single_file: bool = False,
) -> DataFrame:
    """Write each run's scores in the export format, then read back and return the lines."""
    folder = f"{output_folder(spark, output_dir)}/score_files"
    scores_df = read_table(spark, data_dir, "predictions")
    score_files.write_scores_per_run(scores_df, folder, compress, single_file)
    return score_files.read_lines_per_run(spark, folder)


def repair_prediction_ids(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rewrite ``legacy_predictions``, converting its float-formatted string IDs to integers."""
    legacy_df = read_table(spark, data_dir, "legacy_predictions")
    return score_files.repair_ids(legacy_df, output_folder(spark, output_dir))


def _blend_path(spark: SparkSession, output_dir: str | None, run: str | None) -> str:
    return f"{output_folder(spark, output_dir)}/{run or new_run_name('blend')}.csv.gz"
