"""Streaming jobs that process a table's files as they arrive.

Each job stores its checkpoint and tables in a subdirectory of ``output_dir``, so a rerun resumes
from the checkpoint. A job stops after processing all available data, unless a trigger ``interval``
(such as ``"1 minute"``) is set. ``files_per_batch`` splits a backlog into micro-batches, oldest
files first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickyield.operators.blending import is_member_file
from clickyield.plans.bag_models import ensure_boosted_member
from clickyield.plans.forest_models import ensure_small_bag
from clickyield.schemas import LABELLED_LOG_SCHEMA
from clickyield.sources.tables import stream_table
from clickyield.streaming import appends, upserts
from clickyield.streaming.runs import StreamRun
from clickyield.workspace import output_folder


def stream_split_by_label(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    fresh: bool = False,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route incoming labelled clicks to the positive or negative dataset."""
    run = StreamRun(f"{output_folder(spark, output_dir)}/label_stream", fresh, interval)
    id_column, *columns = LABELLED_LOG_SCHEMA.names
    clicks_df = stream_table(spark, data_dir, "train_clicks", files_per_batch)
    routed_df = appends.route_by_label(clicks_df, run)
    return routed_df.select(id_column, "dataset", *columns)


def stream_basic_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    fresh: bool = False,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add time features to incoming supplementary clicks to prepare them for scoring."""
    run = StreamRun(
        f"{output_folder(spark, output_dir)}/feature_stream", fresh, interval
    )
    clicks_df = stream_table(spark, data_dir, "supplement_clicks", files_per_batch)
    return appends.append_basic_predictors(clicks_df, run)


def stream_saved_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: str | None = None,
    fresh: bool = False,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming test clicks with the bagged forest ensemble saved in the ``model`` directory.

    If ``model`` is omitted, a small ensemble is trained and saved before the first run and reused
    by later runs.
    """
    run = StreamRun(f"{output_folder(spark, output_dir)}/score_stream", fresh, interval)
    model = model or ensure_small_bag(spark, f"{run.folder}/model", data_dir)
    clicks_df = stream_table(spark, data_dir, "test_clicks", files_per_batch)
    return appends.append_scores(clicks_df, model, run)


def stream_ingest_log_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    fresh: bool = False,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest incoming plain, gzip and zip logs into one typed table; return the ingestion ledger."""
    run = StreamRun(f"{output_folder(spark, output_dir)}/file_stream", fresh, interval)
    files_df = stream_table(spark, data_dir, "click_files", files_per_batch)
    return appends.load_delivered_files(files_df, run)


def stream_split_log_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    fresh: bool = False,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Split incoming plain, gzip and zip labelled logs into positive and negative datasets."""
    run = StreamRun(
        f"{output_folder(spark, output_dir)}/file_label_stream", fresh, interval
    )
    files_df = stream_table(spark, data_dir, "click_files", files_per_batch)
    return appends.route_delivered_files(files_df, run)


def stream_boosted_file_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: str | None = None,
    fresh: bool = False,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming plain, gzip and zip unlabelled logs with a saved ``model``.

    If ``model`` is omitted, one member of the basic ensemble is trained before the first run and
    reused by later runs.
    """
    run = StreamRun(
        f"{output_folder(spark, output_dir)}/file_score_stream", fresh, interval
    )
    model = model or ensure_boosted_member(spark, f"{run.folder}/model", data_dir)
    files_df = stream_table(spark, data_dir, "click_files", files_per_batch)
    return appends.score_delivered_files(files_df, model, run)


def stream_ip_hour_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the click counts per IP and hour that feed the hourly predictor."""
    run = StreamRun(
        f"{output_folder(spark, output_dir)}/count_stream", interval=interval
    )
    clicks_df = stream_table(spark, data_dir, "train_clicks", files_per_batch)
    return upserts.count_clicks_per_ip_hour(clicks_df, run)


def stream_next_click_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit the time to the next click with the same IP, app, device and OS once it arrives."""
    run = StreamRun(f"{output_folder(spark, output_dir)}/gap_stream", interval=interval)
    clicks_df = stream_table(spark, data_dir, "train_clicks", files_per_batch)
    return upserts.pair_with_next_clicks(clicks_df, run)


def stream_blend_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "bag",
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each click's blended score as ensemble member scores arrive."""
    run = StreamRun(
        f"{output_folder(spark, output_dir)}/blend_stream", interval=interval
    )
    scores_df = stream_table(spark, data_dir, "predictions", files_per_batch)
    return upserts.blend_as_scores_arrive(scores_df.filter(is_member_file(folder)), run)
