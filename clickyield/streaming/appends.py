"""Stateless streams that process each row or file independently and append it to a table.

Each function runs its streaming query and returns the persisted result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield import folders
from clickyield.functions.fields import parse_typed_field
from clickyield.learning.tree_bag import TreeBag
from clickyield.operators.ordering import number_rows
from clickyield.operators.recipes import BASIC_PREDICTORS, add_basic_predictors
from clickyield.schemas import LABEL, LABELLED_LOG_SCHEMA, SCORE_FILE_SCHEMA
from clickyield.session import ensure_min_partitions
from clickyield.sources.archives import unpack
from clickyield.sources.deliveries import (
    LINE_KEY_COLUMNS,
    ledger,
    select_loaded_clicks,
    parse_blocks,
)
from clickyield.sources.partitioned import tag_label_sets
from clickyield.sources.score_files import read_scores
from clickyield.streaming.runs import StreamRun, batch_append_writer
from clickyield.workspace import materialize

_ROW_BITS_PER_BATCH = 40


def route_by_label(labelled: DataFrame, run: StreamRun) -> DataFrame:
    """Append clicks to the ``positive`` and ``negative`` partitions of the ``label_sets`` table."""
    return _append_stream(tag_label_sets(labelled), run, "label_sets", "dataset")


def append_basic_predictors(clicks: DataFrame, run: StreamRun) -> DataFrame:
    """Append each click's id and basic predictors to the ``basic_features`` table."""
    features = add_basic_predictors(clicks).select("click_id", *BASIC_PREDICTORS)
    return _append_stream(features, run, "basic_features")


def append_scores(clicks: DataFrame, model_folder: str, run: StreamRun) -> DataFrame:
    """Score clicks with a saved model trained on basic predictors and append to ``scores.csv``."""
    spark = clicks.sparkSession
    path = f"{run.folder}/scores.csv"
    scorer = TreeBag.load(spark, model_folder).scorer(spark, LABEL)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores = scorer(ensure_min_partitions(batch_df)).select(
            *SCORE_FILE_SCHEMA.names
        )
        batch_append_writer(scores, batch_id).csv(path, header=True)

    run.process(add_basic_predictors(clicks), process_batch, tables=["scores.csv"])
    if not folders.exists(spark, path):
        return spark.createDataFrame([], SCORE_FILE_SCHEMA)
    return read_scores(spark, [path]).select(*SCORE_FILE_SCHEMA.names)


def route_delivered_files(files: DataFrame, run: StreamRun) -> DataFrame:
    """Route delivered files' lines like ``route_by_label``; bad records go to ``set_aside``.

    Output rows get a ``row_id`` that increases with batch, file and line, as sampling jobs require.
    """
    parsed = parse_blocks(unpack(files), parse_typed_field)

    def tag_labelled_lines(lines: DataFrame) -> DataFrame:
        labelled = tag_label_sets(lines.dropna(subset="is_positive"))
        return labelled.select(
            *LINE_KEY_COLUMNS, "dataset", *LABELLED_LOG_SCHEMA.names[1:]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered = number_rows(
            tag_labelled_lines(_quarantine_bad_records(batch_df, batch_id, run)),
            LINE_KEY_COLUMNS,
            "row_id",
        )
        numbered = numbered.withColumn(
            "row_id", F.col("row_id") + (batch_id << _ROW_BITS_PER_BATCH)
        )
        batch_append_writer(numbered, batch_id, "dataset").parquet(
            f"{run.folder}/label_sets"
        )

    run.process(parsed, process_batch, tables=["label_sets", "set_aside"])
    return run.read(parsed, "label_sets", tag_labelled_lines(parsed).schema)


def score_delivered_files(
    files: DataFrame, model_folder: str, run: StreamRun
) -> DataFrame:
    """Score the delivered logs that have a ``click_id`` column, like ``append_scores``.

    ``scored_lines`` records each score's source line; bad records are quarantined in ``set_aside``.
    """
    scorer = TreeBag.load(files.sparkSession, model_folder).scorer(
        files.sparkSession, LABEL
    )
    has_click_id = F.array_contains(F.split("header", ","), "click_id")
    parsed = parse_blocks(
        unpack(files).filter(F.isnull("header") | has_click_id), parse_typed_field
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        clicks = add_basic_predictors(
            select_loaded_clicks(_quarantine_bad_records(batch_df, batch_id, run))
        )
        scored = materialize(
            scorer(ensure_min_partitions(clicks)).select(
                *LINE_KEY_COLUMNS, *SCORE_FILE_SCHEMA.names
            )
        )
        batch_append_writer(scored, batch_id).parquet(f"{run.folder}/scored_lines")
        batch_append_writer(scored.drop(*LINE_KEY_COLUMNS), batch_id).csv(
            f"{run.folder}/scores.csv", header=True
        )

    run.process(
        parsed, process_batch, tables=["scored_lines", "scores.csv", "set_aside"]
    )
    output_template = parsed.select(
        *LINE_KEY_COLUMNS, "click_id", F.col(LABEL).cast("double")
    )
    return run.read(parsed, "scored_lines", output_template.schema)


def load_delivered_files(files: DataFrame, run: StreamRun) -> DataFrame:
    """Append delivered files' lines to ``lines``, partitioned by status; return the ``ledger``."""
    spark = files.sparkSession
    table_path = f"{run.folder}/lines"
    parsed = parse_blocks(unpack(files))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_append_writer(batch_df, batch_id, "status").parquet(table_path)
        # Build the ledger from the written output to avoid unpacking the files again.
        if folders.glob_exists(
            spark, batch_glob := f"{table_path}/status=*/batch={batch_id}"
        ):
            landed = (
                spark.read.schema(batch_df.schema)
                .option("basePath", table_path)
                .parquet(batch_glob)
            )
        else:
            landed = batch_df.limit(0)
        batch_append_writer(ledger(landed), batch_id).parquet(f"{run.folder}/ledger")

    run.process(parsed, process_batch, tables=["lines", "ledger"])
    return run.read(parsed, "ledger", ledger(parsed).schema)


def _append_stream(
    stream: DataFrame, run: StreamRun, table: str, *partition_columns: str
) -> DataFrame:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_append_writer(batch_df, batch_id, *partition_columns).parquet(
            f"{run.folder}/{table}"
        )

    run.process(stream, process_batch, tables=[table])
    return run.read(stream, table, stream.schema)


def _quarantine_bad_records(
    parsed: DataFrame, batch_id: int, run: StreamRun
) -> DataFrame:
    """Quarantine unreadable files and skipped lines, and return the full materialized batch."""
    parsed = materialize(parsed)
    bad_records = parsed.filter(F.col("status").isin("unreadable", "skipped"))
    bad_records = bad_records.select(*LINE_KEY_COLUMNS, "line", "status")
    batch_append_writer(bad_records, batch_id, "status").parquet(
        f"{run.folder}/set_aside"
    )
    return parsed
