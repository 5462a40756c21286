"""Score files: CSV with the header ``click_id,is_attributed``, whole ids and nine decimals.

A score file is a single file or a folder of parts; either is read under its own path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield import folders
from clickyield.functions.fields import whole_id
from clickyield.functions.scores import format_probability
from clickyield.operators.blending import MEMBER_SUFFIX, blend
from clickyield.reporting import report_row_counts
from clickyield.schemas import LABEL, SCORE_FILE_SCHEMA
from clickyield.sources.csv_tables import write_csv_table
from clickyield.workspace import materialize

_PART_NAME = r"/part-\d+-[0-9a-f-]{36}[^/]*$"


def to_score_format(scores: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``click_id``, the formatted score and ``extra_columns``, dropping null ids."""
    score = format_probability(LABEL).alias(LABEL)
    return scores.filter(F.col("click_id").isNotNull()).select(
        "click_id", score, *extra_columns
    )


def write_scores(scores: DataFrame, path: str, single_file: bool = False) -> None:
    """Write or overwrite one score file, gzipped if ``path`` ends in ``.gz``."""
    write_csv_table(to_score_format(scores), path, single_file)


def write_scores_per_run(
    scores: DataFrame, folder: str, compress: bool = True, single_file: bool = False
) -> None:
    """Write one score file per ``file_name`` in a single pass, keeping other runs' partitions."""
    df = to_score_format(scores, "file_name")
    df = df.repartition("file_name") if single_file else df
    compression = "gzip" if compress else "none"
    folders.partition_overwrite_writer(df, "file_name").csv(
        folder, header=True, compression=compression
    )


def read_lines_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data lines written by ``write_scores_per_run`` as text, with their ``file_name``."""
    # No line contains a semicolon, so that separator reads each line as a single field.
    lines = spark.read.csv(
        folder, "line string, file_name string", sep=";", header=True
    )
    return lines.fillna("").select("file_name", "line")


def read_scores(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read score files in one scan, with each row's source file in ``file_name``."""
    if not paths:
        raise ValueError("there are no score files to read")
    reader = spark.read.options(header=True, enforceSchema=False, mode="FAILFAST")
    df = reader.csv(list(paths), SCORE_FILE_SCHEMA)
    file_name = F.regexp_replace("_metadata.file_path", _PART_NAME, "")
    return df.select(file_name.alias("file_name"), *SCORE_FILE_SCHEMA.names)


def list_member_files(spark: SparkSession, folder: str) -> list[str]:
    """List the gzipped score files directly in ``folder``, excluding incomplete writes."""
    paths = [f"{folder}/{name}" for name in folders.list_folder(spark, folder)]
    return [
        path
        for path in paths
        if path.endswith(MEMBER_SUFFIX)
        and (
            not folders.is_folder(spark, path) or folders.is_write_complete(spark, path)
        )
    ]


def write_blend(scores: DataFrame, output_path: str) -> DataFrame:
    """Blend the rows of several score files, write the result to ``output_path`` and return it."""
    blended = materialize(blend(scores))
    write_scores(blended, output_path)
    return blended


def blend_files(
    spark: SparkSession, input_paths: Sequence[str], output_path: str
) -> DataFrame:
    """Average the score files at ``input_paths`` and write the result to ``output_path``."""
    return write_blend(read_scores(spark, input_paths), output_path)


def blend_folder(spark: SparkSession, folder: str, output_path: str) -> DataFrame:
    """Average all ensemble member files in a bagging run's ``folder`` into ``output_path``."""
    return blend_files(spark, list_member_files(spark, folder), output_path)


def repair_ids(legacy_scores: DataFrame, folder: str) -> DataFrame:
    """Convert float-formatted ``click_id`` strings to integers and return the repaired rows.

    Repaired rows are written to ``repaired.csv.gz`` with their scores unchanged; rows with a
    non-numeric id are quarantined in the ``unusable`` table.
    """
    status = F.when(F.isnull("whole_id"), "unusable").otherwise("repaired")
    parsed = legacy_scores.withColumn(
        "whole_id", whole_id(F.col("click_id"))
    ).withColumn("status", status)
    materialized = materialize(parsed)
    report_row_counts("score ids", materialized, "status", ["repaired", "unusable"])
    bad_records = materialized.filter(F.isnull("whole_id")).select(
        *legacy_scores.columns
    )
    repaired = materialized.dropna(subset=["whole_id"]).withColumn(
        "click_id", F.col("whole_id")
    )
    folders.overwrite_writer(bad_records).parquet(f"{folder}/unusable")
    write_csv_table(
        repaired.select(*SCORE_FILE_SCHEMA.names), f"{folder}/repaired.csv.gz"
    )
    return repaired.select(*legacy_scores.columns)
