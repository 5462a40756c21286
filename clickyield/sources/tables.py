"""Read tables by name from a data folder, detecting their storage format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield import folders
from clickyield.operators.stacking import SPLITS, stack, stack_logs
from clickyield.schemas import (
    LABELLED_LOG_SCHEMA,
    TABLE_SCHEMAS,
    UNLABELLED_LOG_SCHEMA,
    require_columns,
)
from clickyield.sources.archives import stream_files, list_files
from clickyield.sources.csv_lines import read_lines
from clickyield.sources.csv_tables import read_csv_table
from clickyield.sources.logs import read_csv_log

_FORMATS = ("parquet", "csv", "csv.gz")
_RAW_READERS = {"click_lines": read_lines, "click_files": list_files}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.<format>``, a file or a folder, with its declared schema.

    The format is ``parquet``, ``csv`` or ``csv.gz``; click logs may also be ``csv.zip``.
    ``click_lines`` and ``click_files`` may instead be a folder of that name containing raw files.
    """
    if name in _RAW_READERS and folders.is_folder(spark, f"{data_dir}/{name}"):
        return _RAW_READERS[name](spark, f"{data_dir}/{name}")
    schema = TABLE_SCHEMAS[name]
    is_log = schema in (LABELLED_LOG_SCHEMA, UNLABELLED_LOG_SCHEMA)
    formats = (*_FORMATS, "csv.zip") if is_log else _FORMATS
    candidates = (f"{data_dir}/{name}.{extension}" for extension in formats)
    path = next((path for path in candidates if folders.exists(spark, path)), None)
    if path is None:
        raise FileNotFoundError(
            f"{data_dir} has no table {name} as {', '.join(formats)}"
        )
    if not path.endswith(".parquet"):
        return (read_csv_log if is_log else read_csv_table)(spark, path, schema)
    df = spark.read.parquet(path)
    require_columns(df, schema.names, path)
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files, or the raw ``click_files``, with a declared schema."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name == "click_files" and folders.is_folder(spark, f"{data_dir}/{name}"):
        return stream_files(reader, f"{data_dir}/{name}")
    reader = reader.schema(TABLE_SCHEMAS[name])
    path = f"{data_dir}/{name}.parquet"
    # The file source accepts only folders and globs, so pass a single file as a glob pattern.
    return reader.parquet(
        path if folders.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    )


def read_logs(
    spark: SparkSession, data_dir: str, holdout_rows: int | None = 0
) -> DataFrame:
    """Read ``train_clicks`` and ``test_clicks`` and union them with ``stack_logs``."""
    labelled = read_table(spark, data_dir, "train_clicks")
    return stack_logs(
        labelled, read_table(spark, data_dir, "test_clicks"), holdout_rows
    )


def read_prepared(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Union the ``prepared_<split>`` tables into one with ``split`` and ``id`` columns."""
    return stack(
        {split: read_table(spark, data_dir, f"prepared_{split}") for split in splits}
    )
