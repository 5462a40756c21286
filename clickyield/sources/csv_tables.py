"""Read and write well-formed CSV tables with a header, such as the prepared feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickyield import folders
from clickyield.operators.ordering import number_rows
from clickyield.operators.stacking import SPLITS, in_split
from clickyield.schemas import TABLE_SCHEMAS, require_columns
from clickyield.session import run_in_parallel
from clickyield.sources.csv_lines import SCAN_ORDER, store_with_scan_order
from clickyield.workspace import materialize

_POSITION_COLUMNS = ("row_id", "line_no")


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read plain or gzip CSV by column name, inferring the types if ``schema`` is omitted.

    A missing ``row_id`` or ``line_no`` column is generated from the zero-based row position. Any
    other missing column raises immediately. A type mismatch, or a part file whose header differs
    from the others, fails the job that reads it.
    """
    if schema is None:
        return spark.read.csv(path, header=True, inferSchema=True)
    fields_by_name = {field.name.lower(): field for field in schema}
    header = spark.read.csv(path, header=True).schema
    read_schema = StructType(
        [fields_by_name.get(field.name.lower(), field) for field in header]
    )
    df = spark.read.csv(
        path, read_schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    require_columns(
        df, [name for name in schema.names if name not in _POSITION_COLUMNS], path
    )
    for name in set(schema.names) - set(df.columns):
        df = materialize(number_rows(store_with_scan_order(df), SCAN_ORDER, name))
    return df.select(*schema.names)


def write_csv_table(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a directory of CSV part files with headers, gzipped if ``path`` ends in ``.gz``.

    ``single_file`` writes from one partition, for consumers that cannot read multiple part files.
    """
    df = df.repartition(1) if single_file else df
    compression = "gzip" if path.endswith(".gz") else "none"
    folders.overwrite_writer(df).csv(path, header=True, compression=compression)


def write_prepared_tables(combined_df: DataFrame, folder: str) -> None:
    """Write each split to ``prepared_<split>.csv.gz`` so jobs can use ``folder`` as ``data_dir``."""

    def write_split(split: str) -> None:
        id_column, *columns = TABLE_SCHEMAS[f"prepared_{split}"].names
        split_df = combined_df.filter(in_split(split)).select(
            F.col("id").alias(id_column), *columns
        )
        write_csv_table(split_df, f"{folder}/prepared_{split}.csv.gz")

    run_in_parallel(combined_df.sparkSession, write_split, SPLITS)
