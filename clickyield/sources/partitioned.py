"""Read and write partitioned Parquet tables, so that each partition can be read independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickyield import folders
from clickyield.functions.scores import is_labelled
from clickyield.schemas import LABEL, LABELLED_LOG_SCHEMA

_LABEL_SET_SCHEMA = StructType(
    [*LABELLED_LOG_SCHEMA, StructField("dataset", StringType())]
)


def write_table(df: DataFrame, folder: str, *partition_columns: str) -> DataFrame:
    """Overwrite the table in ``folder``, partitioned by the given columns, and read it back."""
    folders.overwrite_writer(df).parquet(folder, partitionBy=list(partition_columns))
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def tag_label_sets(labelled: DataFrame) -> DataFrame:
    """Add a positive/negative ``dataset`` column, dropping rows whose label is not 0 or 1."""
    dataset = F.when(F.col(LABEL) == 1, "positive").otherwise("negative")
    return labelled.filter(is_labelled()).withColumn("dataset", dataset)


def read_label_sets(
    spark: SparkSession, folder: str, dataset: str | None = None
) -> DataFrame:
    """Read the label-partitioned log, optionally pruned to a single ``dataset`` partition."""
    id_column, *columns = LABELLED_LOG_SCHEMA.names
    df = spark.read.schema(_LABEL_SET_SCHEMA).parquet(folder)
    df = df if dataset is None else df.filter(F.col("dataset") == dataset)
    return df.select(id_column, "dataset", *columns)
