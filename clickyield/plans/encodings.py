"""Jobs that encode categorical and numeric features for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.functions.keys import hash_bucket, category_key
from clickyield.learning.components import PrincipalComponents
from clickyield.operators import encoding
from clickyield.operators.target_statistics import (
    CLICK_CATEGORIES,
    add_ordered_statistics,
    add_scoring_statistics,
    level_totals,
)
from clickyield.schemas import CATEGORIES, CODES, LABEL, PREPARED_NUMERIC_COLUMNS
from clickyield.sources.partitioned import write_table
from clickyield.sources.tables import read_logs, read_prepared, read_table
from clickyield.workspace import output_folder


def top_category_levels(
    spark: SparkSession, data_dir: str, *, top_n: int = 1000
) -> DataFrame:
    """Return the most frequent levels of app, device, os and channel across train and test."""
    return encoding.get_top_levels(read_logs(spark, data_dir), CODES, top_n)


def cap_rare_categories(
    spark: SparkSession, data_dir: str, *, top_n: int = 1000
) -> DataFrame:
    """Keep each column's ``top_n`` most frequent levels and map the rest to a catch-all level."""
    logs_df = read_logs(spark, data_dir).select("split", "id", *CODES)
    return encoding.pool_rare_levels(logs_df, CODES, top_n)


def one_hot_categories(
    spark: SparkSession, data_dir: str, *, top_n: int = 1000
) -> DataFrame:
    """One-hot encode the five categorical columns after pooling their rare levels."""
    hour = F.hour("click_time").alias("hour")
    logs_df = read_logs(spark, data_dir).select("split", "id", *CODES, hour)
    return encoding.add_one_hot(logs_df, CATEGORIES, top_n).drop(*CATEGORIES)


def hashed_key_buckets(
    spark: SparkSession, data_dir: str, *, buckets: int = 2**26
) -> DataFrame:
    """Hash each click's (ip, app, device, os) key into a deterministic bucket."""
    key = category_key("ip", "app", "device", "os").alias("click_key")
    keyed_df = read_logs(spark, data_dir).select("split", "id", key)
    return keyed_df.withColumn("bucket", hash_bucket(F.col("click_key"), buckets))


def category_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature crosses of channel with app, device and os for the three prepared tables."""
    crossed_df = encoding.add_channel_crosses(read_prepared(spark, data_dir))
    return crossed_df.select("split", "id", *encoding.CHANNEL_CROSSES)


def ordered_target_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode eight categorical features of each training row using only earlier rows."""
    train_df = read_table(spark, data_dir, "prepared_train").select(
        "row_id", *CATEGORIES, LABEL
    )
    return add_ordered_statistics(train_df, CLICK_CATEGORIES).drop(*CATEGORIES, LABEL)


def scoring_target_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    reuse: bool = False,
) -> DataFrame:
    """Target-encode eight categorical features of validation and test rows from all training rows.

    Per-level totals are written to ``level_totals``. With ``reuse``, a later scoring run reads
    the saved totals and does not need the training table.
    """
    totals_path = f"{output_folder(spark, output_dir)}/level_totals"
    if reuse:
        totals_df = spark.read.parquet(totals_path)
    else:
        train_df = read_table(spark, data_dir, "prepared_train")
        totals_df = write_table(level_totals(train_df, CLICK_CATEGORIES), totals_path)
    df = read_prepared(spark, data_dir, ["valid", "test"]).select(
        "split", "id", *CATEGORIES
    )
    return add_scoring_statistics(df, totals_df, CLICK_CATEGORIES).drop(*CATEGORIES)


def pca_features(
    spark: SparkSession, data_dir: str, *, components: int = 10
) -> DataFrame:
    """Replace the 18 numeric prepared predictors with their top principal components."""
    df = read_prepared(spark, data_dir)
    pca = PrincipalComponents.of(df, PREPARED_NUMERIC_COLUMNS, components)
    return pca.project(df).select("split", "id", *CATEGORIES, *pca.names)
