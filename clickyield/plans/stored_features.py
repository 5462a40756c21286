"""Features persisted across runs, either reused as is or updated incrementally from new logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.functions.times import epoch_second
from clickyield.operators import recipes
from clickyield.operators.stacking import FILE_ORDER, in_split
from clickyield.reporting import report
from clickyield.sources.feature_store import FeatureStore, fingerprint
from clickyield.sources.group_tables import IpAppTable
from clickyield.sources.tables import read_logs, read_table
from clickyield.workspace import output_folder

_STORED_FEATURES = (
    *recipes.get_standard_features("x0", "x6", "x7"),
    recipes.NEXT_CLICK_OR_HORIZON,
)


def stored_feature_reuse(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bagging: bool = False,
) -> DataFrame:
    """Populate a feature store from both logs, then query it for both logs and the test log alone.

    Returns runs 2 and 3. Run 2 matches the stored fingerprint and reuses the features; run 3 is a
    different dataset, so its features are computed separately. ``bagging`` forces recomputation on
    every run.
    """
    folder = f"{output_folder(spark, output_dir)}/feature_store"
    logs_df = read_logs(spark, data_dir)

    def attach_features(run_no: int, df: DataFrame) -> DataFrame:
        store = FeatureStore(spark, folder, fingerprint(df), recompute=bagging)
        with_epoch_df = df.withColumn(recipes.SECOND, epoch_second())
        features_df, reused = store.attach(
            with_epoch_df, _STORED_FEATURES, FILE_ORDER, anchor=["ip"]
        )
        return features_df.select(
            F.lit(run_no).alias("run_no"),
            "split",
            "id",
            F.lit(reused).alias("reused"),
            *[feature.name for feature in _STORED_FEATURES],
        )

    attach_features(1, logs_df)
    return attach_features(2, logs_df).unionByName(
        attach_features(3, logs_df.filter(in_split("test")))
    )


def group_table_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: Sequence[str] = (
        "train_clicks",
        "supplement_clicks",
        "supplement_clicks",
    ),
) -> DataFrame:
    """Upsert the logs named in ``deliveries`` into the aggregate table keyed by IP and app.

    Logs are identified by content fingerprint, which makes the merge idempotent: new data under an
    existing name is merged, while a duplicate, such as a retried delivery, is counted only once.
    """
    table = IpAppTable(spark, f"{output_folder(spark, output_dir)}/address_app_table")
    for name in deliveries:
        log_df = read_table(spark, data_dir, name)
        report(
            "address and app table",
            delivery=name,
            merged=table.merge(log_df, fingerprint(log_df)),
        )
    return table.read()
