"""Data profiling jobs for inspecting the click logs before downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickyield.operators import profiling, recipes
from clickyield.operators.stacking import union_all
from clickyield.schemas import LABEL
from clickyield.sources.tables import read_logs, read_table

# Maximum value of the unsigned type that each count feature would be downcast to.
TYPE_LIMITS = {
    **dict.fromkeys(("x0", "x2", "x4", "x6", "x8"), 255),
    **dict.fromkeys(
        ("x3", "x5", "ip_tcount", "ip_app_count", "ip_app_os_count"), 65535
    ),
}


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, schema and per-column non-null counts of the three click logs."""
    table_names = ("train_clicks", "test_clicks", "supplement_clicks")
    return union_all(
        profiling.profile_table(read_table(spark, data_dir, name), name)
        for name in table_names
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the labelled log's clicks per label, per IP and per app."""
    return profiling.compute_frequencies(
        read_table(spark, data_dir, "train_clicks"), [LABEL, "ip", "app"]
    )


def approx_frequent_ips(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find IPs with at least ``share`` of the clicks, without building a full frequency table."""
    return profiling.find_frequent_values(
        read_table(spark, data_dir, "train_clicks"), "ip", share
    )


def feature_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each count feature's maximum and how many rows would overflow if downcast."""
    limits = dict(
        zip(recipes.get_standard_features(*TYPE_LIMITS), TYPE_LIMITS.values())
    )
    return profiling.build_overflow_report(
        recipes.add_basic_predictors(read_logs(spark, data_dir)), limits
    )
