"""Feature tables with one row per click. Groups span ``train_clicks`` and ``test_clicks``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickyield.functions.scores import is_labelled
from clickyield.operators import recipes
from clickyield.operators.features import add_context_features
from clickyield.operators.ordering import RangeSlices, add_lag_columns
from clickyield.operators.profiling import downcast_columns
from clickyield.operators.recipes import DEVICE_KEYS, DEVICE_APP_KEYS, SECOND
from clickyield.operators.stacking import FILE_ORDER, TIME_ORDER, union_all
from clickyield.operators.statistics import Feature
from clickyield.schemas import LABEL, PREPARED_PREDICTORS
from clickyield.sources.csv_tables import write_prepared_tables
from clickyield.sources.partitioned import write_table
from clickyield.sources.tables import read_logs, read_table
from clickyield.workspace import materialize, output_folder

DEFAULT_SPECS = (
    Feature("x0", "count", ("ip", "channel"), "os"),
    Feature("x1", "mean", ("app", "channel"), "minute"),
    Feature("x2", "variance", ("device", "os"), "hour"),
    Feature("x3", "skewness", ("channel", "day"), "hour"),
    Feature("x4", "distinct", ("app", "os"), "ip"),
    Feature("x5", "position", ("app",)),
)

_PHONE_APP_CLICKS = Feature("a2", "count", DEVICE_APP_KEYS)


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine basic predictors (raw codes and time parts), omitting label-leaking columns."""
    features_df = recipes.add_basic_predictors(read_logs(spark, data_dir))
    return features_df.select("split", "id", *recipes.BASIC_PREDICTORS, LABEL)


def standard_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the main model's 22 predictors and write them partitioned by split."""
    features_df = recipes.add_standard_predictors(read_logs(spark, data_dir))
    output_df = features_df.select("split", "id", *recipes.STANDARD_PREDICTORS, LABEL)
    return write_table(
        output_df, f"{output_folder(spark, output_dir)}/standard_features", "split"
    )


def narrowed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard predictors with features downcast to 32 bits to halve their size.

    A count or gap that overflows fails the job instead of wrapping around.
    """
    dtypes = {
        feature.name: "float" if feature.statistic in ("mean", "variance") else "int"
        for feature in recipes.STANDARD_FEATURES
    }
    df = recipes.add_standard_predictors(read_logs(spark, data_dir))
    return downcast_columns(df, dtypes).select(
        "split", "id", *recipes.STANDARD_PREDICTORS, LABEL
    )


def extended_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the bagging jobs' 26 predictors and write them partitioned by split."""
    features_df = recipes.add_extended_predictors(read_logs(spark, data_dir))
    output_df = features_df.select("split", "id", *recipes.EXTENDED_PREDICTORS, LABEL)
    return write_table(
        output_df, f"{output_folder(spark, output_dir)}/extended_features", "split"
    )


def multi_gap_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    holdout_rows: int | None = None,
) -> DataFrame:
    """Build prepared train, valid and test tables with 23 predictors, including five click gaps.

    The tables are written as gzip CSV to ``prepared``, which the prepared-table jobs accept as
    their ``data_dir``.
    """
    features_df = recipes.add_multi_gap_predictors(
        read_logs(spark, data_dir, holdout_rows)
    )
    output_df = materialize(
        features_df.select("split", "id", *PREPARED_PREDICTORS, LABEL)
    )
    write_prepared_tables(output_df, f"{output_folder(spark, output_dir)}/prepared")
    return output_df


def spec_driven_features(
    spark: SparkSession, data_dir: str, *, specs: Sequence[Feature] = DEFAULT_SPECS
) -> DataFrame:
    """Build features from ``specs``, each defining grouping keys, a value column and a statistic."""
    return _compute_click_features(spark, data_dir, specs)


def supplement_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each test click with group aggregates from the labelled and supplementary logs.

    The supplement covers the whole test day, so its groups are more complete than the test log's.
    """
    labelled_df = read_table(spark, data_dir, "train_clicks").filter(is_labelled())
    context_df = union_all(
        [labelled_df, read_table(spark, data_dir, "supplement_clicks")]
    )
    features = [
        *recipes.get_standard_features("ip_tcount", "ip_app_count"),
        _PHONE_APP_CLICKS,
        *recipes.get_standard_features("x0", "x6", "x8"),
    ]
    test_df = recipes.add_basic_predictors(read_table(spark, data_dir, "test_clicks"))
    context_df = recipes.add_basic_predictors(context_df)
    enriched_df = add_context_features(test_df, context_df, features, anchor=["ip"])
    return enriched_df.select("click_id", *[feature.name for feature in features])


def group_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-group row counts and a non-null channel count for each click."""
    features = [
        Feature("a1", "count", ("ip", "app", "channel")),
        _PHONE_APP_CLICKS,
        Feature("a2_with_channel", "count", DEVICE_APP_KEYS, "channel"),
    ]
    return _compute_click_features(spark, data_dir, features)


def group_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-group distinct counts over both low- and high-cardinality columns."""
    features = [
        Feature("a0", "distinct", DEVICE_KEYS, "channel"),
        Feature("ip_devices", "distinct", ("ip",), "device"),
        Feature("app_ips", "distinct", ("app",), "ip"),
    ]
    return _compute_click_features(spark, data_dir, features)


def approx_distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the seven distinct-count predictors using mergeable sketches."""
    features = [
        replace(feature, statistic="approx_distinct")
        for feature in recipes.STANDARD_FEATURES
        if feature.statistic == "distinct"
    ]
    return _compute_click_features(spark, data_dir, features)


def group_hour_mean_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of the click hour per IP and per (app, channel)."""
    features = [
        Feature("ip_mean_hour", "mean", ("ip",), "hour"),
        Feature("ip_var_hour", "variance", ("ip",), "hour"),
        Feature("app_channel_mean_hour", "mean", ("app", "channel"), "hour"),
        Feature("app_channel_var_hour", "variance", ("app", "channel"), "hour"),
    ]
    return _compute_click_features(spark, data_dir, features)


def group_hour_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias-corrected skewness of the click hour per (ip, app)."""
    features = [
        Feature("n_values", "count", ("ip", "app"), "hour"),
        Feature("hour_skew", "skewness", ("ip", "app"), "hour"),
    ]
    return _compute_click_features(spark, data_dir, features)


def running_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-based running click counts per IP and per (ip, device, os), in file order."""
    features = [
        Feature("ip_position", "position", ("ip",)),
        Feature("phone_position", "position", DEVICE_KEYS),
    ]
    return _compute_click_features(spark, data_dir, features)


def next_click_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds until the next click with the same (ip, device, os, app), in file order.

    For a group's last click, ``next_gap`` is null and ``horizon_gap`` is measured to a fixed
    far-future timestamp.
    """
    features = [
        replace(recipes.NEXT_CLICK, name="next_gap"),
        replace(recipes.NEXT_CLICK_OR_HORIZON, name="horizon_gap"),
    ]
    gaps_df = recipes.add_click_features(read_logs(spark, data_dir), features)
    return gaps_df.select("split", "id", SECOND, "next_gap", "horizon_gap")


def previous_click_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds since the previous click per (ip, channel) and per (ip, os)."""
    return _compute_click_features(
        spark, data_dir, recipes.PREVIOUS_CLICK_FEATURES, TIME_ORDER
    )


def preceding_row_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag the next-click gap by one row over the labelled log, ordered by ``row_id``."""
    train_df = read_table(spark, data_dir, "train_clicks")
    order_by = ["row_id"]
    gaps_df = recipes.add_click_features(
        train_df, [recipes.NEXT_CLICK_OR_HORIZON], order_by
    )
    lag_columns = {"preceding_row_id": "row_id", "next_click_shift": "next_click"}
    return add_lag_columns(
        gaps_df.select("row_id", "next_click"),
        RangeSlices.of(train_df, order_by),
        lag_columns,
    )


def _compute_click_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[Feature],
    order_by: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    features_df = recipes.add_click_features(
        read_logs(spark, data_dir), features, order_by
    )
    return features_df.select("split", "id", *[feature.name for feature in features])
