"""The four predictor sets that the scoring jobs derive from click logs.

All but the basic set are batch-only: they aggregate across the labelled and unlabelled logs and
look ahead in time. They expect the output of ``stack_logs``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.functions.times import epoch_second, time_parts
from clickyield.operators.features import add_features
from clickyield.operators.ordering import RangeSlices, add_lag_columns
from clickyield.operators.stacking import FILE_ORDER, TIME_ORDER
from clickyield.operators.statistics import Feature
from clickyield.schemas import CATEGORIES, CODES, DIMENSIONS, TIME_PARTS

SECOND = "epoch_second"
DEVICE_KEYS = ("ip", "device", "os")
DEVICE_APP_KEYS = ("ip", "app", "os", "device")

# Sentinel epoch second used as the next click time for a key's last click.
HORIZON = 3_000_000_000

NEXT_CLICK = Feature("next_click", "next_gap", DEVICE_APP_KEYS, SECOND)
NEXT_CLICK_OR_HORIZON = replace(NEXT_CLICK, horizon=HORIZON)

STANDARD_FEATURES = (
    Feature("x0", "distinct", ("ip",), "channel"),
    Feature("x1", "position", DEVICE_KEYS),
    Feature("x2", "distinct", ("ip", "day"), "hour"),
    Feature("x3", "distinct", ("ip",), "app"),
    Feature("x4", "distinct", ("ip", "app"), "os"),
    Feature("x5", "distinct", ("ip",), "device"),
    Feature("x6", "distinct", ("app",), "channel"),
    Feature("x7", "position", ("ip",)),
    Feature("x8", "distinct", DEVICE_KEYS, "app"),
    Feature("ip_tcount", "count", ("ip", "day", "hour")),
    Feature("ip_app_count", "count", ("ip", "app")),
    Feature("ip_app_os_count", "count", ("ip", "app", "os")),
    Feature("ip_tchan_count", "variance", ("ip", "channel", "day"), "hour"),
    Feature("ip_app_os_var", "variance", ("ip", "app", "os"), "hour"),
    Feature("ip_app_channel_var_day", "variance", ("ip", "app", "channel"), "day"),
    Feature("ip_app_channel_mean_hour", "mean", ("ip", "app", "channel"), "hour"),
    NEXT_CLICK,
)

EXTENDED_FEATURES = (
    *(
        replace(feature, column="channel") if feature.statistic == "count" else feature
        for feature in STANDARD_FEATURES
        if feature != NEXT_CLICK
    ),
    NEXT_CLICK_OR_HORIZON,
)

PREVIOUS_CLICK_FEATURES = (
    Feature("ip_channel_prevclick", "previous_gap", ("ip", "channel"), SECOND),
    Feature("ip_os_prevclick", "previous_gap", ("ip", "os"), SECOND),
)

MULTI_GAP_FEATURES = (
    Feature("ip_appcount", "count", ("ip", "app")),
    Feature("ip_app_oscount", "count", ("ip", "app", "os")),
    Feature("ip_day_hourcount", "count", ("ip", "day", "hour")),
    Feature("app_by_channel_countuniq", "distinct", ("app",), "channel"),
    Feature("ip_app_by_os_countuniq", "distinct", ("ip", "app"), "os"),
    Feature("ip_by_app_countuniq", "distinct", ("ip",), "app"),
    Feature("ip_by_channel_countuniq", "distinct", ("ip",), "channel"),
    Feature("ip_by_device_countuniq", "distinct", ("ip",), "device"),
    Feature("ip_day_by_hour_countuniq", "distinct", ("ip", "day"), "hour"),
    Feature("ip_device_os_by_app_countuniq", "distinct", DEVICE_KEYS, "app"),
    Feature("ip_by_os_cumcount", "position", ("ip",)),
    Feature("ip_device_os_by_app_cumcount", "position", DEVICE_KEYS),
    Feature("ip_app_os_by_hour_var", "variance", ("ip", "app", "os"), "hour"),
    Feature(
        "ip_app_device_os_channel_nextclick",
        "next_gap",
        (*DEVICE_APP_KEYS, "channel"),
        SECOND,
    ),
    Feature("ip_os_device_app_nextclick", "next_gap", (*DEVICE_KEYS, "app"), SECOND),
    Feature("ip_os_device_nextclick", "next_gap", DEVICE_KEYS, SECOND),
    *PREVIOUS_CLICK_FEATURES,
)

BASIC_PREDICTORS = (*DIMENSIONS, *TIME_PARTS)
STANDARD_PREDICTORS = (*CATEGORIES, *(feature.name for feature in STANDARD_FEATURES))
EXTENDED_PREDICTORS = (
    *CODES,
    *TIME_PARTS,
    *(feature.name for feature in EXTENDED_FEATURES),
    "next_click_shift",
)


def get_standard_features(*names: str) -> list[Feature]:
    """Look up standard features by name."""
    features_by_name = {feature.name: feature for feature in STANDARD_FEATURES}
    return [features_by_name[name] for name in names]


def add_basic_predictors(clicks: DataFrame) -> DataFrame:
    """Add the time parts. This is stateless, so it also works on a streaming DataFrame."""
    return clicks.withColumns(time_parts())


def add_click_features(
    logs: DataFrame,
    features: Sequence[Feature],
    order: Sequence[str] = FILE_ORDER,
    per: str | None = None,
) -> DataFrame:
    """Add the time parts and ``epoch_second``, then ``features``, which may reference them.

    If ``per`` is given, features are computed separately for each value of that column.
    """
    scope = (per,) if per else ()
    scoped_features = [
        replace(feature, keys=(*scope, *feature.keys)) for feature in features
    ]
    logs_with_time = logs.withColumns({**time_parts(), SECOND: epoch_second()})
    return add_features(logs_with_time, scoped_features, order, anchor=("ip", *scope))


def add_standard_predictors(logs: DataFrame) -> DataFrame:
    """Add the ``STANDARD_PREDICTORS`` columns; sequence features use file order."""
    return add_click_features(logs, STANDARD_FEATURES)


def add_extended_predictors(logs: DataFrame, per: str | None = None) -> DataFrame:
    """Add the ``EXTENDED_PREDICTORS`` columns; sequence features use file order.

    Unlike the standard set, this counts non-null channels, measures the gap from a key's last click
    to ``HORIZON``, and adds the next-click gap lagged by one row within the log.
    """
    features_df = add_click_features(logs, EXTENDED_FEATURES, per=per)
    lag_columns = {"next_click_shift": "next_click"}
    if per is None:
        return add_lag_columns(
            features_df, RangeSlices.of(logs, FILE_ORDER), lag_columns
        )
    slices = RangeSlices.of(logs, (per, *FILE_ORDER))
    lag_within_log = F.when(
        F.col("_preceding_log") == F.col(per), F.col("next_click_shift")
    )
    return (
        add_lag_columns(features_df, slices, {**lag_columns, "_preceding_log": per})
        .withColumn("next_click_shift", lag_within_log)
        .drop("_preceding_log")
    )


def add_multi_gap_predictors(logs: DataFrame) -> DataFrame:
    """Add the 23 predictors of the prepared tables; sequence features use time order."""
    return add_click_features(logs, MULTI_GAP_FEATURES, TIME_ORDER)
