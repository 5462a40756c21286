"""Column names and schemas of the tables shared between jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LABEL = "is_attributed"
CODES = ("app", "device", "os", "channel")
DIMENSIONS = ("ip", *CODES)
CLICK_COLUMNS = (*DIMENSIONS, "click_time")
TIME_PARTS = ("day", "hour", "minute", "second")
CATEGORIES = (*CODES, "hour")

# Maximum allowed value for each integer column of a raw log.
FIELD_LIMITS = {
    "click_id": 2**32 - 1,
    "ip": 2**32 - 1,
    **dict.fromkeys(CODES, 2**16 - 1),
    LABEL: 2**8 - 1,
}

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()

_CLICK_TYPES = {"ip": _LONG, **dict.fromkeys(CODES, _INT), "click_time": _TIME}

# The predictors of the prepared train, valid and test tables, in column order.
_PREPARED_TYPES = {
    **dict.fromkeys(CATEGORIES, _INT),
    "ip_appcount": _LONG,
    "ip_app_oscount": _LONG,
    "ip_day_hourcount": _LONG,
    "app_by_channel_countuniq": _LONG,
    "ip_app_by_os_countuniq": _LONG,
    "ip_by_app_countuniq": _LONG,
    "ip_by_channel_countuniq": _LONG,
    "ip_by_device_countuniq": _LONG,
    "ip_day_by_hour_countuniq": _LONG,
    "ip_device_os_by_app_countuniq": _LONG,
    "ip_by_os_cumcount": _LONG,
    "ip_device_os_by_app_cumcount": _LONG,
    "ip_app_os_by_hour_var": _DOUBLE,
    "ip_app_device_os_channel_nextclick": _LONG,
    "ip_os_device_app_nextclick": _LONG,
    "ip_os_device_nextclick": _LONG,
    "ip_channel_prevclick": _LONG,
    "ip_os_prevclick": _LONG,
}
PREPARED_PREDICTORS = tuple(_PREPARED_TYPES)
PREPARED_NUMERIC_COLUMNS = PREPARED_PREDICTORS[len(CATEGORIES) :]


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LABELLED_LOG_SCHEMA = _table(
    row_id=_LONG, **_CLICK_TYPES, attributed_time=_TIME, is_attributed=_INT
)
UNLABELLED_LOG_SCHEMA = _table(click_id=_LONG, **_CLICK_TYPES)
RAW_LOG_SCHEMA = _table(
    click_id=_LONG, **_CLICK_TYPES, attributed_time=_TIME, is_attributed=_INT
)
LABELLED_PREPARED_SCHEMA = _table(row_id=_LONG, **_PREPARED_TYPES, is_attributed=_INT)
UNLABELLED_PREPARED_SCHEMA = _table(click_id=_LONG, **_PREPARED_TYPES)
SCORE_FILE_SCHEMA = _table(click_id=_LONG, is_attributed=_DOUBLE)

TABLE_SCHEMAS = {
    "train_clicks": LABELLED_LOG_SCHEMA,
    "test_clicks": UNLABELLED_LOG_SCHEMA,
    "supplement_clicks": UNLABELLED_LOG_SCHEMA,
    "click_lines": _table(file_name=_TEXT, line_no=_LONG, line=_TEXT),
    "click_files": _table(file_name=_TEXT, content=BinaryType()),
    "prepared_train": LABELLED_PREPARED_SCHEMA,
    "prepared_valid": LABELLED_PREPARED_SCHEMA,
    "prepared_test": UNLABELLED_PREPARED_SCHEMA,
    "predictions": _table(file_name=_TEXT, click_id=_LONG, is_attributed=_DOUBLE),
    "legacy_predictions": _table(line_no=_LONG, click_id=_TEXT, is_attributed=_DOUBLE),
    "holdout_scores": _table(
        row_id=_LONG, model_name=_TEXT, is_attributed=_INT, score=_DOUBLE
    ),
}


def require_columns(df: DataFrame, columns: Iterable[str], context: str) -> None:
    """Raise ``ValueError`` listing any ``columns`` missing from ``df`` (case-insensitive)."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in dict.fromkeys(columns) if name.lower() not in existing]
    if missing:
        raise ValueError(f"{context}: missing columns {', '.join(missing)}")
