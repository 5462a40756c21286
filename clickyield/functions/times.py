"""Date and time expressions for ``timestamp_ntz``, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_parts(ts_col: str = "click_time") -> dict[str, Column]:
    """Return day-of-month, hour, minute and whole-second expressions for ``withColumns``."""
    return {
        "day": F.dayofmonth(ts_col),
        "hour": F.hour(ts_col),
        "minute": F.minute(ts_col),
        "second": F.second(ts_col),
    }


def epoch_second(ts_col: str = "click_time") -> Column:
    """Return the seconds since 1970-01-01 00:00:00, rounded down."""
    days = F.unix_date(F.col(ts_col).cast("date")).cast("long")
    return (
        days * 86400 + F.hour(ts_col) * 3600 + F.minute(ts_col) * 60 + F.second(ts_col)
    )


def hour_start(ts_col: str = "click_time") -> Column:
    """Truncate the timestamp to the hour, keeping the ``timestamp_ntz`` type."""
    return F.make_timestamp_ntz(
        F.year(ts_col),
        F.month(ts_col),
        F.dayofmonth(ts_col),
        F.hour(ts_col),
        F.lit(0),
        F.lit(0),
    )
