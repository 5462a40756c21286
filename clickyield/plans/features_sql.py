"""Single-node SQL equivalents of the feature jobs, using one window per feature."""

from clickyield.plans.shared_sql import (
    LOGS,
    LOGS_WITH_HOLDOUT,
    TIME_PARTS,
    file_order_window_sql,
    time_order_window_sql,
    window_sql,
)

_ROW_COUNT = "count(*) OVER w"
_POSITION = "row_number() OVER w - 1"
_NEXT_GAP = "lead(t) OVER w - t"
_HORIZON_GAP = "lead(t, 1, 3000000000) OVER w - t"
_PREVIOUS_GAP = "t - lag(t) OVER w"
_HOUR_SKEWNESS = """CASE WHEN count(hour) OVER w < 3 THEN NULL
    WHEN min(hour) OVER w = max(hour) OVER w OR abs(skewness(hour) OVER w) < 1e-9 THEN 0
    ELSE skewness(hour) OVER w END"""


def _distinct_count_sql(keys: str, column: str) -> str:
    return window_sql(keys, f"count(DISTINCT {column}) OVER w")


def _group_features_sql(count_expr: str) -> str:
    return f"""
    {_distinct_count_sql("ip", "channel")} AS x0,
    {file_order_window_sql("ip, device, os", _POSITION)} AS x1,
    {_distinct_count_sql("ip, day", "hour")} AS x2,
    {_distinct_count_sql("ip", "app")} AS x3,
    {_distinct_count_sql("ip, app", "os")} AS x4,
    {_distinct_count_sql("ip", "device")} AS x5,
    {_distinct_count_sql("app", "channel")} AS x6,
    {file_order_window_sql("ip", _POSITION)} AS x7,
    {_distinct_count_sql("ip, device, os", "app")} AS x8,
    {window_sql("ip, day, hour", count_expr)} AS ip_tcount,
    {window_sql("ip, app", count_expr)} AS ip_app_count,
    {window_sql("ip, app, os", count_expr)} AS ip_app_os_count,
    {window_sql("ip, day, channel", "var_samp(hour) OVER w")} AS ip_tchan_count,
    {window_sql("ip, app, os", "var_samp(hour) OVER w")} AS ip_app_os_var,
    {window_sql("ip, app, channel", "var_samp(day) OVER w")} AS ip_app_channel_var_day,
    {window_sql("ip, app, channel", "avg(hour) OVER w")} AS ip_app_channel_mean_hour"""


def _context_aggregate_sql(keys: str, agg_expr: str) -> str:
    join_condition = " AND ".join(
        f"context.{key} = test.{key}" for key in keys.split(", ")
    )
    return (
        f"(SELECT {agg_expr} FROM context WHERE {join_condition} HAVING count(*) > 0)"
    )


BASIC_FEATURES = f"""
WITH {LOGS}
SELECT split, id, ip, app, device, os, channel, day, hour, minute, second, is_attributed FROM logs
"""

STANDARD_FEATURES = f"""
WITH {LOGS}
SELECT split, id, app, device, os, channel, hour, {_group_features_sql(_ROW_COUNT)},
    {file_order_window_sql("ip, app, device, os", _NEXT_GAP)} AS next_click,
    is_attributed
FROM logs
"""

EXTENDED_FEATURES = f"""
WITH {LOGS}, widened AS (
    SELECT split, id, app, device, os, channel, day, hour, minute, second,
        {_group_features_sql("count(channel) OVER w")},
        {file_order_window_sql("ip, app, device, os", _HORIZON_GAP)} AS next_click,
        log_no, is_attributed
    FROM logs
)
SELECT * EXCLUDE (log_no, is_attributed),
    lag(next_click) OVER (ORDER BY log_no, id) AS next_click_shift,
    is_attributed
FROM widened
"""

MULTI_GAP_FEATURES = f"""
WITH {LOGS_WITH_HOLDOUT}
SELECT split, id, app, device, os, channel, hour,
    {window_sql("ip, app", _ROW_COUNT)} AS ip_appcount,
    {window_sql("ip, app, os", _ROW_COUNT)} AS ip_app_oscount,
    {window_sql("ip, day, hour", _ROW_COUNT)} AS ip_day_hourcount,
    {_distinct_count_sql("app", "channel")} AS app_by_channel_countuniq,
    {_distinct_count_sql("ip, app", "os")} AS ip_app_by_os_countuniq,
    {_distinct_count_sql("ip", "app")} AS ip_by_app_countuniq,
    {_distinct_count_sql("ip", "channel")} AS ip_by_channel_countuniq,
    {_distinct_count_sql("ip", "device")} AS ip_by_device_countuniq,
    {_distinct_count_sql("ip, day", "hour")} AS ip_day_by_hour_countuniq,
    {_distinct_count_sql("ip, device, os", "app")} AS ip_device_os_by_app_countuniq,
    {time_order_window_sql("ip", _POSITION)} AS ip_by_os_cumcount,
    {time_order_window_sql("ip, device, os", _POSITION)} AS ip_device_os_by_app_cumcount,
    {window_sql("ip, app, os", "var_samp(hour) OVER w")} AS ip_app_os_by_hour_var,
    {time_order_window_sql("ip, app, device, os, channel", _NEXT_GAP)}
        AS ip_app_device_os_channel_nextclick,
    {time_order_window_sql("ip, os, device, app", _NEXT_GAP)} AS ip_os_device_app_nextclick,
    {time_order_window_sql("ip, os, device", _NEXT_GAP)} AS ip_os_device_nextclick,
    {time_order_window_sql("ip, channel", _PREVIOUS_GAP)} AS ip_channel_prevclick,
    {time_order_window_sql("ip, os", _PREVIOUS_GAP)} AS ip_os_prevclick,
    is_attributed
FROM cut
"""

SPEC_DRIVEN_FEATURES = f"""
WITH {LOGS}
SELECT split, id,
    {window_sql("ip, channel", "count(os) OVER w")} AS x0,
    {window_sql("app, channel", "avg(minute) OVER w")} AS x1,
    {window_sql("device, os", "var_samp(hour) OVER w")} AS x2,
    {window_sql("channel, day", _HOUR_SKEWNESS)} AS x3,
    {_distinct_count_sql("app, os", "ip")} AS x4,
    {file_order_window_sql("app", _POSITION)} AS x5
FROM logs
"""

SUPPLEMENT_CONTEXT_FEATURES = f"""
WITH context AS (
    SELECT ip, app, device, os, channel, {TIME_PARTS} FROM train_clicks
    WHERE is_attributed IN (0, 1)
    UNION ALL
    SELECT ip, app, device, os, channel, {TIME_PARTS} FROM supplement_clicks
)
SELECT click_id,
    {_context_aggregate_sql("ip, day, hour", "count(*)")} AS ip_tcount,
    {_context_aggregate_sql("ip, app", "count(*)")} AS ip_app_count,
    {_context_aggregate_sql("ip, device, os, app", "count(*)")} AS a2,
    {_context_aggregate_sql("ip", "count(DISTINCT context.channel)")} AS x0,
    {_context_aggregate_sql("app", "count(DISTINCT context.channel)")} AS x6,
    {_context_aggregate_sql("ip, device, os", "count(DISTINCT context.app)")} AS x8
FROM (SELECT *, {TIME_PARTS} FROM test_clicks) AS test
"""

GROUP_CLICK_COUNTS = f"""
WITH {LOGS}
SELECT split, id,
    {window_sql("ip, app, channel", _ROW_COUNT)} AS a1,
    {window_sql("ip, device, os, app", _ROW_COUNT)} AS a2,
    {window_sql("ip, device, os, app", "count(channel) OVER w")} AS a2_with_channel
FROM logs
"""

GROUP_DISTINCT_COUNTS = f"""
WITH {LOGS}
SELECT split, id,
    {_distinct_count_sql("ip, device, os", "channel")} AS a0,
    {_distinct_count_sql("ip", "device")} AS ip_devices,
    {_distinct_count_sql("app", "ip")} AS app_ips
FROM logs
"""

GROUP_HOUR_MEAN_VARIANCE = f"""
WITH {LOGS}
SELECT split, id,
    {window_sql("ip", "avg(hour) OVER w")} AS ip_mean_hour,
    {window_sql("ip", "var_samp(hour) OVER w")} AS ip_var_hour,
    {window_sql("app, channel", "avg(hour) OVER w")} AS app_channel_mean_hour,
    {window_sql("app, channel", "var_samp(hour) OVER w")} AS app_channel_var_hour
FROM logs
"""

GROUP_HOUR_SKEWNESS = f"""
WITH {LOGS}
SELECT split, id,
    {window_sql("ip, app", "count(hour) OVER w")} AS n_values,
    {window_sql("ip, app", _HOUR_SKEWNESS)} AS hour_skew
FROM logs
"""

RUNNING_CLICK_COUNTS = f"""
WITH {LOGS}
SELECT split, id,
    {file_order_window_sql("ip", _POSITION)} AS ip_position,
    {file_order_window_sql("ip, device, os", _POSITION)} AS phone_position
FROM logs
"""

NEXT_CLICK_GAPS = f"""
WITH {LOGS}
SELECT split, id, t AS epoch_second,
    {file_order_window_sql("ip, app, device, os", _NEXT_GAP)} AS next_gap,
    {file_order_window_sql("ip, app, device, os", _HORIZON_GAP)} AS horizon_gap
FROM logs
"""

PREVIOUS_CLICK_GAPS = f"""
WITH {LOGS}
SELECT split, id,
    {time_order_window_sql("ip, channel", _PREVIOUS_GAP)} AS ip_channel_prevclick,
    {time_order_window_sql("ip, os", _PREVIOUS_GAP)} AS ip_os_prevclick
FROM logs
"""

PRECEDING_ROW_GAP = f"""
WITH {LOGS}, gaps AS (
    SELECT id AS row_id, {file_order_window_sql("ip, app, device, os", _HORIZON_GAP)} AS next_click
    FROM logs
    WHERE split = 'train'
)
SELECT *, lag(row_id) OVER w AS preceding_row_id, lag(next_click) OVER w AS next_click_shift
FROM gaps
WINDOW w AS (ORDER BY row_id)
"""
