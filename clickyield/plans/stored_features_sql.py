"""What the stored features must equal: the same statistics computed at once."""

from clickyield.plans.shared_sql import LOGS, file_order_window_sql, window_sql

STORED_FEATURE_REUSE = f"""
WITH {LOGS}, runs AS (
    SELECT 2 AS run_no, * FROM logs
    UNION ALL
    SELECT 3, * FROM logs WHERE split = 'test'
)
SELECT run_no, split, id, run_no = 2 AS reused,
    {window_sql("run_no, ip", "count(DISTINCT channel) OVER w")} AS x0,
    {window_sql("run_no, app", "count(DISTINCT channel) OVER w")} AS x6,
    {file_order_window_sql("run_no, ip", "row_number() OVER w - 1")} AS x7,
    {file_order_window_sql("run_no, ip, app, device, os", "lead(t, 1, 3000000000) OVER w - t")}
        AS next_click
FROM runs
"""

IP_APP_STATISTICS = """
SELECT ip, app, count(*) AS click_count, count(DISTINCT os) AS distinct_os,
    avg(hour(click_time)) AS mean_hour, var_samp(hour(click_time)) AS var_hour
FROM (
    SELECT ip, app, os, click_time FROM train_clicks
    UNION ALL
    SELECT ip, app, os, click_time FROM supplement_clicks
)
WHERE ip IS NOT NULL AND app IS NOT NULL
GROUP BY ip, app
"""
