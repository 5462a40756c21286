"""Batch SQL for the expected final contents of the streaming output tables."""

from clickyield.plans.shared_sql import EPOCH_SECOND, TIME_PARTS

SUPPLEMENT_BASIC_FEATURES = f"""
SELECT click_id, ip, app, device, os, channel, {TIME_PARTS} FROM supplement_clicks
"""

IP_HOUR_COUNTS = """
SELECT ip, date_trunc('hour', click_time) AS hour_start, count(*) AS ip_tcount
FROM train_clicks
WHERE ip IS NOT NULL AND click_time IS NOT NULL
GROUP BY ALL
"""

PAIRED_CLICK_GAPS = f"""
SELECT row_id, lead(row_id) OVER w AS next_row_id, row_number() OVER w - 1 AS earlier_clicks,
    lead({EPOCH_SECOND}) OVER w - {EPOCH_SECOND} AS next_gap
FROM train_clicks
WHERE ip IS NOT NULL AND app IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL
WINDOW w AS (PARTITION BY ip, app, device, os ORDER BY row_id)
QUALIFY next_row_id IS NOT NULL
"""
