"""SQL fragments shared by the job queries."""

from clickyield.schemas import PREPARED_PREDICTORS

CLICK = "ip, app, device, os, channel, click_time"
PREDICTORS = ", ".join(PREPARED_PREDICTORS)
EPOCH_SECOND = "CAST(epoch(date_trunc('second', click_time)) AS BIGINT)"

TIME_PARTS = """CAST(day(click_time) AS INT) AS day, CAST(hour(click_time) AS INT) AS hour,
    CAST(minute(click_time) AS INT) AS minute, CAST(second(click_time) AS INT) AS second"""

LOGS = f"""logs AS (
    SELECT *, {TIME_PARTS}, {EPOCH_SECOND} AS t
    FROM (
        SELECT 'train' AS split, 0 AS log_no, row_id AS id, {CLICK}, is_attributed FROM train_clicks
        UNION ALL
        SELECT 'test', 1, click_id, {CLICK}, NULL FROM test_clicks
    )
)"""

LOGS_WITH_HOLDOUT = f"""{LOGS}, cut AS (
    SELECT * REPLACE (
        CASE WHEN log_no = 0 AND row_number() OVER (PARTITION BY log_no ORDER BY id DESC)
                <= least(2500000, count(*) OVER (PARTITION BY log_no) // 10)
            THEN 'valid' ELSE split END AS split
    )
    FROM logs
)"""

PREPARED = f"""prepared AS (
    SELECT 'train' AS split, row_id AS id, {PREDICTORS}, is_attributed FROM prepared_train
    UNION ALL SELECT 'valid', row_id, {PREDICTORS}, is_attributed FROM prepared_valid
    UNION ALL SELECT 'test', click_id, {PREDICTORS}, NULL FROM prepared_test
)"""


def level(*columns: str) -> str:
    """Return SQL that concatenates ``columns`` with ``_``, replacing nulls with ``nan``."""
    return " || '_' || ".join(
        f"coalesce(CAST({name} AS VARCHAR), 'nan')" for name in columns
    )


def window_sql(keys: str, expression: str, order_by: str = "") -> str:
    """Partition each ``OVER w`` in ``expression`` by ``keys``; rows with any null key get null."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    window = f"OVER (PARTITION BY {keys}{order_by and ' ORDER BY '}{order_by})"
    return f"CASE WHEN {keys_not_null} THEN {expression.replace('OVER w', window)} END"


def file_order_window_sql(keys: str, expression: str) -> str:
    """Apply ``window_sql`` to the unioned logs in file order."""
    return window_sql(keys, expression, "log_no, id")


def time_order_window_sql(keys: str, expression: str) -> str:
    """Apply ``window_sql`` to the unioned logs in time order, ignoring null timestamps."""
    return window_sql(f"{keys}, t * 0", expression, "click_time, log_no, id")
