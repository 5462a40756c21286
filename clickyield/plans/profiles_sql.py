"""SQL equivalents of the click log profiling jobs."""

from clickyield.plans.features_sql import STANDARD_FEATURES
from clickyield.schemas import TABLE_SCHEMAS

LOG_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {index} AS column_no,
        '{"timestamp" if column.endswith("_time") else "integer"}' AS column_kind,
        {len(TABLE_SCHEMAS[table])} AS column_count, count(*) AS row_count, count({column}) AS non_null
    FROM {table}"""
    for table in ("train_clicks", "test_clicks", "supplement_clicks")
    for index, column in enumerate(TABLE_SCHEMAS[table].names)
)

VALUE_FREQUENCIES = """
SELECT column_name, code, count(*) AS click_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code) AS frequency_rank
FROM train_clicks UNPIVOT (code FOR column_name IN (is_attributed, ip, app))
GROUP BY column_name, code
"""

FREQUENT_IPS = """
SELECT ip, count(*) AS click_count
FROM train_clicks
WHERE ip IS NOT NULL
GROUP BY ip
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
"""

FEATURE_RANGES = f"WITH features AS ({STANDARD_FEATURES}) " + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS feature, max({name}) AS max_value, CAST({limit} AS BIGINT) AS type_limit,
        count(*) FILTER ({name} > {limit}) AS rows_over, rows_over = 0 AS fits
    FROM features"""
    for limit, feature_names in {
        255: ("x0", "x2", "x4", "x6", "x8"),
        65535: ("x3", "x5", "ip_tcount", "ip_app_count", "ip_app_os_count"),
    }.items()
    for name in feature_names
)
