"""SQL equivalents of the line-based CSV ingestion jobs."""

_LIMITS = {
    "ip": 4294967295,
    "app": 65535,
    "device": 65535,
    "os": 65535,
    "channel": 65535,
    "click_time": None,
    "is_attributed": 255,
}


def _is_valid_sql(name: str) -> str:
    if _LIMITS[name] is None:
        return f"strftime(TRY_CAST({name} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {name}"
    return f"regexp_full_match({name}, '[0-9]+') AND TRY_CAST({name} AS BIGINT) <= {_LIMITS[name]}"


_DATA_LINES = r"""cleaned AS (
    SELECT *, regexp_replace(line, '\r$', '') AS text FROM click_lines
), data AS (
    SELECT *, string_split(first_value(text) OVER w, ',') AS names,
        string_split(text, ',') AS fields
    FROM cleaned
    WHERE text <> ''
    WINDOW w AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER w > 1
)"""

_FIELDS = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}" for name in _LIMITS
)
_HEADER_IS_VALID = " AND ".join(
    f"len([n FOR n IN names IF n = '{name}']) = 1" for name in _LIMITS
)
_FIELD_FAILURES = "\n".join(
    f"WHEN {name} <> '' AND ({_is_valid_sql(name)}) IS NOT TRUE THEN '{name}'"
    for name in _LIMITS
)

_CHECKED_LINES = f"""{_DATA_LINES}, checked AS (
    SELECT *, CASE
        WHEN NOT ({_HEADER_IS_VALID}) THEN 'header'
        WHEN len(fields) <> len(names) THEN 'field_count'
        {_FIELD_FAILURES}
    END AS reason
    FROM (SELECT *, {_FIELDS} FROM data)
)"""

LOADED_CLICK_LINES = f"""
WITH {_CHECKED_LINES}
SELECT file_name, line_no, TRY_CAST(ip AS BIGINT) AS ip, TRY_CAST(app AS INT) AS app,
    TRY_CAST(device AS INT) AS device, TRY_CAST(os AS INT) AS os,
    TRY_CAST(channel AS INT) AS channel,
    TRY_CAST(click_time AS TIMESTAMP) AS click_time, TRY_CAST(is_attributed AS INT) AS is_attributed
FROM checked
WHERE reason IS NULL
"""

REJECTED_CLICK_LINES = f"""
WITH {_CHECKED_LINES}
SELECT file_name, line_no, reason, line FROM checked WHERE reason IS NOT NULL
"""

ROW_RANGE = f"""
WITH {_DATA_LINES}
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_no,
    file_name, line_no, text AS line
FROM data
QUALIFY row_no >= 3 * count(*) OVER () // 5 AND row_no < 3 * count(*) OVER () // 4
"""
