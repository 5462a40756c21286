"""SQL equivalents of the categorical encoding jobs."""

from clickyield.plans.shared_sql import LOGS, PREPARED, level

_CODES = ("app", "device", "os", "channel")
_CATEGORIES = {
    **{name: level(name) for name in (*_CODES, "hour")},
    **{f"channel_{name}": level("channel", name) for name in ("app", "device", "os")},
}


def _ranked_levels_sql(*columns: str) -> str:
    unpivot_sql = " UNION ALL ".join(
        f"SELECT split, id, {index} AS column_no, '{name}' AS column_name, {level(name)} AS level"
        " FROM logs"
        for index, name in enumerate(columns)
    )
    return f"""{LOGS}, cells AS ({unpivot_sql}), ranked AS (
        SELECT column_name, level, count(*) AS click_count,
            CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level) AS INT)
                AS frequency_rank
        FROM cells
        GROUP BY column_name, level
    ), pooled AS (
        SELECT split, id, column_no, column_name,
            CASE WHEN frequency_rank <= 1000 THEN level ELSE '-1' END AS level
        FROM cells JOIN ranked USING (column_name, level)
    )"""


TOP_CATEGORY_LEVELS = f"""
WITH {_ranked_levels_sql(*_CODES)}
SELECT * FROM ranked WHERE frequency_rank <= 1000
"""

CAPPED_CATEGORIES = f"""
WITH {_ranked_levels_sql(*_CODES)}
SELECT split, id, {", ".join(f"max(level) FILTER (column_name = '{c}') AS {c}" for c in _CODES)}
FROM pooled
GROUP BY split, id
"""

ONE_HOT_CATEGORIES = f"""
WITH {_ranked_levels_sql(*_CODES, "hour")}, numbered AS (
    SELECT *, CAST(dense_rank() OVER (ORDER BY column_no, level) - 1 AS INT) AS number FROM pooled
)
SELECT split, id, (SELECT max(number) + 1 FROM numbered) AS width,
    list(number ORDER BY number) AS hot_indices,
    list(column_name || '_' || level ORDER BY number) AS hot_names
FROM numbered
GROUP BY split, id
"""

CATEGORY_CROSSES = f"""
WITH {PREPARED}
SELECT split, id, {level("channel", "app")} AS channel_app,
    {level("channel", "device")} AS channel_device, {level("channel", "os")} AS channel_os
FROM prepared
"""

_LEVELS = f"""{PREPARED}, levels AS (
    SELECT split, id, {", ".join(f"{expr} AS {name}_level" for name, expr in _CATEGORIES.items())},
        CASE WHEN split = 'train' AND is_attributed IN (0, 1) THEN is_attributed END AS label,
        avg(label) OVER () AS prior
    FROM prepared
)"""


def _target_statistics_sql(frame: str) -> str:
    windows = {
        name: f"OVER (PARTITION BY {name}_level {frame})" for name in _CATEGORIES
    }
    return ", ".join(
        f"(coalesce(sum(label) {window}, 0) + prior) / (count(label) {window} + 1) AS {name}_stat"
        for name, window in windows.items()
    )


ORDERED_TARGET_STATISTICS = f"""
WITH {_LEVELS}
SELECT id AS row_id, {_target_statistics_sql("ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")}
FROM levels
WHERE label IS NOT NULL
"""

SCORING_TARGET_STATISTICS = f"""
WITH {_LEVELS}
SELECT split, id, {_target_statistics_sql("")} FROM levels QUALIFY split <> 'train'
"""
