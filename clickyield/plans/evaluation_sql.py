"""SQL equivalents of the evaluation jobs. AUC is computed from the rank sum of the positives."""

_SCORES = """scores AS (
    SELECT row_id, model_name, is_attributed,
        CASE WHEN is_attributed IN (0, 1) AND NOT isnan(score) THEN score END AS score
    FROM holdout_scores
), models AS (
    SELECT DISTINCT model_name FROM holdout_scores
)"""


def _auc_sql(table: str, group_by: str) -> str:
    return f"""(
        SELECT {group_by}, count(score) FILTER (is_attributed = 1) AS positives,
            count(score) FILTER (is_attributed = 0) AS negatives,
            (sum(mid_rank) FILTER (is_attributed = 1 AND score IS NOT NULL)
                - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score NULLS LAST)
                + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
            FROM {table}
        )
        GROUP BY {group_by}
    )"""


MODEL_AUC = f"WITH {_SCORES} SELECT * FROM {_auc_sql('scores', 'model_name')}"

HOLDOUT_ACCURACY = f"""
WITH {_SCORES}
SELECT model_name, count(score) AS scored, count(*) - scored AS skipped,
    count(*) FILTER (CAST(score > 0.5 AS INT) = is_attributed) AS correct,
    correct / nullif(scored, 0) AS accuracy
FROM scores
GROUP BY model_name
"""

CONFUSION_MATRIX = f"WITH {_SCORES} " + " UNION ALL ".join(
    f"""SELECT model_name, {actual} AS true_label, {predicted} AS predicted_label,
        count(*) FILTER (is_attributed = {actual} AND CAST(score > 0.5 AS INT) = {predicted})
            AS click_count
    FROM scores
    GROUP BY model_name""" for actual in (0, 1) for predicted in (0, 1)
)

LEAVE_ONE_OUT_AUC = f"""
WITH {_SCORES}, offered AS (
    SELECT *, unnest((SELECT list_append(list(model_name), NULL) FROM models)) AS left_out
    FROM scores
), blends AS (
    SELECT left_out, is_attributed,
        avg(score ORDER BY model_name) FILTER (model_name IS DISTINCT FROM left_out) AS score
    FROM offered
    GROUP BY left_out, row_id, is_attributed
)
SELECT left_out AS model_name, max(auc) FILTER (left_out IS NULL) OVER () AS auc_all,
    auc AS auc_without, positives + negatives AS cases_without
FROM {_auc_sql("blends", "left_out")}
QUALIFY left_out IS NOT NULL
"""
