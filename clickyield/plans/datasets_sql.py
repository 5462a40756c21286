"""SQL queries that build the training datasets."""

from clickyield.plans.shared_sql import (
    CLICK,
    LOGS,
    LOGS_WITH_HOLDOUT,
    PREDICTORS,
    PREPARED,
)

_LABEL_SET = "CASE is_attributed WHEN 1 THEN 'positive' ELSE 'negative' END"
_LABELLED = "train_clicks WHERE is_attributed IN (0, 1)"
_RUN_A = """run_a AS (
    SELECT click_id, min(is_attributed) AS lowest, max(is_attributed) AS highest
    FROM predictions
    WHERE file_name = 'run_a.csv.gz' AND NOT isnan(is_attributed)
    GROUP BY click_id
)"""

LABEL_SETS = f"""
SELECT row_id, {_LABEL_SET} AS dataset, {CLICK}, attributed_time, is_attributed FROM {_LABELLED}
"""

STACKED_PREPARED_TABLES = f"WITH {PREPARED} SELECT * FROM prepared"

STACK_WITH_SUPPLEMENT = f"""
SELECT {_LABEL_SET} AS dataset, row_id AS id, {CLICK}, attributed_time, is_attributed
FROM {_LABELLED}
UNION ALL
SELECT 'supplement', click_id, {CLICK}, NULL, NULL FROM supplement_clicks
"""

NUMBERED_LOGS = f"""
WITH {LOGS}
SELECT row_number() OVER (ORDER BY log_no, id) - 1 AS row_no, split, id,
    CASE split WHEN 'test' THEN id ELSE -1 END AS click_id, {CLICK},
    coalesce(is_attributed, -1) AS is_attributed
FROM logs
"""

HEAD_EXTRACT = f"""
(SELECT 'positive' AS dataset, row_id AS id, {CLICK}
    FROM train_clicks WHERE is_attributed = 1 ORDER BY row_id LIMIT 1000)
UNION ALL
(SELECT 'negative', row_id, {CLICK}
    FROM train_clicks WHERE is_attributed = 0 ORDER BY row_id LIMIT 100000)
UNION ALL
(SELECT 'test', click_id, {CLICK} FROM test_clicks ORDER BY click_id LIMIT 1000)
"""

PREPARED_HEAD_EXTRACT = f"""
WITH {PREPARED}
SELECT * FROM prepared QUALIFY row_number() OVER (PARTITION BY split ORDER BY id) <= 10000
"""

TAIL_HOLDOUT_SPLIT = f"""
WITH {LOGS_WITH_HOLDOUT}
SELECT split, id, click_time, is_attributed FROM cut
"""

POSITIVE_PSEUDO_LABELS = f"""
WITH {_RUN_A}
SELECT 'train' AS dataset, row_id AS id, {CLICK}, is_attributed FROM {_LABELLED}
UNION ALL
SELECT CASE WHEN highest > 0.99 THEN 'pseudo' ELSE 'pool' END, click_id, {CLICK},
    CASE WHEN highest > 0.99 THEN 1 END
FROM test_clicks LEFT JOIN run_a USING (click_id)
"""

TWO_SIDED_PSEUDO_LABELS = f"""
WITH {_RUN_A}
SELECT click_id, {CLICK}, CAST(lowest > 0.99 AS INT) AS is_attributed
FROM test_clicks JOIN run_a USING (click_id)
WHERE lowest > 0.99 OR highest < 0.01
"""

WEIGHTED_TRAINING_MATRIX = f"""
SELECT row_id,
    [CASE WHEN NOT isnan(x) THEN x END FOR x IN CAST([{PREDICTORS}] AS DOUBLE[])] AS features,
    is_attributed AS label,
    CAST(CASE is_attributed WHEN 1 THEN 200 ELSE 1 END AS DOUBLE) AS weight
FROM prepared_train
WHERE is_attributed IN (0, 1)
"""
