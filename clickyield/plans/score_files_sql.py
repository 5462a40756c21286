"""SQL equivalents of the score file jobs."""

_THREE_RUNS = "file_name IN ('run_a.csv.gz', 'run_b.csv.gz', 'run_c.csv.gz')"


def _per_file_scores_sql(file_filter: str) -> str:
    return f"""(
        SELECT click_id, file_name, avg(is_attributed) FILTER (NOT isnan(is_attributed)) AS score
        FROM predictions
        WHERE click_id IS NOT NULL AND {file_filter}
        GROUP BY click_id, file_name
    )"""


def _blend_sql(file_filter: str) -> str:
    return f"""
    SELECT click_id, avg(score) AS is_attributed, CAST(count(score) AS INT) AS members
    FROM {_per_file_scores_sql(file_filter)}
    GROUP BY click_id
    """


BLEND_OF_RUNS = _blend_sql(_THREE_RUNS)
BLEND_OF_BAG = _blend_sql(r"regexp_full_match(file_name, 'bag/[^/]*\.csv\.gz')")

ALIGNED_RUNS = f"""
SELECT click_id,
    max(score) FILTER (file_name = 'run_a.csv.gz') AS score_a,
    max(score) FILTER (file_name = 'run_b.csv.gz') AS score_b,
    max(score) FILTER (file_name = 'run_c.csv.gz') AS score_c
FROM {_per_file_scores_sql(_THREE_RUNS)}
GROUP BY click_id
"""

SCORE_FILE_LINES = """
SELECT file_name, concat(click_id, ',', CASE WHEN is_attributed BETWEEN 0 AND 1
    THEN round(TRY_CAST(CAST(is_attributed AS VARCHAR) AS DECIMAL(38, 30)), 9) END) AS line
FROM predictions
WHERE click_id IS NOT NULL
"""

REPAIRED_IDS = r"""
SELECT line_no, whole_id AS click_id, is_attributed
FROM (
    SELECT *, TRY_CAST(trunc(TRY_CAST(click_id AS DECIMAL(38, 18))) AS BIGINT) AS whole_id
    FROM legacy_predictions
    WHERE regexp_full_match(click_id, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
)
WHERE whole_id IS NOT NULL
"""
