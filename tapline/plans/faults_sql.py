"""SQL statements of what the jobs about failed batches return."""

from __future__ import annotations

from tapline.plans.lab_sql import FIRST_READINGS_SQL
from tapline.plans.panel_sql import CLEAN_VOTES_SQL, WEIGHTED_VOTE_LABEL_SQL

FAILURE_BY_READING_RANGE_SQL = f"""
WITH readings AS ({FIRST_READINGS_SQL}), verdicts AS ({WEIGHTED_VOTE_LABEL_SQL}),
ranked AS (
    SELECT component_name, result_value, label,
           count(*) OVER (PARTITION BY component_name ORDER BY result_value) AS r,
           count(*) OVER (PARTITION BY component_name) AS n
    FROM readings JOIN verdicts USING (id)
    WHERE result_value IS NOT NULL
)
SELECT component_name, CAST((10 * r + n - 1) // n AS INT) AS band, min(result_value) AS lowest,
       max(result_value) AS highest, count(*) AS batches, CAST(sum(label) AS BIGINT) AS failed,
       sum(label) / count(*) AS share_failed
FROM ranked
GROUP BY ALL
"""

FAILURE_TERMS_SQL = rf"""
WITH votes AS ({CLEAN_VOTES_SQL}), verdicts AS ({WEIGHTED_VOTE_LABEL_SQL}),
terms AS (
    SELECT DISTINCT id, unnest(regexp_extract_all(lower(comments), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
    FROM votes WHERE is_validated = 1 AND id IS NOT NULL
),
usual AS (SELECT avg(label) AS share FROM verdicts WHERE id IN (SELECT id FROM terms))
SELECT term, count(*) AS batches, CAST(sum(label) AS BIGINT) AS failed, sum(label) / count(*) AS share_failed,
       sum(label) / count(*) / (SELECT nullif(share, 0) FROM usual) AS lift
FROM terms JOIN verdicts USING (id)
GROUP BY term
"""
