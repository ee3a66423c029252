"""SQL statements of what the jobs about raters return."""

from __future__ import annotations

from tapline.plans.panel_sql import UNKNOWN_RATER_VOTES_SQL, WEIGHTED_VOTES_CTE

RECOVER_RATER_NAMES_SQL = rf"""
WITH asked AS (
    SELECT rater, rows, string_split(trim(regexp_replace(lower(rater), ' +', ' ', 'g'), ' '), ' ') AS words
    FROM ({UNKNOWN_RATER_VOTES_SQL}) u
    WHERE NOT EXISTS (SELECT 1 FROM rater_weights w WHERE w.rater = u.rater)
),
known AS (
    SELECT DISTINCT rater AS candidate, string_split(trim(regexp_replace(lower(rater), ' +', ' ', 'g'), ' '), ' ') AS words
    FROM rater_weights WHERE quality_group IS NOT NULL
),
pairs AS (
    SELECT a.rater, k.candidate, a.words = k.words AS same
    FROM asked a JOIN known k ON a.words = k.words OR (
        len(a.words) = len(k.words) AND len(a.words) >= 2 AND a.words[2:] = k.words[2:]
        AND regexp_replace(a.words[1], '\.$', '') <> '' AND starts_with(k.words[1], regexp_replace(a.words[1], '\.$', '')))
),
chosen AS (
    SELECT * FROM pairs p WHERE same OR NOT EXISTS (SELECT 1 FROM pairs q WHERE q.rater = p.rater AND q.same)
)
SELECT a.rater, any_value(a.rows) AS rows, count(c.candidate) AS matches,
       CASE WHEN count(c.candidate) = 1 THEN min(c.candidate) END AS proposal
FROM asked a LEFT JOIN chosen c ON c.rater = a.rater
GROUP BY a.rater
"""

RESPONSES_UNTIL_VERDICT_SQL = f"""
WITH {WEIGHTED_VOTES_CTE},
times AS (
    SELECT site, response_id, id, min(session_start) AS session_start
    FROM clean WHERE is_validated = 1 GROUP BY ALL
),
verdicts AS (
    SELECT w.id, t.session_start, w.response_id,
           count(DISTINCT w.response_id) OVER arrived AS n,
           CASE WHEN sum(w.weight * w.passes) OVER arrived / (5 * sum(w.weight) OVER arrived) >= 0.9 THEN 0 ELSE 1 END AS label
    FROM weighted w JOIN times t USING (site, response_id, id)
    WHERE w.weight > 0
    WINDOW arrived AS (PARTITION BY w.id ORDER BY t.session_start NULLS FIRST, w.response_id RANGE UNBOUNDED PRECEDING)
),
steps AS (SELECT DISTINCT id, session_start, n, label FROM verdicts),
turns AS (SELECT a.id, a.n, a.session_start FROM steps a JOIN steps b ON a.id = b.id AND a.n = b.n + 1 AND a.label <> b.label),
sizes AS (SELECT id, max(n) AS responses, arg_max(label, n) AS label FROM steps GROUP BY id)
SELECT s.id, s.responses, f.n AS needed, f.session_start AS settled_at,
       (SELECT count(*) FROM turns t WHERE t.id = s.id) AS changes, s.label
FROM sizes s JOIN steps f ON f.id = s.id
 AND f.n = coalesce((SELECT max(n) FROM turns t WHERE t.id = s.id), 1)
"""
