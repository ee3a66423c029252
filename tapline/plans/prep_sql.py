"""Plain-SQL statements of what the preparation, metric and text jobs return.

The samplers are restated with the same seeded MD5 order the DataFrame code
uses (first 15 hex digits of md5('seed:key')), so the SQL names exactly the
rows the jobs pick.
"""

from __future__ import annotations

from tapline.plans.lab_sql import BRAND_COLUMNS_SQL, COMPONENT_COLUMNS_SQL, DATASET_CTE
from tapline.plans.panel_sql import MERGED_VOTES_CTE, VOTE_COLUMNS_SQL

SENTINEL_SQL = "-3.090232306167813"

COMPONENTS = [n for _, n in COMPONENT_COLUMNS_SQL]
BRANDS = [n for _, n in BRAND_COLUMNS_SQL]
FEATURES = COMPONENTS + BRANDS


def _hash(seed: str, key: str) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 15)) AS BIGINT)"


COLUMN_MOMENTS_SQL = (
    "WITH "
    + DATASET_CTE
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
        f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev FROM dataset"
        for c in FEATURES
    )
)


def _scaled(source: str, fit_filter: str = "TRUE", fill: bool = False) -> str:
    mom = ", ".join(
        f"avg(CAST({c} AS DOUBLE)) FILTER (WHERE {fit_filter}) AS m_{c}, "
        f"stddev_samp(CAST({c} AS DOUBLE)) FILTER (WHERE {fit_filter}) AS s_{c}"
        for c in FEATURES
    )

    def expr(c: str) -> str:
        e = f"CASE WHEN s_{c} > 0 THEN (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END"
        return f"coalesce({e}, {SENTINEL_SQL})" if fill else e

    cols = ", ".join(f"{expr(c)} AS {c}" for c in FEATURES)
    return f"moments AS (SELECT {mom} FROM {source}),\nscaled AS (SELECT id, {cols}, label FROM {source}, moments)"


STANDARDIZE_FEATURES_SQL = "WITH " + DATASET_CTE + ",\n" + _scaled("dataset") + "\nSELECT * FROM scaled"

SCALE_AND_FILL_SQL = "WITH " + DATASET_CTE + ",\n" + _scaled("dataset", fill=True) + "\nSELECT * FROM scaled"

FILL_SENTINEL_SQL = (
    "WITH "
    + DATASET_CTE
    + "\nSELECT id, "
    + ", ".join(f"coalesce({c}, {SENTINEL_SQL}) AS {c}" for c in COMPONENTS)
    + ", "
    + ", ".join(BRANDS)
    + ", label FROM dataset"
)

SPLIT_CTE = (
    DATASET_CTE
    + f""",
hashed AS (SELECT *, {_hash("1234", "id")} AS h FROM dataset),
ranked AS (SELECT *, row_number() OVER (ORDER BY h, id) AS rn, count(*) OVER () AS n FROM hashed),
split AS (SELECT * EXCLUDE (h, rn, n), CASE WHEN rn <= (n + 9) // 10 THEN 'test' ELSE 'train' END AS split FROM ranked)"""
)

TRAIN_TEST_SPLIT_SQL = "WITH " + SPLIT_CTE + "\nSELECT id, label, split FROM split"

SCALE_HOLDOUT_ON_TRAINING_SQL = (
    "WITH "
    + SPLIT_CTE
    + ",\n"
    + _scaled("split", fit_filter="split = 'train'", fill=True).replace(
        "label FROM split, moments", "label, split FROM split, moments"
    )
    + "\nSELECT * FROM scaled"
)

STRATIFIED_FOLDS_SQL = (
    "WITH "
    + DATASET_CTE
    + f""",
hashed AS (SELECT id, label, {_hash("1234", "id")} AS h FROM dataset)
SELECT id, label, CAST((row_number() OVER (PARTITION BY label ORDER BY h, id) - 1) % 3 AS INTEGER) AS fold
FROM hashed"""
)

CLASS_COUNTS_SQL = (
    "WITH "
    + DATASET_CTE
    + "\nSELECT count(*) FILTER (WHERE label = 1) AS minority, count(*) FILTER (WHERE label IS DISTINCT FROM 1) AS others FROM dataset"
)

OVERSAMPLE_MINORITY_SQL = (
    "WITH "
    + DATASET_CTE
    + f""",
counts AS (SELECT count(*) FILTER (WHERE label = 1) AS m, count(*) FILTER (WHERE label IS DISTINCT FROM 1) AS o FROM dataset),
pool AS (
  SELECT id, label, row_number() OVER (ORDER BY {_hash("1234:pool", "id")}, id) - 1 AS idx
  FROM dataset WHERE label = 1
),
draws AS (
  SELECT r.range AS copy, {_hash("1234:draw", "r.range")} % c.m AS idx
  FROM counts c, range(1, (SELECT o - m + 1 FROM counts)) r
)
SELECT id, CAST(0 AS BIGINT) AS copy, label FROM dataset
UNION ALL
SELECT p.id, d.copy, p.label FROM draws d JOIN pool p ON p.idx = d.idx"""
)

_passes = " + ".join(VOTE_COLUMNS_SQL)

STAND_IN_CTE = (
    DATASET_CTE
    + f""",
share AS (
  SELECT id, CASE WHEN sum({_passes}) / (5.0 * count(*)) < 0.9 THEN 1 ELSE 0 END AS prediction
  FROM clean WHERE is_validated = 1 AND id IS NOT NULL GROUP BY id
),
scored AS (SELECT d.id, d.label, s.prediction FROM dataset d JOIN share s ON s.id = d.id)"""
)

ACCURACY_SQL = (
    "WITH "
    + STAND_IN_CTE
    + "\nSELECT count(*) AS batches, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM scored"
)

REPORT_BODY_SQL = """,
cm AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp1,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp0,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp1,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fp0,
         count(*) FILTER (WHERE label = 1) AS s1, count(*) FILTER (WHERE label = 0) AS s0, count(*) AS n
  FROM scored
),
pr AS (
  SELECT *,
         CASE WHEN tp0 + fp0 = 0 THEN 0.0 ELSE tp0 / (tp0 + fp0) END AS p0,
         CASE WHEN tp1 + fp1 = 0 THEN 0.0 ELSE tp1 / (tp1 + fp1) END AS p1,
         CASE WHEN s0 = 0 THEN 0.0 ELSE tp0 / s0 END AS r0,
         CASE WHEN s1 = 0 THEN 0.0 ELSE tp1 / s1 END AS r1
  FROM cm
),
f AS (
  SELECT *,
         CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
         CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM pr
),
report AS (
  SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
  UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
  UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
  UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f
)"""

CLASSIFICATION_REPORT_SQL = "WITH " + STAND_IN_CTE + REPORT_BODY_SQL + "\nSELECT * FROM report"

DOCS_CTE = (
    MERGED_VOTES_CTE
    + """,
docs AS (
  SELECT site, response_id, comments,
         CASE WHEN session_start < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'train' ELSE 'test' END AS split
  FROM merged WHERE comments IS NOT NULL
),
train_terms AS (
  SELECT unnest(list_distinct(regexp_extract_all(lower(comments), '[\\p{L}\\p{N}_]{2,}'))) AS term
  FROM docs WHERE split = 'train'
),
idf AS (
  SELECT term, count(*) AS df,
         ln((1.0 + (SELECT count(*) FROM docs WHERE split = 'train')) / (1.0 + count(*))) + 1.0 AS idf
  FROM train_terms GROUP BY term
)"""
)

COMMENT_IDF_SQL = "WITH " + DOCS_CTE + "\nSELECT term, df, idf FROM idf"

TFIDF_COMMENTS_SQL = (
    "WITH "
    + DOCS_CTE
    + """,
one AS (SELECT DISTINCT ON (site, response_id) site, response_id, split, comments FROM docs),
toks AS (SELECT site, response_id, split, unnest(regexp_extract_all(lower(comments), '[\\p{L}\\p{N}_]{2,}')) AS term FROM one),
counts AS (SELECT site, response_id, split, term, count(*) AS cnt FROM toks GROUP BY ALL),
raw AS (SELECT c.site, c.response_id, c.split, c.term, c.cnt * i.idf AS raw FROM counts c JOIN idf i ON i.term = c.term)
SELECT site, response_id, split, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY site, response_id)) AS weight
FROM raw"""
)

VOTES_CSV_ROUND_TRIP_SQL = "WITH " + MERGED_VOTES_CTE + "\nSELECT * FROM merged"
