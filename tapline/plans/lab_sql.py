"""Plain-SQL statements of what the lab and dataset jobs return.

Each constant restates one job of ``tapline.plans.lab`` or
``tapline.plans.dataset`` over the raw tables in portable SQL, for checking
the DataFrame plans against an independent engine.
"""

from __future__ import annotations

from tapline.plans.panel_sql import BRAND_COLUMNS_SQL, VERDICTS_CTE

COMPONENT_COLUMNS_SQL = [
    ("ABV", "abv"),
    ("Acetaldehyde", "acetaldehyde"),
    ("Acetic Acid", "acetic_acid"),
    ("Apparent Extract", "apparent_extract"),
    ("Bitterness BU", "bitterness_bu"),
    ("CO2", "co2"),
    ("Calories", "calories"),
    ("Color SRM", "color_srm"),
    ("Copper", "copper"),
    ("DMS", "dms"),
    ("Diacetyl", "diacetyl"),
    ("Dissolved O2", "dissolved_o2"),
    ("Ethyl Acetate", "ethyl_acetate"),
    ("Foam Stability", "foam_stability"),
    ("Free Amino Nitrogen", "free_amino_nitrogen"),
    ("Haze 25°", "haze_25"),
    ("Iron", "iron"),
    ("Isoamyl Acetate", "isoamyl_acetate"),
    ("Original Gravity", "original_gravity"),
    ("Real Degree Fermentation", "real_degree_fermentation"),
    ("Real Extract", "real_extract"),
    ("Total Polyphenols", "total_polyphenols"),
    ("Turbidity 90°", "turbidity_90"),
    ("pH", "ph"),
]

LAB_CTE = """
lab AS (
  SELECT ResultId AS result_id, Site AS site, BatchName AS batch_name, ComponentName AS component_name,
         CASE WHEN isnan(ResultValue) THEN NULL ELSE ResultValue END AS result_value,
         Units AS units, SampledAt AS sampled_at, EnteredOn AS entered_on
  FROM lab_results
),
keyed_lab AS (
  SELECT *, site || regexp_extract(batch_name, '[0-9]{9}', 0) AS id
  FROM lab WHERE regexp_extract(batch_name, '[0-9]{9}', 0) <> ''
),
firsts AS (
  SELECT id, component_name, min(result_id) AS result_id, arg_min_null(result_value, result_id) AS result_value
  FROM keyed_lab WHERE component_name IS NOT NULL GROUP BY id, component_name
)"""


def _wide(components):
    cols = ",\n         ".join(
        f"max(CASE WHEN f.component_name = '{c}' THEN f.result_value END) AS {n}" for c, n in components
    )
    return f""",
wide AS (
  SELECT k.id,
         {cols}
  FROM (SELECT DISTINCT id FROM keyed_lab) k LEFT JOIN firsts f ON f.id = k.id
  GROUP BY k.id
)"""


WIDE_CTE = LAB_CTE + _wide(COMPONENT_COLUMNS_SQL)

LOAD_LAB_RESULTS_SQL = "WITH " + LAB_CTE + "\nSELECT result_id, site, batch_name, component_name, result_value, units, sampled_at, entered_on FROM lab"

BATCH_KEYS_SQL = """
SELECT Site AS site, BatchName AS batch_name,
       nullif(regexp_extract(BatchName, '[0-9]{9}', 0), '') AS batch_number,
       Site || nullif(regexp_extract(BatchName, '[0-9]{9}', 0), '') AS id,
       count(*) AS readings
FROM lab_results GROUP BY Site, BatchName"""

FIRST_READINGS_SQL = "WITH " + LAB_CTE + "\nSELECT id, component_name, result_id, result_value FROM firsts"

CLEAN_MEASUREMENTS_SQL = "WITH " + WIDE_CTE + "\nSELECT * FROM wide"

COMPONENT_VOCABULARY_SQL = (
    "WITH "
    + LAB_CTE
    + """,
c AS (
  SELECT component_name, count(DISTINCT id) AS batches, count(*) AS readings
  FROM keyed_lab WHERE component_name IS NOT NULL GROUP BY component_name
)
SELECT component_name, CAST(row_number() OVER (ORDER BY component_name) AS INTEGER) AS position, batches, readings
FROM c"""
)

TEST_BATCH_READINGS_SQL = """
SELECT Site AS site, BatchName AS batch_name, count(*) AS readings,
       count(DISTINCT ComponentName) AS components, min(EnteredOn) AS first_entered, max(EnteredOn) AS last_entered
FROM lab_results WHERE regexp_extract(BatchName, '[0-9]{9}', 0) = ''
GROUP BY Site, BatchName"""

NORMALIZE_COLUMN_NAMES_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS raw_name,
       replace(lower(regexp_replace(column_name, '([a-z])([A-Z])', '\\1 \\2', 'g')), ' ', '_') AS normalized
FROM information_schema.columns
WHERE table_name IN ('lab_results', 'tasting_elm', 'tasting_wdl')"""

BRANDS_CTE = (
    ",\nbrands AS (\n  SELECT id, "
    + ", ".join(f"max({n}) AS {n}" for _, n in BRAND_COLUMNS_SQL)
    + "\n  FROM clean WHERE is_validated = 1 AND id IS NOT NULL GROUP BY id\n)"
)

DATASET_CTE = (
    VERDICTS_CTE
    + ","
    + WIDE_CTE.lstrip()
    + BRANDS_CTE
    + f""",
dataset AS (
  SELECT w.id, {", ".join("w." + n for _, n in COMPONENT_COLUMNS_SQL)},
         {", ".join("b." + n for _, n in BRAND_COLUMNS_SQL)},
         CASE WHEN v.score >= 0.9 THEN 0 ELSE 1 END AS label
  FROM wide w JOIN brands b ON b.id = w.id JOIN verdicts v ON v.id = w.id
)"""
)

BATCH_DATASET_SQL = "WITH " + DATASET_CTE + "\nSELECT * FROM dataset"

BATCH_DATASET_MULTI_TARGET_SQL = (
    "WITH "
    + DATASET_CTE
    + """,
means AS (
  SELECT id, avg(aroma_code) AS aroma_code, avg(appearance_code) AS appearance_code, avg(flavor_code) AS flavor_code,
         avg(body_code) AS body_code, avg(fresh_code) AS fresh_code
  FROM weighted GROUP BY id
)
SELECT d.* EXCLUDE (label), m.aroma_code, m.appearance_code, m.flavor_code, m.body_code, m.fresh_code
FROM dataset d JOIN means m ON m.id = d.id"""
)

FIRST_READINGS_VERDICT_SQL = (
    "WITH "
    + VERDICTS_CTE
    + ","
    + LAB_CTE.lstrip()
    + _wide([("ABV", "abv"), ("CO2", "co2"), ("Dissolved O2", "dissolved_o2"), ("pH", "ph")])
    + """
SELECT w.id, w.abv, w.co2, w.dissolved_o2, w.ph, v.score, CASE WHEN v.score >= 0.9 THEN 0 ELSE 1 END AS label
FROM wide w JOIN verdicts v ON v.id = w.id"""
)

BATCH_JOIN_COVERAGE_SQL = (
    "WITH "
    + VERDICTS_CTE
    + ","
    + LAB_CTE.lstrip()
    + """,
r AS (SELECT DISTINCT id FROM keyed_lab),
v AS (SELECT DISTINCT id FROM clean WHERE is_validated = 1 AND id IS NOT NULL)
SELECT coalesce(r.id, v.id) AS id, r.id IS NOT NULL AS has_readings, v.id IS NOT NULL AS has_votes,
       (r.id IS NOT NULL AND v.id IS NOT NULL) AS in_dataset
FROM r FULL OUTER JOIN v ON r.id = v.id"""
)
