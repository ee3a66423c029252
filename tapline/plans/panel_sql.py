"""Plain-SQL statements of what the panel jobs return.

Each constant restates one job of ``tapline.plans.panel`` over the raw tables
(registered as views under their table names) in portable SQL, so the
DataFrame plans can be checked against an independent engine. The common
steps are shared as CTE text.
"""

from __future__ import annotations

VOTE_COLUMNS_SQL = ["aroma_code", "appearance_code", "flavor_code", "body_code", "fresh_code"]

BRAND_COLUMNS_SQL = [
    ("cinder cone porter", "cinder_cone_porter"),
    ("copper kettle amber", "copper_kettle_amber"),
    ("fig  rye", "fig_rye"),
    ("hop wire ipa", "hop_wire_ipa"),
    ("kölsch blonde", "kolsch_blonde"),
    ("low tide lager", "low_tide_lager"),
    ("meadowlark wheat", "meadowlark_wheat"),
    ("night heron stout", "night_heron_stout"),
    ("quarry pale ale", "quarry_pale_ale"),
    ("ridge runner red", "ridge_runner_red"),
    ("saison dété", "saison_dete"),
    ("wild plum sour", "wild_plum_sour"),
]

BRAND_PUNCTUATION_SQL = r"""[!"#$%&''()*+,\-./:;<=>?@\[\]^_`{|}~]"""

MERGED_VOTES_CTE = """
merged AS (
  SELECT ResponseId AS response_id, SessionStart AS session_start, RegName AS reg_name, Flavor AS flavor,
         BrewNumber AS brew_number, AromaCode AS aroma_code, AppearanceCode AS appearance_code,
         FlavorCode AS flavor_code, BodyCode AS body_code, FreshCode AS fresh_code,
         IsValidated AS is_validated, Comments AS comments, CAST(NULL AS VARCHAR) AS panel_room, 'ELM' AS site
  FROM tasting_elm
  UNION ALL
  SELECT ResponseId, SessionStart, RegName, Flavor, BrewNo, AromaCode, AppearanceCode, FlavorCode, BodyCode,
         FreshCode, IsValidated, Comments, PanelRoom, 'WDL'
  FROM tasting_wdl
)"""

_brand_expr = f"lower(regexp_replace(m.flavor, '{BRAND_PUNCTUATION_SQL}', '', 'g'))"
_recoded = ",\n         ".join(f"CASE WHEN m.{c} = 2 THEN 0 ELSE 1 END AS {c}" for c in VOTE_COLUMNS_SQL)
_indicators = ",\n         ".join(
    f"CASE WHEN brand = '{b}' THEN 1 ELSE 0 END AS {n}" for b, n in BRAND_COLUMNS_SQL
)

CLEAN_VOTES_CTE = (
    MERGED_VOTES_CTE
    + f""",
keyed AS (
  SELECT m.site, m.response_id, m.session_start, m.site || m.brew_number AS id,
         coalesce(a.canonical_name, lower(m.reg_name)) AS rater,
         {_brand_expr} AS brand,
         m.is_validated,
         {_recoded},
         m.comments
  FROM merged m LEFT JOIN rater_aliases a ON a.raw_name = lower(m.reg_name)
),
clean AS (
  SELECT *,
         {_indicators}
  FROM keyed
)"""
)

_passes = " + ".join(VOTE_COLUMNS_SQL)

WEIGHTED_VOTES_CTE = (
    CLEAN_VOTES_CTE
    + f""",
weighted AS (
  SELECT c.site, c.response_id, c.id, c.rater, c.brand, w.quality_group AS weight,
         {_passes} AS passes, {", ".join("c." + v for v in VOTE_COLUMNS_SQL)}
  FROM clean c LEFT JOIN rater_weights w ON w.rater = c.rater
  WHERE c.is_validated = 1 AND c.id IS NOT NULL
)"""
)

VERDICTS_CTE = (
    WEIGHTED_VOTES_CTE
    + """,
sums AS (
  SELECT id, count(*) AS rows, coalesce(sum(weight), 0.0) AS total_weight,
         coalesce(sum(weight * passes), 0.0) AS weighted_passes
  FROM weighted GROUP BY id
),
verdicts AS (
  SELECT id, rows, total_weight,
         CASE WHEN total_weight = 0 THEN 0.0 ELSE weighted_passes / (5.0 * total_weight) END AS score
  FROM sums
)"""
)

MERGE_SITE_VOTES_SQL = "WITH " + MERGED_VOTES_CTE + "\nSELECT * FROM merged"

CLEAN_VOTES_SQL = "WITH " + CLEAN_VOTES_CTE + "\nSELECT * FROM clean"

SUBSET_VOTES_SQL = (
    "WITH "
    + CLEAN_VOTES_CTE.replace("FROM merged m LEFT JOIN", "FROM (SELECT * FROM merged ORDER BY site, response_id LIMIT 100) m LEFT JOIN")
    + "\nSELECT * FROM clean"
)

RECODE_VOTES_SQL = (
    "WITH "
    + MERGED_VOTES_CTE
    + ",\nlong AS (\n"
    + "\n  UNION ALL\n".join(f"  SELECT '{c}' AS vote_column, {c} AS code FROM merged" for c in VOTE_COLUMNS_SQL)
    + "\n)\nSELECT vote_column, code, CASE WHEN code = 2 THEN 0 ELSE 1 END AS recoded, count(*) AS rows\n"
    + "FROM long GROUP BY vote_column, code"
)

NORMALIZE_BRANDS_SQL = (
    "WITH "
    + MERGED_VOTES_CTE
    + f"""
SELECT m.flavor, {_brand_expr} AS brand, count(*) AS responses FROM merged m GROUP BY m.flavor"""
)

BRAND_VOCABULARY_SQL = (
    "WITH "
    + MERGED_VOTES_CTE
    + f""",
b AS (SELECT {_brand_expr} AS brand, count(*) AS responses FROM merged m GROUP BY 1)
SELECT brand, CAST(row_number() OVER (ORDER BY brand) AS INTEGER) AS position, responses FROM b"""
)

RESOLVE_RATER_NAMES_SQL = (
    "WITH "
    + MERGED_VOTES_CTE
    + """,
names AS (SELECT reg_name, count(*) AS responses FROM merged GROUP BY reg_name),
resolved AS (
  SELECT n.reg_name, lower(n.reg_name) AS lowered, coalesce(a.canonical_name, lower(n.reg_name)) AS rater, n.responses
  FROM names n LEFT JOIN rater_aliases a ON a.raw_name = lower(n.reg_name)
),
wr AS (SELECT rater, count(*) AS weight_rows FROM rater_weights GROUP BY rater)
SELECT r.reg_name, r.lowered, r.rater, coalesce(wr.weight_rows, 0) AS weight_rows, r.responses
FROM resolved r LEFT JOIN wr ON wr.rater = r.rater"""
)

CHECK_RATER_LOOKUPS_SQL = """
SELECT rater, count(*) AS rows, count(DISTINCT quality_group) AS distinct_weights,
       count(*) FILTER (WHERE quality_group IS NULL) AS null_weights
FROM rater_weights GROUP BY rater HAVING count(*) > 1"""

WEIGHTED_VALIDATED_VOTES_SQL = (
    "WITH " + WEIGHTED_VOTES_CTE + "\nSELECT site, response_id, id, rater, brand, weight, passes FROM weighted"
)

UNKNOWN_RATER_VOTES_SQL = (
    "WITH "
    + WEIGHTED_VOTES_CTE
    + "\nSELECT rater, count(*) AS rows, count(DISTINCT id) AS batches FROM weighted WHERE weight IS NULL GROUP BY rater"
)

WEIGHTED_VOTE_LABEL_SQL = (
    "WITH "
    + VERDICTS_CTE
    + """
SELECT id, rows, total_weight, score,
       CASE WHEN score >= 0.9 THEN 1 ELSE 0 END AS passed,
       CASE WHEN score >= 0.9 THEN 0 ELSE 1 END AS label
FROM verdicts"""
)

VOTE_MEANS_SQL = (
    "WITH "
    + WEIGHTED_VOTES_CTE
    + "\nSELECT id, "
    + ", ".join(f"avg({c}) AS {c}" for c in VOTE_COLUMNS_SQL)
    + " FROM weighted GROUP BY id"
)

BRAND_INDICATORS_SQL = (
    "WITH "
    + CLEAN_VOTES_CTE
    + "\nSELECT id, "
    + ", ".join(f"max({n}) AS {n}" for _, n in BRAND_COLUMNS_SQL)
    + " FROM clean WHERE is_validated = 1 AND id IS NOT NULL GROUP BY id"
)
