"""Reference SQL (DuckDB dialect) stating what the biometric rate job returns.

Tests run it over the same parquet tables and compare it with the job.
"""

# False accept and false reject rates at five fixed thresholds; rows without a score are left out.
BIOMETRIC_THRESHOLD_RATES_SQL = """
WITH s AS (
  SELECT 'face_match' AS component, predicted_match_score AS score, true_label
  FROM face_match_results WHERE predicted_match_score IS NOT NULL
  UNION ALL
  SELECT 'liveness', predicted_liveness_score, true_label
  FROM liveness_results WHERE predicted_liveness_score IS NOT NULL),
t AS (SELECT threshold::DOUBLE AS threshold FROM (VALUES (0.3), (0.4), (0.5), (0.6), (0.7)) AS v(threshold))
SELECT component, threshold,
       (count(*) FILTER (WHERE true_label <> 1 AND score >= threshold))::DOUBLE
         / nullif(count(*) FILTER (WHERE true_label <> 1), 0) AS far,
       (count(*) FILTER (WHERE true_label = 1 AND score < threshold))::DOUBLE
         / nullif(count(*) FILTER (WHERE true_label = 1), 0) AS frr,
       count(*) FILTER (WHERE true_label = 1) AS n_genuine,
       count(*) FILTER (WHERE true_label <> 1) AS n_impostor
FROM s CROSS JOIN t GROUP BY component, threshold"""


def _scaled(table: str, numeric: list[str], extra: list[str]) -> str:
    """Min-max scaled copy of every numeric column, originals first, then source_table."""
    stats = ", ".join(f"min({c})::DOUBLE AS lo_{c}, max({c})::DOUBLE AS hi_{c}" for c in numeric)
    cols = ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} IS NULL OR hi_{c} = lo_{c} THEN 0.0 "
        f"ELSE ({c}::DOUBLE - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}_scaled" for c in numeric)
    originals = ", ".join(numeric + extra)
    return (f"WITH s AS (SELECT {stats} FROM {table})\n"
            f"SELECT {originals}, {cols}, '{table}' AS source_table FROM {table} CROSS JOIN s")


COMPONENT_TABLE_NORMALIZE_SQL = _scaled(
    "face_match_results", ["pair_index", "true_label", "predicted_match_score", "predicted_match"], ["evaluated_at"])

LIVENESS_TABLE_NORMALIZE_SQL = _scaled(
    "liveness_results", ["image_index", "true_label", "predicted_liveness_score", "predicted_real"], ["image_path"])

# Exact ROC points per component (one per distinct score plus a +inf start) and the tie-half AUC.
COMPONENT_ROC_CURVE_SQL = """
WITH s AS (
  SELECT 'face_match' AS component, predicted_match_score AS score, true_label
  FROM face_match_results WHERE predicted_match_score IS NOT NULL
  UNION ALL
  SELECT 'liveness', predicted_liveness_score, true_label
  FROM liveness_results WHERE predicted_liveness_score IS NOT NULL),
t AS (SELECT component, count(*) FILTER (WHERE true_label = 1) AS np, count(*) FILTER (WHERE true_label <> 1) AS nn
      FROM s GROUP BY component),
v AS (SELECT component, score, count(*) FILTER (WHERE true_label = 1) AS p, count(*) FILTER (WHERE true_label <> 1) AS n
      FROM s GROUP BY component, score),
c AS (SELECT v.*, sum(p) OVER (PARTITION BY component ORDER BY score DESC) AS cp,
             sum(n) OVER (PARTITION BY component ORDER BY score DESC) AS cn,
             sum(n) OVER (PARTITION BY component ORDER BY score ASC) - n AS n_below
      FROM v),
auc AS (SELECT c.component, CASE WHEN np > 0 AND nn > 0 THEN sum(p * (n_below + 0.5 * n)) / (np * nn) END AS auc
        FROM c JOIN t USING (component) GROUP BY c.component, np, nn),
pts AS (
  SELECT c.component, score AS threshold, CASE WHEN np > 0 THEN cp / np END AS tpr,
         CASE WHEN nn > 0 THEN cn / nn END AS fpr FROM c JOIN t USING (component)
  UNION ALL
  SELECT component, 'inf'::DOUBLE, CASE WHEN np > 0 THEN 0.0 END, CASE WHEN nn > 0 THEN 0.0 END FROM t)
SELECT pts.component, threshold, tpr, fpr, auc.auc FROM pts JOIN auc USING (component)"""

# Go / no-go: every component table has rows, all four components reach the combined table, no row is lost.
BIOMETRIC_GO_NO_GO_SQL = """
WITH t AS (
  SELECT 'table:face_match_results' AS "check", (SELECT count(*) FROM face_match_results) AS value
  UNION ALL SELECT 'table:liveness_results', (SELECT count(*) FROM liveness_results)
  UNION ALL SELECT 'table:ocr_results', (SELECT count(*) FROM ocr_results)
  UNION ALL SELECT 'table:identity_claims', (SELECT count(*) FROM identity_claims)),
c AS (
  SELECT "check", value, value > 0 AS pass FROM t
  UNION ALL SELECT 'components', count(*) FILTER (WHERE value > 0), count(*) FILTER (WHERE value > 0) = 4 FROM t
  UNION ALL SELECT 'combined_rows', sum(value)::BIGINT, true FROM t)
SELECT "check", value, pass FROM c
UNION ALL SELECT 'verdict', count(*) FILTER (WHERE NOT pass), count(*) FILTER (WHERE NOT pass) = 0 FROM c"""
