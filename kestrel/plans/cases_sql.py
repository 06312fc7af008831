"""Reference SQL (DuckDB dialect) stating what the analyst jobs return.

Built on the feature statement of ``features_sql``: the percentile flag is the
composite above its interpolated 90th percentile over all current rows.
Tests run these over the same parquet tables and compare them with the jobs.
"""

from kestrel.plans.features_sql import FEATURES_WITH

# Interpolated 50th and 90th percentiles of the composite and the flag they give.
FLAGGED_CTE = """,
q AS (SELECT quantile_cont(risk_anomaly_score, 0.5) AS q50, quantile_cont(risk_anomaly_score, 0.9) AS q90 FROM feat),
flg AS (SELECT feat.*, q50, q90, risk_anomaly_score > q90 AS flagged FROM feat CROSS JOIN q)"""

KPI_SUMMARY_SQL = FEATURES_WITH + FLAGGED_CTE + """,
k AS (
  SELECT count(*) AS applications, count(*) FILTER (WHERE flagged) AS flagged,
         count(*) FILTER (WHERE fraud_bool = 1) AS fraud_total,
         count(*) FILTER (WHERE flagged AND fraud_bool = 1) AS fraud_caught
  FROM flg)
SELECT applications, flagged, coalesce(flagged / nullif(applications, 0), 0.0) AS flag_rate,
       fraud_total, fraud_caught, coalesce(fraud_caught / nullif(flagged, 0), 0.0) AS precision,
       coalesce(fraud_caught / nullif(fraud_total, 0), 0.0) AS recall
FROM k"""

RISK_TIER_SUMMARY_SQL = FEATURES_WITH + FLAGGED_CTE + """,
t AS (
  SELECT CASE WHEN risk_anomaly_score <= q50 THEN 'Low' WHEN risk_anomaly_score <= q90 THEN 'Medium'
              ELSE 'High' END AS tier, risk_anomaly_score, fraud_bool FROM flg),
tiers AS (SELECT * FROM (VALUES ('Low', 1), ('Medium', 2), ('High', 3)) AS v(tier, ord))
SELECT tiers.tier, count(t.tier) AS applications,
       coalesce(count(t.tier) / nullif((SELECT count(*) FROM feat), 0), 0.0) AS share,
       count(*) FILTER (WHERE t.fraud_bool = 1) AS fraud, avg(t.risk_anomaly_score) AS mean_score
FROM tiers LEFT JOIN t ON t.tier = tiers.tier
GROUP BY tiers.tier, tiers.ord ORDER BY tiers.ord"""

SCORE_MEAN_BY_FLAG_SQL = FEATURES_WITH + FLAGGED_CTE + """
SELECT flagged, v.feature, count(*) AS rows, avg(v.value) AS mean_value
FROM flg, LATERAL (VALUES ('session_velocity_score', session_velocity_score),
  ('device_reuse_score', device_reuse_score), ('address_stability_score', address_stability_score),
  ('identity_consistency_score', identity_consistency_score), ('geographic_risk_score', geographic_risk_score),
  ('financial_risk_score', financial_risk_score), ('risk_anomaly_score', risk_anomaly_score)) AS v(feature, value)
GROUP BY flagged, v.feature"""

TOP_FLAGGED_APPLICATIONS_SQL = FEATURES_WITH + FLAGGED_CTE + """
SELECT (row_number() OVER (ORDER BY risk_anomaly_score DESC, row_id ASC))::INT AS position, row_id,
       session_velocity_score, device_reuse_score, address_stability_score, identity_consistency_score,
       geographic_risk_score, financial_risk_score, risk_anomaly_score, fraud_bool, device_id, applied_at
FROM flg WHERE flagged
ORDER BY risk_anomaly_score DESC, row_id ASC LIMIT 300"""

# Sixty equal-width bins between the composite's min and max; the maximum falls in the last bin.
SCORE_HISTOGRAM_SQL = FEATURES_WITH + """,
r AS (SELECT min(risk_anomaly_score) AS lo, max(risk_anomaly_score) AS hi,
             (max(risk_anomaly_score) - min(risk_anomaly_score)) / 60 AS w FROM feat),
b AS (
  SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((risk_anomaly_score - lo) / w), 59) END::INT AS bin, fraud_bool
  FROM feat CROSS JOIN r),
c AS (SELECT bin, count(*) AS rows, count(*) FILTER (WHERE fraud_bool = 1) AS fraud_rows FROM b GROUP BY bin)
SELECT g.bin::INT AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
       coalesce(c.rows, 0) AS rows, coalesce(c.fraud_rows, 0) AS fraud_rows
FROM r CROSS JOIN range(60) AS g(bin) LEFT JOIN c ON c.bin = g.bin"""

# Current review per row_id: greatest reviewed_at, then greatest review_id; decisions upper-cased and trimmed.
LATEST_REVIEW_DECISION_SQL = r"""
WITH rv AS (
  SELECT *, upper(regexp_replace(decision, '^\s+|\s+$', '', 'g')) AS dec FROM analyst_reviews),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY reviewed_at DESC, review_id DESC) AS rn
                 FROM rv) WHERE rn = 1),
agg AS (SELECT row_id, count(*) AS n_reviews, count(DISTINCT dec) > 1 AS decision_changed FROM rv GROUP BY row_id)
SELECT cur.row_id, review_id, dec AS decision, reviewed_by, reviewed_at, notes, n_reviews, decision_changed
FROM cur JOIN agg USING (row_id)"""

# Flagged rows without any review, ranked by composite descending, then row_id.
ANALYST_CASE_QUEUE_SQL = FEATURES_WITH + FLAGGED_CTE + """
SELECT row_number() OVER (ORDER BY risk_anomaly_score DESC, row_id ASC) AS queue_rank, row_id, risk_anomaly_score,
       device_id, applied_at
FROM flg WHERE flagged AND NOT EXISTS (SELECT 1 FROM analyst_reviews r WHERE r.row_id = flg.row_id)"""

# Flagged rows with a review, their current decision and how many kept rows share it.
REVIEWED_CASE_OUTCOMES_SQL = FEATURES_WITH + FLAGGED_CTE + r""",
rv AS (SELECT *, upper(regexp_replace(decision, '^\s+|\s+$', '', 'g')) AS dec FROM analyst_reviews),
latest AS (
  SELECT row_id, dec AS decision, count(*) OVER (PARTITION BY row_id) AS n_reviews,
         row_number() OVER (PARTITION BY row_id ORDER BY reviewed_at DESC, review_id DESC) AS rn
  FROM rv),
kept AS (
  SELECT flg.row_id, flg.risk_anomaly_score, flg.fraud_bool, latest.decision, latest.n_reviews
  FROM flg JOIN latest ON latest.row_id = flg.row_id AND latest.rn = 1 WHERE flg.flagged)
SELECT *, count(*) OVER (PARTITION BY decision) AS decision_count FROM kept"""

# Sample Pearson correlation of every ordered pair of the seven scores; null for a constant variable.
SCORE_CORRELATION_MATRIX_SQL = FEATURES_WITH + """,
long AS (
  SELECT row_id, v.name, v.value FROM feat, LATERAL (VALUES ('session_velocity_score', session_velocity_score),
    ('device_reuse_score', device_reuse_score), ('address_stability_score', address_stability_score),
    ('identity_consistency_score', identity_consistency_score), ('geographic_risk_score', geographic_risk_score),
    ('financial_risk_score', financial_risk_score), ('risk_anomaly_score', risk_anomaly_score)) AS v(name, value)),
pairs AS (SELECT a.name AS x, b.name AS y, a.value AS xv, b.value AS yv FROM long a JOIN long b USING (row_id))
SELECT x, y, CASE WHEN stddev_samp(xv) > 0 AND stddev_samp(yv) > 0 THEN
         CASE WHEN x = y THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(xv, yv))) END END AS corr
FROM pairs GROUP BY x, y"""
