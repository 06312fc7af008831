"""Reference SQL (DuckDB dialect) stating what the feature jobs return.

Tests run these over the same parquet tables registered as views and compare
them with the Spark jobs. They are plain, single-machine statements of the
semantics, not the distributed plan.
"""

# Latest line per row_id; equal times fall back to the greatest content (null lowest).
LATEST_ORDER = "ingested_at DESC, row_id DESC NULLS LAST, dataset DESC NULLS LAST, device_id DESC NULLS LAST, applied_at DESC NULLS LAST, velocity_6h DESC NULLS LAST, velocity_24h DESC NULLS LAST, velocity_4w DESC NULLS LAST, device_distinct_emails_8w DESC NULLS LAST, device_fraud_count DESC NULLS LAST, prev_address_months_count DESC NULLS LAST, current_address_months_count DESC NULLS LAST, bank_months_count DESC NULLS LAST, session_length_in_minutes DESC NULLS LAST, name_email_similarity DESC NULLS LAST, phone_home_valid DESC NULLS LAST, phone_mobile_valid DESC NULLS LAST, foreign_request DESC NULLS LAST, source DESC NULLS LAST, income DESC NULLS LAST, credit_risk_score DESC NULLS LAST, proposed_credit_limit DESC NULLS LAST, customer_age DESC NULLS LAST, employment_status DESC NULLS LAST, housing_status DESC NULLS LAST, payment_type DESC NULLS LAST, email_is_free DESC NULLS LAST, device_os DESC NULLS LAST, user_agent DESC NULLS LAST, fraud_bool DESC NULLS LAST"

CURRENT_APPLICATIONS_CTE = f"""
cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY {LATEST_ORDER}) AS _rn
    FROM applications) WHERE _rn = 1
)"""

# Sentinel statistics: count of -1 and the median of the other non-null values.
SENTINEL_STATS_CTE = """
sstats AS (
  SELECT
    sum(CASE WHEN prev_address_months_count = -1 THEN 1 ELSE 0 END) AS n_prev,
    quantile_cont(prev_address_months_count, 0.5) FILTER (WHERE prev_address_months_count <> -1) AS m_prev,
    sum(CASE WHEN current_address_months_count = -1 THEN 1 ELSE 0 END) AS n_cur,
    quantile_cont(current_address_months_count, 0.5) FILTER (WHERE current_address_months_count <> -1) AS m_cur,
    sum(CASE WHEN bank_months_count = -1 THEN 1 ELSE 0 END) AS n_bank,
    quantile_cont(bank_months_count, 0.5) FILTER (WHERE bank_months_count <> -1) AS m_bank,
    sum(CASE WHEN session_length_in_minutes = -1 THEN 1 ELSE 0 END) AS n_sess,
    quantile_cont(session_length_in_minutes, 0.5) FILTER (WHERE session_length_in_minutes <> -1 AND NOT session_length_in_minutes::VARCHAR ILIKE 'nan') AS m_sess,
    sum(CASE WHEN device_distinct_emails_8w = -1 THEN 1 ELSE 0 END) AS n_dev,
    quantile_cont(device_distinct_emails_8w, 0.5) FILTER (WHERE device_distinct_emails_8w <> -1) AS m_dev
  FROM cur
)"""

IMPUTED_CTE = """
imp AS (
  SELECT cur.row_id,
    CASE WHEN n_prev > 0 AND (prev_address_months_count IS NULL OR prev_address_months_count = -1) THEN m_prev ELSE prev_address_months_count END::DOUBLE AS prev_address_months_count,
    CASE WHEN n_cur > 0 AND (current_address_months_count IS NULL OR current_address_months_count = -1) THEN m_cur ELSE current_address_months_count END::DOUBLE AS current_address_months_count,
    CASE WHEN n_bank > 0 AND (bank_months_count IS NULL OR bank_months_count = -1) THEN m_bank ELSE bank_months_count END::DOUBLE AS bank_months_count,
    CASE WHEN n_sess > 0 AND (session_length_in_minutes IS NULL OR session_length_in_minutes = -1) THEN m_sess ELSE session_length_in_minutes END::DOUBLE AS session_length_in_minutes,
    CASE WHEN n_dev > 0 AND (device_distinct_emails_8w IS NULL OR device_distinct_emails_8w = -1) THEN m_dev ELSE device_distinct_emails_8w END::DOUBLE AS device_distinct_emails_8w
  FROM cur CROSS JOIN sstats
)"""


def nn(expr: str) -> str:
    """NaN read as null (tested on the text form: parquet NaN can escape isnan)."""
    return f"(CASE WHEN ({expr})::VARCHAR ILIKE 'nan' THEN NULL ELSE ({expr})::DOUBLE END)"


def _z(expr: str) -> str:
    """Null and NaN read as 0."""
    return f"coalesce({nn(expr)}, 0.0)"


TERMS_CTE = f"""
terms AS (
  SELECT cur.row_id, cur.fraud_bool, cur.device_id, cur.applied_at,
    0.5 * {_z('cur.velocity_6h')} + 0.3 * {_z('cur.velocity_24h')} + 0.2 * {_z('cur.velocity_4w')} AS t_s,
    {_z('imp.device_distinct_emails_8w')} + 5 * {_z('cur.device_fraud_count')} AS t_d,
    greatest({_z('imp.current_address_months_count')}, 0.0) AS t_a,
    {_z('cur.name_email_similarity')} + {_z('cur.phone_home_valid')} + {_z('cur.phone_mobile_valid')} AS t_i,
    {_z('cur.foreign_request')} + coalesce(CASE WHEN cur.source = 'TELEAPP' THEN 1.0 ELSE 0.0 END, 0.0) AS t_g,
    {_z('cur.credit_risk_score')} + {_z('cur.proposed_credit_limit')} /
      (CASE WHEN cur.income IS NULL OR cur.income::VARCHAR ILIKE 'nan' OR cur.income = 0 THEN 1.0 ELSE cur.income END) AS t_f
  FROM cur JOIN imp ON cur.row_id = imp.row_id
)"""

RANGES_CTE = """
rng AS (
  SELECT min(t_s) lo_s, max(t_s) hi_s, min(t_d) lo_d, max(t_d) hi_d, min(t_a) lo_a, max(t_a) hi_a,
         min(t_i) lo_i, max(t_i) hi_i, min(t_g) lo_g, max(t_g) hi_g, min(t_f) lo_f, max(t_f) hi_f,
         round(quantile_cont(fraud_bool, 0.5))::INT AS label_median, count(*) AS n_rows
  FROM terms
)"""


def _mm(t: str) -> str:
    return f"CASE WHEN hi_{t} = lo_{t} THEN 0.0 ELSE (t_{t} - lo_{t}) / (hi_{t} - lo_{t}) END"


SCORES_CTE = f"""
sc AS (
  SELECT row_id, device_id, applied_at, fraud_bool AS source_label,
    {_mm('s')} AS session_velocity_score, {_mm('d')} AS device_reuse_score,
    {_mm('a')} AS address_stability_score, {_mm('i')} AS identity_consistency_score,
    {_mm('g')} AS geographic_risk_score, {_mm('f')} AS financial_risk_score,
    coalesce(fraud_bool, label_median)::INT AS fraud_bool
  FROM terms CROSS JOIN rng
),
feat AS (
  SELECT *, 0.25 * session_velocity_score + 0.20 * device_reuse_score + 0.15 * (1 - address_stability_score)
          + 0.15 * (1 - identity_consistency_score) + 0.10 * geographic_risk_score + 0.15 * financial_risk_score
          AS risk_anomaly_score
  FROM sc
)"""

FEATURES_WITH = "WITH " + ",".join([CURRENT_APPLICATIONS_CTE, SENTINEL_STATS_CTE, IMPUTED_CTE,
                                    TERMS_CTE, RANGES_CTE, SCORES_CTE])

BEHAVIORAL_FEATURE_BUILD_SQL = FEATURES_WITH + """
SELECT row_id, session_velocity_score, device_reuse_score, address_stability_score,
       identity_consistency_score, geographic_risk_score, financial_risk_score, risk_anomaly_score, fraud_bool
FROM feat"""

SENTINEL_IMPUTE_SQL = "WITH " + ",".join([CURRENT_APPLICATIONS_CTE, SENTINEL_STATS_CTE, IMPUTED_CTE]) + """
SELECT row_id, prev_address_months_count, current_address_months_count, bank_months_count,
       session_length_in_minutes, device_distinct_emails_8w FROM imp"""

FITTED_FEATURE_RANGES_SQL = "WITH " + ",".join([CURRENT_APPLICATIONS_CTE, SENTINEL_STATS_CTE, IMPUTED_CTE,
                                               TERMS_CTE, RANGES_CTE]) + """
SELECT v.score, v.lo, v.hi, n_rows AS rows, v.lo = v.hi AS constant
FROM rng, LATERAL (VALUES
  ('session_velocity_score', lo_s, hi_s), ('device_reuse_score', lo_d, hi_d),
  ('address_stability_score', lo_a, hi_a), ('identity_consistency_score', lo_i, hi_i),
  ('geographic_risk_score', lo_g, hi_g), ('financial_risk_score', lo_f, hi_f)) AS v(score, lo, hi)
"""

APPLICATIONS_LATEST_UPSERT_SQL = f"""
WITH lines AS (SELECT * FROM applications),
agg AS (
  SELECT row_id, count(*) AS line_count,
    count(DISTINCT (dataset, device_id, applied_at, velocity_6h, velocity_24h, velocity_4w,
      device_distinct_emails_8w, device_fraud_count, prev_address_months_count, current_address_months_count,
      bank_months_count, session_length_in_minutes, name_email_similarity, phone_home_valid, phone_mobile_valid,
      foreign_request, source, income, credit_risk_score, proposed_credit_limit, customer_age, employment_status,
      housing_status, payment_type, email_is_free, device_os, user_agent, fraud_bool)::VARCHAR) > 1 AS is_corrected
  FROM lines GROUP BY row_id
),
latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY {LATEST_ORDER}) AS _rn FROM lines) WHERE _rn = 1
)
SELECT latest.*, agg.line_count, agg.is_corrected FROM latest JOIN agg USING (row_id)
"""

FEATURE_AUC_REPORT_SQL = FEATURES_WITH + """,
long AS (
  SELECT f.feature, f.score, source_label AS label FROM feat,
  LATERAL (VALUES ('session_velocity_score', session_velocity_score), ('device_reuse_score', device_reuse_score),
    ('address_stability_score', address_stability_score), ('identity_consistency_score', identity_consistency_score),
    ('geographic_risk_score', geographic_risk_score), ('financial_risk_score', financial_risk_score),
    ('risk_anomaly_score', risk_anomaly_score)) AS f(feature, score)
  WHERE source_label IS NOT NULL
),
ranked AS (
  SELECT feature, label, rank() OVER (PARTITION BY feature ORDER BY score) AS r_min,
         count(*) OVER (PARTITION BY feature, score) AS n_tie FROM long
),
auc AS (
  SELECT feature, sum(label) AS n_pos, sum(1 - label) AS n_neg,
    (sum(CASE WHEN label = 1 THEN r_min + (n_tie - 1) / 2.0 ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
      / nullif(sum(label) * sum(1 - label), 0)::DOUBLE AS auc
  FROM ranked GROUP BY feature
)
SELECT feature, auc, n_pos, n_neg, rank() OVER (ORDER BY auc DESC NULLS LAST)::INT AS rank_desc FROM auc
"""
