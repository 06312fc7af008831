"""Reference SQL (DuckDB dialect) stating what the drift-history jobs return.

Tests run these over the same parquet tables and compare them with the jobs.
"""

# Every history row with its run's count of flagged features and a dense rank of runs, newest first.
DRIFT_HISTORY_FEED_SQL = """
SELECT report_id, run_timestamp, feature, psi, status,
       count(*) FILTER (WHERE status IN ('ALERT', 'WARNING')) OVER (PARTITION BY run_timestamp) AS run_flagged,
       (dense_rank() OVER (ORDER BY run_timestamp DESC))::INT AS run_rank
FROM drift_reports"""

# Features with a history row whose PSI is strictly above 0.25.
RETRAIN_TRIGGER_SQL = """
SELECT feature, count(DISTINCT run_timestamp) AS n_drifted_runs, min(run_timestamp) AS first_drifted_at,
       max(run_timestamp) AS last_drifted_at, max(psi) AS max_psi
FROM drift_reports WHERE psi > 0.25 GROUP BY feature"""

# The latest run as gauges; status_ok is 1 when the upper-cased status contains OK or PASS.
LATEST_DRIFT_GAUGES_SQL = """
WITH l AS (SELECT * FROM drift_reports WHERE run_timestamp = (SELECT max(run_timestamp) FROM drift_reports))
SELECT run_timestamp, feature, m.metric, m.value
FROM l, LATERAL (VALUES ('psi', psi), ('ks_statistic', ks_statistic), ('ks_pvalue', ks_pvalue),
  ('status_ok', CASE WHEN upper(status) LIKE '%OK%' OR upper(status) LIKE '%PASS%' THEN 1.0 ELSE 0.0 END))
  AS m(metric, value)"""

# Alert lines of the newest run: WARNING before ALERT, then feature; PSI to 4 and KS p-value to 6 decimals.
DRIFT_ALERT_LINES_SQL = """
WITH l AS (SELECT * FROM drift_reports
           WHERE run_timestamp = (SELECT max(run_timestamp) FROM drift_reports) AND status IN ('ALERT', 'WARNING'))
SELECT run_timestamp, (row_number() OVER (ORDER BY status DESC, feature ASC))::INT AS line_no, feature,
       CASE WHEN status = 'ALERT' THEN '[ALERT] ' ELSE '[WARN] ' END || '`' || feature || '` -- PSI='
       || CASE WHEN psi IS NULL THEN 'null' ELSE printf('%.4f', psi) END
       || ', KS_p=' || CASE WHEN ks_pvalue IS NULL THEN 'null' ELSE printf('%.6f', ks_pvalue) END
       || ' [' || status || ']'
       || CASE WHEN sample_size_warning THEN ' _(low confidence -- small sample)_' ELSE '' END AS line
FROM l"""

# Runs of consecutive breaches (PSI > 0.25) per feature: fired at the second run, resolved at the next run after.
DRIFT_ALERT_PERSISTENCE_SQL = """
WITH r AS (
  SELECT feature, run_timestamp, psi, coalesce(psi > 0.25, false) AS breach,
         lead(run_timestamp) OVER (PARTITION BY feature ORDER BY run_timestamp) AS next_ts
  FROM drift_reports),
g AS (SELECT *, sum(CASE WHEN breach THEN 0 ELSE 1 END)
                  OVER (PARTITION BY feature ORDER BY run_timestamp ROWS UNBOUNDED PRECEDING) AS grp FROM r),
isl AS (
  SELECT feature, grp, list(run_timestamp ORDER BY run_timestamp) AS ts, count(*) AS n, max(psi) AS peak,
         arg_max(next_ts, run_timestamp) AS resolved_at
  FROM g WHERE breach GROUP BY feature, grp)
SELECT CASE WHEN feature = 'risk_anomaly_score_model' THEN 'model_drift' ELSE 'feature_drift' END AS rule, feature,
       ts[2] AS fired_at, resolved_at, n AS breached_runs, peak AS peak_psi
FROM isl WHERE n >= 2"""
