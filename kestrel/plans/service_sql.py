"""Reference SQL (DuckDB dialect) stating what the service-health jobs return.

Tests run these over the same parquet tables and compare them with the jobs.
"""

# Per UTC day, model version and endpoint; a request logged twice counts once.
DAILY_SERVICE_HEALTH_SQL = """
WITH r AS (SELECT DISTINCT * FROM scoring_requests)
SELECT CAST(requested_at AS DATE) AS day, model_version, endpoint, count(*) AS requests,
       count(*) FILTER (WHERE status_code >= 500) AS errors,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors,
       (count(*) FILTER (WHERE status_code >= 500))::DOUBLE / count(*) AS error_rate,
       count(*) FILTER (WHERE latency_ms IS NULL) AS timeouts,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms
FROM r GROUP BY ALL"""

# Gaps of ten minutes or more between consecutive distinct request times.
TRAFFIC_SILENCE_ALERT_SQL = """
WITH d AS (SELECT DISTINCT requested_at AS t FROM scoring_requests),
g AS (SELECT t AS silence_start, lead(t) OVER (ORDER BY t) AS silence_end FROM d)
SELECT silence_start, silence_end, (epoch_us(silence_end) - epoch_us(silence_start)) / 1e6 AS gap_s
FROM g WHERE silence_end IS NOT NULL AND epoch_us(silence_end) - epoch_us(silence_start) >= 600000000"""

# Lag of every onboarding and biometric record per stream and UTC day of production.
LATE_EVENT_ACCOUNTING_SQL = """
WITH e AS (
  SELECT 'onboarding' AS stream, produced_at, received_at FROM onboarding_events
  UNION ALL
  SELECT 'biometric', produced_at, received_at FROM biometric_events),
l AS (SELECT stream, CAST(produced_at AS DATE) AS day, (epoch_us(received_at) - epoch_us(produced_at)) / 1e6 AS lag
      FROM e)
SELECT stream, day, count(*) AS records, count(*) FILTER (WHERE lag > 3600) AS late_1h,
       count(*) FILTER (WHERE lag > 86400) AS late_1d, max(lag) AS max_lag_s, quantile_cont(lag, 0.99) AS p99_lag_s
FROM l GROUP BY ALL"""

# Candidate health per rollout stage; evaluation stops after the first failed stage.
ROLLOUT_STAGE_GATE_SQL = """
WITH r AS (SELECT DISTINCT * FROM scoring_requests),
st AS (SELECT * FROM (VALUES (10, 1), (50, 2), (100, 3)) AS v(stage_pct, ord)),
cand AS (SELECT rollout_stage_pct AS stage_pct, count(*) AS requests, quantile_cont(latency_ms, 0.95) AS p95,
                count(*) FILTER (WHERE status_code >= 500) AS errs
         FROM r WHERE model_version = 'candidate-v4' GROUP BY 1),
champ AS (SELECT rollout_stage_pct AS stage_pct, quantile_cont(latency_ms, 0.95) AS p95
          FROM r WHERE model_version = 'champion-v3' GROUP BY 1),
g AS (SELECT st.stage_pct, st.ord, coalesce(cand.requests, 0) AS requests, coalesce(cand.p95, 0.0) AS p95_ms,
             coalesce(100.0 * cand.errs / nullif(cand.requests, 0), 0.0) AS error_rate_pct,
             coalesce(champ.p95, 0.0) AS champion_p95_ms
      FROM st LEFT JOIN cand USING (stage_pct) LEFT JOIN champ USING (stage_pct)),
h AS (SELECT *, p95_ms <= 100 AND error_rate_pct <= 5 AS gate_passed FROM g)
SELECT stage_pct::INT AS stage_pct, requests, p95_ms, error_rate_pct, champion_p95_ms, gate_passed,
       coalesce(sum(CASE WHEN gate_passed THEN 0 ELSE 1 END)
                  OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS evaluated,
       bool_and(gate_passed) OVER () AS promoted
FROM h"""

# Stable bucket of the applicant number and the first stage that routes it to the candidate.
CANARY_TRAFFIC_SPLIT_SQL = """
WITH r AS (SELECT DISTINCT * FROM scoring_requests),
k AS (SELECT applicant_key, (CAST(substr(applicant_key, 4) AS BIGINT) % 100)::INT AS bucket FROM r)
SELECT applicant_key, bucket, CASE WHEN bucket < 10 THEN 10 WHEN bucket < 50 THEN 50 ELSE 100 END AS first_candidate_stage,
       count(*) AS requests
FROM k GROUP BY applicant_key, bucket"""

# Five-minute windows: cumulative latency buckets and quantiles interpolated inside the reached bucket.
LATENCY_WINDOW_QUANTILES_SQL = """
WITH r AS (SELECT DISTINCT * FROM scoring_requests WHERE latency_ms IS NOT NULL),
le AS (SELECT [5.0, 10.0, 20.0, 30.0, 50.0, 75.0, 100.0, 200.0, 500.0, 1000.0, 'inf'::DOUBLE] AS b),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, requested_at) AS window_start, latency_ms FROM r),
h AS (SELECT window_start, count(*) AS requests,
             [count(*) FILTER (WHERE latency_ms <= 5), count(*) FILTER (WHERE latency_ms <= 10),
              count(*) FILTER (WHERE latency_ms <= 20), count(*) FILTER (WHERE latency_ms <= 30),
              count(*) FILTER (WHERE latency_ms <= 50), count(*) FILTER (WHERE latency_ms <= 75),
              count(*) FILTER (WHERE latency_ms <= 100), count(*) FILTER (WHERE latency_ms <= 200),
              count(*) FILTER (WHERE latency_ms <= 500), count(*) FILTER (WHERE latency_ms <= 1000),
              count(*)] AS bucket_counts
      FROM w GROUP BY window_start),
q AS (
  SELECT h.window_start, p.q,
         min(i) FILTER (WHERE bucket_counts[i] >= p.q * requests) AS pos
  FROM h, le, (VALUES (0.5), (0.95), (0.99)) AS p(q), generate_series(1, 11) AS g(i)
  GROUP BY h.window_start, p.q),
v AS (
  SELECT q.window_start, q.q,
         CASE WHEN b[pos] = 'inf'::DOUBLE THEN 1000.0
              ELSE (CASE WHEN pos = 1 THEN 0.0 ELSE b[pos - 1] END)
                   + (b[pos] - CASE WHEN pos = 1 THEN 0.0 ELSE b[pos - 1] END)
                   * coalesce((q.q * requests - CASE WHEN pos = 1 THEN 0 ELSE bucket_counts[pos - 1] END)
                              / nullif(bucket_counts[pos] - CASE WHEN pos = 1 THEN 0 ELSE bucket_counts[pos - 1] END, 0),
                              0.0) END AS value
  FROM q JOIN h USING (window_start), le)
SELECT h.window_start, h.requests, h.bucket_counts,
       max(value) FILTER (WHERE v.q = 0.5) AS p50, max(value) FILTER (WHERE v.q = 0.95) AS p95,
       max(value) FILTER (WHERE v.q = 0.99) AS p99
FROM h JOIN v USING (window_start) GROUP BY h.window_start, h.requests, h.bucket_counts"""
