"""Reference SQL of the device history."""

from kestrel.plans.features_sql import LATEST_ORDER

DEVICE_HISTORY_FEATURES_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY {LATEST_ORDER}) AS place FROM applications
), cur AS (SELECT row_id, device_id, applied_at, fraud_bool FROM ranked WHERE place = 1)
SELECT a.row_id, a.device_id,
  count(b.row_id) FILTER (b.applied_at >= a.applied_at - INTERVAL 6 HOUR) AS prior_6h,
  count(b.row_id) FILTER (b.applied_at >= a.applied_at - INTERVAL 24 HOUR) AS prior_24h,
  count(b.row_id) FILTER (b.applied_at >= a.applied_at - INTERVAL 28 DAY) AS prior_4w,
  count(b.row_id) FILTER (b.fraud_bool = 1 AND b.applied_at >= a.applied_at - INTERVAL 56 DAY) AS prior_fraud_8w,
  epoch_us(a.applied_at) / 3.6e9 - epoch_us(max(b.applied_at)) / 3.6e9 AS hours_since_previous
FROM cur a LEFT JOIN cur b ON a.device_id = b.device_id AND b.applied_at < a.applied_at
GROUP BY a.row_id, a.device_id, a.applied_at
"""
