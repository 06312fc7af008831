"""Reference SQL (DuckDB dialect) stating what the raw-file and feature-table gates return.

Tests run these over the same parquet tables and compare them with the jobs.
"""

from kestrel.plans.features_sql import FEATURES_WITH

# The ten critical columns of a raw application line.
CRITICAL = ["velocity_6h", "velocity_24h", "velocity_4w", "device_distinct_emails_8w", "device_fraud_count",
            "current_address_months_count", "name_email_similarity", "credit_risk_score", "proposed_credit_limit",
            "income"]

# Plausible bounds of raw columns; a breach only warns.
RAW_BOUNDS = [("velocity_6h", 0, 50000), ("velocity_24h", 0, 50000), ("velocity_4w", 0, 50000),
              ("device_fraud_count", 0, 1000), ("name_email_similarity", 0, 1), ("phone_home_valid", 0, 1),
              ("phone_mobile_valid", 0, 1), ("foreign_request", 0, 1), ("income", 0, 10),
              ("credit_risk_score", -500, 1000), ("proposed_credit_limit", 0, 100000), ("fraud_bool", 0, 1)]

FEATURE_COLUMNS = ["row_id", "session_velocity_score", "device_reuse_score", "address_stability_score",
                   "identity_consistency_score", "geographic_risk_score", "financial_risk_score",
                   "risk_anomaly_score", "fraud_bool"]


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}::DOUBLE))"


def _valid(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}::DOUBLE))"


def _pre_gate() -> str:
    stats = ["count(*) AS n"]
    stats += [f"count(*) FILTER (WHERE {_missing(c)}) AS null_{c}" for c in CRITICAL]
    for c, lo, hi in RAW_BOUNDS:
        stats.append(f"count(*) FILTER (WHERE {_valid(c)} AND {c}::DOUBLE < {lo}) AS below_{c}")
        stats.append(f"count(*) FILTER (WHERE {_valid(c)} AND {c}::DOUBLE > {hi}) AS above_{c}")
    parts = [f"SELECT 'required' AS check, '{c}' AS column_name, n AS n_rows, 0::BIGINT AS n_bad, "
             f"NULL::BIGINT AS n_below, NULL::BIGINT AS n_above, NULL::DOUBLE AS rate, 'PASS' AS status FROM s"
             for c in CRITICAL]
    parts += [f"SELECT 'null_rate', '{c}', n, null_{c}, NULL, NULL, null_{c} / n, "
              f"CASE WHEN n > 0 AND null_{c} / n <= 0.01 THEN 'PASS' ELSE 'FAIL' END FROM s" for c in CRITICAL]
    parts += [f"SELECT 'range', '{c}', n, below_{c} + above_{c}, below_{c}, above_{c}, NULL, "
              f"CASE WHEN below_{c} + above_{c} > 0 THEN 'WARN' ELSE 'PASS' END FROM s" for c, _, _ in RAW_BOUNDS]
    return f"WITH s AS (SELECT {', '.join(stats)} FROM applications)\n" + "\nUNION ALL ".join(parts)


def _feature_gate() -> str:
    bounded = FEATURE_COLUMNS[1:]
    stats = ["count(*) AS n"]
    stats += [f"count(*) FILTER (WHERE {_missing(c)}) AS null_{c}" for c in FEATURE_COLUMNS]
    stats += [f"count(*) FILTER (WHERE {_valid(c)} AND ({c} < 0 OR {c} > 1)) AS out_{c}" for c in bounded]
    parts = [f"SELECT 'schema' AS check, '*' AS column_name, n AS n_rows, {len(FEATURE_COLUMNS)}::BIGINT AS n_bad, "
             f"NULL::DOUBLE AS rate, 'PASS' AS status FROM s"]
    parts += [f"SELECT 'null_rate', '{c}', n, null_{c}, null_{c} / n, "
              f"CASE WHEN n > 0 AND null_{c} / n <= 0.01 THEN 'PASS' ELSE 'FAIL' END FROM s" for c in FEATURE_COLUMNS]
    parts += [f"SELECT 'range', '{c}', n, out_{c}, NULL, CASE WHEN out_{c} = 0 THEN 'PASS' ELSE 'FAIL' END FROM s"
              for c in bounded]
    body = "\nUNION ALL ".join(parts)
    return (FEATURES_WITH + f""",
s AS (SELECT {', '.join(stats)} FROM feat),
rep AS ({body})
SELECT * FROM rep
UNION ALL
SELECT 'verdict', '*', max(n_rows), count(*) FILTER (WHERE status = 'FAIL'), NULL,
       CASE WHEN count(*) FILTER (WHERE status = 'FAIL') > 0 THEN 'FAIL' ELSE 'PASS' END FROM rep""")


PRE_INGESTION_GATE_SQL = _pre_gate()
FEATURE_QUALITY_GATE_SQL = _feature_gate()
