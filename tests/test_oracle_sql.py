"""Jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from compare import compare, duck
from kestrel.plans import (
    cases, cases_sql, drift, drift_sql, features, features_sql, identity, identity_sql, models, models_sql, quality,
    quality_sql, service, service_sql,
)
from kestrel.streaming import events_sql, rolling

CASES = [
    ("applications_latest_upsert", features.applications_latest_upsert, features_sql.APPLICATIONS_LATEST_UPSERT_SQL),
    ("sentinel_impute", features.sentinel_impute, features_sql.SENTINEL_IMPUTE_SQL),
    ("behavioral_feature_build", features.behavioral_feature_build, features_sql.BEHAVIORAL_FEATURE_BUILD_SQL),
    ("fitted_feature_ranges", features.fitted_feature_ranges, features_sql.FITTED_FEATURE_RANGES_SQL),
    ("feature_auc_report", features.feature_auc_report, features_sql.FEATURE_AUC_REPORT_SQL),
    ("kpi_summary", cases.kpi_summary, cases_sql.KPI_SUMMARY_SQL),
    ("risk_tier_summary", cases.risk_tier_summary, cases_sql.RISK_TIER_SUMMARY_SQL),
    ("score_mean_by_flag", cases.score_mean_by_flag, cases_sql.SCORE_MEAN_BY_FLAG_SQL),
    ("top_flagged_applications", cases.top_flagged_applications, cases_sql.TOP_FLAGGED_APPLICATIONS_SQL),
    ("score_histogram", cases.score_histogram, cases_sql.SCORE_HISTOGRAM_SQL),
    ("latest_review_decision", cases.latest_review_decision, cases_sql.LATEST_REVIEW_DECISION_SQL),
    ("daily_service_health", service.daily_service_health, service_sql.DAILY_SERVICE_HEALTH_SQL),
    ("traffic_silence_alert", service.traffic_silence_alert, service_sql.TRAFFIC_SILENCE_ALERT_SQL),
    ("biometric_threshold_rates", identity.biometric_threshold_rates, identity_sql.BIOMETRIC_THRESHOLD_RATES_SQL),
    ("biometric_go_no_go", identity.biometric_go_no_go, identity_sql.BIOMETRIC_GO_NO_GO_SQL),
    ("drift_history_feed", drift.drift_history_feed, drift_sql.DRIFT_HISTORY_FEED_SQL),
    ("retrain_trigger", drift.retrain_trigger, drift_sql.RETRAIN_TRIGGER_SQL),
    ("latest_drift_gauges", drift.latest_drift_gauges, drift_sql.LATEST_DRIFT_GAUGES_SQL),
    ("analyst_case_queue", cases.analyst_case_queue, cases_sql.ANALYST_CASE_QUEUE_SQL),
    ("reviewed_case_outcomes", cases.reviewed_case_outcomes, cases_sql.REVIEWED_CASE_OUTCOMES_SQL),
    ("score_correlation_matrix", cases.score_correlation_matrix, cases_sql.SCORE_CORRELATION_MATRIX_SQL),
    ("holdout_split", models.holdout_split, models_sql.HOLDOUT_SPLIT_SQL),
    ("component_table_normalize", identity.component_table_normalize, identity_sql.COMPONENT_TABLE_NORMALIZE_SQL),
    ("liveness_table_normalize", identity.liveness_table_normalize, identity_sql.LIVENESS_TABLE_NORMALIZE_SQL),
    ("component_roc_curve", identity.component_roc_curve, identity_sql.COMPONENT_ROC_CURVE_SQL),
    ("late_event_accounting", service.late_event_accounting, service_sql.LATE_EVENT_ACCOUNTING_SQL),
    ("stream_redelivery_dedupe", rolling.stream_redelivery_dedupe, events_sql.STREAM_REDELIVERY_DEDUPE_SQL),
    ("drift_alert_lines", drift.drift_alert_lines, drift_sql.DRIFT_ALERT_LINES_SQL),
    ("pre_ingestion_gate", quality.pre_ingestion_gate, quality_sql.PRE_INGESTION_GATE_SQL),
    ("feature_quality_gate", quality.feature_quality_gate, quality_sql.FEATURE_QUALITY_GATE_SQL),
    ("drift_alert_persistence", drift.drift_alert_persistence, drift_sql.DRIFT_ALERT_PERSISTENCE_SQL),
    ("rollout_stage_gate", service.rollout_stage_gate, service_sql.ROLLOUT_STAGE_GATE_SQL),
    ("canary_traffic_split", service.canary_traffic_split, service_sql.CANARY_TRAFFIC_SPLIT_SQL),
    ("latency_window_quantiles", service.latency_window_quantiles, service_sql.LATENCY_WINDOW_QUANTILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_equals_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    ok, detail = compare(job(spark, folder), duck(folder), sql)
    assert ok, detail
