"""Latency histograms, alert holds and silences on made-up request logs (invented for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.plans import service


def test_histogram_quantile_interpolates_inside_bucket(spark):
    counts = [0, 0, 1, 3, 4, 4, 4, 4, 4, 4, 4]
    df = spark.createDataFrame([(counts,)], "c array<long>")
    p50, p95 = df.select(service.histogram_quantile(0.5, F.col("c")), service.histogram_quantile(0.95, F.col("c"))).first()
    # rank 2 falls in (20, 30] between counts 1 and 3; rank 3.8 in (30, 50] between 3 and 4.
    assert p50 == pytest.approx(25.0)
    assert p95 == pytest.approx(30 + 20 * 0.8)
    top = spark.createDataFrame([([0] * 10 + [5],)], "c array<long>")
    assert top.select(service.histogram_quantile(0.99, F.col("c"))).first()[0] == 1000.0


def _log(spark, rows, tmp_path):
    df = spark.createDataFrame(rows, "request_id long, requested_at timestamp, logged_at timestamp, "
                                     "applicant_key string, endpoint string, model_version string, "
                                     "rollout_stage_pct int, latency_ms double, status_code int")
    df.write.parquet(str(tmp_path / "scoring_requests.parquet"))
    return str(tmp_path)


def test_silence_gaps_equal_brute_force(spark, tmp_path):
    t0 = dt.datetime(2026, 1, 1)
    offsets = [0, 30, 59, 61, 700, 701, 701, 2000, 2599, 3199.5]
    rows = [(i, t0 + dt.timedelta(seconds=s), t0, "AP-1", "/score", "champion-v3", 10, 10.0, 200)
            for i, s in enumerate(offsets)]
    folder = _log(spark, rows, tmp_path)
    got = [(r.silence_start, r.gap_s) for r in service.traffic_silence_alert(spark, folder).orderBy("silence_start").collect()]
    distinct = sorted(set(offsets))
    want = [(t0 + dt.timedelta(seconds=a), b - a) for a, b in zip(distinct, distinct[1:]) if b - a >= 600]
    assert [(a, pytest.approx(b)) for a, b in want] == got


def test_latency_alert_needs_the_hold(spark, tmp_path):
    t0 = dt.datetime(2026, 1, 1, 10, 0, 30)
    rows = []
    # One slow request per minute for 3 minutes, then fast traffic.
    for m in range(3):
        rows.append((m, t0 + dt.timedelta(minutes=m), t0, "AP-1", "/score", "champion-v3", 10, 250.0, 200))
    for m in range(3, 20):
        rows.append((m, t0 + dt.timedelta(minutes=m), t0, "AP-1", "/score", "champion-v3", 10, 10.0, 200))
    folder = _log(spark, rows, tmp_path)
    alerts = {r.rule: r for r in service.latency_alert_windows(spark, folder).collect()}
    crit = alerts["latency_critical"]
    high = alerts["latency_high"]
    assert crit.fired_at == dt.datetime(2026, 1, 1, 10, 2)
    assert high.fired_at == dt.datetime(2026, 1, 1, 10, 3)
    assert crit.resolved_at == high.resolved_at
