"""Streams with an hour of memory: any split of the input in order of arrival gives the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from kestrel.plans import drift
from kestrel.sources.tables import read_table
from kestrel.streaming import rolling

HOUR, MINUTE = timedelta(hours=1), timedelta(minutes=1)


@pytest.fixture(scope="module")
def split_runs(spark, sf0001, tmp_path_factory):
    """Runs a job over the event table arriving in three deliveries; returns the last run's rows."""
    events = read_table(spark, sf0001, "onboarding_events").cache()
    borders = [events.agg(F.expr(f"percentile_approx(offset_id, {p})")).first()[0] for p in (0.3, 0.6, 1.0)]

    def run(job, **tables):
        folder, before = tmp_path_factory.mktemp("split"), -1
        for name in tables.get("also", ()):
            read_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
        for border in borders:
            events.where(F.col("offset_id").between(before + 1, border)).coalesce(1) \
                .write.mode("append").parquet(f"{folder}/onboarding_events.parquet")
            out, before = job(spark, str(folder), f"{folder}/sink"), border
        return out
    return run


def as_set(rows):
    return {tuple(r) for r in rows.collect()}


def test_copies(spark, sf0001, split_runs):
    groups = defaultdict(list)
    for r in read_table(spark, sf0001, "onboarding_events").collect():
        groups[r["msg_key"], r["payload"], r["produced_at"]].append((r["offset_id"], r["received_at"]))
    want = {(*min(copies), key, produced, len(copies)) for (key, _, produced), copies in groups.items()}
    assert as_set(rolling.stream_redelivery_dedupe(spark, sf0001)) == want
    assert as_set(split_runs(rolling.stream_redelivery_dedupe)) == want


def test_state_holds_an_hour(spark, sf0001, tmp_path):
    stream = rolling.RollingStream(spark, str(tmp_path), rolling.count_copies)
    rolling.stream_redelivery_dedupe(spark, sf0001, str(tmp_path))
    first, last = stream.open().agg(F.min("received_at"), F.max("received_at")).first()
    assert last - first <= HOUR


def test_daily_drift(spark, sf0001, split_runs):
    def rounded(rows):
        return {(r["day"], r["feature"], r["live_rows"], round(r["psi"], 9), r["status"]) for r in rows.collect()}

    whole = rounded(drift.continuous_score_drift(spark, sf0001))
    assert whole and whole == rounded(split_runs(drift.continuous_score_drift, also=["applications"]))
