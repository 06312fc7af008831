"""Exact order statistics: brute-force equality and partition independence."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators.ordered import auc_by, ks_by, percentiles, roc_points, running_sums


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("parts", [1, 4, 13])
def test_running_sums_match_cumsum_in_any_partitioning(spark, parts):
    rng = np.random.default_rng(1)
    rows = [(g, int(i), float(v)) for i, (g, v) in enumerate(zip(rng.choice(["a", "b"], 300), rng.random(300)))]
    df = spark.createDataFrame(rows, "g string, k long, v double")
    got = {(r.g, r.k): r.cum_v for r in running_sums(df, ["g"], ["k"], ["v"], num_partitions=parts).collect()}
    for g in ["a", "b"]:
        sub = sorted((k, v) for gg, k, v in rows if gg == g)
        total = 0.0
        for k, v in sub:
            total += v
            assert got[(g, k)] == pytest.approx(total)


def test_percentiles_equal_numpy_linear(spark):
    rng = np.random.default_rng(2)
    values = np.round(rng.normal(size=501), 2)  # ties on purpose
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double")
    probs = [0.0, 0.1, 0.5, 0.95, 0.99, 1.0]
    got = {r.p: r.pct_value for r in percentiles(df, [], "x", probs).collect()}
    for p in probs:
        assert got[p] == pytest.approx(np.percentile(values, p * 100))


def test_auc_with_ties_equals_pairwise_count(spark):
    scores = [0.1, 0.4, 0.4, 0.4, 0.8, 0.9, 0.35, 0.35, 0.7]
    labels = [0, 1, 0, 1, 1, 0, 0, 1, None]
    df = spark.createDataFrame(list(zip(scores, labels)), "s double, y int")
    row = auc_by(df, [], "s", "y").first()
    known = [(s, y) for s, y in zip(scores, labels) if y is not None]
    assert row.auc == pytest.approx(_brute_auc(*zip(*known)))
    flipped = spark.createDataFrame([(s, 1 - y) for s, y in known], "s double, y int")
    assert auc_by(flipped, [], "s", "y").first().auc == pytest.approx(1 - row.auc)


def test_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, y int")
    assert auc_by(df, [], "s", "y").first().auc is None


def test_roc_points_area_equals_auc(spark):
    rng = np.random.default_rng(3)
    s = np.round(rng.random(200), 1)
    y = (rng.random(200) < s).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "s double, y int")
    pts = sorted(((r.fpr, r.tpr) for r in roc_points(df, [], "s", "y").collect()))
    area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    assert area == pytest.approx(_brute_auc(s.tolist(), y.tolist()))


def test_ks_statistic_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    a = np.round(rng.normal(size=120), 1)
    b = np.round(rng.normal(0.3, size=90), 1)
    rows = [("f", "ref", float(v)) for v in a] + [("f", "live", float(v)) for v in b]
    df = spark.createDataFrame(rows, "feature string, side string, value double")
    got = ks_by(df, ["feature"], "value", "side").first().ks_statistic
    grid = np.union1d(a, b)
    want = max(abs((a <= x).mean() - (b <= x).mean()) for x in grid)
    assert got == pytest.approx(want)


def test_running_sums_and_percentiles_shuffle_no_values_by_group(spark):
    rows = spark.range(20_000).selectExpr("id % 2 as g", "id as k", "1 as v", "cast(id as double) as x")
    sums = running_sums(rows, ["g"], ["k"], ["v"], num_partitions=8)
    assert "SortMergeJoin" not in sums._jdf.queryExecution().sparkPlan().toString()
    assert {r["g"]: r["top"] for r in sums.groupBy("g").agg(F.max("cum_v").alias("top")).collect()} == {0: 10_000, 1: 10_000}
    assert {r["g"]: r["pct_value"] for r in percentiles(rows, ["g"], "x", [0.5]).collect()} == {0: 9_999.0, 1: 10_000.0}
