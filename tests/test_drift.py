"""PSI, KS p-value and severity on hand-made samples."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators.drift import drift_status, psi_against_edges, reference_edges
from kestrel.operators.ordered import kolmogorov_pvalue
from kestrel.plans.drift import drift_rows


def _values(spark, ref, live):
    rows = [("f", "ref", float(v)) for v in ref] + [("f", "live", float(v)) for v in live]
    return spark.createDataFrame(rows, "feature string, side string, value double")


def _psi(spark, ref, live):
    values = _values(spark, ref, live)
    edges = reference_edges(values.where(F.col("side") == "ref"), ["feature"], "value")
    out = psi_against_edges(values, edges, ["feature"], "side", "value").collect()
    return out[0].psi if out else None


def test_identical_samples_have_small_psi(spark):
    rng = np.random.default_rng(0)
    assert _psi(spark, rng.normal(.5, .1, 5000), rng.normal(.5, .1, 5000)) < 0.10


def test_shifted_sample_has_large_psi(spark):
    rng = np.random.default_rng(1)
    ref = np.clip(rng.normal(.4, .1, 3000), 0, 1)
    live = np.clip(ref + rng.normal(.2, .05, 3000), 0, 1)
    assert _psi(spark, ref, live) > 0.25


def test_fully_separated_live_gives_no_row(spark):
    rng = np.random.default_rng(2)
    assert _psi(spark, rng.normal(.1, .02, 1000), rng.normal(.9, .02, 1000)) is None


def test_empty_live_gives_no_row(spark):
    assert _psi(spark, np.linspace(.1, .5, 100), []) is None


def test_constant_reference_gives_zero(spark):
    assert _psi(spark, [.5] * 100, [.5, .5, .6, .4]) == 0.0


def test_psi_matches_numpy_definition(spark):
    rng = np.random.default_rng(3)
    ref, live = rng.normal(0, 1, 800), rng.normal(.3, 1.2, 600)
    edges = np.unique(np.percentile(ref, np.arange(0, 101, 10)))
    r = np.histogram(ref, edges)[0] / np.histogram(ref, edges)[0].sum()
    lv = np.histogram(live, edges)[0] / np.histogram(live, edges)[0].sum()
    r, lv = np.maximum(r, 1e-6), np.maximum(lv, 1e-6)
    assert _psi(spark, ref, live) == pytest.approx(float(np.sum((lv - r) * np.log(lv / r))))


def _q(t):
    return 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * t * t) for k in range(1, 101))


@pytest.mark.parametrize("d,n1,n2", [(0.05, 1000, 800), (0.2, 100, 90), (0.01, 50, 50), (0.5, 30, 40)])
def test_kolmogorov_pvalue_series(spark, d, n1, n2):
    got = spark.range(1).select(kolmogorov_pvalue(F.lit(d), F.lit(float(n1)), F.lit(float(n2))).alias("p")).first().p
    t = d * math.sqrt(n1 * n2 / (n1 + n2))
    want = 1.0 if t < 0.2 else min(1.0, max(0.0, _q(t)))
    assert got == pytest.approx(want, abs=1e-12)


@pytest.mark.parametrize("psi,p,status", [(.02, .5, "OK"), (.15, .5, "WARNING"), (.30, .5, "ALERT"),
                                          (.10, .5, "WARNING"), (.25, .5, "ALERT"), (.02, .01, "ALERT"),
                                          (.15, .01, "WARNING")])
def test_severity(spark, psi, p, status):
    got = spark.range(1).select(drift_status(F.lit(psi), F.lit(p)).alias("s")).first().s
    assert got == status


def test_drift_report_flags_low_sample(spark):
    rng = np.random.default_rng(4)
    rows = drift_rows(_values(spark, rng.random(1000), rng.random(100))).collect()
    assert rows[0].sample_size_warning and rows[0].live_rows == 100


def test_live_values_outside_few_edges_give_no_row(spark):
    from kestrel.operators.drift import psi_against_edges

    edges = spark.createDataFrame([("a", [1.0]), ("b", [1.0]), ("c", [1.0, 2.0])], "feature string, edges array<double>")
    rows = [(f, "ref", 1.0) for f in "abc"] + [("a", "live", 1.0), ("b", "live", 5.0), ("c", "live", 1.5)]
    values = spark.createDataFrame(rows, "feature string, side string, value double")
    found = {r["feature"]: r["psi"] for r in psi_against_edges(values, edges, ["feature"], "side", "value").collect()}
    assert found == {"a": 0.0, "c": 0.0}
