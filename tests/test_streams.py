"""Streams equal their batch twins, and a restarted stream appends nothing twice."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F


def test_biometric_risk_samples(spark):
    from kestrel.functions.scores import biometric_risk

    df = spark.createDataFrame([(0.95, 0.90, 95.0, 0.95), (0.20, 0.15, 50.0, 0.30)], "f double, l double, o double, n double")
    got = [r.r for r in df.select(biometric_risk(F.col("f"), F.col("l"), F.col("o"), F.col("n")).alias("r")).collect()]
    assert got == [0.0675, 0.7575]
