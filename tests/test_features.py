"""Sentinel imputation and min-max scores on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.operators.dedupe import content_hash, dedupe_by_content, latest_lines, merge_current
from kestrel.operators.features import impute_sentinels


def _col(spark, values, name="current_address_months_count"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"row_id long, {name} int")


def _values(df, name="current_address_months_count"):
    return [r[name] for r in df.orderBy("row_id").collect()]


def test_sentinel_replaced_by_median_of_genuine_values(spark):
    out = impute_sentinels(_col(spark, [10, 20, 30, -1, -1]), ["current_address_months_count"])
    assert _values(out) == [10.0, 20.0, 30.0, 20.0, 20.0]


def test_column_without_sentinel_keeps_nulls(spark):
    out = impute_sentinels(_col(spark, [10, None, 30]), ["current_address_months_count"])
    assert _values(out) == [10.0, None, 30.0]


def test_null_and_sentinel_both_take_the_median(spark):
    out = impute_sentinels(_col(spark, [10, None, -1, 30]), ["current_address_months_count"])
    assert _values(out) == [10.0, 20.0, 20.0, 30.0]


def test_imputation_is_idempotent(spark):
    once = impute_sentinels(_col(spark, [5, -1, 7, 100, -1, None]), ["current_address_months_count"])
    twice = impute_sentinels(once, ["current_address_months_count"])
    assert _values(once) == _values(twice)


def test_content_hash_keeps_values_apart(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), (None, "3"), ("", "3")], "a string, b string")
    hashes = [r.h for r in df.select(content_hash(["a", "b"]).alias("h")).collect()]
    assert len(set(hashes)) == 4


def test_dedupe_keeps_first_arrival_and_counts(spark):
    rows = [(1, 2, 1.0, float("nan")), (2, 1, 1.0, float("nan")), (3, 3, 2.0, None), (4, 4, 2.0, None)]
    df = spark.createDataFrame(rows, "row_id long, ingested_at long, x double, y double")
    out = {r.row_id: r.group_size for r in dedupe_by_content(df, ["x", "y"], ["ingested_at", "row_id"]).collect()}
    assert out == {2: 2, 3: 2}


def test_merge_of_batches_equals_one_merge(spark):
    rows = [(1, 1, "a"), (1, 2, "a"), (2, 1, "x"), (2, 3, "y"), (3, 5, None), (3, 5, None), (1, 4, "a")]
    df = spark.createDataFrame(rows, "row_id long, ingested_at long, v string")
    whole = latest_lines(df)
    first = latest_lines(df.where("ingested_at <= 2"))
    merged = merge_current(first, df.where("ingested_at > 2"))
    cols = ["row_id", "ingested_at", "v", "line_count", "is_corrected"]
    assert sorted(whole.select(*cols).collect()) == sorted(merged.select(*cols).collect())
    flags = {r.row_id: r.is_corrected for r in whole.collect()}
    assert flags == {1: False, 2: True, 3: False}
    assert whole.where(F.col("row_id") == 1).first().line_count == 3


def test_minmax_scores_in_unit_interval(spark, sf0001):
    from kestrel.plans.features import behavioral_feature_build

    rows = behavioral_feature_build(spark, sf0001).collect()
    for r in rows:
        for name in ["session_velocity_score", "device_reuse_score", "risk_anomaly_score"]:
            assert 0.0 <= r[name] <= 1.0
    assert len({r.row_id for r in rows}) == len(rows)


@pytest.mark.parametrize("values,expected", [([10, 20, 30, 40, 50], [0, .25, .5, .75, 1]),
                                             ([7, 7, 7], [0, 0, 0]), ([-10, 0, 10], [0, .5, 1])])
def test_min_max_scaling(spark, values, expected):
    from kestrel.functions.scores import min_max

    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i long, x double")
    st = df.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    got = [r.s for r in df.crossJoin(st).select("i", min_max(F.col("x"), F.col("lo"), F.col("hi")).alias("s"))
           .orderBy("i").collect()]
    assert got == pytest.approx(expected)
