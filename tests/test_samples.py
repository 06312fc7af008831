"""Seeded samples and splits: exact sizes, supersets, partition independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.plans.samples import first_applications, seeded_rows, stratified_rows
from kestrel.sources.tables import applications


def test_sample_size_superset_and_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "row_id")
    small = {r.row_id for r in seeded_rows(df, "row_id", 100).collect()}
    large = {r.row_id for r in seeded_rows(df.repartition(11), "row_id", 400).collect()}
    assert len(small) == 100 and len(large) == 400 and small <= large
    ranks = sorted(r.sampled_rank for r in seeded_rows(df, "row_id", 100).collect())
    assert ranks == list(range(1, 101))
    assert seeded_rows(df, "row_id", 10_000).count() == 5000


def test_stratified_counts_round_per_label(spark):
    df = spark.range(1000).select(F.col("id").alias("image_index"), (F.col("id") % 7 == 0).cast("int").alias("true_label"))
    out = stratified_rows(df, "image_index", "true_label")
    counts = {(r.true_label, r.split): r["count"] for r in out.groupBy("true_label", "split").count().collect()}
    n1 = 143
    assert counts[(1, "test")] == round(0.25 * n1)
    assert counts[(0, "test")] == round(0.25 * (1000 - n1))
    again = stratified_rows(df.repartition(5), "image_index", "true_label")
    assert out.exceptAll(again).count() == 0


def test_first_applications_come_in_order_of_row_id(spark, sf0001):
    ids = sorted({r["row_id"] for r in applications(spark, sf0001).select("row_id").collect()})
    assert [r["row_id"] for r in first_applications(spark, sf0001, 20).collect()] == ids[:20]
