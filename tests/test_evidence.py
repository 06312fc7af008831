"""Decisions beside the application lines known when they were made."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.functions.scores import COMPOSITE
from kestrel.plans.evidence import decision_evidence, evidence
from kestrel.plans.features import behavioral_feature_build
from kestrel.sources.tables import APPLICATION_COLUMNS, applications, read_table


def test_later_corrections_show_as_changes_only(spark, sf0001):
    lines = applications(spark, sf0001).select(*APPLICATION_COLUMNS)
    first = lines.where("income > 0 and income < 1e9").orderBy("row_id").limit(1).collect()[0]
    at = F.lit(first["ingested_at"])
    corrected = lines.where(F.col("row_id") == first["row_id"]).limit(1).withColumn("income", F.lit(first["income"] + 0.5)) \
        .withColumn("ingested_at", F.lit("2026-12-01").cast("timestamp"))
    reviews = spark.range(1, 4).select(
        F.col("id").alias("review_id"), F.when(F.col("id") < 3, first["row_id"]).otherwise(-1).alias("row_id"), F.lit(" hold").alias("decision"),
        F.when(F.col("id") == 1, at - F.expr("interval 1 second")).otherwise(F.lit("2026-11-01").cast("timestamp")).alias("reviewed_at"))
    only = lines.where(F.col("row_id") != first["row_id"]).unionByName(spark.createDataFrame([first], lines.schema))
    early, late, unknown = evidence(reviews, only.unionByName(corrected)).orderBy("review_id").collect()
    assert early["seen_ingested_at"] is early["changed_columns"] is early["risk_seen"] is None and early["risk_current"] is not None
    assert late["seen_ingested_at"] == first["ingested_at"] and "income" in late["changed_columns"] and late["decision"] == "HOLD"
    assert unknown["risk_current"] is unknown["changed_columns"] is None


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_every_review_has_its_evidence(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = decision_evidence(spark, folder).collect()
    assert len(rows) == read_table(spark, folder, "analyst_reviews").count()
    risks = {r["row_id"]: r[COMPOSITE] for r in behavioral_feature_build(spark, folder).collect()}
    ingested: dict = {}
    for r in applications(spark, folder).select("row_id", "ingested_at").collect():
        ingested.setdefault(r["row_id"], []).append(r["ingested_at"])
    for r in rows:
        assert r["seen_ingested_at"] == max((t for t in ingested.get(r["row_id"], []) if t <= r["reviewed_at"]), default=None)
        assert r["risk_current"] == (None if r["row_id"] not in risks else pytest.approx(risks[r["row_id"]]))
        if r["changed_columns"] == []:
            assert r["risk_seen"] == r["risk_current"]
