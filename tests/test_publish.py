"""Stored results: batch merges equal full reductions, reruns change nothing,
gates stop the run, exports and manifests read back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kestrel.operators.dedupe import dedupe_by_content, latest_lines
from kestrel.plans import publish
from kestrel.plans.cases import latest_reviews, merge_review_decisions
from kestrel.sources.keyed import read_keyed
from kestrel.sources.sinks import read_current, write_verified
from kestrel.sources.tables import APPLICATION_COLUMNS, applications, read_table


def _rows(df, key):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v
    return sorted((tuple(norm(v) for v in r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def test_upsert_in_batches_equals_one_reduction_and_reruns_are_skipped(spark, sf001, tmp_path):
    lines = applications(spark, sf001).select(*APPLICATION_COLUMNS)
    cut = lines.agg(F.expr("percentile(unix_micros(ingested_at), 0.6)")).first()[0]
    early = lines.where(F.unix_micros("ingested_at") <= cut)
    late = lines.where(F.unix_micros("ingested_at") > cut)
    table = str(tmp_path / "current")
    assert publish.upsert_application_lines(spark, early, "batch-1", table)
    assert publish.upsert_application_lines(spark, late, "batch-2", table)
    version = read_keyed(spark, table)
    assert not publish.upsert_application_lines(spark, late, "batch-2", table)
    again = read_keyed(spark, table)
    assert _rows(version, "row_id") == _rows(again, "row_id")
    assert _rows(again, "row_id") == _rows(latest_lines(lines), "row_id")


def test_review_merge_in_batches_equals_one_reduction(spark, odd, sf001):
    for folder in (odd, sf001):
        reviews = read_table(spark, folder, "analyst_reviews")
        first = reviews.where(F.col("review_id") % 3 != 0)
        second = reviews.where(F.col("review_id") % 3 == 0)
        merged = merge_review_decisions(latest_reviews(first), second)
        assert _rows(merged, "row_id") == _rows(latest_reviews(reviews), "row_id")


def test_review_table_update_skips_a_committed_batch(spark, sf001, tmp_path):
    reviews = read_table(spark, sf001, "analyst_reviews")
    table = str(tmp_path / "decisions")
    assert publish.update_review_decisions(spark, reviews.where("review_id % 2 = 0"), "a", table)
    assert publish.update_review_decisions(spark, reviews.where("review_id % 2 = 1"), "b", table)
    assert not publish.update_review_decisions(spark, reviews.where("review_id % 2 = 1"), "b", table)
    assert _rows(read_keyed(spark, table), "row_id") == _rows(latest_reviews(reviews), "row_id")


def test_clean_file_is_written_only_when_the_gate_passes(spark, sf0001, tmp_path):
    target, report = str(tmp_path / "clean"), str(tmp_path / "report")
    dup = publish.publish_clean_applications(spark, sf0001, target, report).first()
    lines = applications(spark, sf0001).select(*APPLICATION_COLUMNS)
    assert read_current(spark, target).count() == dedupe_by_content(lines).count() == dup["kept_lines"]
    assert spark.read.parquet(report).where(F.col("run_at").isNull()).count() == 0

    # A made-up delivered file without the income column: it fails the required-column check.
    broken = tmp_path / "broken"
    lines.drop("income").write.parquet(str(broken / "applications.parquet"))
    target2, report2 = str(tmp_path / "clean2"), str(tmp_path / "report2")
    with pytest.raises(publish.GateFailed):
        publish.publish_clean_applications(spark, str(broken), target2, report2)
    assert not os.path.exists(target2)
    assert spark.read.parquet(report2).where("status = 'FAIL'").count() >= 1


def test_feature_gate_stops_on_fail(spark, sf0001, tmp_path):
    from kestrel.plans.features import behavioral_feature_build

    good = str(tmp_path / "features")
    write_verified(behavioral_feature_build(spark, sf0001), good)
    report = publish.gate_feature_table(spark, good, str(tmp_path / "gate"))
    assert report.where("status = 'FAIL'").count() == 0
    # Scores pushed out of [0, 1] must fail the range check.
    bad = str(tmp_path / "features_bad")
    write_verified(behavioral_feature_build(spark, sf0001).withColumn(
        "risk_anomaly_score", F.col("risk_anomaly_score") + 5), bad)
    with pytest.raises(publish.GateFailed):
        publish.gate_feature_table(spark, bad, str(tmp_path / "gate"))


def test_csv_export_has_a_header_and_every_row(spark, sf0001, tmp_path):
    from kestrel.plans.cases import top_flagged_applications

    path = str(tmp_path / "top")
    rows = publish.export_top_flagged(spark, sf0001, path)
    back = read_current(spark, path, fmt="csv", options={"header": "true"})
    assert back.columns == top_flagged_applications(spark, sf0001).columns
    assert back.count() == rows == top_flagged_applications(spark, sf0001).count()


def test_component_writes_leave_manifest_rows(spark, sf0001, tmp_path):
    manifest = str(tmp_path / "manifest")
    rows = publish.write_unified_components(spark, sf0001, str(tmp_path / "combined"), manifest)
    publish.write_normalized_component(spark, sf0001, "face_match_results", str(tmp_path / "face_norm"), manifest)
    m = spark.read.parquet(manifest)
    unify = m.where("job = 'component_result_unify'")
    assert unify.count() == 4
    assert unify.agg(F.sum("rows")).first()[0] == rows
    norm = m.where("job = 'component_table_normalize'").first()
    assert norm["rows"] == read_table(spark, sf0001, "face_match_results").count()
    assert norm["columns"] == len(read_current(spark, str(tmp_path / "face_norm")).columns)
    combined = read_current(spark, str(tmp_path / "combined"))
    assert combined.select("combined_at").distinct().count() == 1


def test_drift_history_append_keeps_earlier_runs(spark, sf0001, tmp_path):
    history = str(tmp_path / "history")
    first = publish.append_drift_history(spark, sf0001, history)
    second = publish.append_drift_history(spark, sf0001, history, live_source="synthetic_shift")
    rows = spark.read.parquet(history)
    assert rows.count() == first + second
    assert rows.select("run_timestamp").distinct().count() == 2
    assert {r[0] for r in rows.select("live_source").distinct().collect()} == {"live", "synthetic_shift"}


def test_stored_model_and_scores(spark, sf0001, tmp_path):
    params = publish.store_forest_model(spark, sf0001, str(tmp_path / "model")).first()
    nodes = read_current(spark, str(tmp_path / "model" / "nodes"))
    assert nodes.select("tree_id").distinct().count() == params["n_trees"]
    assert params["training_rows"] == applications(spark, sf0001).select("row_id").distinct().count()
    m = publish.store_anomaly_scores(spark, sf0001, str(tmp_path / "scores"), str(tmp_path / "metrics")).first()
    scores = read_current(spark, str(tmp_path / "scores"))
    assert scores.count() == params["training_rows"]
    labelled = scores.where(F.col("fraud_bool").isNotNull()).count()
    assert m["tp"] + m["fp"] + m["tn"] + m["fn"] == labelled


def test_feature_table_and_ranges_are_stored_together(spark, sf0001, tmp_path):
    rows = publish.store_feature_table(spark, sf0001, str(tmp_path / "features"), str(tmp_path / "ranges"))
    assert read_current(spark, str(tmp_path / "features")).count() == rows
    assert read_current(spark, str(tmp_path / "ranges")).count() == 6
    assert publish.write_identity_results(spark, sf0001, str(tmp_path / "identity")) == \
        read_table(spark, sf0001, "identity_claims").count()
    assert publish.write_document_results(spark, sf0001, str(tmp_path / "documents")) == \
        read_table(spark, sf0001, "ocr_results").count()
