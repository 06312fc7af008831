"""Scheduled-run steps: what each job stores besides returning its rows.

The jobs in the other plan modules return lazy DataFrames. A scheduled run
also has to store results the way the pipeline needs them: verified,
versioned tables; CSV exports with a header; appended report and manifest
rows; merges of new batches into stored tables; and gates that stop the run.
Those steps live here. Every path is an argument and nothing is deleted:
tables gain versions, and ``_CURRENT`` names the current one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.dedupe import dedupe_by_content, duplicate_report, merge_lines
from kestrel.plans.cases import latest_reviews, merge_review_decisions, top_flagged_applications
from kestrel.plans.drift import cross_dataset_feature_shift
from kestrel.plans.identity import COMPONENT_INPUTS, normalize_table, unify_components
from kestrel.plans.quality import feature_table_report, pre_ingestion_report
from kestrel.session import materialize
from kestrel.sources.keyed import merge_keyed
from kestrel.sources.sinks import append_manifest, append_rows, export_csv, read_current, write_verified
from kestrel.sources.tables import APPLICATION_COLUMNS, applications, read_optional, read_table, table_path


class GateFailed(RuntimeError):
    """A quality gate reported a FAIL row; jobs downstream of it must not run."""


def _run_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _append_report(report: DataFrame, path: str, run_at: dt.datetime) -> None:
    append_rows(report.withColumn("run_at", F.lit(run_at).cast("timestamp")), path)


def publish_clean_applications(spark: SparkSession, folder: str, target: str, report_path: str) -> DataFrame:
    """Gate the raw application lines and, only if no check FAILs, store them
    without repeated content (first arrival kept).

    The gate rows are appended to ``report_path`` with the run time either
    way. Returns the duplicate report (input, kept, dropped, percent); raises
    GateFailed, writing nothing, when a check fails.
    """
    lines = applications(spark, folder)
    report = materialize(pre_ingestion_report(lines))
    _append_report(report, report_path, _run_time())
    if report.where(F.col("status") == "FAIL").limit(1).count():
        raise GateFailed("pre-ingestion gate failed; the clean file was not written")
    deduped = materialize(dedupe_by_content(lines.select(*APPLICATION_COLUMNS)))
    write_verified(deduped.select(*APPLICATION_COLUMNS), target)
    return duplicate_report(deduped)


def gate_feature_table(spark: SparkSession, feature_table: str, report_path: str) -> DataFrame:
    """Gate the stored feature table, append the report rows with the run time and
    raise GateFailed on a FAIL verdict so that downstream jobs stop."""
    report = materialize(feature_table_report(read_current(spark, feature_table)))
    _append_report(report, report_path, _run_time())
    if report.where(F.col("status") == "FAIL").limit(1).count():
        raise GateFailed(f"feature table {feature_table} failed its quality gate")
    return report


def upsert_application_lines(spark: SparkSession, lines: DataFrame, batch_id: str, table: str) -> bool:
    """Merge a batch of raw lines into the stored current table keyed by row_id.

    The first batch creates the table; later ones rewrite only the parts of it
    that hold their row_ids, so the table always equals the latest-line reduction
    of every line merged so far. A batch already merged changes nothing. Returns
    whether the batch was merged now. Read the table with ``read_keyed``.
    """
    return merge_keyed(lines.select(*APPLICATION_COLUMNS), table, "row_id", batch_id, merge_lines) > 0


def update_review_decisions(spark: SparkSession, reviews: DataFrame, batch_id: str, table: str) -> bool:
    """Merge a batch of new analyst reviews into the stored decision table by row_id.

    Same commit rule as ``upsert_application_lines``: a batch id already
    committed is skipped, so a rerun never counts its reviews twice.
    """
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        return latest_reviews(batch) if current is None else merge_review_decisions(current, batch)

    return merge_keyed(reviews, table, "row_id", batch_id, merge) > 0


def export_top_flagged(spark: SparkSession, folder: str, path: str) -> int:
    """The triage list as a CSV folder with a header line; returns the rows exported."""
    return export_csv(top_flagged_applications(spark, folder), path)


def export_feature_shift(spark: SparkSession, folder: str, path: str) -> int:
    """The per-dataset shift summary as a CSV folder with a header line."""
    return export_csv(cross_dataset_feature_shift(spark, folder), path)


def write_unified_components(spark: SparkSession, folder: str, target: str, manifest: str) -> int:
    """Write the combined component table and one manifest row per component (rows, source).

    All rows carry the same combined_at run time. An absent component table
    simply has no rows and no manifest row.
    """
    tables = {name: read_optional(spark, folder, name) for name in COMPONENT_INPUTS}
    combined = unify_components(tables)
    if combined is None:
        return 0
    rows = write_verified(combined, target)
    stored = read_current(spark, target)
    counts = stored.groupBy("component", "source_table").agg(F.count(F.lit(1)).alias("n")).collect()
    width = len(stored.columns)
    append_manifest(spark, manifest, [
        ("component_result_unify", r["component"], table_path(folder, r["source_table"]), target, int(r["n"]), width)
        for r in counts])
    return rows


def write_normalized_component(spark: SparkSession, folder: str, name: str, target: str, manifest: str) -> int:
    """Write the min-max normalised copy of one component table with its manifest row
    (source, rows, columns, write time)."""
    out = normalize_table(read_table(spark, folder, name), name)
    rows = write_verified(out, target)
    append_manifest(spark, manifest, [
        ("component_table_normalize", name, table_path(folder, name), target, rows, len(out.columns))])
    return rows


def append_drift_history(spark: SparkSession, folder: str, history: str, live_source: str = "live") -> int:
    """Append the drift report rows to the history with one run time and the live source; returns rows."""
    from kestrel.plans.drift import drift_report

    report = materialize(drift_report(spark, folder))
    rows = report.withColumn("run_timestamp", F.lit(_run_time()).cast("timestamp")) \
        .withColumn("live_source", F.lit(live_source))
    append_rows(rows, history)
    return report.count()


def store_forest_model(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Fit the forest, store its node table as the model and a parameter row
    (trees, subsample, contamination, seed, inputs, training rows, offset)
    next to it; returns the parameter row."""
    from kestrel.plans.models import base_spec, feature_rows, fit_model

    feats = feature_rows(spark, folder)
    spec = base_spec()
    nodes = materialize(fit_model(feats, spec))
    write_verified(nodes, f"{model.rstrip('/')}/nodes")
    offset = nodes.agg(F.first("offset")).first()[0]
    params = spark.createDataFrame(
        [(spec.model_id, spec.n_trees, spec.subsample, spec.contamination, spec.feature_share, spec.seed,
          ",".join(spec.features), feats.count(), float(offset), _run_time())],
        "model_id string, n_trees int, subsample int, contamination double, feature_share double, seed int, "
        "inputs string, training_rows long, offset double, fitted_at timestamp")
    write_verified(params, f"{model.rstrip('/')}/params")
    return params


def store_anomaly_scores(spark: SparkSession, folder: str, scores: str, metrics: str) -> DataFrame:
    """Replace the anomaly score table with a new verified version and store the
    confusion matrix and classification metrics against fraud_bool; returns the metrics."""
    from kestrel.plans.models import classification_metrics, isolation_forest_scoring

    scored = materialize(isolation_forest_scoring(spark, folder))
    write_verified(scored, scores)
    m = materialize(classification_metrics(scored, "flagged_anomaly", "fraud_bool", "anomaly_score"))
    write_verified(m, metrics)
    return m


def write_identity_results(spark: SparkSession, folder: str, target: str) -> int:
    """Store the identity rule results per claim."""
    from kestrel.plans.identity import identity_mismatch_detection

    return write_verified(identity_mismatch_detection(spark, folder), target)


def write_document_results(spark: SparkSession, folder: str, target: str) -> int:
    """Store the parsed OCR fields and their comparison with ground truth per document."""
    from kestrel.plans.identity import ocr_field_extraction

    return write_verified(ocr_field_extraction(spark, folder), target)


def write_dead_letters(spark: SparkSession, folder: str, topic: str, target: str) -> DataFrame:
    """Store the invalid records of an event table (payload and named violations) as a dead-letter
    table; returns one row with the valid and invalid counts. ``topic`` is 'onboarding' or 'biometric'."""
    from kestrel.streaming.events import (
        BIOMETRIC_CONTRACT, ONBOARDING_CONTRACT, dead_letters, validated,
    )

    table = f"{topic}_events"
    contract = ONBOARDING_CONTRACT if topic == "onboarding" else BIOMETRIC_CONTRACT
    events = read_table(spark, folder, table)
    checked = materialize(validated(events, contract).select("offset_id", "is_valid", "violations"))
    write_verified(dead_letters(checked, events), target)
    return checked.agg(F.sum(F.col("is_valid").cast("int")).cast("long").alias("valid"),
                       F.sum((~F.col("is_valid")).cast("int")).cast("long").alias("invalid"))


def store_feature_table(spark: SparkSession, folder: str, target: str, ranges: str) -> int:
    """Replace the feature table (row count verified against the current row_ids) and
    store the fitted min and max of every score term beside it for event scoring."""
    from kestrel.plans.features import behavioral_feature_build, current, fitted_feature_ranges

    expected = current(spark, folder).select("row_id").distinct().count()
    rows = write_verified(materialize(behavioral_feature_build(spark, folder)), target, expected_rows=expected)
    write_verified(fitted_feature_ranges(spark, folder), ranges)
    return rows
