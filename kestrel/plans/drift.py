"""Drift monitoring jobs: reports, alert lines, gauges, persistence, retrain trigger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.random import normal
from kestrel.functions.scores import SCORE_NAMES, SCORES_AND_COMPOSITE
from kestrel.operators.dedupe import current_applications
from kestrel.operators.drift import (
    PSI_ALERT, SHARE_FLOOR, bin_index, binned_counts, drift_status, psi_against_edges, psi_status, reference_edges,
    smoothed_psi,
)
from kestrel.operators.features import behavioral_features
from kestrel.operators.ordered import ks_by, kolmogorov_pvalue
from kestrel.plans.features import current
from kestrel.session import materialize, scratch_path
from kestrel.sources.tables import applications, path_status, read_optional, read_table
from kestrel.streaming.events import event_stream, onboarding_batch
from kestrel.streaming.rolling import HOUR, RollingStream, event_digest, newest

LIVE_FROM = dt.datetime(2026, 4, 1)
LOW_SAMPLE = 300
DRIFT_SEED = 42


def long_scores(feats: DataFrame, names=SCORES_AND_COMPOSITE, extra=()) -> DataFrame:
    """One row per (row, feature) with the score in ``value``."""
    return feats.select(*extra, F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in names])).alias("kv")) \
        .select(*extra, "kv.feature", "kv.value")


def drift_rows(values: DataFrame) -> DataFrame:
    """Drift report from long (feature, side, value) rows: PSI, KS, status, low-sample flag."""
    edges = reference_edges(values.where(F.col("side") == "ref"), ["feature"], "value")
    psi = psi_against_edges(values, edges, ["feature"], "side", "value")
    ks = ks_by(values, ["feature"], "value", "side")
    j = psi.join(ks, "feature", "inner")
    p = kolmogorov_pvalue(F.col("ks_statistic"), F.col("n_ref").cast("double"), F.col("n_live").cast("double"))
    return j.select("feature", "psi", "ks_statistic", p.alias("ks_pvalue"), F.col("n_live").alias("live_rows")) \
        .select("feature", "psi", "ks_statistic", "ks_pvalue",
                drift_status(F.col("psi"), F.col("ks_pvalue")).alias("status"),
                (F.col("live_rows") < LOW_SAMPLE).alias("sample_size_warning"),
                F.col("live_rows").cast("long"))


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Live (applied from 2026-04-01) against reference applications per score."""
    feats = materialize(behavioral_features(current(spark, folder), keep=["applied_at"]))
    side = F.when(F.col("applied_at") < F.lit(LIVE_FROM), "ref").otherwise("live")
    values = long_scores(feats.withColumn("side", side), extra=["side"])
    return drift_rows(values)


def latest_run(reports: DataFrame) -> DataFrame:
    """Rows of the newest run (broadcast scalar max, no sort)."""
    newest = reports.agg(F.max("run_timestamp").alias("_newest"))
    return reports.join(F.broadcast(newest), F.col("run_timestamp") == F.col("_newest"), "inner").drop("_newest")


def _fmt(x, digits: int):
    return F.when(x.isNull(), F.lit("null")).otherwise(F.format_string(f"%.{digits}f", x))


def drift_alert_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Alert message lines for ALERT / WARNING features of the latest drift run."""
    rows = latest_run(read_table(spark, folder, "drift_reports")).where(F.col("status").isin("ALERT", "WARNING"))
    tag = F.when(F.col("status") == "ALERT", "[ALERT] ").otherwise("[WARN] ")
    line = F.concat(tag, F.lit("`"), F.col("feature"), F.lit("` -- PSI="), _fmt(F.col("psi"), 4),
                    F.lit(", KS_p="), _fmt(F.col("ks_pvalue"), 6), F.lit(" ["), F.col("status"), F.lit("]"),
                    F.when(F.col("sample_size_warning"), F.lit(" _(low confidence -- small sample)_"))
                    .otherwise(F.lit("")))
    # One run holds one row per monitored feature: a short window.
    line_no = F.row_number().over(Window.orderBy(F.desc("status"), F.asc("feature")))
    return rows.select("run_timestamp", line_no.cast("int").alias("line_no"), "feature", line.alias("line"))


def retrain_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """Features with any history row of PSI strictly above 0.25; rows imply retraining."""
    reports = read_optional(spark, folder, "drift_reports")
    if reports is None:
        return spark.createDataFrame([], "feature string, n_drifted_runs long, first_drifted_at timestamp, "
                                         "last_drifted_at timestamp, max_psi double")
    return reports.where(F.col("psi") > PSI_ALERT).groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_drifted_runs"), F.min("run_timestamp").alias("first_drifted_at"),
        F.max("run_timestamp").alias("last_drifted_at"), F.max("psi").alias("max_psi"))


def latest_drift_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Latest run as gauges: psi, ks_statistic, ks_pvalue and a 0/1 health gauge."""
    rows = latest_run(read_table(spark, folder, "drift_reports"))
    ok = F.when(F.upper(F.col("status")).contains("OK") | F.upper(F.col("status")).contains("PASS"), 1.0) \
        .otherwise(0.0)
    metrics = F.array(
        F.struct(F.lit("psi").alias("metric"), F.col("psi").cast("double").alias("value")),
        F.struct(F.lit("ks_statistic").alias("metric"), F.col("ks_statistic").cast("double").alias("value")),
        F.struct(F.lit("ks_pvalue").alias("metric"), F.col("ks_pvalue").cast("double").alias("value")),
        F.struct(F.lit("status_ok").alias("metric"), ok.alias("value")))
    return rows.select("run_timestamp", "feature", F.explode(metrics).alias("m")) \
        .select("run_timestamp", "feature", "m.metric", "m.value")


def breach_runs(ordered: DataFrame, part: list[str], order: str, breached: str, value: str) -> DataFrame:
    """Consecutive breached rows per partition (gaps and islands).

    Returns part, run_start, run_end, breached_runs, peak, next_at (the first
    row after the run, null if the run reaches the last row) and the time of
    the run's second row.
    """
    w = Window.partitionBy(*part).orderBy(order)
    marked = ordered.withColumn("_chg", F.when(F.col(breached) != F.coalesce(
        F.lag(breached).over(w), ~F.col(breached)), 1).otherwise(0)) \
        .withColumn("_island", F.sum("_chg").over(w)) \
        .withColumn("_next", F.lead(order).over(w)) \
        .withColumn("_pos", F.row_number().over(Window.partitionBy(*part, "_island").orderBy(order)))
    runs = marked.where(F.col(breached)).groupBy(*part, "_island").agg(
        F.min(order).alias("run_start"), F.max(order).alias("run_end"),
        F.count(F.lit(1)).alias("breached_runs"), F.max(value).alias("peak"),
        F.max_by("_next", F.col(order)).alias("next_at"),
        F.max(F.when(F.col("_pos") == 2, F.col(order))).alias("second_at"))
    return runs


def drift_alert_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Feature and model drift alerts that fire on the second consecutive breached run."""
    reports = read_table(spark, folder, "drift_reports").select(
        "feature", "run_timestamp", "psi", F.coalesce(F.col("psi") > PSI_ALERT, F.lit(False)).alias("_breach"))
    runs = breach_runs(reports, ["feature"], "run_timestamp", "_breach", "psi").where(F.col("breached_runs") >= 2)
    rule = F.when(F.col("feature") == "risk_anomaly_score_model", "model_drift").otherwise("feature_drift")
    return runs.select(rule.alias("rule"), "feature", F.col("second_at").alias("fired_at"),
                       F.col("next_at").alias("resolved_at"), F.col("breached_runs").cast("long"),
                       F.col("peak").alias("peak_psi"))


def drift_history_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Drift history newest first with each run's flagged count and a dense run rank."""
    reports = read_table(spark, folder, "drift_reports")
    per_run = reports.groupBy("run_timestamp").agg(
        F.sum(F.col("status").isin("ALERT", "WARNING").cast("int")).cast("long").alias("run_flagged"))
    # One row per run: the dense rank runs over the run list, not over report rows.
    ranked = per_run.withColumn("run_rank", F.row_number().over(Window.orderBy(F.desc("run_timestamp"))).cast("int"))
    return reports.join(F.broadcast(ranked), "run_timestamp", "inner").select(
        "report_id", "run_timestamp", "feature", "psi", "status", "run_flagged", "run_rank"
    ).orderBy(F.desc("run_timestamp"), "feature")


def induced_drift(feats: DataFrame, seed: int = DRIFT_SEED) -> DataFrame:
    """Shift velocity (+N(.15,.05)), device (+N(.20,.05)) and address (-N(.10,.05)), clipped."""
    key = F.col("row_id")

    def shifted(name: str, stream: int, mean: float, sign: float):
        x = F.col(name) + sign * normal(seed, stream, key, mean=mean, sd=0.05)
        return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)).alias(name)

    return feats.select(
        "row_id",
        shifted("session_velocity_score", 1, 0.15, 1.0),
        shifted("device_reuse_score", 2, 0.20, 1.0),
        shifted("address_stability_score", 3, 0.10, -1.0),
        "identity_consistency_score", "geographic_risk_score", "financial_risk_score", "risk_anomaly_score",
        F.lit(True).alias("is_synthetic"))


def induced_drift_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Drifted copy of the feature rows for drill runs (seeded, partition independent)."""
    feats = behavioral_features(current(spark, folder))
    return induced_drift(feats)


def cross_dataset_feature_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and score: rows, prevalence and smoothed PSI against the base dataset."""
    feats = materialize(behavioral_features(current(spark, folder), by=["dataset"]))
    values = long_scores(feats, SCORE_NAMES, extra=["dataset"])
    base = values.where(F.col("dataset") == "base")
    edges = reference_edges(base, ["feature"], "value", distinct=False, open_ends=True)
    ref_counts = binned_counts(base, edges, ["feature"], [], "value", drop_outside=False)
    psi = smoothed_psi(values, edges, ["feature"], ["dataset"], ref_counts, "value")
    stats = feats.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.try_divide(F.sum(F.when(F.col("_source_label") == 1, 1).otherwise(0)).cast("double"),
                     F.count("_source_label")).alias("prevalence"))
    return psi.join(F.broadcast(stats), "dataset", "inner").select(
        "dataset", "feature", F.col("rows").cast("long"), "prevalence", "psi")


def event_scores_of_applications(current: DataFrame) -> DataFrame:
    """The stream's six bounded scores computed on application rows read as events."""
    from kestrel.functions.scores import EVENT_RANGES, bounded_score, raw_terms

    terms = raw_terms()
    return current.select("row_id", "applied_at", *[
        bounded_score(terms[n], *EVENT_RANGES[n]).alias(n) for n in SCORE_NAMES])


def in_bins(values: DataFrame, edges: DataFrame, groups: list[str]) -> DataFrame:
    """groups, feature, bin and n of long scores on stored edges; values outside them are in bin -1."""
    joined = values.where("value is not null and not isnan(value)").join(F.broadcast(edges), "feature")
    inside = F.col("value").between(F.element_at("edges", 1), F.element_at("edges", -1))
    place = F.when(inside, F.greatest(bin_index(F.col("value"), F.col("edges")), F.lit(0))).otherwise(-1)
    return joined.groupBy(*groups, "feature", place.alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def store_reference(current: DataFrame, path: str) -> None:
    """Store each event score's reference edges with the number of reference values in each bin."""
    ref = materialize(long_scores(event_scores_of_applications(current), SCORE_NAMES))
    edges = materialize(reference_edges(ref, ["feature"], "value"))
    counts = in_bins(ref, edges, []).groupBy("feature").agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"))
    edges.join(counts, "feature").coalesce(1).write.parquet(path)


def count_days(reference: DataFrame):
    """The stream step that bins each new record's scores by day and remembers an hour of records against copies."""
    def step(state: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        scored = onboarding_batch(batch).withColumn("record", event_digest())
        fresh = scored.groupBy("record").agg(F.min_by(F.struct("received_at", "produced_at", "is_valid", *SCORE_NAMES), "offset_id").alias("first"))
        if state is not None:
            fresh = fresh.join(state, "record", "left_anti")
        fresh = materialize(fresh.select("record", "first.*"))
        days = long_scores(fresh.where("is_valid").withColumn("day", F.to_date("produced_at")), SCORE_NAMES, extra=["day"])
        seen = fresh.select("record", "received_at")
        seen = (seen if state is None else seen.unionByName(state)).crossJoin(newest(batch))
        recent = seen.where(F.col("received_at") + F.expr(HOUR) >= F.col("newest")).drop("newest")
        return recent, in_bins(days, reference.select("feature", "edges"), ["day"])
    return step


def drift_of_days(counts: DataFrame, reference: DataFrame) -> DataFrame:
    """PSI of each day and feature from added-up bin counts; days with no value inside the edges have no row."""
    inside = counts.groupBy("day", "feature").agg(F.sum("n").alias("live_rows"), F.sum(F.when(F.col("bin") >= 0, F.col("n"))).alias("live"))
    bins = inside.where("live > 0").join(F.broadcast(reference), "feature") \
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.greatest(F.size("edges") - 2, F.lit(0)))))
    own = counts.groupBy("day", "feature", "bin").agg(F.sum("n").alias("n"))
    total = F.aggregate(F.map_entries("counts"), F.lit(0).cast("long"), lambda s, e: s + F.when(e["key"] >= 0, e["value"]).otherwise(0))
    live = F.greatest(F.coalesce("n", F.lit(0)) / F.col("live"), F.lit(SHARE_FLOOR))
    ref = F.greatest(F.coalesce(F.try_element_at("counts", F.col("bin")), F.lit(0)) / total, F.lit(SHARE_FLOOR))
    psi = F.when(F.size(F.first("edges")) < 3, 0.0).otherwise(F.sum((live - ref) * F.log(live / ref)))
    return bins.join(own, ["day", "feature", "bin"], "left").groupBy("day", "feature").agg(F.first("live_rows").alias("live_rows"), psi.alias("psi")) \
        .withColumn("status", psi_status(F.col("psi")))


def continuous_score_drift(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Per day of stream events and per bounded score: PSI against stored reference edges.

    The reference is stored once; every batch of events adds its counts to its days.
    """
    sink = sink or scratch_path(spark, "drift")
    if path_status(spark, f"{sink}/reference") is None:
        cur = current_applications(applications(spark, folder))
        store_reference(cur.where(F.col("applied_at") < F.lit(LIVE_FROM)), f"{sink}/reference")
    reference = spark.read.parquet(f"{sink}/reference")
    stream = RollingStream(spark, f"{sink}/days", count_days(reference)).drain(event_stream(spark, folder, "onboarding_events"))
    return drift_of_days(stream.final(), reference)
