"""Model jobs: isolation forest fit and scoring, evaluation, search, ablation,
champion/candidate comparison, drift-triggered retraining, cross-dataset evaluation."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.scores import COMPOSITE, SCORE_NAMES, SCORES_AND_COMPOSITE
from kestrel.operators.dedupe import current_applications
from kestrel.operators.drift import binned_counts, reference_edges, smoothed_psi
from kestrel.operators.features import behavioral_features
from kestrel.operators.forest import (
    ForestSpec, collect_models, fit_forests, fit_scored, flag_column, long_scores, score_columns,
)
from kestrel.operators.ordered import auc_by, percentile_columns, running_sums
from kestrel.plans.features import current
from kestrel.session import materialize
from kestrel.sources.tables import applications
from kestrel.streaming.events import run_onboarding_model_stream
from kestrel.streaming.sinks import RecordSinks

MODEL_INPUTS = SCORES_AND_COMPOSITE
BASE_MODEL = "isolation_forest"
SEED = 42


def feature_rows(spark: SparkSession, folder: str, keep=("applied_at",)) -> DataFrame:
    return materialize(behavioral_features(current(spark, folder), keep=list(keep)))


def base_spec(model_id: str = BASE_MODEL, **kw) -> ForestSpec:
    return ForestSpec(model_id=model_id, features=list(MODEL_INPUTS), seed=SEED, **kw)


def fit_model(feats: DataFrame, spec: ForestSpec) -> DataFrame:
    """Node table of one forest with its offset."""
    return fit_forests(feats.select("row_id", *spec.features), [spec])


def score_with(feats: DataFrame, nodes: DataFrame, keep=("row_id", "fraud_bool")) -> DataFrame:
    """anomaly_score = s - offset and flagged_anomaly per row for every model of ``nodes``."""
    models = collect_models(nodes)
    scored = score_columns(feats, models, list(MODEL_INPUTS))
    long = long_scores(scored, list(models), list(keep))
    offsets = feats.sparkSession.createDataFrame([(m, f.offset) for m, f in models.items()],
                                                 "model_id string, offset double")
    return long.join(F.broadcast(offsets), "model_id", "inner").select(
        *keep, "model_id", (F.col("s") - F.col("offset")).alias("anomaly_score")
    ).withColumn("flagged_anomaly", flag_column(F.col("anomaly_score")))


def isolation_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 100 trees of 256 rows (contamination 0.011, seed 42) and return the node table."""
    nodes = fit_model(feature_rows(spark, folder), base_spec())
    return nodes.select("model_id", "tree_id", "node_id", "parent_id", "feature", "threshold", "size", "offset")


def fit_and_score(feats: DataFrame, specs: list[ForestSpec]) -> tuple[DataFrame, DataFrame]:
    """Fit forests on ``feats`` and score the same rows once: node tables with
    offsets, and per row and model anomaly_score and flagged_anomaly."""
    nodes, long = fit_scored(feats.select("row_id", "fraud_bool", *MODEL_INPUTS), specs, keep=["fraud_bool"])
    scored = long.select("row_id", "fraud_bool", "model_id", "anomaly_score").withColumn(
        "flagged_anomaly", flag_column(F.col("anomaly_score")))
    return nodes, scored


def isolation_forest_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score every current application with the fitted forest."""
    _, scored = fit_and_score(feature_rows(spark, folder), [base_spec()])
    return scored.select("row_id", "anomaly_score", "flagged_anomaly", "fraud_bool")


def classification_metrics(scored: DataFrame, flag: str, label: str, score: str, keys=()) -> DataFrame:
    """Confusion matrix, accuracy, precision, recall, F1 (0 on zero denominators) and AUC."""
    keys = list(keys)
    rows = scored.where(F.col(label).isNotNull())
    f, y = F.col(flag) == 1, F.col(label) == 1
    grouped = rows.groupBy(*keys) if keys else rows.groupBy()
    cm = grouped.agg(
        F.sum((f & y).cast("int")).cast("long").alias("tp"), F.sum((f & ~y).cast("int")).cast("long").alias("fp"),
        F.sum((~f & ~y).cast("int")).cast("long").alias("tn"), F.sum((~f & y).cast("int")).cast("long").alias("fn"))

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))

    p = div(F.col("tp"), F.col("tp") + F.col("fp"))
    r = div(F.col("tp"), F.col("tp") + F.col("fn"))
    out = cm.select(*keys, "tp", "fp", "tn", "fn",
                    div(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))
                    .alias("accuracy"), p.alias("precision"), r.alias("recall"))
    out = out.withColumn("f1", div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    auc = auc_by(rows, keys, score, label).select(*keys, "auc")
    return out.join(F.broadcast(auc), keys, "left") if keys else out.crossJoin(auc)


def anomaly_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix, metrics and AUC of the forest flags against fraud labels."""
    scored = isolation_forest_scoring(spark, folder)
    return classification_metrics(scored, "flagged_anomaly", "fraud_bool", "anomaly_score")


def search_specs(trials: int, n_rows: int, seed: int = SEED) -> list[ForestSpec]:
    """Seeded random search over trees 50-300, subsample share .2-1,
    contamination .005-.05 (log scale) and feature share .5-1.

    The subsample share is one of the table's ``n_rows`` rows.
    """
    rng = np.random.default_rng(seed)
    specs = []
    for i in range(trials):
        trees = int(rng.integers(50, 301))
        share = float(rng.uniform(0.2, 1.0))
        contamination = float(math.exp(rng.uniform(math.log(0.005), math.log(0.05))))
        feature_share = float(rng.uniform(0.5, 1.0))
        specs.append(base_spec(f"trial_{i:02d}", n_trees=trees, subsample=max(2, int(round(share * n_rows))),
                               contamination=contamination, feature_share=feature_share, large_share=True))
    return specs


def with_source_labels(feats: DataFrame) -> DataFrame:
    """The features with the label as delivered: null where it was imputed for the feature table."""
    return feats.withColumn("fraud_bool", F.col("_source_label"))


def evaluate_specs(feats: DataFrame, specs: list[ForestSpec]) -> DataFrame:
    """Fit all specs in one job and score every row with each; AUC and flag metrics over labelled rows."""
    _, scored = fit_and_score(with_source_labels(feats), specs)
    metrics = classification_metrics(scored.where("fraud_bool is not null"), "flagged_anomaly", "fraud_bool", "anomaly_score", ["model_id"])
    params = feats.sparkSession.createDataFrame(
        [(s.model_id, s.n_trees, s.subsample, s.contamination, s.feature_share, ",".join(s.features)) for s in specs],
        "model_id string, n_trees int, subsample int, contamination double, feature_share double, inputs string")
    return params.join(metrics, "model_id", "left")


def hyperparameter_search(spark: SparkSession, folder: str, trials: int = 10) -> DataFrame:
    """Seeded random search of forest settings ranked by AUC on the fraud label."""
    feats = feature_rows(spark, folder)
    out = evaluate_specs(feats, search_specs(trials, feats.count()))
    # One row per trial: ranking a handful of rows.
    return out.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("auc"), "model_id")).cast("int"))


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Refit without each input in turn; rank inputs by the AUC they cost."""
    specs = [base_spec("all_inputs")]
    for name in MODEL_INPUTS:
        specs.append(ForestSpec(model_id=f"without_{name}", features=[f for f in MODEL_INPUTS if f != name], seed=SEED))
    out = evaluate_specs(feature_rows(spark, folder), specs)
    full = out.where(F.col("model_id") == "all_inputs").select(F.col("auc").alias("_full"))
    drops = out.where(F.col("model_id") != "all_inputs").crossJoin(full).select(
        F.regexp_replace("model_id", "^without_", "").alias("left_out"), "auc",
        F.col("_full").alias("full_auc"), (F.col("_full") - F.col("auc")).alias("auc_drop"))
    return drops.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("auc_drop"))).cast("int"))


def holdout_rows(feats: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Split by (applied_at, row_id) order: the first floor(0.8 n) rows train, the rest holdout."""
    order = ["applied_at", "row_id"]
    ranked = running_sums(feats.select(*order, F.lit(1).alias("_one")), [], order, ["_one"])
    total = ranked.agg(F.count(F.lit(1)).alias("_n"))
    # Only the order is ranked; every row is then compared with the last one that trains.
    last = materialize(ranked.crossJoin(F.broadcast(total)).where(F.col("cum__one") <= F.floor(F.col("_n") * train_share)).agg(
        F.max(F.struct(*order)).alias("_last")))
    trains = F.col("_last").isNotNull() & (F.struct(*order) <= F.col("_last"))
    return feats.crossJoin(F.broadcast(last)).withColumn("split", F.when(trains, "train").otherwise("holdout")).drop("_last")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 split of current applications, later applications held out."""
    cur = current_applications(applications(spark, folder)).select("row_id", "applied_at")
    return holdout_rows(cur).select("row_id", "applied_at", "split")


def compare_models(scores: DataFrame, champion: str, candidate: str) -> DataFrame:
    """AUC and precision / recall at the top five percent per model, plus canary eligibility.

    ``scores`` holds model_id, fraud_bool and anomaly_score of the holdout by both models.
    """
    # Stored once: the percentile, the confusion matrix and the AUC all read it.
    scored = materialize(scores.where(F.col("fraud_bool").isNotNull()))
    p95 = percentile_columns(scored, ["model_id"], "anomaly_score", {"p95": 0.95})
    flagged = scored.join(F.broadcast(p95), "model_id", "inner").withColumn(
        "_top", (F.col("anomaly_score") >= F.col("p95")).cast("int"))
    m = classification_metrics(flagged, "_top", "fraud_bool", "anomaly_score", ["model_id"])
    champ = m.where(F.col("model_id") == champion).select(F.col("auc").alias("_champ"))
    cand = m.where(F.col("model_id") == candidate).select(F.col("auc").alias("_cand"))
    model_name = F.when(F.col("model_id") == champion, "champion").otherwise("candidate")
    return m.crossJoin(champ).crossJoin(cand).select(
        model_name.alias("model"), "auc", F.col("precision").alias("precision_top5"),
        F.col("recall").alias("recall_top5"), (F.col("_cand") - F.col("_champ")).alias("auc_delta"),
        (F.col("_cand") >= F.col("_champ") - 0.005).alias("eligible_for_canary"))


def champion_candidate_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Champion (100 trees, 0.011) against candidate (150 trees, 0.012), both fitted on the training split."""
    feats = holdout_rows(with_source_labels(feature_rows(spark, folder)))
    train = feats.where(F.col("split") == "train")
    specs = [base_spec("champion"), base_spec("candidate", n_trees=150, contamination=0.012)]
    nodes = fit_forests(train.select("row_id", *MODEL_INPUTS), specs)
    return compare_models(score_with(feats.where(F.col("split") == "holdout"), nodes), "champion", "candidate")


def cross_dataset_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Forest fitted on all current applications, evaluated per dataset variant."""
    cur = current(spark, folder)
    # The fit reads its rows in several passes (count, tree sizing, fit, offsets).
    global_feats = materialize(behavioral_features(cur))
    nodes = fit_model(global_feats, base_spec())
    per_ds = behavioral_features(cur, by=["dataset"])
    scored = materialize(score_with(per_ds, nodes, keep=("row_id", "dataset", "_source_label")))
    p95 = percentile_columns(scored, ["dataset"], "anomaly_score", {"p95": 0.95})
    j = scored.join(F.broadcast(p95), "dataset", "inner")
    y = F.col("_source_label") == 1
    rates = j.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.try_divide(F.sum(y.cast("int")).cast("double"), F.count("_source_label")).alias("prevalence"),
        F.try_divide(F.sum((y & (F.col("anomaly_score") >= F.col("p95"))).cast("int")).cast("double"),
                     F.sum(y.cast("int"))).alias("detection_rate"),
        F.try_divide(F.sum(((F.col("_source_label") == 0) & (F.col("anomaly_score") > F.col("p95"))).cast("int"))
                     .cast("double"), F.sum((F.col("_source_label") == 0).cast("int"))).alias("fpr"))
    auc = auc_by(scored, ["dataset"], "anomaly_score", "_source_label").select("dataset", "auc")
    base = scored.where(F.col("dataset") == "base").withColumn("feature", F.lit("anomaly_score"))
    edges = reference_edges(base, ["feature"], "anomaly_score", distinct=False, open_ends=True)
    ref_counts = binned_counts(base, edges, ["feature"], [], "anomaly_score", drop_outside=False)
    psi = smoothed_psi(scored.withColumn("feature", F.lit("anomaly_score")), edges, ["feature"], ["dataset"],
                       ref_counts, "anomaly_score").select("dataset", F.col("psi").alias("score_psi"))
    return rates.join(auc, "dataset", "left").join(psi, "dataset", "left").select(
        "dataset", F.col("rows").cast("long"), "prevalence", "auc", "detection_rate", "fpr", "score_psi")


def stream_model_sinks(spark: SparkSession, folder: str) -> RecordSinks:
    """Sinks of the onboarding stream scored by the forest fitted on the current applications."""
    nodes = fit_model(feature_rows(spark, folder), base_spec())
    return run_onboarding_model_stream(spark, folder, collect_models(nodes)[BASE_MODEL])


def onboarding_stream_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Forest scores of the valid onboarding stream records (redeliveries once)."""
    return stream_model_sinks(spark, folder).scores().select(
        F.col("offset").alias("offset_id"), "row_id", "produced_at", "anomaly_score", "flagged_anomaly")


def onboarding_stream_model_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Processed, flagged and failed records of the scored onboarding stream and the anomaly rate.

    Counted over produced records (redeliveries once): processed = valid,
    failed = invalid, flagged = valid and flagged by the forest, anomaly_rate
    = flagged / processed (0 when nothing was processed).
    """
    sinks = stream_model_sinks(spark, folder)
    scored = sinks.scores().agg(F.count(F.lit(1)).alias("processed"), F.coalesce(F.sum("flagged_anomaly"), F.lit(0)).cast("long").alias("flagged"))
    failed = sinks.dead_letters().agg(F.count(F.lit(1)).alias("failed"))
    return scored.crossJoin(failed).withColumn("anomaly_rate", F.coalesce(
        F.try_divide(F.col("flagged").cast("double"), F.col("processed")), F.lit(0.0)))
