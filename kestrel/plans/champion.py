"""The champion model as a stored thing: fitted once, promoted, and loaded by every scoring run.

A model version is a folder with the forest's nodes and the statistics its inputs
were made with (medians, ranges), so a score never mixes two fits. Versions are
written first and promoted afterwards by one appended line; scoring runs read the
latest promoted version, and a candidate that loses is simply never promoted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.scores import SCORE_NAMES, SCORES_AND_COMPOSITE
from kestrel.operators.dedupe import merge_lines
from kestrel.operators.features import features_from_statistics, fitted_statistics
from kestrel.operators.forest import CompiledForest, ForestSpec, collect_models, fit_forests, flag_column, raw_scores
from kestrel.plans.features import current as current_applications
from kestrel.plans.models import compare_models, holdout_rows
from kestrel.session import materialize, scratch_path
from kestrel.sources.keyed import merge_keyed, read_keyed
from kestrel.sources.sinks import path_exists
from kestrel.sources.tables import APPLICATION_COLUMNS, applications, read_optional

DELIVERED_FROM = "2026-04-01 00:00:00"


@dataclass
class StoredModel:
    """A forest and the one-row table of statistics that its inputs are made with."""

    version: str
    forest: CompiledForest
    statistics: DataFrame


def champion_spec(**settings) -> ForestSpec:
    return ForestSpec(model_id="champion", features=list(SCORE_NAMES), seed=42, **settings)


def fit_version(current: DataFrame, store: str, spec: ForestSpec | None = None) -> str:
    """Fit a model on current applications and store it as a new version, not yet promoted; returns its name."""
    spec = spec or champion_spec()
    version = f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:6]}"
    folder = f"{store.rstrip('/')}/{version}"
    fitted_statistics(current).coalesce(1).write.parquet(f"{folder}/statistics")
    feats = materialize(features_from_statistics(current, current.sparkSession.read.parquet(f"{folder}/statistics")))
    fit_forests(feats.select("row_id", *spec.features), [spec]).write.parquet(f"{folder}/nodes")
    return version


def promote(spark: SparkSession, store: str, version: str) -> None:
    """Make a stored version the champion: one appended line, so readers see the old one or the new one."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    spark.createDataFrame([(f"{now}\t{version}",)], "value string").coalesce(1) \
        .write.mode("append").text(f"{store.rstrip('/')}/_PROMOTED")


def champion_version(spark: SparkSession, store: str) -> str | None:
    log = f"{store.rstrip('/')}/_PROMOTED"
    return spark.read.text(log).agg(F.max("value")).first()[0].split("\t")[1] if path_exists(spark, log) else None


def load_model(spark: SparkSession, store: str, version: str | None = None) -> StoredModel:
    """A stored version, by default the champion."""
    version = version or champion_version(spark, store)
    if version is None:
        raise FileNotFoundError(f"no model has been promoted in {store}")
    folder = f"{store.rstrip('/')}/{version}"
    (forest,) = collect_models(spark.read.parquet(f"{folder}/nodes")).values()
    return StoredModel(version, forest, spark.read.parquet(f"{folder}/statistics"))


def score_applications(current: DataFrame, model: StoredModel) -> DataFrame:
    """Scores, composite, anomaly_score and flagged_anomaly of applications by a stored model; nothing is fitted."""
    feats = features_from_statistics(current, model.statistics)
    scored = raw_scores(feats, model.forest, model.forest.features)
    return scored.withColumn("anomaly_score", F.col("s") - F.lit(model.forest.offset)) \
        .withColumn("flagged_anomaly", flag_column(F.col("anomaly_score"))).drop("s")


def replace_rows(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Stored rows with those of a batch put in their place."""
    return rows if current is None else current.join(rows.select("row_id"), "row_id", "left_anti").unionByName(rows)


def score_delivery(lines: DataFrame, batch_id: str, current_table: str, score_table: str, model: StoredModel) -> int:
    """Take in a delivery of raw lines and score the applications it brings or changes.

    The lines are merged into the current table, the results into the score table,
    each under the batch's id: repeating a delivery, or one that stopped halfway,
    changes nothing twice. Returns the parts of the score table rewritten.
    """
    spark = lines.sparkSession
    merge_keyed(lines, current_table, "row_id", batch_id, merge_lines)
    delivered = read_keyed(spark, current_table).join(lines.select("row_id").distinct(), "row_id", "left_semi")
    return merge_keyed(materialize(score_applications(delivered, model)), score_table, "row_id", batch_id, replace_rows)


def new_application_scoring(spark: SparkSession, folder: str, delivered_from: str = DELIVERED_FROM) -> DataFrame:
    """Applications delivered from a date on, scored by the champion fitted on the lines before it."""
    base = scratch_path(spark, "champion")
    lines = applications(spark, folder).select(*APPLICATION_COLUMNS)
    old = F.col("ingested_at") < F.lit(delivered_from).cast("timestamp")
    merge_keyed(lines.where(old), f"{base}/current", "row_id", "before delivery", merge_lines)
    promote(spark, f"{base}/models", fit_version(read_keyed(spark, f"{base}/current"), f"{base}/models"))
    score_delivery(lines.where(~old), "delivery", f"{base}/current", f"{base}/scores", load_model(spark, f"{base}/models"))
    return read_keyed(spark, f"{base}/scores").select("row_id", *SCORES_AND_COMPOSITE, "anomaly_score", "flagged_anomaly")


def retrain_candidate(current: DataFrame, store: str) -> tuple[str, DataFrame]:
    """Fit and store a candidate on the older applications and compare it with the champion on the latest.

    Returns the candidate's version and the comparison. The champion is loaded,
    not refitted, and stays champion until the candidate is promoted.
    """
    spark, split = current.sparkSession, materialize(holdout_rows(current))
    candidate = fit_version(split.where("split = 'train'").drop("split"), store, champion_spec(n_trees=150, contamination=0.012))
    holdout = split.where("split = 'holdout'").drop("split")
    champion, fitted = [score_applications(holdout, load_model(spark, store, version)).select(
        F.lit(name).alias("model_id"), "fraud_bool", "anomaly_score") for name, version in (("champion", None), ("candidate", candidate))]
    return candidate, compare_models(champion.unionByName(fitted), "champion", "candidate")


def drift_triggered_retrain(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """When any drift history row has PSI above 0.25, fit a candidate and compare it with the stored champion.

    Without a trigger the result is one row saying so and no model is fitted. A
    store without a champion gets one first, fitted on the same older applications.
    """
    reports = read_optional(spark, folder, "drift_reports")
    if reports is None or reports.where(F.col("psi") > 0.25).limit(1).count() == 0:
        return spark.createDataFrame([(False, None, None, None, None, None, None)],
                                     "triggered boolean, model string, auc double, precision_top5 double, "
                                     "recall_top5 double, auc_delta double, eligible_for_canary boolean")
    store, current = store or scratch_path(spark, "models"), current_applications(spark, folder)
    if champion_version(spark, store) is None:
        promote(spark, store, fit_version(holdout_rows(current).where("split = 'train'").drop("split"), store))
    return retrain_candidate(current, store)[1].select(F.lit(True).alias("triggered"), "*")
