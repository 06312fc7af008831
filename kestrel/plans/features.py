"""Jobs over raw application lines: current rows, dedupe, imputation, features.

Every job takes the folder that holds the raw tables and returns a lazy
DataFrame; nothing here collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.scores import COMPOSITE, SCORE_NAMES, SCORES_AND_COMPOSITE, SENTINEL_COLUMNS
from kestrel.operators.dedupe import current_applications, dedupe_by_content, latest_lines
from kestrel.operators.features import behavioral_features, fitted_ranges, impute_sentinels
from kestrel.operators.ordered import auc_by
from kestrel.session import materialize
from kestrel.sources.tables import APPLICATION_COLUMNS, applications


def current(spark: SparkSession, folder: str) -> DataFrame:
    """Current applications: per row_id the latest ingested line, stored once.

    Feature jobs read the current rows in several passes (exact medians,
    fitted ranges, the scoring pass); storing them once keeps the shuffle of
    the raw lines from running again for every pass.
    """
    return materialize(current_applications(applications(spark, folder)))


def features(spark: SparkSession, folder: str) -> DataFrame:
    """The behavioural feature table with the source label kept as ``_source_label``."""
    return behavioral_features(current(spark, folder), keep=["device_id", "applied_at"])


def applications_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all raw lines into one current row per row_id (latest ingested wins)."""
    lines = applications(spark, folder).select(*APPLICATION_COLUMNS)
    return latest_lines(lines)


def application_content_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines whose ten critical fields repeat, keeping the first arrival."""
    lines = applications(spark, folder).select(*APPLICATION_COLUMNS)
    return dedupe_by_content(lines)


def sentinel_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Median-impute the -1 code in the five sentinel columns of current rows."""
    cur = current(spark, folder).select("row_id", *SENTINEL_COLUMNS)
    out = impute_sentinels(cur)
    return out.select("row_id", *[F.col(c).cast("double").alias(c) for c in SENTINEL_COLUMNS])


def behavioral_feature_build(spark: SparkSession, folder: str) -> DataFrame:
    """Six behavioural scores and the composite for every current application."""
    return behavioral_features(current(spark, folder)).select("row_id", *SCORES_AND_COMPOSITE, "fraud_bool")


def fitted_feature_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted min and max of each raw behavioural term, for reuse by event scoring."""
    return fitted_ranges(current(spark, folder))


def feature_auc_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each score and the composite against the source fraud label."""
    feats = materialize(behavioral_features(current(spark, folder)))
    long = feats.select(
        "_source_label",
        F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("score"))
                            for n in SCORES_AND_COMPOSITE])).alias("kv"),
    ).select("kv.feature", "kv.score", F.col("_source_label").alias("label"))
    aucs = auc_by(long, ["feature"], "score", "label")
    # Seven rows: a global window is fine here.
    ranked = aucs.withColumn("rank_desc", F.rank().over(Window.orderBy(F.desc_nulls_last("auc"))))
    return ranked.select("feature", "auc", "n_pos", "n_neg", F.col("rank_desc").cast("int"))


__all__ = [
    "COMPOSITE", "SCORE_NAMES", "applications_latest_upsert", "application_content_dedupe",
    "sentinel_impute", "behavioral_feature_build", "fitted_feature_ranges", "feature_auc_report",
    "features", "current",
]
