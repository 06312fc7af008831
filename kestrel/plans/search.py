"""The stored score table that analysts search: by score range, flag and application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.scores import COMPOSITE, SCORE_NAMES
from kestrel.plans.cases import with_percentile_flag
from kestrel.plans.features import behavioral_feature_build
from kestrel.session import materialize, scratch_path

#: Bands of the composite score that the table is split by.
BANDS = 20


def _band(score: F.Column) -> F.Column:
    return F.floor(score * BANDS).cast("int")


def store_scores(feats: DataFrame, path: str) -> None:
    """Store scores with their flag, split into bands of the composite score.

    A search by score reads its bands only. Within a band rows are sorted by
    score, and files carry Bloom filters of row_id, so looking up one application
    skips the files that can't hold it.
    """
    flagged = with_percentile_flag(materialize(feats)).drop("q50", "q90")
    flagged.withColumn("band", _band(F.col(COMPOSITE))).repartitionByRange("band", COMPOSITE).sortWithinPartitions("band", COMPOSITE) \
        .write.partitionBy("band").option("parquet.bloom.filter.enabled#row_id", "true").parquet(path)


def search_scores(spark: SparkSession, path: str, min_score: float | None = None, max_score: float | None = None,
                  flagged_only: bool = False, row_id: int | None = None) -> DataFrame:
    """All stored applications that meet every condition set, most risky first."""
    rows, score = spark.read.parquet(path), F.col(COMPOSITE)
    if min_score is not None:
        rows = rows.where((score >= min_score) & (F.col("band") >= _band(F.lit(float(min_score)))))
    if max_score is not None:
        rows = rows.where((score <= max_score) & (F.col("band") <= _band(F.lit(float(max_score)))))
    if flagged_only:
        rows = rows.where("flagged")
    if row_id is not None:
        rows = rows.where(F.col("row_id") == row_id)
    return rows.select("row_id", COMPOSITE, *SCORE_NAMES, "fraud_bool", "flagged").orderBy(F.desc(COMPOSITE), "row_id")


def application_search(spark: SparkSession, folder: str, min_score: float | None = 0.25, max_score: float | None = 0.35,
                       flagged_only: bool = True, row_id: int | None = None) -> DataFrame:
    """Flagged applications with a composite score from 0.25 to 0.35, found in the stored scores."""
    path = scratch_path(spark, "scores")
    store_scores(behavioral_feature_build(spark, folder), path)
    return search_scores(spark, path, min_score, max_score, flagged_only, row_id)
