"""What an analyst saw: applications as they were known when a decision was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.scores import COMPOSITE
from kestrel.operators.dedupe import current_applications
from kestrel.operators.features import features_from_statistics, fitted_statistics
from kestrel.plans.cases import normalized_decision
from kestrel.session import materialize
from kestrel.sources.tables import APPLICATION_COLUMNS, applications, read_table


def evidence(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Per review the application line known at its time, what has changed since, and the risk then and now.

    The known line is the current one of those ingested up to ``reviewed_at``. Both
    lines are scored with the medians and ranges of all current applications, so a
    difference comes from the application alone. What needs a line that isn't there
    is null.
    """
    current = materialize(current_applications(lines))
    statistics = materialize(fitted_statistics(current))
    known = lines.join(reviews.select("review_id", "row_id", "reviewed_at"), "row_id").where("ingested_at <= reviewed_at")
    # One application may have several reviews: the review takes the place of the key.
    seen = materialize(current_applications(known.withColumn("row_id", F.col("review_id"))))

    def risks(rows: DataFrame, key: str, name: str) -> DataFrame:
        return features_from_statistics(rows, statistics).select(F.col("row_id").alias(key), F.col(COMPOSITE).alias(name))

    compared = sorted(set(APPLICATION_COLUMNS) - {"row_id", "ingested_at"})
    before = seen.select(F.col("row_id").alias("review_id"), F.col("ingested_at").alias("seen_ingested_at"), F.struct(*compared).alias("seen"))
    now = current.select("row_id", F.struct(*compared).alias("now"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"seen.{c}").eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in compared]))
    changes = before.join(reviews.select("review_id", "row_id"), "review_id").join(now, "row_id") \
        .select("review_id", "seen_ingested_at", changed.alias("changed_columns"))
    return reviews.select("review_id", "row_id", normalized_decision(F.col("decision")).alias("decision"), "reviewed_at") \
        .join(changes, "review_id", "left").join(risks(seen, "review_id", "risk_seen"), "review_id", "left") \
        .join(risks(current, "row_id", "risk_current"), "row_id", "left") \
        .select("review_id", "row_id", "decision", "reviewed_at", "seen_ingested_at", "changed_columns", "risk_seen", "risk_current")


def decision_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Every analyst decision with the application as it was known at that moment."""
    return evidence(read_table(spark, folder, "analyst_reviews"), applications(spark, folder).select(*APPLICATION_COLUMNS))
