"""Analyst-facing jobs: tiers, KPIs, triage lists, review decisions, case files.

The percentile flag (composite above its 90th percentile) stands in for the
model flag wherever a job needs a flagged set without a fitted model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.contracts import BIOMETRIC_CONTRACT, check_payloads
from kestrel.functions.scores import COMPOSITE, SCORE_NAMES, SCORES_AND_COMPOSITE, component_risk
from kestrel.operators.features import behavioral_features
from kestrel.operators.ordered import percentile_columns, running_sums
from kestrel.plans.features import behavioral_feature_build, current
from kestrel.session import materialize
from kestrel.sources.tables import applications, read_table

TOP_FLAGGED = 300
HISTOGRAM_BINS = 60


def scored(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of current applications with device_id and applied_at kept."""
    return materialize(behavioral_features(current(spark, folder),
                                           keep=["device_id", "applied_at"]))


def with_percentile_flag(feats: DataFrame) -> DataFrame:
    """Add q50, q90 (exact, interpolated) and flagged = composite > q90."""
    q = percentile_columns(feats, [], COMPOSITE, {"q50": 0.5, "q90": 0.9})
    return feats.crossJoin(F.broadcast(q)).withColumn("flagged", F.col(COMPOSITE) > F.col("q90"))


def flagged_features(spark: SparkSession, folder: str) -> DataFrame:
    return with_percentile_flag(scored(spark, folder))


def risk_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Low / Medium / High tiers from composite percentiles with counts per tier."""
    f = flagged_features(spark, folder)
    s = F.col(COMPOSITE)
    tier = F.when(s <= F.col("q50"), "Low").when(s <= F.col("q90"), "Medium").otherwise("High")
    counts = f.groupBy(tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.sum(F.when(F.col("fraud_bool") == 1, 1).otherwise(0)).cast("long").alias("fraud"),
        F.avg(s).alias("mean_score"))
    tiers = f.sparkSession.createDataFrame([("Low", 1), ("Medium", 2), ("High", 3)], "tier string, _ord int")
    total = f.agg(F.count(F.lit(1)).alias("_total"))
    out = tiers.join(counts, "tier", "left").crossJoin(total)
    return out.select(
        "tier", F.coalesce("applications", F.lit(0)).cast("long").alias("applications"),
        F.coalesce(F.try_divide(F.col("applications").cast("double"), F.col("_total")), F.lit(0.0)).alias("share"),
        F.coalesce("fraud", F.lit(0)).cast("long").alias("fraud"), "mean_score", "_ord",
    ).orderBy("_ord").drop("_ord")


def top_flagged_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The 300 highest-scoring flagged applications, score descending then row_id."""
    f = flagged_features(spark, folder).where("flagged")
    top = f.orderBy(F.desc(COMPOSITE), F.asc("row_id")).limit(TOP_FLAGGED)
    # At most 300 rows: numbering them in one window is cheap.
    pos = F.row_number().over(Window.orderBy(F.desc(COMPOSITE), F.asc("row_id")))
    return top.select(pos.cast("int").alias("position"), "row_id", *SCORE_NAMES, COMPOSITE,
                      "fraud_bool", "device_id", "applied_at")


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Applications, flagged, flag rate, fraud total, fraud caught, precision, recall."""
    f = flagged_features(spark, folder)
    fraud = F.col("fraud_bool") == 1
    k = f.agg(
        F.count(F.lit(1)).alias("applications"),
        F.sum(F.col("flagged").cast("int")).cast("long").alias("flagged"),
        F.sum(fraud.cast("int")).cast("long").alias("fraud_total"),
        F.sum((fraud & F.col("flagged")).cast("int")).cast("long").alias("fraud_caught"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))

    return k.select(
        F.col("applications").cast("long"), F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"),
        ratio("flagged", "applications").alias("flag_rate"),
        F.coalesce("fraud_total", F.lit(0)).cast("long").alias("fraud_total"),
        F.coalesce("fraud_caught", F.lit(0)).cast("long").alias("fraud_caught"),
        ratio("fraud_caught", "flagged").alias("precision"), ratio("fraud_caught", "fraud_total").alias("recall"))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sixty equal-width bins of the composite with row and fraud counts; empty bins kept."""
    f = scored(spark, folder)
    rng = f.agg(F.min(COMPOSITE).alias("lo"), F.max(COMPOSITE).alias("hi")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / HISTOGRAM_BINS)
    b = F.when(F.col("hi") == F.col("lo"), 0).otherwise(
        F.least(F.floor((F.col(COMPOSITE) - F.col("lo")) / F.col("w")), F.lit(HISTOGRAM_BINS - 1)))
    counts = f.crossJoin(F.broadcast(rng)).groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("fraud_bool") == 1, 1).otherwise(0)).cast("long").alias("fraud_rows"))
    bins = rng.select("lo", "w", F.explode(F.sequence(F.lit(0), F.lit(HISTOGRAM_BINS - 1))).alias("bin"))
    return bins.join(counts, "bin", "left").select(
        F.col("bin").cast("int"), (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("fraud_rows", F.lit(0)).cast("long").alias("fraud_rows")).orderBy("bin")


def score_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample Pearson correlation of every ordered pair of scores; null for a constant variable."""
    f = scored(spark, folder)
    names = SCORES_AND_COMPOSITE
    aggs = [F.stddev_samp(n).alias(f"_sd_{i}") for i, n in enumerate(names)]
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            aggs.append(F.covar_samp(names[i], names[j]).alias(f"_cv_{i}_{j}"))
    stats = f.agg(*aggs)
    structs = []
    for i, x in enumerate(names):
        for j, y in enumerate(names):
            sx, sy = F.col(f"_sd_{i}"), F.col(f"_sd_{j}")
            valid = (sx > 0) & (sy > 0)
            if i == j:
                corr = F.when(valid, F.lit(1.0))
            else:
                cv = F.col(f"_cv_{min(i, j)}_{max(i, j)}")
                corr = F.when(valid, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cv / (sx * sy))))
            structs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), corr.alias("corr")))
    return stats.select(F.explode(F.array(*structs)).alias("r")).select("r.x", "r.y", "r.corr")


def score_mean_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of every score for flagged and not flagged applications."""
    f = flagged_features(spark, folder)
    long = f.select("flagged", F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(n).alias("v")) for n in SCORES_AND_COMPOSITE])).alias("kv"))
    return long.groupBy("flagged", F.col("kv.feature").alias("feature")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("kv.v").alias("mean_value"))


def normalized_decision(c):
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Current review per row_id (greatest reviewed_at, then review_id) with review counts."""
    dec = normalized_decision(F.col("decision"))
    agg = reviews.groupBy("row_id").agg(
        F.max_by(F.struct("review_id", dec.alias("decision"), "reviewed_by", "reviewed_at", "notes"),
                 F.struct("reviewed_at", "review_id")).alias("r"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.min(dec).alias("_lo"), F.max(dec).alias("_hi"))
    return agg.select("row_id", "r.review_id", "r.decision", "r.reviewed_by", "r.reviewed_at", "r.notes",
                      F.col("n_reviews").cast("long"),
                      (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("decision_changed"))


def merge_review_decisions(stored: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Fold a batch of new reviews into a stored decision table made by ``latest_reviews``.

    The result equals ``latest_reviews`` over every review merged so far,
    whatever the batch split: the current review is the greatest
    (reviewed_at, review_id) of both sides, counts add up, and the decision
    changed if either side already changed or their current decisions
    differ (an unchanged side holds one decision only). One shuffle on row_id.
    """
    fresh = latest_reviews(new_reviews)
    cols = ["row_id", "review_id", "decision", "reviewed_by", "reviewed_at", "notes", "n_reviews", "decision_changed"]
    both = stored.select(*cols).unionByName(fresh.select(*cols))
    agg = both.groupBy("row_id").agg(
        F.max_by(F.struct("review_id", "decision", "reviewed_by", "reviewed_at", "notes"),
                 F.struct("reviewed_at", "review_id")).alias("r"),
        F.sum("n_reviews").alias("n_reviews"),
        F.max(F.col("decision_changed").cast("int")).alias("_was"),
        F.min("decision").alias("_lo"), F.max("decision").alias("_hi"))
    return agg.select("row_id", "r.review_id", "r.decision", "r.reviewed_by", "r.reviewed_at", "r.notes",
                      F.col("n_reviews").cast("long"),
                      ((F.col("_was") == 1) | ~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("decision_changed"))


def latest_review_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce analyst reviews to the current normalised decision per application."""
    return latest_reviews(read_table(spark, folder, "analyst_reviews"))


def analyst_case_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged applications without any review, ranked most risky first."""
    f = flagged_features(spark, folder).where("flagged")
    reviews = read_table(spark, folder, "analyst_reviews").select("row_id")
    waiting = f.join(reviews, "row_id", "left_anti").select(
        "row_id", COMPOSITE, "device_id", "applied_at", (-F.col(COMPOSITE)).alias("_neg"))
    ranked = running_sums(waiting.withColumn("_one", F.lit(1)), [], ["_neg", "row_id"], ["_one"])
    return ranked.select(F.col("cum__one").cast("long").alias("queue_rank"), "row_id", COMPOSITE,
                         "device_id", "applied_at")


def reviewed_case_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged and reviewed applications with current decision and decision counts."""
    f = flagged_features(spark, folder).where("flagged").select("row_id", COMPOSITE, "fraud_bool")
    latest = latest_reviews(read_table(spark, folder, "analyst_reviews")).select("row_id", "decision", "n_reviews")
    kept = f.join(latest, "row_id", "inner")
    # Few distinct decisions: count them and join back instead of a skew-prone window.
    per_decision = kept.groupBy(F.col("decision").alias("_d")).agg(F.count(F.lit(1)).alias("decision_count"))
    return kept.join(F.broadcast(per_decision), F.col("decision").eqNullSafe(F.col("_d")), "left") \
        .select("row_id", COMPOSITE, "fraud_bool", "decision", "n_reviews",
                F.col("decision_count").cast("long"))


def case_file(spark: SparkSession, folder: str) -> DataFrame:
    """One row per flagged application: scores, latest identity check, current decision."""
    from kestrel.plans.identity import identity_results

    f = flagged_features(spark, folder).where("flagged")
    ident = identity_results(read_table(spark, folder, "identity_claims"))
    latest_case = ident.groupBy("applicant_id").agg(
        F.max_by(F.struct("case_id", "name_similarity", "identity_mismatch"), F.col("case_id")).alias("c")) \
        .select("applicant_id", "c.case_id", "c.name_similarity", "c.identity_mismatch")
    latest = latest_reviews(read_table(spark, folder, "analyst_reviews")).select("row_id", "decision", "reviewed_at")
    keyed = f.withColumn("applicant_id", F.concat(F.lit("AP-"), F.col("row_id").cast("string")))
    out = keyed.join(latest_case, "applicant_id", "left").join(latest, "row_id", "left")
    return out.select("row_id", COMPOSITE, *SCORE_NAMES, "case_id", "name_similarity", "identity_mismatch",
                      "decision", "reviewed_at")


def applicant_combined_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Each application's behavioural risk combined with its latest valid biometric check."""
    def measured(name: str, kind: str = "double") -> F.Column:
        return F.expr(f"try_variant_get(_v, '$.{name}', '{kind}')")

    checks = check_payloads(read_table(spark, folder, "biometric_events"), "payload", BIOMETRIC_CONTRACT).select(
        "is_valid", measured("applicant_id", "string").alias("applicant_id"), "offset_id", F.col("produced_at").alias("checked_at"),
        component_risk(measured("liveness_score"), measured("face_match_score"), measured("ocr_confidence_score") / 100).alias("biometric_risk_score"))
    latest = checks.where("is_valid").groupBy("applicant_id").agg(F.max_by(
        F.struct("offset_id", "checked_at", "biometric_risk_score"), F.struct("checked_at", -F.col("offset_id"))).alias("check"))
    risks = behavioral_feature_build(spark, folder).select(
        "row_id", COMPOSITE, F.concat(F.lit("AP-"), F.col("row_id").cast("string")).alias("applicant_id"))
    combined = 0.85 * F.col(COMPOSITE) + 0.15 * F.col("biometric_risk_score")
    return risks.join(latest, "applicant_id").select("row_id", "check.offset_id", "check.checked_at", COMPOSITE, "check.biometric_risk_score") \
        .withColumn("combined_risk_score", combined)
