"""Explanation jobs for flagged applications: Shapley attributions, global ranking,
counterfactual scans toward the normal median."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.explain import attribution_frame, counterfactual_frame
from kestrel.operators.forest import collect_models, fit_scored, flag_column
from kestrel.operators.ordered import percentiles
from kestrel.session import materialize
from kestrel.plans.cases import latest_review_decision
from kestrel.plans.identity import identity_mismatch_detection
from kestrel.plans.models import BASE_MODEL, MODEL_INPUTS, base_spec, feature_rows

CF_STEPS = 50


def _flagged(spark: SparkSession, folder: str):
    """Feature rows with the forest's anomaly_score and flag, stored once, and the compiled forest."""
    feats = feature_rows(spark, folder)
    nodes, long = fit_scored(feats, [base_spec()], keep=["fraud_bool", *MODEL_INPUTS])
    models = collect_models(nodes)
    joined = long.withColumn("flagged_anomaly", flag_column(F.col("anomaly_score")))
    return joined, models[BASE_MODEL]


def attributions(rows: DataFrame, forest) -> DataFrame:
    """Shapley attributions of every row of ``rows`` (in Arrow batches, no shuffle)."""
    spark = rows.sparkSession
    names = forest.features
    bc = spark.sparkContext.broadcast(forest)
    keep = ["row_id", "fraud_bool"]
    fields = [T.StructField("row_id", T.LongType()), T.StructField("fraud_bool", T.IntegerType()),
              T.StructField("anomaly_score", T.DoubleType()), T.StructField("base_value", T.DoubleType())]
    fields += [T.StructField(f"phi_{n}", T.DoubleType()) for n in names]
    for r in range(1, 4):
        fields += [T.StructField(f"top_driver_{r}", T.StringType()), T.StructField(f"top_driver_{r}_shap", T.DoubleType())]
    schema = T.StructType(fields)

    def explain(batches):
        fr = bc.value
        for pdf in batches:
            if len(pdf):
                yield attribution_frame(fr, pdf, keep)

    return rows.select(*keep, *names).mapInPandas(explain, schema)


def shapley_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per application flagged by the forest: attributions and top three drivers."""
    joined, forest = _flagged(spark, folder)
    return attributions(joined.where(F.col("flagged_anomaly") == 1), forest)


def global_attribution_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Inputs ranked by mean absolute attribution over flagged applications."""
    phi = shapley_attribution(spark, folder)
    long = phi.select(F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"phi_{n}").alias("phi"))
                                          for n in MODEL_INPUTS])).alias("kv")).select("kv.*")
    agg = long.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_shap"), F.avg("phi").alias("mean_shap"),
                                      F.count(F.lit(1)).alias("records"))
    # Seven inputs: ranking them is a tiny window.
    return agg.withColumn("rank", F.rank().over(Window.orderBy(F.desc("mean_abs_shap"))).cast("int"))


def counterfactuals(flagged: DataFrame, medians: dict[str, float], forest, names=None,
                    steps: int = CF_STEPS) -> DataFrame:
    """Smallest step t in {1/steps, ..., 1} toward the normal median that un-flags each record.

    Directions: the full vector and each input alone; null when no step
    un-flags. Every record's step grid is built and scored inside its Arrow
    batch, so the job is one pass over the flagged rows without a shuffle.
    ``medians`` holds one value per input, read once from a one-row aggregate.
    """
    spark = flagged.sparkSession
    names = list(names or MODEL_INPUTS)
    keep = ["row_id", "fraud_bool", "anomaly_score"]
    bc = spark.sparkContext.broadcast(forest)
    fields = [T.StructField("row_id", T.LongType()), T.StructField("fraud_bool", T.IntegerType()),
              T.StructField("anomaly_score", T.DoubleType()),
              T.StructField("full_vector_flip_fraction", T.DoubleType())]
    fields += [T.StructField(f"flip_fraction_{n}", T.DoubleType()) for n in names]
    for r in range(1, 4):
        fields += [T.StructField(f"easiest_feature_{r}", T.StringType()),
                   T.StructField(f"easiest_feature_{r}_shift", T.DoubleType())]
    schema = T.StructType(fields)
    med = {k: float(v) for k, v in medians.items()}

    def scan(batches):
        fr = bc.value
        for pdf in batches:
            if len(pdf):
                yield counterfactual_frame(fr, pdf, med, names, keep, steps)

    inputs = list(dict.fromkeys([*names, *forest.features]))
    return flagged.select(
        F.col("row_id").cast("long"), F.col("fraud_bool").cast("int"), F.col("anomaly_score").cast("double"),
        *[F.col(n).cast("double") for n in inputs]).mapInPandas(scan, schema)


def normal_medians(joined: DataFrame, names=None) -> dict[str, float]:
    """Exact median of each input over the rows the forest does not flag: one small row."""
    names = list(names or MODEL_INPUTS)
    normal = joined.where(F.col("flagged_anomaly") == 0)
    long = normal.select(F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("v"))
                                             for n in names])).alias("kv")).select("kv.*")
    med = percentiles(long, ["feature"], "v", [0.5]).collect()
    return {r["feature"]: r["pct_value"] for r in med}


def counterfactual_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per flagged application the smallest move toward the normal median that un-flags it."""
    joined, forest = _flagged(spark, folder)
    return counterfactuals(joined.where(F.col("flagged_anomaly") == 1), normal_medians(joined), forest)


def explained_case_file(spark: SparkSession, folder: str) -> DataFrame:
    """One row per flagged application: the model's reasons, what would un-flag it, identity check and decision.

    Reasons and counterfactuals come from the same forest. Claims and reviews are
    reduced to one per application first, so they never repeat or drop a case.
    """
    joined, forest = _flagged(spark, folder)
    flagged = materialize(joined.where("flagged_anomaly = 1"))
    drivers = [c for r in (1, 2, 3) for c in (F.col(f"top_driver_{r}"), F.col(f"top_driver_{r}_shap").alias(f"top_driver_{r}_value"))]
    reasons = attributions(flagged, forest).select("row_id", "fraud_bool", "anomaly_score", *drivers)
    undone = counterfactuals(flagged, normal_medians(joined), forest).select(
        "row_id", "full_vector_flip_fraction", "easiest_feature_1", "easiest_feature_1_shift")
    checks = ["document_mismatch", "biometric_mismatch", "identity_mismatch"]
    claims = identity_mismatch_detection(spark, folder).groupBy("applicant_id").agg(
        F.max_by(F.struct("case_id", *checks), "case_id").alias("claim")).select("applicant_id", "claim.*")
    reviews = latest_review_decision(spark, folder).select("row_id", "decision", "reviewed_at", "n_reviews")
    cases = reasons.join(undone, "row_id", "left").withColumn("applicant_id", F.concat(F.lit("AP-"), F.col("row_id").cast("string")))
    return cases.join(claims, "applicant_id", "left").join(reviews, "row_id", "left").drop("applicant_id") \
        .withColumn("n_reviews", F.coalesce("n_reviews", F.lit(0).cast("long")))


def counterfactual_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how cheaply flagged applications can be un-flagged.

    One row per scope: ``full_vector`` (all inputs moved together),
    ``easiest_single`` (the cheapest single input per record) and each input
    alone. Columns: records (flagged), achievable (records with a flip),
    achievable_share, mean_shift and the exact median_shift over achievable
    records. A high share with a median shift near 1 means flags are not
    explained by any one input.
    """
    scan = materialize(counterfactual_scan(spark, folder))
    scopes = [("full_vector", "full_vector_flip_fraction"), ("easiest_single", "easiest_feature_1_shift")]
    scopes += [(n, f"flip_fraction_{n}") for n in MODEL_INPUTS]
    long = scan.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("scope"), F.lit(i).alias("ord"), F.col(col).alias("shift"))
        for i, (name, col) in enumerate(scopes)])).alias("kv")).select("kv.*")
    counts = long.groupBy("scope", "ord").agg(
        F.count(F.lit(1)).alias("records"), F.count("shift").alias("achievable"),
        F.avg("shift").alias("mean_shift"))
    medians = percentiles(long, ["scope"], "shift", [0.5]).select("scope", F.col("pct_value").alias("median_shift"))
    return counts.join(medians, "scope", "left").select(
        "scope", F.col("records").cast("long"), F.col("achievable").cast("long"),
        F.coalesce(F.try_divide(F.col("achievable").cast("double"), F.col("records")), F.lit(0.0))
        .alias("achievable_share"), "mean_shift", "median_shift", "ord").orderBy("ord").drop("ord")
