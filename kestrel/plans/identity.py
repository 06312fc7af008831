"""Identity and biometric component jobs: OCR parsing, mismatch rules,
component result union, thresholds, ROC, go/no-go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import labelled_field, name_similarity
from kestrel.operators.ordered import auc_by, roc_points
from kestrel.operators.quality import is_numeric
from kestrel.sources.tables import read_optional, read_table

NAME_MATCH_THRESHOLD = 0.80
FACE_MATCH_THRESHOLD = 0.50
RATE_THRESHOLDS = [0.3, 0.4, 0.5, 0.6, 0.7]
COMPONENT_INPUTS = ["face_match_results", "liveness_results", "ocr_results", "identity_claims"]


def ocr_results(ocr: DataFrame) -> DataFrame:
    """Extracted name and ID number per document, compared with ground truth."""
    parsed = ocr.select(
        "document_id", "applicant_id", "ground_truth_name", "ground_truth_id_number", "ocr_mean_confidence",
        labelled_field(F.col("ocr_text"), "name").alias("extracted_name"),
        labelled_field(F.col("ocr_text"), "id number").alias("extracted_id_number"))
    return parsed.select(
        "document_id", "applicant_id", "extracted_name", "extracted_id_number",
        name_similarity(F.col("ground_truth_name"), F.col("extracted_name")).alias("name_similarity"),
        F.coalesce(F.col("extracted_id_number") == F.col("ground_truth_id_number"), F.lit(False))
        .alias("id_number_exact_match"),
        "ocr_mean_confidence")


def ocr_field_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Parse name and ID number from raw OCR text and compare them with ground truth."""
    return ocr_results(read_table(spark, folder, "ocr_results"))


def ocr_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, mean confidence, mean name similarity and ID exact-match rate."""
    r = ocr_results(read_table(spark, folder, "ocr_results"))
    return r.agg(F.count(F.lit(1)).alias("documents"), F.avg("ocr_mean_confidence").alias("mean_confidence"),
                 F.avg("name_similarity").alias("mean_name_similarity"),
                 F.avg(F.col("id_number_exact_match").cast("double")).alias("id_exact_match_rate"))


def identity_results(claims: DataFrame) -> DataFrame:
    """Name and face rules per identity claim."""
    sim = name_similarity(F.col("claimed_name"), F.coalesce(F.col("document_name"), F.lit("")))
    with_sim = claims.select("case_id", "applicant_id", "scenario", "face_match_score", sim.alias("name_similarity"))
    doc = F.col("name_similarity") < NAME_MATCH_THRESHOLD
    bio = F.coalesce(F.col("face_match_score") < FACE_MATCH_THRESHOLD, F.lit(True))
    return with_sim.select("case_id", "applicant_id", "scenario", "name_similarity",
                           doc.alias("document_mismatch"), bio.alias("biometric_mismatch"),
                           (doc | bio).alias("identity_mismatch"))


def identity_mismatch_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Flag identity claims whose document name or face check disagrees with the claim."""
    return identity_results(read_table(spark, folder, "identity_claims"))


def identity_detection_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Detection rate on planted mismatches and false-positive rate on genuine cases."""
    r = identity_results(read_table(spark, folder, "identity_claims"))
    pos = F.col("scenario") != "genuine"
    neg = F.col("scenario") == "genuine"
    k = r.agg(F.sum(pos.cast("int")).cast("long").alias("positives"),
              F.sum(neg.cast("int")).cast("long").alias("negatives"),
              F.sum((pos & F.col("identity_mismatch")).cast("int")).cast("long").alias("detected"),
              F.sum((neg & F.col("identity_mismatch")).cast("int")).cast("long").alias("false_positives"))
    k = k.select(*[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                   for c in ["positives", "negatives", "detected", "false_positives"]])
    return k.select("positives", "negatives", "detected", "false_positives",
                    (F.col("detected") / F.greatest("positives", F.lit(1))).alias("detection_rate"),
                    (F.col("false_positives") / F.greatest("negatives", F.lit(1))).alias("false_positive_rate"))


def identity_scenario_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Cases and flagged mismatches per planted scenario."""
    r = identity_results(read_table(spark, folder, "identity_claims"))
    return r.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum(F.col("identity_mismatch").cast("int")).cast("long").alias("flagged"),
        F.sum(F.col("document_mismatch").cast("int")).cast("long").alias("document_flags"),
        F.sum(F.col("biometric_mismatch").cast("int")).cast("long").alias("biometric_flags"),
    ).select("scenario", "cases", "flagged", (F.col("flagged") / F.col("cases")).alias("flagged_rate"),
             "document_flags", "biometric_flags")


def component_rows(tables: dict[str, DataFrame | None]) -> DataFrame | None:
    """Map present component results onto (component, record_id, primary_score, outcome_label, source_table)."""
    parts = []
    face = tables.get("face_match_results")
    if face is not None:
        parts.append(face.select(F.lit("face_match").alias("component"),
                                 F.col("pair_index").cast("string").alias("record_id"),
                                 F.col("predicted_match_score").cast("double").alias("primary_score"),
                                 F.col("true_label").cast("double").alias("outcome_label"),
                                 F.lit("face_match_results").alias("source_table")))
    live = tables.get("liveness_results")
    if live is not None:
        parts.append(live.select(F.lit("liveness").alias("component"),
                                 F.col("image_index").cast("string").alias("record_id"),
                                 F.col("predicted_liveness_score").cast("double").alias("primary_score"),
                                 F.col("true_label").cast("double").alias("outcome_label"),
                                 F.lit("liveness_results").alias("source_table")))
    ocr = tables.get("ocr_results")
    if ocr is not None:
        r = ocr_results(ocr)
        parts.append(r.select(F.lit("document_ocr").alias("component"),
                              F.col("document_id").cast("string").alias("record_id"),
                              (F.col("ocr_mean_confidence") / 100.0).alias("primary_score"),
                              F.when(F.col("id_number_exact_match"), 1.0).otherwise(0.0).alias("outcome_label"),
                              F.lit("ocr_results").alias("source_table")))
    claims = tables.get("identity_claims")
    if claims is not None:
        r = identity_results(claims)
        parts.append(r.select(F.lit("identity_mismatch").alias("component"),
                              F.col("applicant_id").cast("string").alias("record_id"),
                              F.col("name_similarity").alias("primary_score"),
                              F.when(~F.col("document_mismatch") & ~F.col("biometric_mismatch"), 1.0)
                              .otherwise(0.0).alias("outcome_label"),
                              F.lit("identity_claims").alias("source_table")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unify_components(tables: dict[str, DataFrame | None]) -> DataFrame | None:
    """Union of the component rows with the primary score min-max scaled jointly."""
    rows = component_rows(tables)
    if rows is None:
        return None
    rng = rows.agg(F.min("primary_score").alias("_lo"), F.max("primary_score").alias("_hi"))
    x = F.col("primary_score")
    scaled = F.when(x.isNull(), F.lit(None).cast("double")).when(F.col("_hi") == F.col("_lo"), F.lit(0.0)) \
        .otherwise((x - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return rows.crossJoin(F.broadcast(rng)).select(
        "component", "record_id", "primary_score", scaled.alias("primary_score_scaled"), "outcome_label",
        "source_table", F.current_timestamp().alias("combined_at"))


def component_result_unify(spark: SparkSession, folder: str) -> DataFrame:
    """Map the four component results onto one schema and rescale primary scores jointly."""
    tables = {name: read_optional(spark, folder, name) for name in COMPONENT_INPUTS}
    out = unify_components(tables)
    if out is None:
        return spark.createDataFrame([], "component string, record_id string, primary_score double, "
                                         "primary_score_scaled double, outcome_label double, source_table string, "
                                         "combined_at timestamp")
    return out


def normalize_table(df: DataFrame, name: str) -> DataFrame:
    """Add ``<c>_scaled`` for every numeric column (min-max, nulls kept, constant -> 0) and lineage."""
    numeric = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    stats = df.agg(*[F.min(F.col(c).cast("double")).alias(f"_lo_{c}") for c in numeric],
                   *[F.max(F.col(c).cast("double")).alias(f"_hi_{c}") for c in numeric])
    joined = df.crossJoin(F.broadcast(stats))
    scaled = []
    for c in numeric:
        x, lo, hi = F.col(c).cast("double"), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        scaled.append(F.when(x.isNull(), F.lit(None).cast("double"))
                      .when(hi.isNull() | (hi == lo), F.lit(0.0)).otherwise((x - lo) / (hi - lo)).alias(f"{c}_scaled"))
    return joined.select(*df.columns, *scaled, F.lit(name).alias("source_table"))


def component_table_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scaled copy of every numeric column of the face match result table."""
    return normalize_table(read_table(spark, folder, "face_match_results"), "face_match_results")


def liveness_table_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """The same normalisation applied to the liveness result table."""
    return normalize_table(read_table(spark, folder, "liveness_results"), "liveness_results")


def _scored_components(spark: SparkSession, folder: str) -> DataFrame:
    face = read_table(spark, folder, "face_match_results").select(
        F.lit("face_match").alias("component"), F.col("predicted_match_score").alias("score"),
        F.col("true_label").alias("label"))
    live = read_table(spark, folder, "liveness_results").select(
        F.lit("liveness").alias("component"), F.col("predicted_liveness_score").alias("score"),
        F.col("true_label").alias("label"))
    return face.unionByName(live).where(F.col("score").isNotNull())


def biometric_threshold_rates(spark: SparkSession, folder: str) -> DataFrame:
    """False accept / false reject rates at thresholds 0.3 .. 0.7 for face match and liveness."""
    s = _scored_components(spark, folder)
    th = spark.createDataFrame([(t,) for t in RATE_THRESHOLDS], "threshold double")
    genuine = F.col("label") == 1
    rows = s.crossJoin(F.broadcast(th))
    agg = rows.groupBy("component", "threshold").agg(
        F.sum(genuine.cast("int")).cast("long").alias("n_genuine"),
        F.sum((~genuine).cast("int")).cast("long").alias("n_impostor"),
        F.sum((~genuine & (F.col("score") >= F.col("threshold"))).cast("int")).alias("_fa"),
        F.sum((genuine & (F.col("score") < F.col("threshold"))).cast("int")).alias("_fr"))
    return agg.select("component", "threshold",
                      F.try_divide(F.col("_fa").cast("double"), F.col("n_impostor")).alias("far"),
                      F.try_divide(F.col("_fr").cast("double"), F.col("n_genuine")).alias("frr"),
                      "n_genuine", "n_impostor")


def component_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC points (one per distinct score plus +inf) and AUC per component."""
    s = _scored_components(spark, folder)
    pts = roc_points(s, ["component"], "score", "label")
    auc = auc_by(s, ["component"], "score", "label").select("component", "auc")
    return pts.join(F.broadcast(auc), "component", "left").select(
        "component", "threshold", "tpr", "fpr", "auc").orderBy("component", F.desc("threshold"))


def biometric_go_no_go(spark: SparkSession, folder: str) -> DataFrame:
    """Go / no-go checks over the component tables and their combined table."""
    tables = {name: read_optional(spark, folder, name) for name in COMPONENT_INPUTS}
    counts = None
    for name in COMPONENT_INPUTS:
        df = tables[name]
        c = (df.agg(F.count(F.lit(1)).alias("value")) if df is not None
             else spark.createDataFrame([(0,)], "value long"))
        c = c.select(F.lit(f"table:{name}").alias("check"), F.col("value").cast("long"))
        counts = c if counts is None else counts.unionByName(c)
    combined = unify_components(tables)
    if combined is None:
        comb = spark.createDataFrame([(0, 0)], "components long, combined_rows long")
    else:
        comb = combined.agg(F.countDistinct("component").cast("long").alias("components"),
                            F.count(F.lit(1)).cast("long").alias("combined_rows"))
    total = counts.agg(F.sum("value").alias("_sum"))
    table_rows = counts.select("check", "value", (F.col("value") > 0).alias("pass"))
    comp_rows = comb.crossJoin(total).select(
        F.explode(F.array(
            F.struct(F.lit("components").alias("check"), F.col("components").alias("value"),
                     (F.col("components") == 4).alias("pass")),
            F.struct(F.lit("combined_rows").alias("check"), F.col("combined_rows").alias("value"),
                     (F.col("combined_rows") == F.col("_sum")).alias("pass")))).alias("r")).select("r.*")
    checks = table_rows.unionByName(comp_rows)
    verdict = checks.agg(F.sum((~F.col("pass")).cast("int")).cast("long").alias("value")).select(
        F.lit("verdict").alias("check"), "value", (F.col("value") == 0).alias("pass"))
    return checks.unionByName(verdict)
