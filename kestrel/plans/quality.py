"""Quality gates: raw application file, feature table and component tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.scores import SCORES_AND_COMPOSITE
from kestrel.operators.dedupe import CRITICAL_COLUMNS
from kestrel.operators.features import behavioral_features
from kestrel.operators.quality import is_numeric, profile, rows_from_structs, status
from kestrel.plans.features import current
from kestrel.sources.tables import applications, read_optional

# Plausible value bounds of raw application columns; breaches only warn.
RAW_VALUE_BOUNDS = {
    "velocity_6h": (0.0, 50000.0),
    "velocity_24h": (0.0, 50000.0),
    "velocity_4w": (0.0, 50000.0),
    "device_fraud_count": (0.0, 1000.0),
    "name_email_similarity": (0.0, 1.0),
    "phone_home_valid": (0.0, 1.0),
    "phone_mobile_valid": (0.0, 1.0),
    "foreign_request": (0.0, 1.0),
    "income": (0.0, 10.0),
    "credit_risk_score": (-500.0, 1000.0),
    "proposed_credit_limit": (0.0, 100000.0),
    "fraud_bool": (0.0, 1.0),
}

NULL_RATE_LIMIT = 0.01

# Component tables: minimum column count and [lo, hi] bounds of checked columns.
COMPONENT_TABLES = {
    "face_match_results": (4, {"true_label": (0.0, 1.0), "predicted_match": (0.0, 1.0),
                               "predicted_match_score": (0.0, 1.0)}),
    "liveness_results": (4, {"true_label": (0.0, 1.0), "predicted_real": (0.0, 1.0),
                             "predicted_liveness_score": (0.0, 1.0)}),
    "ocr_results": (6, {"ocr_mean_confidence": (0.0, 100.0)}),
    "identity_claims": (6, {"face_match_score": (0.0, 1.0)}),
}

PRE_GATE_COLUMNS = ["check", "column_name", "n_rows", "n_bad", "n_below", "n_above", "rate", "status"]


def pre_ingestion_report(lines: DataFrame) -> DataFrame:
    """Report rows of the raw-file gate: required columns, null rates, value ranges."""
    present = [c for c in CRITICAL_COLUMNS if c in lines.columns]
    bounds = {c: b for c, b in RAW_VALUE_BOUNDS.items() if c in lines.columns}
    stats = profile(lines, present, bounds)
    n = F.col("_rows")
    structs = []
    for c in CRITICAL_COLUMNS:
        ok = c in lines.columns
        structs.append(F.struct(
            F.lit("required").alias("check"), F.lit(c).alias("column_name"), n.alias("n_rows"),
            F.lit(0 if ok else 1).cast("long").alias("n_bad"), F.lit(None).cast("long").alias("n_below"),
            F.lit(None).cast("long").alias("n_above"), F.lit(None).cast("double").alias("rate"),
            F.lit("PASS" if ok else "FAIL").alias("status")))
    for c in present:
        bad = F.col(f"_null_{c}")
        rate = F.try_divide(bad.cast("double"), n)
        structs.append(F.struct(
            F.lit("null_rate").alias("check"), F.lit(c).alias("column_name"), n.alias("n_rows"),
            bad.alias("n_bad"), F.lit(None).cast("long").alias("n_below"), F.lit(None).cast("long").alias("n_above"),
            rate.alias("rate"), status((n > 0) & (rate <= NULL_RATE_LIMIT)).alias("status")))
    for c in bounds:
        below, above = F.col(f"_below_{c}"), F.col(f"_above_{c}")
        structs.append(F.struct(
            F.lit("range").alias("check"), F.lit(c).alias("column_name"), n.alias("n_rows"),
            (below + above).alias("n_bad"), below.alias("n_below"), above.alias("n_above"),
            F.lit(None).cast("double").alias("rate"),
            F.when((below + above) > 0, F.lit("WARN")).otherwise(F.lit("PASS")).alias("status")))
    return rows_from_structs(stats, structs).select(*PRE_GATE_COLUMNS)


def pre_ingestion_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw application lines before loading; every check is a row."""
    return pre_ingestion_report(applications(spark, folder))


FEATURE_GATE_COLUMNS = ["check", "column_name", "n_rows", "n_bad", "rate", "status"]


def feature_table_report(feats: DataFrame, min_columns: int = 8) -> DataFrame:
    """Schema width, null rates and score ranges of a feature table, plus a verdict row."""
    bounds = {c: (0.0, 1.0) for c in SCORES_AND_COMPOSITE + ["fraud_bool"] if c in feats.columns}
    stats = profile(feats, feats.columns, bounds)
    n = F.col("_rows")
    width = len(feats.columns)
    structs = [F.struct(F.lit("schema").alias("check"), F.lit("*").alias("column_name"), n.alias("n_rows"),
                        F.lit(width).cast("long").alias("n_bad"), F.lit(None).cast("double").alias("rate"),
                        F.lit("PASS" if width >= min_columns else "FAIL").alias("status"))]
    for c in feats.columns:
        bad = F.col(f"_null_{c}")
        rate = F.try_divide(bad.cast("double"), n)
        structs.append(F.struct(F.lit("null_rate").alias("check"), F.lit(c).alias("column_name"), n.alias("n_rows"),
                                bad.alias("n_bad"), rate.alias("rate"),
                                status((n > 0) & (rate <= NULL_RATE_LIMIT)).alias("status")))
    for c in bounds:
        bad = F.col(f"_below_{c}") + F.col(f"_above_{c}")
        structs.append(F.struct(F.lit("range").alias("check"), F.lit(c).alias("column_name"), n.alias("n_rows"),
                                bad.alias("n_bad"), F.lit(None).cast("double").alias("rate"),
                                status(bad == 0).alias("status")))
    rows = rows_from_structs(stats, structs)
    verdict = rows.agg(F.sum(F.when(F.col("status") == "FAIL", 1).otherwise(0)).cast("long").alias("n_bad"),
                       F.max("n_rows").alias("n_rows")).select(
        F.lit("verdict").alias("check"), F.lit("*").alias("column_name"), "n_rows", "n_bad",
        F.lit(None).cast("double").alias("rate"), status(F.col("n_bad") == 0).alias("status"))
    return rows.select(*FEATURE_GATE_COLUMNS).unionByName(verdict)


def feature_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Gate the behavioural feature table built from the current applications."""
    from kestrel.functions.scores import SCORES_AND_COMPOSITE as cols

    feats = behavioral_features(current(spark, folder)).select("row_id", *cols, "fraud_bool")
    return feature_table_report(feats)


COMPONENT_GATE_COLUMNS = ["check", "table_name", "column_name", "n_bad", "n_pass", "n_fail", "n_skip", "status"]


def _component_rows(name: str, df: DataFrame | None) -> DataFrame | None:
    minimum, bounds = COMPONENT_TABLES[name]
    nulls = F.lit(None).cast("long")
    if df is None:
        return None
    checked = {c: b for c, b in bounds.items()
               if c in df.columns and is_numeric(df.schema[c].dataType)}
    stats = profile(df, df.columns, checked)
    n = F.col("_rows")
    width = len(df.columns)
    structs = [F.struct(F.lit("schema").alias("check"), F.lit(name).alias("table_name"),
                        F.lit("*").alias("column_name"), F.lit(width).cast("long").alias("n_bad"),
                        nulls.alias("n_pass"), nulls.alias("n_fail"), nulls.alias("n_skip"),
                        F.lit("PASS" if width >= minimum else "FAIL").alias("status"))]
    for c in df.columns:
        bad = F.col(f"_null_{c}")
        ok = (n > 0) & (F.try_divide(bad.cast("double"), n) <= NULL_RATE_LIMIT)
        structs.append(F.struct(F.lit("null_rate").alias("check"), F.lit(name).alias("table_name"),
                                F.lit(c).alias("column_name"), bad.alias("n_bad"), nulls.alias("n_pass"),
                                nulls.alias("n_fail"), nulls.alias("n_skip"), status(ok).alias("status")))
    for c in checked:
        bad = F.col(f"_below_{c}") + F.col(f"_above_{c}")
        structs.append(F.struct(F.lit("range").alias("check"), F.lit(name).alias("table_name"),
                                F.lit(c).alias("column_name"), bad.alias("n_bad"), nulls.alias("n_pass"),
                                nulls.alias("n_fail"), nulls.alias("n_skip"), status(bad == 0).alias("status")))
    return rows_from_structs(stats, structs)


def component_report(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Gate rows of every component table; an absent table is one SKIP row."""
    parts = []
    skipped = []
    for name in COMPONENT_TABLES:
        rows = _component_rows(name, tables.get(name))
        if rows is None:
            skipped.append((name,))
        else:
            parts.append(rows)
    if skipped:
        skip_df = spark.createDataFrame(skipped, "table_name string").select(
            F.lit("schema").alias("check"), "table_name", F.lit("*").alias("column_name"),
            F.lit(None).cast("long").alias("n_bad"), F.lit(None).cast("long").alias("n_pass"),
            F.lit(None).cast("long").alias("n_fail"), F.lit(None).cast("long").alias("n_skip"),
            F.lit("SKIP").alias("status"))
        parts.append(skip_df)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    verdict = rows.agg(
        F.sum(F.when(F.col("status") == "PASS", 1).otherwise(0)).cast("long").alias("n_pass"),
        F.sum(F.when(F.col("status") == "FAIL", 1).otherwise(0)).cast("long").alias("n_fail"),
        F.sum(F.when(F.col("status") == "SKIP", 1).otherwise(0)).cast("long").alias("n_skip"),
    ).select(F.lit("verdict").alias("check"), F.lit("*").alias("table_name"), F.lit("*").alias("column_name"),
             F.col("n_fail").alias("n_bad"), "n_pass", "n_fail", "n_skip",
             F.when(F.col("n_fail") > 0, "FAIL").otherwise("PASS").alias("status"))
    return rows.select(*COMPONENT_GATE_COLUMNS).unionByName(verdict)


def component_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Gate the four biometric component tables; a missing table is SKIPPED."""
    tables = {name: read_optional(spark, folder, name) for name in COMPONENT_TABLES}
    return component_report(spark, tables)
