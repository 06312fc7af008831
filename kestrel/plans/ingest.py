"""Loading delivered files and recording provenance of job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.scores import SCORES_AND_COMPOSITE
from kestrel.operators.dedupe import current_applications
from kestrel.operators.features import behavioral_features
from kestrel.session import scratch_path
from kestrel.sources.files import read_application_csv
from kestrel.sources.sinks import append_rows, log_provenance, read_current, write_verified
from kestrel.sources.tables import applications


def load_application_file(spark: SparkSession, csv_path: str, target: str, quarantine: str,
                          provenance: str) -> DataFrame:
    """Load a delivered CSV into the raw table, quarantining lines that do not fit.

    The target is replaced atomically only after the written row count equals
    the readable lines; a provenance row records source, target, rows and code
    version. Returns the loaded table.
    """
    good, bad = read_application_csv(spark, csv_path)
    expected = good.count()
    rows = write_verified(good, target, expected_rows=expected)
    append_rows(bad.withColumn("loaded_at", F.current_timestamp()), quarantine)
    log_provenance(spark, provenance, "application_file_load", csv_path, target, rows,
                   notes="raw application lines loaded with the declared schema")
    return read_current(spark, target)


def build_feature_table(spark: SparkSession, folder: str, target: str, provenance: str) -> int:
    """Write the feature table (verified row count) and append its provenance row."""
    cur = current_applications(applications(spark, folder))
    feats = behavioral_features(cur).select("row_id", *SCORES_AND_COMPOSITE, "fraud_bool").checkpoint(eager=True)
    expected = cur.select("row_id").distinct().count()
    rows = write_verified(feats, target, expected_rows=expected)
    log_provenance(spark, provenance, "behavioral_feature_build", f"{folder}/applications.parquet", target, rows,
                   notes="six behavioural scores and the composite per current application")
    return rows


def provenance_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature build into a fresh table and return the provenance rows it appended."""
    base = scratch_path(spark, "provenance")
    audit = f"{base}/provenance"
    build_feature_table(spark, folder, f"{base}/behavioral_features", audit)
    return spark.read.parquet(audit)
