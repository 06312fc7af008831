"""What an application has in common with others: the history of its device, and rings of linked applications.

One device may hold a large part of all applications. Histories are differences of
running counts over rows ordered by device and time, so no device has to fit into
one task, and links lead to the smallest application of a device or person instead
of joining its applications with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.components import connected_components
from kestrel.operators.ordered import running_sums
from kestrel.plans.features import current
from kestrel.session import materialize
from kestrel.sources.tables import read_table

_HOUR = 3_600_000_000
#: How far back each count looks, in microseconds.
HISTORY = {"prior_6h": 6 * _HOUR, "prior_24h": 24 * _HOUR, "prior_4w": 28 * 24 * _HOUR, "prior_fraud_8w": 56 * 24 * _HOUR}


def device_history(apps: DataFrame) -> DataFrame:
    """Per application the earlier ones on its device: counts by age, earlier fraud and hours since the latest.

    ``apps`` holds row_id, device_id, applied_at and fraud_bool, one row per
    row_id. Applications of the same instant don't count for each other; without a
    device_id there is no history.
    """
    at = F.unix_micros("applied_at")
    seen = apps.where("device_id is not null").groupBy("device_id", at.alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("fraud_bool") == 1, 1).otherwise(0)).alias("fraud"))
    # Every instant whose running counts are asked for; those without applications add nothing to them.
    asked = F.explode(F.array(F.lit(0), *[F.lit(back) for back in HISTORY.values()]))
    instants = seen.select("device_id", "at", "n", "fraud", asked.alias("back")).groupBy(
        "device_id", (F.col("at") - F.col("back")).alias("at")).agg(
        *[F.sum(F.when(F.col("back") == 0, F.col(c)).otherwise(0)).alias(c) for c in ("n", "fraud")])
    summed = materialize(running_sums(instants.withColumn("used", (F.col("n") > 0).cast("int")), ["device_id"], ["at"], ["n", "fraud", "used"]))
    before = summed.select("device_id", "at", (F.col("cum_n") - F.col("n")).alias("n"), (F.col("cum_fraud") - F.col("fraud")).alias("fraud"))
    events = summed.where("used = 1").select("device_id", F.col("at").alias("now"), F.col("cum_used").cast("long").alias("place"))
    latest = events.select("device_id", F.col("now").alias("previous"), (F.col("place") + 1).alias("place"))
    wanted = events.select("device_id", "now", F.explode(F.create_map(F.lit("now"), F.lit(0), *[
        F.lit(v) for pair in HISTORY.items() for v in pair])).alias("name", "back")).withColumn("at", F.col("now") - F.col("back"))
    found = wanted.join(before, ["device_id", "at"]).groupBy("device_id", "now").agg(*[
        F.max(F.when(F.col("name") == name, F.col("fraud" if "fraud" in name else "n"))).alias(name) for name in HISTORY],
        F.max(F.when(F.col("name") == "now", F.col("n"))).alias("_n"), F.max(F.when(F.col("name") == "now", F.col("fraud"))).alias("_fraud"))
    history = found.join(events.join(latest, ["device_id", "place"], "left"), ["device_id", "now"])
    counts = [F.coalesce((F.col("_fraud" if "fraud" in c else "_n") - F.col(c)).cast("long"), F.lit(0)).alias(c) for c in HISTORY]
    return apps.select("row_id", "device_id", at.alias("now")).join(history, ["device_id", "now"], "left").select(
        "row_id", "device_id", *counts, ((F.col("now") - F.col("previous")) / _HOUR).alias("hours_since_previous"))


def device_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Point-in-time device history of every current application."""
    return device_history(current(spark, folder).select("row_id", "device_id", "applied_at", "fraud_bool"))


def rings(apps: DataFrame, captures: DataFrame) -> DataFrame:
    """Applications connected through shared devices and shared faces over any number of hops.

    ``apps`` holds row_id, device_id and fraud_bool, ``captures`` applicant_id and
    subject_id. One row per application that is linked to another; captures without
    a subject or of unknown applicants link nothing.
    """
    key = F.concat(F.lit("AP-"), F.col("row_id").cast("string")).alias("applicant_id")
    faces = materialize(captures.where("subject_id is not null").select("applicant_id", "subject_id").distinct()
                        .join(apps.select("row_id", key), "applicant_id").select("row_id", "subject_id"))
    links = [rows.join(rows.groupBy(by).agg(F.min("row_id").alias("b")), by).select(F.col("row_id").alias("a"), "b")
             for rows, by in ((apps.where("device_id is not null").select("row_id", "device_id"), "device_id"), (faces, "subject_id"))]
    member = materialize(connected_components(links[0].unionByName(links[1])).select(
        F.col("id").alias("row_id"), F.col("component").alias("ring_id")))
    of_ring = member.join(apps, "row_id").groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("ring_size"), F.count_distinct("device_id").alias("devices"),
        F.sum(F.when(F.col("fraud_bool") == 1, 1).otherwise(0)).alias("fraud"))
    subjects = member.join(faces, "row_id").groupBy("ring_id").agg(F.count_distinct("subject_id").alias("subjects"))
    return member.join(of_ring.join(subjects, "ring_id", "left"), "ring_id").select(
        "row_id", "ring_id", "ring_size", "devices", F.coalesce("subjects", F.lit(0)).alias("subjects"), "fraud")


def application_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Rings of current applications that share devices or faces, with their size and fraud."""
    return rings(current(spark, folder).select("row_id", "device_id", "fraud_bool"), read_table(spark, folder, "face_captures"))
