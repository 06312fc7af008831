"""Seeded generators and replay payloads derived from the application tables.

Every draw is a hash of (seed, stream, key), so the same seed gives the same
rows on any partitioning. Sizes follow the input tables: one synthetic row per
raw line, event or case per current application.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.random import bernoulli, beta_integer, integer_between, uniform
from kestrel.functions.scores import COMPOSITE, component_risk
from kestrel.operators.dedupe import current_applications
from kestrel.operators.features import behavioral_features
from kestrel.plans.features import current
from kestrel.sources.tables import applications

SEED = 42
DOCUMENT_TYPES = ["PASSPORT", "DRIVING_LICENSE", "NATIONAL_ID", "SYNTHETIC_ID"]
# Syllables for invented names.
SYLLABLES = ["ka", "ri", "mo", "len", "sa", "ta", "vi", "no", "el", "ar", "an", "is", "or", "us", "de", "la",
             "mi", "ro", "be", "tu", "ga", "fi", "ho", "ze"]
SPOOF_SHARE = 0.08
# Label-conditioned Beta shapes (a, b) of the synthetic component scores.
GENUINE_SHAPES = {"liveness_score": (50, 3), "face_match_score": (40, 5), "ocr_confidence_score": (30, 3)}
FRAUD_SHAPES = {"liveness_score": (8, 4), "face_match_score": (5, 5), "ocr_confidence_score": (15, 5)}


def _between(seed: int, stream: int, lo: float, hi: float, key: Column) -> Column:
    return F.lit(lo) + (hi - lo) * uniform(seed, stream, key)


def synthetic_applications(spark: SparkSession, n: int, seed: int = SEED) -> DataFrame:
    """n synthetic onboarding rows with the raw schema's behavioural columns."""
    k = F.col("row_id")

    def sentinel(stream: int, p: float, lo: int, hi: int) -> Column:
        return F.when(bernoulli(seed, stream, p, k), F.lit(-1)).otherwise(integer_between(seed, stream + 1, lo, hi, k))

    return spark.range(1, n + 1).withColumnRenamed("id", "row_id").select(
        "row_id",
        _between(seed, 1, 1000.0, 12000.0, k).alias("velocity_6h"),
        _between(seed, 2, 1000.0, 12000.0, k).alias("velocity_24h"),
        _between(seed, 3, 1000.0, 12000.0, k).alias("velocity_4w"),
        integer_between(seed, 4, 0, 4, k).alias("device_distinct_emails_8w"),
        integer_between(seed, 5, 0, 1, k).alias("device_fraud_count"),
        sentinel(6, 0.70, 0, 399).alias("prev_address_months_count"),
        integer_between(seed, 8, 0, 399, k).alias("current_address_months_count"),
        sentinel(9, 0.25, 0, 299).alias("bank_months_count"),
        sentinel(11, 0.05, 1, 59).alias("session_length_in_minutes"),
        uniform(seed, 13, k).alias("name_email_similarity"),
        integer_between(seed, 14, 0, 1, k).alias("phone_home_valid"),
        integer_between(seed, 15, 0, 1, k).alias("phone_mobile_valid"),
        integer_between(seed, 16, 0, 1, k).alias("foreign_request"),
        F.when(bernoulli(seed, 17, 0.85, k), "INTERNET").otherwise("TELEAPP").alias("source"),
        _between(seed, 18, 5000.0, 200000.0, k).alias("income"),
        _between(seed, 19, 0.0, 500.0, k).alias("credit_risk_score"),
        _between(seed, 20, 500.0, 50000.0, k).alias("proposed_credit_limit"),
        F.when(bernoulli(seed, 21, 0.011, k), 1).otherwise(0).alias("fraud_bool"))


def synthetic_application_table(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic onboarding table as large as the raw application table."""
    n = applications(spark, folder).count()
    return synthetic_applications(spark, n)


def biometric_blend(feats: DataFrame, seed: int = SEED) -> DataFrame:
    """Label-conditioned Beta component scores and the experimental risk blend."""
    k = F.col("row_id")
    fraud = F.col("fraud_bool") == 1
    cols = {}
    for i, name in enumerate(["liveness_score", "face_match_score", "ocr_confidence_score"]):
        a0, b0 = GENUINE_SHAPES[name]
        a1, b1 = FRAUD_SHAPES[name]
        cols[name] = F.when(fraud, beta_integer(seed, 30 + 2 * i, a1, b1, k)) \
            .otherwise(beta_integer(seed, 31 + 2 * i, a0, b0, k))
    out = feats.select("row_id", "fraud_bool", COMPOSITE, *[c.alias(n) for n, c in cols.items()])
    out = out.withColumn("biometric_risk_score", component_risk(
        F.col("liveness_score"), F.col("face_match_score"), F.col("ocr_confidence_score")))
    return out.select("row_id", "fraud_bool", "liveness_score", "face_match_score", "ocr_confidence_score",
                      "biometric_risk_score",
                      (0.85 * F.col(COMPOSITE) + 0.15 * F.col("biometric_risk_score"))
                      .alias("risk_anomaly_score_experimental"))


def synthetic_biometric_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic component scores drawn from the label; never model inputs."""
    feats = behavioral_features(current(spark, folder))
    return biometric_blend(feats)


def invented_name(seed: int, stream: int, key: Column) -> Column:
    """A two-part name built from seeded syllables."""
    syl = F.array(*[F.lit(s) for s in SYLLABLES])

    def pick(i: int) -> Column:
        return F.element_at(syl, integer_between(seed, stream * 10 + i, 1, len(SYLLABLES), key))

    first = F.initcap(F.concat(pick(1), pick(2), F.when(bernoulli(seed, stream * 10 + 3, 0.5, key), pick(4))
                               .otherwise(F.lit(""))))
    last = F.initcap(F.concat(pick(5), pick(6), pick(7)))
    return F.concat(first, F.lit(" "), last)


def one_char_noise(name: Column, seed: int, stream: int, key: Column) -> Column:
    """Replace one character at a seeded position by a seeded lower-case letter."""
    pos = (F.floor(uniform(seed, stream, key) * F.length(name)) + 1).cast("int")
    letter = F.element_at(F.array(*[F.lit(c) for c in "abcdefghijklmnopqrstuvwxyz"]),
                          integer_between(seed, stream + 1, 1, 26, key))
    return F.overlay(name, letter, pos, 1)


def identity_cases(current: DataFrame, seed: int = SEED) -> DataFrame:
    """One identity case per application: genuine 70 %, name mismatch 15 %, face mismatch 15 %."""
    k = F.col("row_id")
    u = uniform(seed, 40, k)
    scenario = F.when(u < 0.70, "genuine").when(u < 0.85, "name_mismatch").otherwise("face_mismatch")
    claimed = invented_name(seed, 5, k)
    noisy = F.when(bernoulli(seed, 41, 0.3, k), one_char_noise(claimed, seed, 42, k)).otherwise(claimed)
    other = invented_name(seed, 6, k)
    high = _between(seed, 44, 0.65, 0.99, k)
    low = _between(seed, 45, 0.05, 0.45, k)
    c = current.select(k.alias("case_id"), F.concat(F.lit("AP-"), k.cast("string")).alias("applicant_id"),
                       scenario.alias("scenario"), claimed.alias("claimed_name"), noisy.alias("_noisy"),
                       other.alias("_other"), high.alias("_high"), low.alias("_low"))
    return c.select(
        "case_id", "applicant_id", "claimed_name",
        F.when(F.col("scenario") == "genuine", F.col("_noisy"))
        .when(F.col("scenario") == "name_mismatch", F.col("_other"))
        .otherwise(F.col("claimed_name")).alias("document_name"),
        F.when(F.col("scenario") == "face_mismatch", F.col("_low")).otherwise(F.col("_high")).alias("face_match_score"),
        "scenario")


def identity_case_synthesis(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic identity cases keyed to current applications."""
    return identity_cases(current_applications(applications(spark, folder)).select("row_id"))


def biometric_events_for(current: DataFrame, seed: int = SEED) -> DataFrame:
    """One synthetic biometric event per application; about 8 % spoof attempts with low scores."""
    k = F.col("row_id")
    spoof = bernoulli(seed, 50, SPOOF_SHARE, k)
    span = current.agg(F.min("applied_at").alias("_t0"), F.max("applied_at").alias("_t1"))
    t0, t1 = F.unix_micros(F.col("_t0")), F.unix_micros(F.col("_t1"))
    ts = F.timestamp_micros((t0 + (t1 - t0) * uniform(seed, 51, k)).cast("long"))
    doc = F.element_at(F.array(*[F.lit(d) for d in DOCUMENT_TYPES]), integer_between(seed, 52, 1, 4, k))

    def score(stream: int, good: tuple, bad: tuple) -> Column:
        return F.round(F.when(F.col("_spoof"), _between(seed, stream, *bad, k))
                       .otherwise(_between(seed, stream + 1, *good, k)), 4)

    base = current.select("row_id").withColumn("_spoof", spoof).crossJoin(F.broadcast(span))
    ev = base.select(
        F.concat(F.lit("syn-"), k.cast("string")).alias("event_id"),
        F.concat(F.lit("AP-"), k.cast("string")).alias("applicant_id"),
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        score(53, (0.75, 0.99), (0.05, 0.45)).alias("face_match_score"),
        score(55, (0.80, 0.99), (0.05, 0.40)).alias("liveness_score"),
        score(57, (0.85, 1.00), (0.30, 0.80)).alias("name_similarity"),
        F.round(F.when(F.col("_spoof"), _between(seed, 59, 20.0, 60.0, k))
                .otherwise(_between(seed, 60, 80.0, 99.0, k)), 2).alias("ocr_confidence_score"),
        doc.alias("document_type"),
        F.col("_spoof").alias("is_spoof_suspected"),
        F.when(F.col("_spoof"), "FAIL").otherwise("PASS").alias("biometric_outcome"),
        F.col("_spoof").alias("is_spoof"))
    payload = F.to_json(F.struct("event_id", "applicant_id", "timestamp", "face_match_score", "liveness_score",
                                 "name_similarity", "ocr_confidence_score", "document_type",
                                 "is_spoof_suspected", "biometric_outcome"))
    return ev.select("event_id", "applicant_id", payload.alias("payload"), "is_spoof")


def biometric_event_synthesis(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic biometric events for replay, one per current application."""
    return biometric_events_for(current_applications(applications(spark, folder)))


# Numeric source fields written into onboarding event payloads.
PAYLOAD_NUMBERS = [
    "velocity_6h", "velocity_24h", "velocity_4w", "device_distinct_emails_8w", "device_fraud_count",
    "prev_address_months_count", "current_address_months_count", "bank_months_count",
    "session_length_in_minutes", "name_email_similarity", "phone_home_valid", "phone_mobile_valid",
    "foreign_request", "income", "credit_risk_score", "proposed_credit_limit", "customer_age", "email_is_free",
]


def replay_payloads(current: DataFrame, partitions: int = 3) -> DataFrame:
    """Keyed JSON events: NaN and infinities as JSON null, event_time as ISO-8601 UTC text."""
    types = dict(current.dtypes)

    def finite(c: str) -> Column:
        if types[c] in ("double", "float"):
            x = F.col(c)
            return F.when(F.isnan(x) | x.isin(float("inf"), float("-inf")), F.lit(None).cast("double")) \
                .otherwise(x).alias(c)
        return F.col(c)

    body = F.struct(F.col("row_id"), *[finite(c) for c in PAYLOAD_NUMBERS], F.col("source"), F.col("fraud_bool"),
                    F.date_format("applied_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("event_time"))
    key = F.col("row_id").cast("string")
    return current.select(key.alias("key"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
                          F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"))


def event_replay_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Current applications as keyed onboarding-topic events."""
    return replay_payloads(current_applications(applications(spark, folder)))


def write_replay(events: DataFrame, path: str) -> None:
    """Append events to a folder sink partitioned like the topic, skipping keys already written.

    A rerun after a stop re-sends only the keys that did not land.
    """
    spark = events.sparkSession
    from kestrel.sources.sinks import path_exists

    if path_exists(spark, path):
        done = spark.read.parquet(path).select("key")
        events = events.join(done, "key", "left_anti")
    events.write.mode("append").partitionBy("partition").parquet(path)
