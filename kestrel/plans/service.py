"""Scoring-service health jobs over the request log: canary split, staged rollout
gate, daily health, latency histograms and quantiles, alert windows, silences,
and event lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.ordered import percentile_columns
from kestrel.sources.tables import read_table

STAGES = [10, 50, 100]
CANDIDATE = "candidate-v4"
CHAMPION = "champion-v3"
P95_LIMIT_MS = 100.0
ERROR_LIMIT_PCT = 5.0
# Cumulative latency bucket bounds in ms; the last one is +inf.
LATENCY_BUCKETS = [5.0, 10.0, 20.0, 30.0, 50.0, 75.0, 100.0, 200.0, 500.0, 1000.0, float("inf")]
SILENCE_SECONDS = 600
# Alert rules on sliding five-minute windows: metric, threshold, hold in minutes.
ALERT_RULES = [
    ("latency_high", "p95", 100.0, 2),
    ("latency_critical", "p95", 200.0, 1),
    ("error_ratio_high", "error_ratio", 0.05, 2),
]


def requests_once(spark: SparkSession, folder: str) -> DataFrame:
    """The request log with lines logged twice counted once (copies share request_id)."""
    return read_table(spark, folder, "scoring_requests").dropDuplicates(["request_id"])


def canary_traffic_split(spark: SparkSession, folder: str) -> DataFrame:
    """Stable bucket (key number mod 100) and first rollout stage sending the applicant to the candidate."""
    req = requests_once(spark, folder)
    per_key = req.groupBy("applicant_key").agg(F.count(F.lit(1)).alias("requests"))
    # k mod 100 is the number formed by the last two digits, whatever the length of k.
    bucket = F.regexp_extract("applicant_key", r"(\d{1,2})$", 1).cast("int")
    stage = F.when(bucket < 10, 10).when(bucket < 50, 50).otherwise(100)
    return per_key.select("applicant_key", bucket.alias("bucket"), stage.alias("first_candidate_stage"),
                          F.col("requests").cast("long"))


def rollout_stage_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage: candidate p95 latency and error rate against the limits, stopping at the first breach."""
    req = requests_once(spark, folder).where(F.col("rollout_stage_pct").isin(STAGES))
    lat = req.where(F.col("latency_ms").isNotNull() & F.col("model_version").isin(CANDIDATE, CHAMPION))
    p95 = percentile_columns(lat, ["rollout_stage_pct", "model_version"], "latency_ms", {"p95": 0.95})
    counts = req.where(F.col("model_version") == CANDIDATE).groupBy("rollout_stage_pct").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum((F.col("status_code") >= 500).cast("int")).alias("_errors"))
    stages = spark.createDataFrame([(s,) for s in STAGES], "rollout_stage_pct int")
    cand = p95.where(F.col("model_version") == CANDIDATE).select("rollout_stage_pct", F.col("p95").alias("_cp95"))
    champ = p95.where(F.col("model_version") == CHAMPION).select("rollout_stage_pct", F.col("p95").alias("_hp95"))
    j = stages.join(counts, "rollout_stage_pct", "left").join(cand, "rollout_stage_pct", "left") \
        .join(champ, "rollout_stage_pct", "left")
    requests = F.coalesce(F.col("requests"), F.lit(0)).cast("long")
    err = F.coalesce(F.try_divide(100.0 * F.col("_errors"), F.col("requests")), F.lit(0.0))
    out = j.select(F.col("rollout_stage_pct").alias("stage_pct"), requests.alias("requests"),
                   F.coalesce("_cp95", F.lit(0.0)).alias("p95_ms"), err.alias("error_rate_pct"),
                   F.coalesce("_hp95", F.lit(0.0)).alias("champion_p95_ms"))
    out = out.withColumn("gate_passed", (F.col("p95_ms") <= P95_LIMIT_MS) & (F.col("error_rate_pct") <= ERROR_LIMIT_PCT))
    # Three stage rows: a window over them is trivial.
    w = Window.orderBy("stage_pct").rowsBetween(Window.unboundedPreceding, -1)
    failed_before = F.coalesce(F.max((~F.col("gate_passed")).cast("int")).over(w), F.lit(0))
    all_w = Window.partitionBy()
    return out.select("stage_pct", "requests", "p95_ms", "error_rate_pct", "champion_p95_ms", "gate_passed",
                      (failed_before == 0).alias("evaluated"),
                      F.min(F.col("gate_passed").cast("int")).over(all_w).cast("boolean").alias("promoted")) \
        .orderBy("stage_pct")


def daily_service_health(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume, errors, timeouts and latency percentiles per model version and endpoint."""
    req = requests_once(spark, folder).withColumn("day", F.to_date("requested_at"))
    keys = ["day", "model_version", "endpoint"]
    counts = req.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum((F.col("status_code") >= 500).cast("int")).cast("long").alias("errors"),
        F.sum(F.col("status_code").between(400, 499).cast("int")).cast("long").alias("client_errors"),
        F.sum(F.col("latency_ms").isNull().cast("int")).cast("long").alias("timeouts"))
    pct = percentile_columns(req.where(F.col("latency_ms").isNotNull()), keys, "latency_ms",
                             {"p50_ms": 0.5, "p95_ms": 0.95})
    return counts.join(pct, keys, "left").select(
        *keys, F.col("requests").cast("long"), "errors", "client_errors",
        (F.col("errors") / F.col("requests")).alias("error_rate"), "timeouts", "p50_ms", "p95_ms")


def bucket_counts(latency: Column) -> list[Column]:
    """Cumulative count of requests at or below each bucket bound."""
    return [F.sum(F.when(latency <= F.lit(le), 1).otherwise(0)).cast("long") for le in LATENCY_BUCKETS]


def histogram_quantile(q: float, counts: Column) -> Column:
    """Quantile estimate from cumulative bucket counts, interpolating inside the bucket.

    Rank q*total; the first bucket whose count reaches it; linear between its
    lower bound (0 for the first) and upper bound; the +inf bucket gives 1000.
    """
    bounds = F.array(*[F.lit(b) for b in LATENCY_BUCKETS])
    total = F.element_at(counts, -1)
    rank = F.lit(q) * total
    pos = F.array_position(F.transform(counts, lambda c: c.cast("double") >= rank), F.lit(True)).cast("int")
    upper = F.element_at(bounds, pos)
    lower = F.when(pos == 1, F.lit(0.0)).otherwise(F.element_at(bounds, pos - 1))
    c_hi = F.element_at(counts, pos).cast("double")
    c_lo = F.when(pos == 1, F.lit(0.0)).otherwise(F.element_at(counts, pos - 1).cast("double"))
    inside = lower + (upper - lower) * F.coalesce(F.try_divide(rank - c_lo, c_hi - c_lo), F.lit(0.0))
    finite_top = F.lit(LATENCY_BUCKETS[-2])
    return F.when(total == 0, F.lit(None).cast("double")).when(F.isnull(pos) | (pos == 0), F.lit(None)) \
        .when(upper == F.lit(float("inf")), finite_top).otherwise(inside)


def latency_window_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per five-minute window: cumulative latency buckets and P50 / P95 / P99 from them."""
    req = requests_once(spark, folder).where(F.col("latency_ms").isNotNull())
    agg = req.groupBy(F.window("requested_at", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.array(*bucket_counts(F.col("latency_ms"))).alias("bucket_counts"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("requests").cast("long"), "bucket_counts",
                      histogram_quantile(0.5, F.col("bucket_counts")).alias("p50"),
                      histogram_quantile(0.95, F.col("bucket_counts")).alias("p95"),
                      histogram_quantile(0.99, F.col("bucket_counts")).alias("p99"))


def sliding_window_metrics(req: DataFrame) -> DataFrame:
    """p95 (from buckets) and error ratio per sliding five-minute window stepping one minute."""
    lat = F.col("latency_ms")
    counts = [F.sum(F.when(lat.isNotNull() & (lat <= F.lit(le)), 1).otherwise(0)).cast("long")
              for le in LATENCY_BUCKETS]
    agg = req.groupBy(F.window("requested_at", "5 minutes", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum((F.col("status_code") >= 500).cast("int")).alias("_errors"),
        F.array(*counts).alias("_buckets"))
    return agg.select(F.col("w.end").alias("window_end"),
                      histogram_quantile(0.95, F.col("_buckets")).alias("p95"),
                      (F.col("_errors") / F.col("requests")).alias("error_ratio"))


def latency_alert_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Latency and error-ratio alerts that fire after a breach holds for the rule's hold time."""
    metrics = sliding_window_metrics(requests_once(spark, folder))
    last_end = metrics.agg(F.max("window_end").alias("_last"))
    rules = spark.createDataFrame(ALERT_RULES, "rule string, metric string, threshold double, hold int")
    value = F.when(F.col("metric") == "p95", F.col("p95")).otherwise(F.col("error_ratio"))
    breached = metrics.crossJoin(F.broadcast(rules)).withColumn("_v", value) \
        .where(F.col("_v") > F.col("threshold"))
    # Windows end on a one-minute grid: a run of consecutive ends shares end_minute - rank.
    minute = (F.unix_seconds(F.col("window_end")) / 60).cast("long")
    w = Window.partitionBy("rule").orderBy("window_end")
    islands = breached.withColumn("_island", minute - F.row_number().over(w))
    runs = islands.groupBy("rule", "_island").agg(
        F.min("window_end").alias("_start"), F.max("window_end").alias("_end"),
        F.count(F.lit(1)).alias("_n"), F.max("_v").alias("peak"), F.first("hold").alias("hold"))
    fired = runs.where(F.col("_n") >= F.col("hold") + 1).crossJoin(F.broadcast(last_end))
    return fired.select(
        "rule", (F.col("_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("hold"))).alias("fired_at"),
        F.when(F.col("_end") == F.col("_last"), F.lit(None).cast("timestamp"))
        .otherwise(F.col("_end") + F.expr("INTERVAL 1 MINUTE")).alias("resolved_at"),
        "peak")


def traffic_silence_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of ten minutes or more between consecutive logged request times.

    A gap that long always runs from the last request of one minute to the
    first request of the next minute that has any, so the distinct times are
    first reduced to per-minute first and last values.
    """
    req = read_table(spark, folder, "scoring_requests")
    per_minute = req.groupBy(F.date_trunc("minute", "requested_at").alias("m")).agg(
        F.min("requested_at").alias("_first"), F.max("requested_at").alias("_last"))
    # One row per minute with traffic: bounded by the time span, not by the request volume.
    w = Window.orderBy("m")
    nxt = per_minute.withColumn("_next", F.lead("_first").over(w))
    gap = (F.unix_micros(F.col("_next")) - F.unix_micros(F.col("_last"))) / 1e6
    return nxt.where(F.col("_next").isNotNull() & (gap >= SILENCE_SECONDS)).select(
        F.col("_last").alias("silence_start"), F.col("_next").alias("silence_end"), gap.alias("gap_s"))


def late_event_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream and production day: records, late counts, max and p99 lag in seconds."""
    parts = []
    for stream, table in [("onboarding", "onboarding_events"), ("biometric", "biometric_events")]:
        ev = read_table(spark, folder, table)
        parts.append(ev.select(F.lit(stream).alias("stream"), F.to_date("produced_at").alias("day"),
                               ((F.unix_micros("received_at") - F.unix_micros("produced_at")) / 1e6).alias("lag_s")))
    lags = parts[0].unionByName(parts[1])
    counts = lags.groupBy("stream", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("lag_s") > 3600).cast("int")).cast("long").alias("late_1h"),
        F.sum((F.col("lag_s") > 86400).cast("int")).cast("long").alias("late_1d"),
        F.max("lag_s").alias("max_lag_s"))
    p99 = percentile_columns(lags, ["stream", "day"], "lag_s", {"p99_lag_s": 0.99})
    return counts.join(p99, ["stream", "day"], "left").select(
        "stream", "day", F.col("records").cast("long"), "late_1h", "late_1d", "max_lag_s", "p99_lag_s")
