"""Sentinel imputation and the behavioural feature table.

Plan shape: one shuffle to reduce raw lines to current rows, then one-row
(or one-row-per-group) statistics joined back by broadcast. Row data is never
collected and no statistic loops over columns one job at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.scores import (
    COMPOSITE, SCORE_NAMES, SENTINEL_COLUMNS, clip01, composite, min_max, raw_terms,
)
from kestrel.operators.ordered import percentiles


def _join_stats(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach small per-group statistics; a handful of rows, always broadcast."""
    if by:
        return df.join(F.broadcast(stats), list(by), "left")
    return df.crossJoin(F.broadcast(stats))


def sentinel_statistics(df: DataFrame, columns: Sequence[str] = SENTINEL_COLUMNS,
                        by: Sequence[str] = ()) -> DataFrame:
    """Per group: count of -1 and exact median of the other non-null values per column."""
    by = list(by)
    counts = df.groupBy(*by).agg(*[
        F.sum(F.when(F.col(c) == -1, 1).otherwise(0)).alias(f"_sent_{c}") for c in columns])
    stacked = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_kv")).select(*by, "_kv.column", "_kv.value").where(F.col("value") != -1)
    med = percentiles(stacked, [*by, "column"], "value", [0.5])
    wide = med.groupBy(*by).agg(*[
        F.max(F.when(F.col("column") == c, F.col("pct_value"))).alias(f"_med_{c}") for c in columns]) \
        if by else med.agg(*[
            F.max(F.when(F.col("column") == c, F.col("pct_value"))).alias(f"_med_{c}") for c in columns])
    if by:
        return counts.join(wide, by, "left")
    return counts.crossJoin(wide)


def impute_sentinels(df: DataFrame, columns: Sequence[str] = SENTINEL_COLUMNS,
                     by: Sequence[str] = (), stats: DataFrame | None = None) -> DataFrame:
    """Replace -1 and null by the column median where the column uses -1.

    A column without any -1 is left unchanged, nulls included. Treated
    columns become double. Idempotent: after one pass no -1 remains. ``stats``
    are those of earlier rows (``sentinel_statistics``) instead of these rows' own.
    """
    stats = sentinel_statistics(df, columns, by) if stats is None else stats
    joined = _join_stats(df, stats, by)
    out = joined
    for c in columns:
        uses = F.col(f"_sent_{c}") > 0
        replace = uses & (F.col(c).isNull() | (F.col(c) == -1))
        out = out.withColumn(c, F.when(replace, F.col(f"_med_{c}")).otherwise(F.col(c).cast("double")))
    return out.select(*df.columns)


def median_label(label: Column) -> Column:
    """Exact median of a 0/1 label, rounded half up, as an aggregate expression."""
    n = F.count(label)
    ones = F.sum(label)
    zeros = n - ones
    lo_idx = F.floor((n - 1) / 2)
    hi_idx = F.ceil((n - 1) / 2)
    v_lo = F.when(lo_idx < zeros, 0.0).otherwise(1.0)
    v_hi = F.when(hi_idx < zeros, 0.0).otherwise(1.0)
    return F.when(n > 0, F.floor((v_lo + v_hi) / 2 + 0.5).cast("int"))


def raw_term_frame(current: DataFrame, by: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Imputed current rows reduced to the six raw terms plus kept columns."""
    imputed = impute_sentinels(current, by=by)
    terms = raw_terms()
    cols = list(dict.fromkeys(["row_id", *by, *keep, "fraud_bool"]))
    return imputed.select(*cols, *[terms[name].alias(name) for name in SCORE_NAMES])


def term_ranges(terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fitted min and max of every raw term plus the median label, per group."""
    return terms.groupBy(*by).agg(
        *[F.min(name).alias(f"_lo_{name}") for name in SCORE_NAMES],
        *[F.max(name).alias(f"_hi_{name}") for name in SCORE_NAMES],
        median_label(F.col("fraud_bool")).alias("_label_median"),
        F.count(F.lit(1)).alias("_rows"),
    )


def behavioral_features(current: DataFrame, by: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Six min-max scaled scores, the composite and the imputed label per row.

    ``by`` scales (and imputes) within groups instead of over all rows;
    ``keep`` carries extra source columns through.
    """
    by, keep = list(by), list(keep)
    terms = raw_term_frame(current, by, keep)
    stats = term_ranges(terms, by)
    joined = _join_stats(terms, stats, by)
    scores = {name: min_max(F.col(name), F.col(f"_lo_{name}"), F.col(f"_hi_{name}")) for name in SCORE_NAMES}
    scored = joined.select(
        "row_id", *[c for c in by if c != "row_id"], *[c for c in keep if c not in by],
        *[scores[name].alias(name) for name in SCORE_NAMES],
        F.coalesce(F.col("fraud_bool"), F.col("_label_median")).cast("int").alias("fraud_bool"),
        F.col("fraud_bool").alias("_source_label"),
    )
    return scored.select(
        "row_id", *[c for c in by if c != "row_id"], *[c for c in keep if c not in by],
        *SCORE_NAMES, composite().alias(COMPOSITE), "fraud_bool", "_source_label")


def fitted_statistics(current: DataFrame) -> DataFrame:
    """One row with all that scoring later rows needs: medians of the columns that use -1 and each raw term's range."""
    stats = sentinel_statistics(current)
    return stats.crossJoin(term_ranges(current_terms(current, stats)))


def current_terms(current: DataFrame, stats: DataFrame) -> DataFrame:
    """row_id, label and the six raw terms of rows imputed with given statistics."""
    terms = raw_terms()
    return impute_sentinels(current, stats=stats).select("row_id", "fraud_bool", *[terms[n].alias(n) for n in SCORE_NAMES])


def features_from_statistics(current: DataFrame, stats: DataFrame) -> DataFrame:
    """Scores and composite of rows by the stored statistics of earlier ones, bounded to [0, 1].

    A row's values depend on that row and the statistics alone.
    """
    terms = current_terms(current, stats).crossJoin(F.broadcast(stats.select(
        *[f"_{end}_{n}" for end in ("lo", "hi") for n in SCORE_NAMES])))
    scored = terms.select("row_id", "fraud_bool", *[
        clip01(min_max(F.col(n), F.col(f"_lo_{n}"), F.col(f"_hi_{n}"))).alias(n) for n in SCORE_NAMES])
    return scored.withColumn(COMPOSITE, composite())


def fitted_ranges(current: DataFrame) -> DataFrame:
    """One row per score name: lo, hi, rows and whether the range is empty."""
    terms = raw_term_frame(current)
    stats = term_ranges(terms)
    rows = [F.struct(F.lit(name).alias("score"), F.col(f"_lo_{name}").alias("lo"),
                     F.col(f"_hi_{name}").alias("hi")) for name in SCORE_NAMES]
    return stats.select(F.explode(F.array(*rows)).alias("r"), F.col("_rows").alias("rows")).select(
        "r.score", "r.lo", "r.hi", F.col("rows").cast("long").alias("rows"),
        (F.col("r.lo") == F.col("r.hi")).alias("constant"))
