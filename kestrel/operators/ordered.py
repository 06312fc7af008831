"""Exact order statistics without a single-partition window.

Running totals over a long ordered sequence are the building block of exact
percentiles, ranks, ROC-AUC, ROC curves and the Kolmogorov-Smirnov statistic.
A ``Window.orderBy`` without ``partitionBy`` would pull the whole sequence
into one task; instead the sequence is range-partitioned, each partition
computes local running totals in one vectorised pass, and per-partition
offsets (one small row per partition and key group) are added back.

Callers reduce rows to distinct values with counts first, so a value shared by
a third of all rows is still a single row here.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import materialize


def _partition_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """True for each row whose keys differ from the row before; the first row starts no group of its own."""
    starts = np.zeros(batch.num_rows, dtype=bool)
    for key in keys:
        column = batch.column(key)
        here, before = column[1:], column[:-1]
        differs = pc.fill_null(pc.not_equal(here, before), True)
        both_null = pc.and_(pc.is_null(here), pc.is_null(before))
        starts[1:] |= pc.and_not(differs, both_null).to_numpy(zero_copy_only=False)
    return starts


def _numbers(column: pa.Array) -> np.ndarray:
    """Values as doubles; what is missing or no number counts as 0."""
    found = column.cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.where(np.isnan(found), 0.0, found)


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Add ``cum_<v>``: inclusive running sum of each value column.

    Rows must be unique by ``keys + order``; the sum restarts for every key
    group and runs in ascending ``order``. Returns every input column plus the
    running sums.
    """
    keys, order, values = list(keys), list(order), list(values)
    n = _partition_count(df, num_partitions)
    ranged = (df.repartitionByRange(n, *keys, *order)
              .sortWithinPartitions(*keys, *order)
              .withColumn("_part", F.spark_partition_id()))
    out_schema = T.StructType(
        list(ranged.schema.fields)
        + [T.StructField(f"_loc_{v}", T.DoubleType()) for v in values])

    def local_sums(batches):
        last, carry = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = _group_starts(batch, keys)
            sums = pd.DataFrame({v: _numbers(batch.column(v)) for v in values}).groupby(np.cumsum(starts)).cumsum().to_numpy()
            first = tuple(batch.column(k)[0].as_py() for k in keys)
            if carry is not None and first == last:
                sums[:np.argmax(starts[1:]) + 1 if starts[1:].any() else None] += carry
            last, carry = tuple(batch.column(k)[-1].as_py() for k in keys), sums[-1].copy()
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, sums.T)],
                                             names=[*batch.schema.names, *[f"_loc_{v}" for v in values]])

    local = materialize(ranged.mapInArrow(local_sums, out_schema))

    part_totals = local.groupBy("_part", *keys).agg(
        *[F.sum(F.coalesce(F.col(v).cast("double"), F.lit(0.0))).alias(f"_tot_{v}") for v in values])
    before = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a partition can go on from an earlier one: at most one offset per partition.
    offsets = part_totals.select("_part", *keys, *[F.sum(f"_tot_{v}").over(before).alias(f"_off_{v}") for v in values]) \
        .where(F.col(f"_off_{values[0]}").isNotNull())
    joined = local.join(F.broadcast(offsets), on=["_part", *keys], how="left")
    known = F.lit(True)
    for key in keys:  # groups without a key have no sums
        known = known & F.col(key).isNotNull()
    return joined.select(
        *[c for c in df.columns],
        *[F.when(known, F.col(f"_loc_{v}") + F.coalesce(F.col(f"_off_{v}"), F.lit(0.0))).alias(f"cum_{v}") for v in values])


def value_counts(df: DataFrame, keys: Sequence[str], value: str, label: str | None = None) -> DataFrame:
    """Distinct (keys, value) with row counts; with ``label``, positive and negative counts."""
    clean = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    if label is None:
        return clean.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return clean.where(F.col(label).isNotNull()).groupBy(*keys, value).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("_neg"))


def percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                num_partitions: int | None = None) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics.

    Nulls and NaN are ignored. Returns one row per (keys, p) with column
    ``pct_value`` (the numpy / Spark ``percentile`` definition: position
    p*(n-1) between the sorted values). Groups with no values give no rows.
    """
    keys = list(keys)
    counts = value_counts(df, keys, value).withColumnRenamed(value, "_v")
    cum = running_sums(counts, keys, ["_v"], ["_n"], num_partitions)
    totals = cum.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    probs_df = df.sparkSession.createDataFrame([(float(p),) for p in probs], "p double")
    targets = (totals.crossJoin(F.broadcast(probs_df))
               .withColumn("_pos", F.col("p") * (F.col("_total") - 1))
               .withColumn("_lo", F.floor("_pos").cast("long"))
               .withColumn("_hi", F.ceil("_pos").cast("long"))
               .withColumn("_frac", F.col("_pos") - F.col("_lo")))
    start = F.col("c.cum__n") - F.col("c._n")
    lo_hit = (start <= F.col("t._lo")) & (F.col("t._lo") < F.col("c.cum__n"))
    hi_hit = (start <= F.col("t._hi")) & (F.col("t._hi") < F.col("c.cum__n"))
    cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
    join_cond = lo_hit | hi_hit
    for c in cond:
        join_cond = c & join_cond
    # One row per group and percentile; a shuffle by group would gather all its values in one task.
    hits = cum.alias("c").join(F.broadcast(targets).alias("t"), join_cond, "inner").select(
        *[F.col(f"t.{k}").alias(k) for k in keys], F.col("t.p").alias("p"),
        F.col("t._frac").alias("_frac"),
        F.when(lo_hit, F.col("c._v")).alias("_vlo"), F.when(hi_hit, F.col("c._v")).alias("_vhi"))
    return hits.groupBy(*keys, "p").agg(
        F.max("_vlo").alias("_vlo"), F.max("_vhi").alias("_vhi"), F.first("_frac").alias("_frac")
    ).select(*keys, "p", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("pct_value"))


def percentile_columns(df: DataFrame, keys: Sequence[str], value: str,
                       named_probs: dict[str, float]) -> DataFrame:
    """One row per key group with one column per named percentile."""
    long = percentiles(df, keys, value, list(named_probs.values()))
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("pct_value"))).alias(name)
            for name, p in named_probs.items()]
    if keys:
        return long.groupBy(*keys).agg(*aggs)
    return long.agg(*aggs)


def auc_by(df: DataFrame, keys: Sequence[str], score: str, label: str,
           num_partitions: int | None = None) -> DataFrame:
    """Exact ROC-AUC (Mann-Whitney, ties count one half) per key group.

    Columns: keys, auc, n_pos, n_neg; auc is null when a class is empty.
    Rows with a null label or score are left out.
    """
    keys = list(keys)
    counts = value_counts(df, keys, score, label).withColumnRenamed(score, "_v")
    cum = running_sums(counts, keys, ["_v"], ["_neg"], num_partitions)
    # A positive at value v beats the negatives strictly below v and ties half of those at v.
    wins = F.col("_pos") * (F.col("cum__neg") - 0.5 * F.col("_neg"))
    agg = cum.groupBy(*keys).agg(F.sum(wins).alias("_wins"), F.sum("_pos").cast("long").alias("n_pos"),
                                 F.sum("_neg").cast("long").alias("n_neg"))
    return agg.select(
        *keys,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
        "n_pos", "n_neg")


def roc_points(df: DataFrame, keys: Sequence[str], score: str, label: str,
               num_partitions: int | None = None) -> DataFrame:
    """Exact ROC curve: one row per distinct score plus a +inf starting row.

    tpr/fpr at threshold s are the shares of positives/negatives with score >= s.
    """
    keys = list(keys)
    counts = value_counts(df, keys, score, label).withColumnRenamed(score, "_v")
    cum = running_sums(counts, keys, ["_v"], ["_pos", "_neg"], num_partitions)
    totals = cum.groupBy(*keys).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    pts = cum.join(F.broadcast(totals), keys, "inner") if keys else cum.crossJoin(F.broadcast(totals))
    at_or_above_pos = F.col("_P") - (F.col("cum__pos") - F.col("_pos"))
    at_or_above_neg = F.col("_N") - (F.col("cum__neg") - F.col("_neg"))
    body = pts.select(*keys, F.col("_v").alias("threshold"),
                      F.when(F.col("_P") > 0, at_or_above_pos / F.col("_P")).alias("tpr"),
                      F.when(F.col("_N") > 0, at_or_above_neg / F.col("_N")).alias("fpr"))
    start = totals.select(*keys, F.lit(float("inf")).alias("threshold"),
                          F.when(F.col("_P") > 0, F.lit(0.0)).alias("tpr"),
                          F.when(F.col("_N") > 0, F.lit(0.0)).alias("fpr"))
    return body.unionByName(start)


def ks_by(df: DataFrame, keys: Sequence[str], value: str, side: str,
          num_partitions: int | None = None) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic per key group.

    ``side`` holds 'ref' or 'live'. Columns: keys, ks_statistic, n_ref, n_live.
    """
    keys = list(keys)
    clean = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    counts = clean.groupBy(*keys, F.col(value).alias("_v")).agg(
        F.sum(F.when(F.col(side) == "ref", 1).otherwise(0)).cast("long").alias("_ref"),
        F.sum(F.when(F.col(side) == "live", 1).otherwise(0)).cast("long").alias("_live"))
    cum = running_sums(counts, keys, ["_v"], ["_ref", "_live"], num_partitions)
    totals = cum.groupBy(*keys).agg(F.sum("_ref").alias("n_ref"), F.sum("_live").alias("n_live"))
    pts = cum.join(F.broadcast(totals), keys, "inner") if keys else cum.crossJoin(F.broadcast(totals))
    gap = F.abs(F.try_divide(F.col("cum__ref"), F.col("n_ref")) - F.try_divide(F.col("cum__live"), F.col("n_live")))
    return pts.groupBy(*keys).agg(F.max(gap).alias("ks_statistic"),
                                  F.first("n_ref").cast("long").alias("n_ref"),
                                  F.first("n_live").cast("long").alias("n_live"))


def kolmogorov_pvalue(d: F.Column, n1: F.Column, n2: F.Column) -> F.Column:
    """Asymptotic two-sided Kolmogorov tail probability, clipped to [0, 1].

    t = D*sqrt(n1*n2/(n1+n2)); Q(t) = 2*sum_{k>=1} (-1)^(k-1) exp(-2 k^2 t^2).
    Below t = 0.2 the series has not converged in 100 terms and Q is 1 to
    double precision.
    """
    t = d * F.sqrt(n1 * n2 / (n1 + n2))
    q = F.aggregate(F.sequence(F.lit(1), F.lit(100)), F.lit(0.0).cast("double"),
                    lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * t * t))
    return F.when(t < 0.2, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2.0 * q)))
