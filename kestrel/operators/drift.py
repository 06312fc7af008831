"""Population stability index and drift severity.

Both PSI forms bin values on per-group edges that are a handful of numbers
(percentiles of the reference side), broadcast to the rows; bin counts are a
plain grouped count, so the data is never shuffled row by row and bin counts
of new data merge with stored ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordered import percentiles

DECILES = [i / 10 for i in range(11)]
SHARE_FLOOR = 1e-6
SMOOTHING = 1e-4
PSI_ALERT = 0.25
PSI_WARNING = 0.10
KS_ALERT_P = 0.05


def reference_edges(ref: DataFrame, keys: Sequence[str], value: str, distinct: bool = True,
                    open_ends: bool = False) -> DataFrame:
    """Per group the reference percentiles 0, 10, ..., 100 as a sorted ``edges`` array.

    ``distinct`` keeps distinct values only; ``open_ends`` replaces the first
    and last edge by -inf and +inf.
    """
    keys = list(keys)
    pct = percentiles(ref, keys, value, DECILES)
    grouped = pct.groupBy(*keys) if keys else pct.groupBy()
    arr = grouped.agg(F.array_sort(F.collect_list(F.struct("p", "pct_value"))).alias("_pts"))
    edges = F.transform(F.col("_pts"), lambda s: s["pct_value"])
    if distinct:
        edges = F.array_sort(F.array_distinct(edges))
    if open_ends:
        n = F.size(edges)
        edges = F.transform(edges, lambda e, i: F.when(i == 0, F.lit(float("-inf")))
                            .when(i == n - 1, F.lit(float("inf"))).otherwise(e))
    return arr.select(*keys, edges.alias("edges"))


def bin_index(v: Column, edges: Column) -> Column:
    """Bin of v on sorted edges: [e_i, e_i+1), the last bin closed."""
    n = F.size(edges)
    below = F.size(F.filter(edges, lambda e: e <= v))
    return F.when(v == F.element_at(edges, -1), n - 2).otherwise(below - 1)


def binned_counts(values: DataFrame, edges: DataFrame, keys: Sequence[str], groups: Sequence[str],
                  value: str, drop_outside: bool) -> DataFrame:
    """Count of values per (keys, groups, bin) on the group's edges."""
    keys, groups = list(keys), list(groups)
    joined = values.join(F.broadcast(edges), keys, "inner") if keys else values.crossJoin(F.broadcast(edges))
    v = F.col(value)
    kept = joined.where(v.isNotNull() & ~F.isnan(v))
    if drop_outside:
        kept = kept.where((v >= F.element_at("edges", 1)) & (v <= F.element_at("edges", -1)))
    return kept.groupBy(*keys, *groups, bin_index(v, F.col("edges")).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))


def psi_against_edges(values: DataFrame, edges: DataFrame, keys: Sequence[str], side: str, value: str) -> DataFrame:
    """Quantile-edge PSI of 'live' against 'ref' rows on stored edges.

    Values outside the outer edges are not counted; shares are floored at
    1e-6; fewer than 3 edges gives 0. Groups whose live side counts nothing
    get no row. Returns keys, psi, live_counted.
    """
    keys = list(keys)
    counts = binned_counts(values, edges, keys, [side], value, drop_outside=True)
    wide = counts.groupBy(*keys, "bin").agg(
        F.sum(F.when(F.col(side) == "ref", F.col("n")).otherwise(0)).alias("_ref"),
        F.sum(F.when(F.col(side) == "live", F.col("n")).otherwise(0)).alias("_live"))
    bins = edges.select(*keys, F.size("edges").alias("_n_edges"),
                        F.explode(F.sequence(F.lit(0), F.greatest(F.size("edges") - 2, F.lit(0)))).alias("bin"))
    full = bins.join(wide, [*keys, "bin"], "left").fillna(0, ["_ref", "_live"])
    tot = full.groupBy(*keys).agg(F.sum("_ref").alias("_tref"), F.sum("_live").alias("_tlive"))
    shares = full.join(tot, keys, "inner") if keys else full.crossJoin(tot)
    p_ref = F.greatest(F.try_divide(F.col("_ref").cast("double"), F.col("_tref")), F.lit(SHARE_FLOOR))
    p_live = F.greatest(F.try_divide(F.col("_live").cast("double"), F.col("_tlive")), F.lit(SHARE_FLOOR))
    term = (p_live - p_ref) * F.log(p_live / p_ref)
    grouped = shares.groupBy(*keys) if keys else shares.groupBy()
    psi = grouped.agg(F.sum(term).alias("_psi"), F.first("_n_edges").alias("_n_edges"),
                      F.first("_tlive").alias("live_counted"), F.first("_tref").alias("_tref"))
    # A group with under three edges has PSI 0 but still needs a live value within them.
    live = values.where(F.col(side) == "live")
    on_edges = live.join(F.broadcast(edges), keys, "inner") if keys else live.crossJoin(F.broadcast(edges))
    inside = on_edges.where(F.col(value).between(F.element_at("edges", 1), F.element_at("edges", -1)))
    live_n = inside.groupBy(*keys).agg(F.count(F.lit(1)).alias("_live_rows")).where("_live_rows > 0")
    out = psi.join(live_n, keys, "inner") if keys else psi.crossJoin(live_n)
    return out.select(*keys, F.when(F.col("_n_edges") < 3, F.lit(0.0)).otherwise(F.col("_psi")).alias("psi"),
                      F.col("live_counted").cast("long").alias("live_counted"))


def smoothed_psi(values: DataFrame, edges: DataFrame, keys: Sequence[str], groups: Sequence[str],
                 ref_counts: DataFrame, value: str, n_bins: int = 10) -> DataFrame:
    """Smoothed PSI on open-ended edges: p = (count + 1e-4) / (n + 1e-4 * bins).

    ``ref_counts`` holds (keys, bin, n) of the reference side. Empty sides give 0.
    Returns keys, groups, psi.
    """
    keys, groups = list(keys), list(groups)
    live = binned_counts(values, edges, keys, groups, value, drop_outside=False)
    present = values.where(F.col(value).isNotNull() & ~F.isnan(F.col(value))) \
        .select(*keys, *groups).distinct()
    bins = present.select(*keys, *groups, F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    full = bins.join(live, [*keys, *groups, "bin"], "left").join(
        F.broadcast(ref_counts.withColumnRenamed("n", "_rn")), [*keys, "bin"], "left").fillna(0, ["n", "_rn"])
    totals = full.groupBy(*keys, *groups).agg(F.sum("n").alias("_tl"), F.sum("_rn").alias("_tr"))
    j = full.join(totals, [*keys, *groups], "inner")
    denom = SMOOTHING * n_bins
    p_live = (F.col("n") + SMOOTHING) / (F.col("_tl") + denom)
    p_ref = (F.col("_rn") + SMOOTHING) / (F.col("_tr") + denom)
    term = (p_live - p_ref) * F.log(p_live / p_ref)
    return j.groupBy(*keys, *groups).agg(
        F.when((F.first("_tl") == 0) | (F.first("_tr") == 0), F.lit(0.0)).otherwise(F.sum(term)).alias("psi"))


def psi_status(psi: Column) -> Column:
    return F.when(psi >= PSI_ALERT, "ALERT").when(psi >= PSI_WARNING, "WARNING").otherwise("OK")


def drift_status(psi: Column, ks_pvalue: Column) -> Column:
    """PSI severity; an OK feature whose KS p-value is below 0.05 becomes ALERT."""
    base = psi_status(psi)
    return F.when((base == "OK") & (ks_pvalue < KS_ALERT_P), "ALERT").otherwise(base)
