"""Mixing sources to target weights by temperature, in DataFrame operations alone.

A source's share of all tokens, raised to an exponent between 0 and 1 and
normalised, is its weight: 1 keeps the natural mix, 0 gives every source the
same weight. The exponent is bisected to the flattest mix within a repetition
limit (and, if given, an entropy target). The weights are then realised as
passes over each source: every document takes part in each full pass, and the
last, partial pass takes whole blocks of a seeded permutation until its token
budget is met; only the block at the border is cut, document by document.

Blocks number the square root of a source's documents, so neither the sum over
blocks nor the ordering inside the border block grows with the whole source.
Documents never leave their partition except those of border blocks.

Defined results: documents with a null source form a source of their own;
null or empty texts have no tokens and take part in every full pass; an empty
table gives no rows; repeated rows count each; an input column named like an
output column is replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
_STEPS = 60


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weights_at(totals: list[int], exponent: float) -> list[float]:
    """Shares raised to ``exponent`` and normalised; sources without tokens get 0."""
    whole = sum(totals)
    powers = [(t / whole) ** exponent if t else 0.0 for t in totals]
    return [p / sum(powers) for p in powers]


def passes_at(totals: list[int], exponent: float) -> list[float]:
    """Passes over each source in the smallest mix that holds every document once."""
    ratios = [w / t if t else 0.0 for w, t in zip(weights_at(totals, exponent), totals)]
    least = min(r for r in ratios if r)
    return [r / least if r else 1.0 for r in ratios]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w)


def fit_exponent(totals: list[int], max_passes: float, target_entropy: float | None = None) -> float:
    """The smallest exponent whose passes stay within ``max_passes``.

    With ``target_entropy`` (nats) the mix is made no flatter than that.
    """
    def too_flat(exponent: float) -> bool:
        return max(passes_at(totals, exponent)) > max_passes or (
            target_entropy is not None and entropy(weights_at(totals, exponent)) > target_entropy)

    if not too_flat(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def temperature_mix(docs: DataFrame, max_passes: float = 2.0, target_entropy: float | None = None, seed: int = 17,
                    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mixed corpus: every document at least once, with all its columns.

    Added columns: mix_pass (from 0), mix_tokens (words), mix_weight (the
    source's target weight) and mix_position (0 to 1: reading in this order
    keeps the weights all along).
    """
    spark = docs.sparkSession
    added = {"mix_pass", "mix_tokens", "mix_weight", "mix_position"}
    columns = [c for c in docs.columns if c.lower() not in added]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("tokens"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.length(text_col)).alias("draw"))
    sizes = materialize(rows.select("source", "tokens", "draw"))
    sources = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n")).collect()
    totals = [r["tokens"] for r in sources]
    if any(totals):
        exponent = fit_exponent(totals, max_passes, target_entropy)
        weights, passes = weights_at(totals, exponent), passes_at(totals, exponent)
    else:
        weights, passes = [0.0] * len(sources), [1.0] * len(sources)
    shape = "source string, weight double, passes double, full int, budget double, blocks long"
    plan = F.broadcast(spark.createDataFrame([
        (r["source"], w, p, int(p), (p - int(p)) * r["tokens"], math.isqrt(r["n"]) + 1)
        for r, w, p in zip(sources, weights, passes)], shape))

    block = F.pmod(F.col("draw"), F.col("blocks"))
    filled = _with_plan(sizes, plan).withColumn("block", block).groupBy("source", "block", "budget") \
        .agg(F.sum("tokens").alias("tokens")) \
        .withColumn("upto", F.expr("sum(tokens) over (partition by source order by block)"))
    border = F.broadcast(filled.where("upto > budget").groupBy("source").agg(
        F.min_by(F.struct("block", (F.col("budget") - F.col("upto") + F.col("tokens")).alias("room")), "block")
        .alias("border")))

    dealt = _with_plan(rows, plan).withColumn("block", block)
    dealt = dealt.join(border.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    inside = dealt.where("border is null or block <> border.block") \
        .withColumn("extra", F.when(F.col("border").isNull() | (F.col("block") < F.col("border.block")), 1).otherwise(0))
    cut = dealt.where("block = border.block") \
        .withColumn("upto", F.expr("sum(tokens) over (partition by source order by draw rows unbounded preceding)")) \
        .withColumn("extra", F.when(F.col("upto") <= F.col("border.room"), 1).otherwise(0)).drop("upto")
    takes = F.col("full") + F.when(F.col("passes") > F.col("full"), F.col("extra")).otherwise(0)
    within = (F.col("block") + F.pmod(F.shiftright("draw", 20), F.lit(1 << 20)) / F.lit(1 << 20)) / F.col("blocks")
    return inside.unionByName(cut).withColumn("pass", F.explode(F.sequence(F.lit(0), takes - 1))).select(
        "doc.*", F.col("pass").alias("mix_pass"), F.col("tokens").alias("mix_tokens"),
        F.col("weight").alias("mix_weight"), F.least((F.col("pass") + within) / F.col("passes"), F.lit(1.0))
        .alias("mix_position"))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    named = plan.withColumnRenamed("source", "planned")
    return rows.join(named, F.col("source").eqNullSafe(F.col("planned"))).drop("planned")
