"""Reproducible samples and splits, functions of (seed, key) alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.random import uniform
from kestrel.operators.dedupe import current_applications
from kestrel.operators.ordered import running_sums
from kestrel.sources.tables import applications, read_table

SEED = 42
SAMPLE_ROWS = 20_000
TEST_SHARE = 0.25


def seeded_rows(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) rows: the n smallest seeded hashes of the key, ranked 1..n.

    Every row has the same chance, and a larger n gives a superset. Each task
    keeps its n smallest, so only the sample itself is ever ranked in one place.
    """
    drawn = df.select(key, uniform(seed, 0, F.col(key)).alias("_u")).orderBy("_u", key).limit(n)
    return drawn.select(key, F.row_number().over(Window.orderBy("_u", key)).cast("long").alias("sampled_rank"))


def seeded_sample(spark: SparkSession, folder: str, n: int = SAMPLE_ROWS, seed: int = SEED) -> DataFrame:
    """A reproducible sample of n current applications without replacement."""
    cur = current_applications(applications(spark, folder)).select("row_id")
    return seeded_rows(cur, "row_id", n, seed)


def first_applications(spark: SparkSession, folder: str, n: int) -> DataFrame:
    """The n current applications with the smallest row_ids, for quick runs on a fixed part of the table."""
    return current_applications(applications(spark, folder)).orderBy("row_id").limit(n)


def stratified_rows(df: DataFrame, key: str, label: str, test_share: float = TEST_SHARE,
                    seed: int = SEED) -> DataFrame:
    """Per label the round(share * n) rows with the smallest seeded hashes go to 'test'."""
    keyed = df.select(key, label, uniform(seed, 1, F.col(key)).alias("_u"), F.lit(1).alias("_one"))
    ranked = running_sums(keyed, [label], ["_u", key], ["_one"])
    sizes = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.join(F.broadcast(sizes), ranked[label].eqNullSafe(sizes[label]), "inner").drop(sizes[label])
    test = F.col("cum__one") <= F.round(F.col("_n") * test_share)
    return j.select(key, label, F.when(test, "test").otherwise("train").alias("split"))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """75/25 train/test split of liveness results keeping the real/spoof balance."""
    live = read_table(spark, folder, "liveness_results").select("image_index", "true_label")
    return stratified_rows(live, "image_index", "true_label")
